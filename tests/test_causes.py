"""Fault causes and the scanner forecast on built rows whose causes are known."""

import datetime as dt

import pytest

from ledgerlens.operators.causes import fault_causes, scanner_fault_forecast
from ledgerlens.operators.event_flags import EVENT_FLAGS
from ledgerlens.params import SALE

SCANNERS = "device_id string, assigned_node_id string, firmware_version string, battery_backed_rtc boolean, is_degraded boolean, scanner_zone string"
EVENT = "event_id string, event_type string, node_id string, device_id string, product_id string, session_id string, event_timestamp timestamp_ntz, ts_quarantined boolean"


def scanners(spark):
    rows = [("a", "S1", "v1", True, False, "inbound"), ("a", "S2", "v2", True, False, "inbound"), ("b", "S1", "v2", False, True, "inbound"), ("b", "S1", "v2", False, True, "inbound")]
    return spark.createDataFrame(rows, SCANNERS)


def silver(spark, rows):
    """Rows ``(node, device, product, time, flags)``."""
    data = [("e", SALE, n, d, p, f"SES_{n}_20260105_POS", at, "quarantined" in flags, *(f in flags for f in EVENT_FLAGS)) for n, d, p, at, flags in rows]
    return spark.createDataFrame(data, EVENT + "".join(f", {f} boolean" for f in EVENT_FLAGS))


def test_causes_compare_a_value_with_the_others(spark):
    at, lag, tax = dt.datetime(2026, 1, 5, 9), ["flag_lag_smear"], ["flag_gst_drift"]
    rows = [("S1", "a", "P", at, []), ("S1", "a", "P", at, []), ("S1", "b", "P", at, lag), ("S1", "b", "Q", at, lag), ("S2", "a", "Q", at, lag), ("S2", "a", "Q", at, tax), (None, "a", "R", at, lag)]
    cohorts = spark.createDataFrame([("P", "API"), ("Q", "SFTP_XML")], "product_id string, edi_format string")
    found = {(r.flag, r.attribute, r.value): r for r in fault_causes(silver(spark, rows), scanners(spark), cohorts).collect()}
    one = found["flag_lag_smear", "is_degraded", "true"]
    assert (one.events, one.flagged_events, one.flag_rate, one.other_rate) == (2, 2, 1.0, 0.25)
    assert one.cause_rank <= 3 < found["flag_lag_smear", "edi_format", "API"].cause_rank  # as far apart as firmware and battery
    assert found["flag_lag_smear", "scanner_zone", "inbound"].other_rate == 0.0
    assert (found["flag_gst_drift", "edi_format", "SFTP_XML"].flag_rate, found["flag_gst_drift", "edi_format", "SFTP_XML"].events) == (pytest.approx(1 / 3), 3)
    assert ("flag_lag_smear", "firmware_version", "v1") not in found and {f for f, _, _ in found} == {"flag_lag_smear", "flag_gst_drift"}
    ranks = sorted(r.cause_rank for r in found.values() if r.flag == "flag_lag_smear")
    assert ranks == list(range(1, len(ranks) + 1))


def test_forecast_learns_from_earlier_months_only(spark):
    before, now = dt.datetime(2026, 1, 5, 9), dt.datetime(2026, 2, 5, 9)
    bad = ["flag_extreme_lag"]

    def events(faults_now):
        rows = [("S1", "b", "P", before, bad if i % 2 else []) for i in range(200)] + [("S1", "a", "P", before, [])] * 200
        rows += [("S1", "a", "P", now, faults_now)] * 5 + [("S1", "b", "P", now, [])] * 3 + [("S9", "new", "P", now, [])]
        d = silver(spark, rows)
        return d.selectExpr("* except (session_id)", "concat('SES_S_', date_format(event_timestamp, 'yyyyMMdd'), '_POS') AS session_id")

    calm, broken = ({r.device_id: r for r in scanner_fault_forecast(events(f), scanners(spark), "2026-02").collect()} for f in ([], bad))
    assert {d: r.expected_rate for d, r in calm.items()} == {d: r.expected_rate for d, r in broken.items()}
    assert (calm["a"].faulty_events, broken["a"].faulty_events, broken["a"].events) == (0, 5, 5)
    assert calm["b"].expected_rate == pytest.approx(0.5) and calm["a"].expected_rate == 0 and calm["new"].expected_rate == pytest.approx(0.25)
    assert [calm[d].repair_rank for d in ("b", "new", "a")] == [1, 2, 3]
