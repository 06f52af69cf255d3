"""Transfers against dispatches, compared with a plain first-come-first-served loop; and the tax flag against bills."""

import datetime as dt
import random

import pytest

from ledgerlens.operators.billing import settled_sales, tax_flag_accuracy, taxed_sales_audit
from ledgerlens.operators.settlement import first_dispatches, settle_transfers
from ledgerlens.params import SALE

DAY = dt.date(2026, 1, 1)
MOVES = "event_id string, source_node_id string, destination_node_id string, product_id string, event_date date, units_transferred int"
LOG = "dispatch_id bigint, source_node_id string, destination_node_id string, product_id string, units_dispatched int, dispatched_at timestamp_ntz"


def plain_settlement(moves, log):
    """Each transfer in order takes the earliest free dispatch that suits it, those of equal units first."""
    free = sorted(log, key=lambda d: (d[5], d[0]))
    order = sorted(range(len(moves)), key=lambda i: tuple((v is not None, v) for v in (moves[i][4], moves[i][0], moves[i][5])))
    got = {}
    for equal in (True, False):
        for i in order:
            m = moves[i]
            if i in got or None in m[1:5]:
                continue
            suits = [d for d in free if d[1:4] == m[1:4] and 0 <= (m[4] - d[5].date()).days <= 2 and (not equal or d[4] == m[5])]
            if suits:
                got[i] = suits[0]
                free.remove(suits[0])
    rows = []
    for i, m in enumerate(moves):
        d = got.get(i)
        status = "not_dispatched" if d is None else "settled" if d[4] == m[5] else "units_differ"
        rows.append((m[0], d and d[0], *m[1:], d and d[4], status))
    return rows + [(None, d[0], *d[1:4], None, None, d[4], "not_recorded") for d in free]


@pytest.mark.parametrize("seed", range(3))
def test_settlement_equals_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    nodes, days = ["A", "B"], 40 if seed else 6
    moves = [
        (f"E{rng.randrange(150)}", rng.choice(nodes), "C", rng.choice(["P", "P", "Q", None]), rng.choice([None] + [DAY + dt.timedelta(n) for n in range(days)] * 2), rng.choice([None, 1, 2, 3]))
        for _ in range(160)
    ]
    log = [
        (n, rng.choice(nodes), "C", rng.choice(["P", "P", "Q"]), rng.choice([1, 2, 3, 4]), dt.datetime(2026, 1, 1) + dt.timedelta(rng.randrange(days), rng.randrange(4) * 3600))
        for n in range(150)
    ]
    found = settle_transfers(spark.createDataFrame(moves, MOVES), spark.createDataFrame(log, LOG), lambda df, name: df)
    want = plain_settlement(moves, log)
    # Transfers that are equal in all that the result shows may swap their dispatches.
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, want))
    assert {r[-1] for r in want} == {"settled", "units_differ", "not_dispatched", "not_recorded"}


def test_dispatches_sent_twice_count_once(spark):
    at = dt.datetime(2026, 1, 1, 8)
    log = [(1, "A", "C", "PROD_001_OLD_SKU", 5, at), (1, "A", "C", "P", 4, at + dt.timedelta(hours=1)), (2, "B", "C", "P", 4, at), (2, "A", "C", "P", 9, at)]
    got = {r.dispatch_id: (r.source_node_id, r.product_id, r.units_dispatched) for r in first_dispatches(spark.createDataFrame(log, LOG)).collect()}
    assert got == {1: ("A", "PROD_001", 5), 2: ("A", "P", 9)}


def test_tax_flag_against_the_bills(spark):
    sales = [("hit", 11, True), ("missed", 59, False), ("false alarm", 10, True), ("unbilled", 7, True), ("fine", 3, False), ("small", 5, False), (None, 9, True), ("other", 11, True)]
    events = spark.createDataFrame([(SALE, e, "S1", "CSV" if e == "other" else "XML", n, f) for e, n, f in sales], "event_type string, event_id string, node_id string, product_id string, units_sold bigint, flag_gst_drift boolean")
    lines = [(1, "hit", 10), (1, "hit", 10), (2, "missed", 20), (3, "missed", 30), (4, "false alarm", 10), (5, "unbilled", None), (6, "small", 5), (7, None, 9), (8, "fine", 9)]
    bills = spark.createDataFrame(lines, "invoice_line_id bigint, event_id string, units_billed int")
    cohorts = spark.createDataFrame([("XML", "SUP", True), ("CSV", "SUP", False)], "product_id string, supplier_id string, sftp_xml boolean")
    audit = taxed_sales_audit(events, bills, cohorts)
    assert {r.event_id: (r.units_billed, r.verdict) for r in audit.collect()} == {
        "hit": (10, "hit"), "missed": (50, "missed"), "false alarm": (10, "false_alarm"), "unbilled": (None, "unbilled"), None: (None, "unbilled"),
    }
    (row,) = tax_flag_accuracy(audit).collect()
    assert (row.supplier_id, row.precision, row.recall) == ("SUP", 0.5, 0.5)
    assert [tuple(r) for r in tax_flag_accuracy(audit.filter("verdict = 'unbilled'")).select("precision", "recall").collect()] == [(None, None)]


def plain_settled(sales, lines, prices):
    """Lines with an event id first, then the others in order, each taking the first sale that is left."""
    lines, rows, covered = sorted(set(lines), key=lambda n: n[0]), [], set()

    def row(event_id, line, spot, units, revenue, basis):
        price = prices.get(spot[1])
        rows.append((event_id, line, *spot, units, revenue if revenue is not None else None if None in (units, price) else units * price, basis))

    for n, event_id, *spot, units, revenue in lines:
        if event_id is not None:
            own = [i for i, s in enumerate(sales) if s[0] == event_id]
            covered |= set(own)
            sold = [sales[i][4] for i in own if sales[i][4] is not None]
            row(event_id, n, spot, units if units is not None else max(sold, default=None), revenue, "both" if own else "bill")
    for n, event_id, *spot, units, revenue in lines:
        if event_id is None:
            own = [i for i, s in enumerate(sales) if i not in covered and list(s[1:4]) == spot]
            first = min(own, key=lambda i: ((sales[i][0] is not None, sales[i][0]), (sales[i][4] is not None, sales[i][4])), default=None)
            covered |= {first}
            sale = sales[first] if own else (None,) * 5
            row(sale[0], n, spot, units if units is not None else sale[4], revenue, "both" if own else "bill")
    for i, (event_id, *spot, units) in enumerate(sales):
        if i not in covered:
            row(event_id, None, spot, units, None, "scanner")
    return rows


def test_settled_sales_equal_a_plain_loop(spark):
    rng = random.Random(4)
    days = [DAY, DAY + dt.timedelta(1)]
    sales = [(rng.choice([None, *(f"E{i:02}" for i in range(60))]), rng.choice(["A", "B", None]), rng.choice("PQ"), rng.choice(days), rng.choice([None, 1, 2, 3])) for _ in range(90)]
    lines = [(n, rng.choice([None, None, f"E{rng.randrange(90):02}"]), rng.choice("AB"), rng.choice("PQ"), rng.choice(days), rng.choice([None, 0, 4]), rng.choice([None, 2.5])) for n in range(80)]
    noon = dt.time(12)
    # The clock is a day late: the session tells the day.
    rows = [(SALE, e, n, p, f"SES_{n}_{d:%Y%m%d}_POS", dt.datetime.combine(d + dt.timedelta(1), noon), u) for e, n, p, d, u in sales]
    events = spark.createDataFrame(rows, "event_type string, event_id string, node_id string, product_id string, session_id string, event_timestamp timestamp_ntz, units_sold bigint")
    bills = [(n, e, s, p, dt.datetime.combine(d, noon), u, r) for n, e, s, p, d, u, r in lines]
    bills = spark.createDataFrame(bills + bills[:9], "invoice_line_id bigint, event_id string, node_id string, product_id string, billed_at timestamp_ntz, units_billed int, revenue double")
    products = spark.createDataFrame([("P", 1.5)], "product_id string, base_price double")
    found = [tuple(r) for r in settled_sales(events, bills, products).collect()]
    want = plain_settled(sales, lines, {"P": 1.5})
    assert sorted(map(str, found)) == sorted(map(str, want)) and {r[-1] for r in want} == {"both", "bill", "scanner"}
