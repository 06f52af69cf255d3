"""What faults have in common, and which scanners will have them next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.windows import group_key
from ledgerlens.operators.event_flags import EVENT_FLAGS
from ledgerlens.operators.repaired import event_time_recovery

HARDWARE = ["firmware_version", "battery_backed_rtc", "is_degraded", "scanner_zone"]
SCANNER = ["node_id", "device_id"]


def _hardware(scanners: DataFrame, columns: list[str]) -> DataFrame:
    """One row per scanner: device ids repeat across stores, so the store belongs to the key."""
    return scanners.select(F.col("assigned_node_id").alias("node_id"), "device_id", *columns).dropDuplicates(SCANNER)


def fault_causes(silver: DataFrame, scanners: DataFrame, cohorts: DataFrame) -> DataFrame:
    """For each event flag, how much more often it is set at one value of an attribute than at the others.

    Attributes are the scanner's firmware, clock battery, condition and zone, and the feed format of the product's supplier.
    ``cause_rank`` 1 is the value with the largest difference. One pass counts all flags for all attributes.
    """
    formats = cohorts.select("product_id", "edi_format").dropDuplicates(["product_id"])
    d = silver.select(*SCANNER, "product_id", *EVENT_FLAGS).join(_hardware(scanners, HARDWARE), SCANNER, "left").join(formats, "product_id", "left")
    traits = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in [*HARDWARE, "edi_format"]])
    rows = d.select(F.explode(traits).alias("trait"), *EVENT_FLAGS).select("trait.*", *EVENT_FLAGS).filter(F.col("value").isNotNull())
    counts = rows.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("events"), *[F.count_if(f).alias(f) for f in EVENT_FLAGS])
    flags = F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("flagged_events")) for f in EVENT_FLAGS]))
    counts = counts.select("attribute", "value", "events", flags.alias("one")).select("one.flag", "attribute", "value", "events", "one.flagged_events")
    every = Window.partitionBy("flag", "attribute")
    others, others_flagged = (F.sum(c).over(every) - F.col(c) for c in ("events", "flagged_events"))
    rated = counts.withColumns(
        {"flag_rate": F.col("flagged_events") / F.col("events"), "other_rate": F.coalesce(F.try_divide(others_flagged, others), F.lit(0.0))}
    ).filter("flagged_events > 0")
    order = Window.partitionBy("flag").orderBy((F.col("flag_rate") - F.col("other_rate")).desc(), "attribute", "value")
    return rated.withColumn("cause_rank", F.row_number().over(order))


def scanner_fault_forecast(silver: DataFrame, scanners: DataFrame, month: str, weight: float = 30.0) -> DataFrame:
    """Scanners with events in ``month`` (``yyyy-MM``), by the share of faulty events to expect of them.

    An event is faulty if its clock can't be trusted or it came in very late. Only earlier months are learned from: a
    scanner's own share counts more the more events it had, and the share of all scanners of its kind (firmware, clock
    battery, condition and zone) stands in for ``weight`` events. Kinds not seen before take the share of all scanners.
    """
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start + dt.timedelta(days=32)).replace(day=1)
    day = F.col("event_date")
    now, past = (day >= F.lit(start)) & (day < F.lit(end)), day < F.lit(start)
    faulty = (F.col("time_source") != "clock") | F.col("flag_extreme_lag")

    events = event_time_recovery(silver, carry=("device_id", "flag_extreme_lag"))
    counts = events.groupBy(*SCANNER).agg(
        F.count_if(now).alias("events"), F.count_if(now & faulty).alias("faulty_events"), F.count_if(past).alias("_past"), F.count_if(past & faulty).alias("_past_faulty")
    )
    counts = counts.join(_hardware(scanners, HARDWARE), SCANNER, "left").withColumn("_kind", group_key(HARDWARE))
    sums = F.sum("_past").alias("_kind_past"), F.sum("_past_faulty").alias("_kind_faulty")
    kinds = counts.groupBy("_kind").agg(*sums)
    overall = counts.agg(F.coalesce(F.try_divide(F.sum("_past_faulty"), F.sum("_past")), F.lit(0.0)).alias("_overall"))
    of_kind = F.coalesce(F.try_divide("_kind_faulty", "_kind_past"), "_overall")
    rated = counts.filter("events > 0").join(kinds, "_kind").crossJoin(overall)
    rated = rated.withColumn("expected_rate", (F.col("_past_faulty") + weight * of_kind) / (F.col("_past") + weight))
    # The ranked table has one short row per scanner, so one task can order it.
    rank = F.row_number().over(Window.orderBy(F.col("expected_rate").desc(), *SCANNER))
    return rated.select(*SCANNER, "events", "faulty_events", "expected_rate", rank.alias("repair_rank"))
