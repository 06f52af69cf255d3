"""Settling stock transfers against the dispatches of their senders, each dispatch once.

A route is a source, a destination and a product. Within one, transfers choose in order and always take the earliest free
dispatch of their day or the days before. So only numbers matter: how many dispatches of each day are left, and how many
transfers of each day want one. These counts have one entry per day, however many transfers there are. They say which
place in the order of which day each transfer gets, and an ordinary join finds the dispatch at that place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.windows import group_key
from ledgerlens.operators.repaired import event_time_recovery
from ledgerlens.operators.repairs import current_sku
from ledgerlens.operators.typing import TYPED_COLUMNS
from ledgerlens.params import DEFAULTS, INBOUND, LATERAL, Params

ROUTE = ["source_node_id", "destination_node_id", "product_id"]
_DAYS = "array<struct<day:date,take2:bigint,from2:bigint,take1:bigint,from1:bigint,take0:bigint>>"


def transfers(silver: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Recorded transfers with their true day and current product id. Copies of a delivered row count once.

    The duplicate flags differ between copies, so copies are told by the delivered columns alone.
    """
    moved = silver.filter(F.col("event_type").isin(INBOUND, LATERAL)).dropDuplicates(TYPED_COLUMNS)
    days = event_time_recovery(moved, carry=("source_node", "destination_node", "product_id", "units_transferred"))
    return days.select(
        "event_id", F.col("source_node").alias("source_node_id"), F.col("destination_node").alias("destination_node_id"),
        current_sku(params.sku_aliases)[0].alias("product_id"), "event_date", "units_transferred",
    )


def first_dispatches(log: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """One row per dispatch id, the earliest, with its current product id."""
    order = ["dispatched_at", *[c for c in log.columns if c not in ("dispatch_id", "dispatched_at")]]
    first = log.groupBy("dispatch_id").agg(F.min(F.struct(*order)).alias("_first")).select("dispatch_id", "_first.*")
    return first.select("dispatch_id", *ROUTE[:2], current_sku(params.sku_aliases)[0].alias("product_id"), "units_dispatched", "dispatched_at")


def _serve_day(left: Column, day: Column) -> Column:
    """Serve one day's transfers from the dispatches left over of the two days before, oldest first, and then its own.

    ``free`` and ``used`` tell for the last day seen (0) and the one before it (1) how many dispatches are left and taken.
    """
    gap = F.date_diff(day["day"], left["day"])

    def earlier(days: int, what: str) -> Column:
        value = F.when(gap == days, left[f"{what}0"])
        return (value.when(gap == 1, left[f"{what}1"]) if days == 2 else value).otherwise(0)

    take2 = F.least(day["wanted"], earlier(2, "free"))
    take1 = F.least(day["wanted"] - take2, earlier(1, "free"))
    take0 = F.least(day["wanted"] - take2 - take1, day["offered"])
    served = F.struct(
        day["day"].alias("day"), take2.alias("take2"), earlier(2, "used").alias("from2"),
        take1.alias("take1"), earlier(1, "used").alias("from1"), take0.alias("take0"),
    )
    return F.struct(
        day["day"].alias("day"), (day["offered"] - take0).alias("free0"), take0.alias("used0"),
        (earlier(1, "free") - take1).alias("free1"), (earlier(1, "used") + take1).alias("used1"),
        F.concat(left["days"], F.array(served)).alias("days"),
    )


def match_in_order(wanting: DataFrame, offered: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``wanting`` with the ``dispatch_id`` and ``units_dispatched`` that each gets, NULL if there is none left.

    Rows meet if they are equal in ``keys``, none of them NULL, and the dispatch is of the transfer's ``event_date`` or up to
    two dates before. Transfers choose by date, event id and units, and take the earliest dispatch, then the smallest id.
    """
    wanted, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    moves = wanting.withColumn("_key", F.when(F.forall(F.array(*[F.col(k).isNotNull() for k in [*keys, "event_date"]]), lambda known: known), group_key(keys)))
    offers = offered.na.drop(subset=[*keys, "dispatched_at"]).withColumns({"_key": group_key(keys), "_from": F.to_date("dispatched_at")})
    counts = (
        moves.filter(F.col("_key").isNotNull()).select("_key", F.col("event_date").alias("day"), wanted.alias("wanted"), zero.alias("offered"))
        .unionByName(offers.select("_key", F.col("_from").alias("day"), zero.alias("wanted"), wanted.alias("offered")))
        .groupBy("_key", "day").agg(F.sum("wanted").alias("wanted"), F.sum("offered").alias("offered"))
    )
    start = F.struct(
        F.lit(None).cast("date").alias("day"), zero.alias("free0"), zero.alias("used0"), zero.alias("free1"), zero.alias("used1"), F.array().cast(_DAYS).alias("days")
    )
    served = F.aggregate(F.array_sort(F.collect_list(F.struct("day", "wanted", "offered"))), start, _serve_day, lambda left: left["days"])
    quotas = counts.groupBy("_key").agg(served.alias("days")).select("_key", F.inline("days"))

    in_day = Window.partitionBy("_key", "event_date").orderBy("event_id", "units_transferred")
    by_age = Window.partitionBy("_key", "_from").orderBy("dispatched_at", "dispatch_id")
    placed = moves.filter(F.col("_key").isNotNull()).withColumn("_n", F.row_number().over(in_day)).join(quotas.withColumnRenamed("day", "event_date"), ["_key", "event_date"])
    n, two, one = F.col("_n"), F.col("take2"), F.col("take1")
    place = (
        F.when(n <= two, F.struct(F.date_sub("event_date", 2).alias("from"), (F.col("from2") + n).alias("at")))
        .when(n <= two + one, F.struct(F.date_sub("event_date", 1).alias("from"), (F.col("from1") + n - two).alias("at")))
        .when(n <= two + one + F.col("take0"), F.struct(F.col("event_date").alias("from"), (n - two - one).alias("at")))
    )
    placed = placed.withColumn("_place", place).select(*wanting.columns, "_key", F.col("_place.from").alias("_from"), F.col("_place.at").alias("_at"))
    offers = offers.withColumn("_at", F.row_number().over(by_age).cast("bigint")).select("_key", "_from", "_at", "dispatch_id", "units_dispatched")
    found = placed.join(offers, ["_key", "_from", "_at"], "left").select(*wanting.columns, "dispatch_id", "units_dispatched")
    return found.unionByName(moves.filter(F.col("_key").isNull()).select(*wanting.columns), allowMissingColumns=True)


def settle_transfers(moves: DataFrame, dispatches: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every transfer with the dispatch that settles it, and every dispatch that settles none.

    First transfers choose among dispatches of equal units, then those left over among the rest. ``write`` stores a table
    under a name and returns it read back, because the inputs and the first choice are read several times.
    """
    moves, dispatches = write(moves, "transfers"), write(dispatches, "dispatches")
    units = "_units"
    equal = match_in_order(moves.withColumn(units, F.col("units_transferred")), dispatches.withColumn(units, F.col("units_dispatched")), [*ROUTE, units])
    first = write(equal.drop(units), "equal-units")
    settled = first.filter(F.col("dispatch_id").isNotNull())
    free = dispatches.join(settled.select("dispatch_id"), "dispatch_id", "left_anti")
    second = write(match_in_order(first.filter(F.col("dispatch_id").isNull()).select(*moves.columns), free, ROUTE), "other-units")
    alone = free.join(second.filter(F.col("dispatch_id").isNotNull()).select("dispatch_id"), "dispatch_id", "left_anti")
    every = settled.unionByName(second).withColumn(
        "status",
        F.when(F.col("dispatch_id").isNull(), "not_dispatched").when(F.col("units_transferred") == F.col("units_dispatched"), "settled").otherwise("units_differ"),
    )
    alone = alone.select("dispatch_id", *ROUTE, "units_dispatched", F.lit("not_recorded").alias("status"))
    return every.unionByName(alone, allowMissingColumns=True).select(
        "event_id", "dispatch_id", *ROUTE, "event_date", "units_transferred", "units_dispatched", "status"
    )
