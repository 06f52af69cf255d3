"""A join that stays even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_KEYS = 1000


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The ``rows`` with the columns of ``table``, which has one row for each key and in ``copies`` how often it occurs.

    Keys with more than a thousandth of the rows, which are fewer than a thousand, are broadcast; the others are few
    enough rows each for a shuffle. Both tables are read twice, so they should be written ones.
    """
    total = table.agg(F.sum("copies")).first()[0] or 0
    is_common = F.col("copies") * COMMON_KEYS > total
    common = F.broadcast(table.where(is_common).drop("copies"))
    rest = rows.join(common.select(key), key, "left_anti").join(table.where(~is_common).drop("copies"), key)
    return rows.join(common, key).unionByName(rest)
