"""Keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once under the shared checkpoint folder, so no later step works them out again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
