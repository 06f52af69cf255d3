"""Every job with a SQL restatement returns the same rows as the SQL, on a
small scale factor and on the copy of the tables with odd rows."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import jobs
from ledgerlens.plans.reference_sql import RUN_STAMPED
from ledgerlens.plans.reference_sql_more import ALL_SQL as REFERENCE_SQL
from tests.conftest import assert_same_rows, data_root, duck_for

DATASETS = ["sf0.001", "odd"]
STAMP_COLUMNS = ("ingested_at", "run_timestamp")

_duck = {}


def _con(data_dir):
    if data_dir not in _duck:
        _duck[data_dir] = duck_for(data_dir)
    return _duck[data_dir]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted({**REFERENCE_SQL, **RUN_STAMPED}))
def test_job_matches_reference_sql(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    sql = REFERENCE_SQL.get(name) or RUN_STAMPED[name]
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    assert_same_rows(df, _con(data_dir), sql, drop=STAMP_COLUMNS)
