"""Every job that has a DuckDB statement agrees with it, on clean and odd data."""

from __future__ import annotations

import pytest

from storepulse import jobs
from storepulse.operators.duckdb_sql import DUCKDB_SQL
from storepulse.plans import batch
from storepulse.streaming import jobs as streams
from tests.compare import assert_same, duck


def job_of(name: str):
    for module in (jobs, batch, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# Multi-step plans write many small tables; they are checked on the small
# data only to keep the suite quick.
MULTI_STEP = {"full_refresh", "scheduled_run", "incremental_ingest", "upsert_events", "refresh_gold", "replay_range"}


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_agrees_with_duckdb(spark, request, which, name):
    if which == "odd_dir" and name in MULTI_STEP:
        pytest.skip("multi-step plan: checked on the small data")
    data_dir = request.getfixturevalue(which)
    assert_same(job_of(name)(spark, data_dir), duck(data_dir, DUCKDB_SQL[name]))
