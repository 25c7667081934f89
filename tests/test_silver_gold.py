"""Silver and Gold jobs against an independent DuckDB statement of the rules."""

from __future__ import annotations

import pytest

from storepulse import jobs
from storepulse.operators import gold as G
from storepulse.operators import silver as S
from tests.compare import assert_same, duck

SILVER = [
    ("sales", jobs.silver_sales, S.SILVER_SALES_SQL),
    ("inventory", jobs.silver_inventory, S.SILVER_INVENTORY_SQL),
    ("returns", jobs.silver_returns, S.SILVER_RETURNS_SQL),
]


@pytest.mark.parametrize("kind,job,sql", SILVER, ids=[s[0] for s in SILVER])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_silver_matches_duckdb_sql(spark, request, which, kind, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_sales_summary_matches_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(jobs.sales_summary(spark, data_dir), duck(data_dir, G.SALES_SUMMARY_SQL))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_return_analysis_matches_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(jobs.return_analysis(spark, data_dir), duck(data_dir, G.RETURN_ANALYSIS_SQL))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_inventory_risk_matches_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(jobs.inventory_risk(spark, data_dir), duck(data_dir, G.INVENTORY_RISK_SQL))
