"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from alertlens import jobs
from alertlens.plans.reference_sql import QUERIES
from helpers import assert_same, duck


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    con = duck(sf001)
    desc = [d[0] for d in con.execute(f"SELECT * FROM ({QUERIES[name]}) LIMIT 0").description]
    assert desc == df.columns
    assert_same(df, con, QUERIES[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck(odd), QUERIES[name])
