"""The clean event set, monthly volumes against reference SQL."""

from __future__ import annotations

import pytest

from riskscope.plans import duckdb_sql as sql
from riskscope.plans import jobs
from tests.support import assert_matches_sql

CASES = [
    ("events_clean", jobs.events_clean, sql.EVENTS_CLEAN),
    ("monthly_volume", jobs.monthly_volume, sql.MONTHLY_VOLUME),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_dir, name, job, reference):
    assert_matches_sql(job(spark, odd_dir), odd_dir, reference)


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_small_tables(spark, small_dir, name, job, reference):
    assert_matches_sql(job(spark, small_dir), small_dir, reference)

