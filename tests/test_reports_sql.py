"""Every report with a plain-SQL statement of its result, checked on an independent engine."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_for

from rxlens.plans import  jobs, summaries

ORDERED = [
    (jobs.state_claim_totals_job, summaries.STATE_CLAIM_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_matches_sql_in_order(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=True)
