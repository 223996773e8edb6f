"""Every job that has reference SQL returns exactly the rows DuckDB computes."""

import pytest

from peerlake.plans import jobs
from tests.helpers import assert_same_rows

SQL_JOBS = sorted(name[:-4].lower() for name in dir(jobs)
                  if name.endswith("_SQL") and not name.startswith("_")
                  and hasattr(jobs, name[:-4].lower() + "_job"))


def test_sql_jobs_found():
    assert len(SQL_JOBS) >= 45


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name + "_job")(spark, sf001)
    assert_same_rows(df, sf001, getattr(jobs, name.upper() + "_SQL"))


ODD_JOBS = ["active_courses", "review_extract", "course_comment_counts", "sync_plan", "next_ledger",
            "incremental_sync", "extract_sort_order", "orphan_comment_quarantine",
            "duplicate_comment_rows", "comment_text_normalized", "feedback_before_draft"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_odd_tables(spark, data_root, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    df = getattr(jobs, name + "_job")(spark, odd)
    assert_same_rows(df, odd, getattr(jobs, name.upper() + "_SQL"))
