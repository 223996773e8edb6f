"""Streaming jobs over a multi-file comment feed, and physical-plan checks."""

import tempfile
import time

from peerlake.plans import jobs


def _landing(spark, sf, files=4):
    folder = tempfile.mkdtemp(prefix="peerlake-landing-") + "/feed"
    # Round-robin spreading puts copies of a row into different files (batches).
    jobs.load_tables(spark, sf).comments.repartition(files).write.parquet(folder)
    return folder


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_plan_is_scalable(spark, sf001):
    plan = _plan(jobs.review_extract_job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Scans read only the columns the extract needs, and filters reach them.
    assert "ReadSchema: struct<reviewed_assignment_id:bigint>" in plan
    assert "ReadSchema: struct<id:bigint,assignment_id:bigint,author_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(course_id)" in plan


def test_text_jobs_read_comments_once(spark, sf001):
    for job in (jobs.comment_text_normalized_job, jobs.repeated_comment_text_job, jobs.top_terms_per_criterion_job):
        assert _plan(job(spark, sf001)).count("comment:string") == 1
