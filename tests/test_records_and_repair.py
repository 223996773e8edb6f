"""Own queries in a run, files read back, pseudonyms, nested records and the repair of doubled comments."""

import pytest
from pyspark.sql import functions as F

from peerlake.operators import pseudonyms
from peerlake.plans import jobs
from peerlake.sinks import data_table
from tests.helpers import assert_same_rows


def test_pseudonyms_are_stable_and_depend_on_the_secret(spark, sf0001):
    tables = jobs.load_tables(spark, sf0001)
    courses = jobs.pinned_courses(tables)
    # Secrets made up for the test.
    first, second = b"made-up-secret-number-1", b"made-up-secret-number-2"

    def keys(secret, listed):
        rows = pseudonyms.pseudonymized_extract(tables, listed, secret)
        assert secret.decode() not in rows._jdf.queryExecution().toString()
        return {(r.CommentID, r.AuthorKey, r.ReviewerKey) for r in rows.collect()}

    known = {r.CommentID: (r.AuthorID, r.ReviewerID) for r in jobs.pinned_extract(tables).collect()}
    seen = keys(first, courses)
    pairs = {p for c, a, r in seen for p in zip(known[c], (a, r))}
    assert len(pairs) == len({i for i, _ in pairs}) == len({k for _, k in pairs})
    assert all((i is None) == (k is None) for i, k in pairs)
    assert keys(first, courses.limit(1)) <= seen
    assert not {a for _, a, _ in keys(second, courses) if a} & {a for _, a, _ in seen}
    with pytest.raises(ValueError):
        pseudonyms.pseudonym(b"short")


def test_feedback_records_hold_each_comment_once(spark, sf0001):
    records = jobs.submission_feedback_records_job(spark, sf0001)
    reviews = records.select("SubmissionID", "PromptID", "CourseID", "AuthorID", "SubmittedAtUTC", F.explode_outer("reviews").alias("r"))
    flat = reviews.select("SubmissionID", "PromptID", "CourseID", "AuthorID", "SubmittedAtUTC", "r.ReviewID", "r.ReviewerID",
                          F.explode_outer("r.comments").alias("c")).select("*", "c.*").drop("c")
    assert_same_rows(flat, sf0001, """
        SELECT s.id AS SubmissionID, a.id AS PromptID, k.id AS CourseID, au.id AS AuthorID, s.submitted_at_utc AS SubmittedAtUTC,
               r.id AS ReviewID, rv.id AS ReviewerID, c.id AS CommentID, cr.id AS CriterionID, cr.description AS Criterion,
               c.comment AS Comment, c.commented_at_utc AS CommentTimeUTC
        FROM canvas_submissions s JOIN canvas_assignments a ON s.assignment_id = a.id JOIN canvas_courses k ON a.course_id = k.id
        LEFT JOIN canvas_students au ON au.id = s.author_id LEFT JOIN peer_reviews r ON r.submission_id = s.id
        LEFT JOIN canvas_students rv ON rv.id = r.student_id
        LEFT JOIN (SELECT DISTINCT * FROM peer_review_comments) c ON c.peer_review_id = r.id
        LEFT JOIN criteria cr ON cr.id = c.criterion_id""")
    for row in records.select("reviews").collect():
        assert [r.ReviewID for r in row.reviews] == sorted(r.ReviewID for r in row.reviews)
        assert all([c.CommentID for c in r.comments] == sorted(c.CommentID for c in r.comments) for r in row.reviews)


def test_repair_removes_doubled_comments_only(spark, sf0001, table_name):
    tables = jobs.load_tables(spark, sf0001)
    rows = jobs.ex.full_backfill_extract(tables)
    data_table.append_slices(rows, table_name)
    doubled = rows.agg(F.min("CourseID")).first()[0]
    data_table.append_slices(rows.where(F.col("CourseID") == doubled), table_name)
    untouched = set(data_table.read_data_table(spark, table_name).where(F.col("CourseID") != doubled).inputFiles())
    for _ in range(2):
        data_table.repair_doubled_comments(table_name, tables.rubrics)
        assert_same_rows(data_table.read_data_table(spark, table_name), sf0001, jobs.FULL_BACKFILL_EXTRACT_SQL)
    left = set(data_table.read_data_table(spark, table_name).inputFiles())
    assert {f for f in untouched if f"CourseID={doubled}/" not in f} <= left
