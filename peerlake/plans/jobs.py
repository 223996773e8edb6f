"""Registered jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one Parquet file per source table (``<name>.parquet``). The
jobs run pinned to one run time and look-back (``PINNED_AS_OF``, ``PINNED_MONTHS``)
so that their output is reproducible; scheduled use calls the operators and
:mod:`peerlake.plans.run` with the real run time instead.

Where a job's result can be stated in plain SQL, the SQL is kept beside it as a
``*_SQL`` constant (DuckDB dialect, over views named after the source tables); the
test suite runs both and compares them.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets

from pyspark.sql import DataFrame, SparkSession

from peerlake.operators import activity as act
from peerlake.operators import coding
from peerlake.operators import compare
from peerlake.operators import extract as ex
from peerlake.operators import feedback_records
from peerlake.operators import graph
from peerlake.operators import ledger as led
from peerlake.operators import ordering as order
from peerlake.operators import pseudonyms
from peerlake.operators import quality as qa
from peerlake.operators import selection as sel
from peerlake.operators import text_analysis as txt
from peerlake.operators import topics
from peerlake.operators import tsv
from peerlake.operators import writing_history
from peerlake.plans import export, run
from peerlake.plans.sync import SyncTargets, sync
from peerlake.session import Workspace, checkpoint_root, materialize, scratch_path
from peerlake.sinks import data_table, ledger_store
from peerlake.sources import objects, staging, tsv_import
from peerlake.sources.schemas import EXTRACT_COLUMNS, EXTRACT_DDL, SOURCE_DDL
from peerlake.sources.tables import SourceTables, read_table
from peerlake.streaming import comments as streams

PINNED_AS_OF = "2024-03-31 12:00:00"
PINNED_MONTHS = 4
# The all-sections course whose slice is read by ``course_slice_job``.
ALL_SECTIONS_COURSE_ID = 100000000000001
# Decides which comments are drawn for hand-coding.
CODING_SEED = 1
# Earlier run time used to rebuild the table as a past run saw it.
EARLIER_AS_OF = "2024-03-01 00:00:00"


def load_tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables.from_parquet(spark, source_dir)


def pinned_courses(tables: SourceTables) -> DataFrame:
    return sel.active_courses(tables, PINNED_AS_OF, PINNED_MONTHS)


def pinned_extract(tables: SourceTables) -> DataFrame:
    return ex.review_extract(tables, pinned_courses(tables))


# --- course selection -------------------------------------------------------------

ACTIVE_COURSES_SQL = """
WITH due AS (
  SELECT course_id AS id, max(due_date_utc) AS latest_due
  FROM canvas_assignments
  WHERE is_peer_review_assignment = 1 AND course_id IS NOT NULL
    AND due_date_utc BETWEEN TIMESTAMP '2024-03-31 12:00:00' - INTERVAL 4 MONTH
                         AND TIMESTAMP '2024-03-31 12:00:00'
  GROUP BY course_id)
SELECT d.id, c.name, d.latest_due,
       CAST(row_number() OVER (ORDER BY d.latest_due DESC, d.id) AS INTEGER) AS course_rank
FROM due d LEFT JOIN canvas_courses c ON c.id = d.id
"""


def active_courses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses with a peer-review assignment due in the 4 months before the run."""
    return pinned_courses(load_tables(spark, source_dir))


ACTIVE_COURSE_SWEEP_SQL = """
WITH m AS (SELECT CAST(range AS INTEGER) AS months FROM range(1, 13)),
due AS (
  SELECT m.months, a.course_id AS id, max(a.due_date_utc) AS latest_due
  FROM canvas_assignments a, m
  WHERE a.is_peer_review_assignment = 1 AND a.course_id IS NOT NULL
    AND a.due_date_utc BETWEEN TIMESTAMP '2024-03-31 12:00:00' - to_months(m.months)
                           AND TIMESTAMP '2024-03-31 12:00:00'
  GROUP BY m.months, a.course_id)
SELECT d.months, d.id, c.name, d.latest_due,
       CAST(row_number() OVER (PARTITION BY d.months ORDER BY d.latest_due DESC, d.id) AS INTEGER)
         AS course_rank
FROM due d LEFT JOIN canvas_courses c ON c.id = d.id
"""


def active_course_sweep_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The course list for every look-back from 1 to 12 months."""
    return sel.active_course_sweep(load_tables(spark, source_dir), PINNED_AS_OF, range(1, 13))


# --- the extract ------------------------------------------------------------------

_LISTED_IDS = """
SELECT DISTINCT course_id AS id FROM canvas_assignments
WHERE is_peer_review_assignment = 1 AND course_id IS NOT NULL
  AND due_date_utc BETWEEN TIMESTAMP '2024-03-31 12:00:00' - INTERVAL 4 MONTH
                       AND TIMESTAMP '2024-03-31 12:00:00'
"""

_EXTRACT_FROM = """
FROM (SELECT DISTINCT * FROM peer_review_comments) c
JOIN peer_reviews r ON c.peer_review_id = r.id
JOIN canvas_submissions s ON r.submission_id = s.id
JOIN canvas_assignments a ON s.assignment_id = a.id
JOIN canvas_courses cc ON a.course_id = cc.id
LEFT JOIN rubrics ru ON a.id = ru.reviewed_assignment_id
LEFT JOIN canvas_students au ON s.author_id = au.id
LEFT JOIN canvas_students rv ON r.student_id = rv.id
LEFT JOIN criteria cr ON c.criterion_id = cr.id
"""

_EXTRACT_SELECT = """
SELECT cc.name AS Course, cc.id AS CourseID, a.title AS Prompt, a.id AS PromptID,
       au.sortable_name AS Author, au.id AS AuthorID,
       rv.sortable_name AS Reviewer, rv.id AS ReviewerID,
       cr.description AS Criterion, cr.id AS CriterionID,
       c.comment AS Comment, c.id AS CommentID, c.commented_at_utc AS CommentTimeUTC
"""

REVIEW_EXTRACT_SQL = (_EXTRACT_SELECT + _EXTRACT_FROM
                      + "WHERE cc.id IN (" + _LISTED_IDS + ")")


def review_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 13-column research table of the active courses."""
    return pinned_extract(load_tables(spark, source_dir))


FULL_BACKFILL_EXTRACT_SQL = _EXTRACT_SELECT + _EXTRACT_FROM


def full_backfill_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed a data table with the research rows of every existing course, regardless
    of due dates (written partitioned by CourseID); returns the table."""
    table = fresh_data_table(spark, "backfill")
    data_table.overwrite_slices(ex.full_backfill_extract(load_tables(spark, source_dir)), table)
    return data_table.read_data_table(spark, table)


EXTRACT_AS_OF_SQL = (
    _EXTRACT_SELECT
    + _EXTRACT_FROM.replace(
        "(SELECT DISTINCT * FROM peer_review_comments)",
        "(SELECT DISTINCT * FROM peer_review_comments "
        "WHERE commented_at_utc <= TIMESTAMP '2024-03-01 00:00:00')")
    + "WHERE cc.id IN ("
    + _LISTED_IDS.replace("2024-03-31 12:00:00", "2024-03-01 00:00:00") + ")")


def extract_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The research table as a run on 2024-03-01 saw it."""
    return ex.extract_as_of(load_tables(spark, source_dir), EARLIER_AS_OF, PINNED_MONTHS)


COURSE_SLICE_SQL = (REVIEW_EXTRACT_SQL + f" AND cc.id = {ALL_SECTIONS_COURSE_ID}")


def course_slice_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The all-sections course's slice of the research table."""
    return ex.course_slice(review_extract_job(spark, source_dir), ALL_SECTIONS_COURSE_ID)


COURSE_COMMENT_COUNTS_SQL = (
    "WITH ac AS (" + ACTIVE_COURSES_SQL + "), x AS (" + REVIEW_EXTRACT_SQL + ")\n"
    "SELECT ac.id AS CourseID, ac.name AS Course,"
    " (SELECT count(*) FROM x WHERE x.CourseID = ac.id) AS CommentCount FROM ac")


def course_comment_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract rows per listed course, zero included."""
    tables = load_tables(spark, source_dir)
    courses = pinned_courses(tables)
    return ex.course_comment_counts(courses, ex.review_extract(tables, courses))


# --- the ledger and the sync ----------------------------------------------------------



def given_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger an earlier sync left behind, kept beside the source tables."""
    return ledger_store.read_ledger_file(spark, f"{source_dir.rstrip('/')}/upload_ledger.parquet")


LEDGER_LATEST_SQL = """
SELECT CourseID, Course, CommentCount, CourseUploadTime, isPredicted FROM (
  SELECT *, row_number() OVER (PARTITION BY CourseID ORDER BY
      CAST(CourseUploadTime AS TIMESTAMP) DESC NULLS LAST, CommentCount DESC NULLS LAST,
      Course ASC NULLS LAST, isPredicted DESC NULLS LAST) AS rn
  FROM upload_ledger) WHERE rn = 1
"""


def ledger_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One authoritative ledger row per course."""
    return led.ledger_latest(given_ledger(spark, source_dir))


SYNC_PLAN_SQL = (
    "WITH cc AS (" + COURSE_COMMENT_COUNTS_SQL + "), ll AS (" + LEDGER_LATEST_SQL + ")\n"
    "SELECT cc.CourseID, cc.Course, cc.CommentCount AS CurrentCount, ll.CommentCount AS LedgerCount,"
    " CASE WHEN ll.CommentCount IS NULL THEN 'new'"
    " WHEN ll.CommentCount = cc.CommentCount THEN 'unchanged' ELSE 'updated' END AS Status"
    " FROM cc LEFT JOIN ll ON cc.CourseID = ll.CourseID")


def _pinned_plan(spark: SparkSession, source_dir: str):
    tables = load_tables(spark, source_dir)
    courses = pinned_courses(tables)
    extract = ex.review_extract(tables, courses)
    latest = led.ledger_latest(given_ledger(spark, source_dir))
    return led.sync_plan(ex.course_comment_counts(courses, extract), latest), latest


def sync_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """new / unchanged / updated per listed course."""
    return _pinned_plan(spark, source_dir)[0]


NEXT_LEDGER_SQL = (
    "WITH p AS (" + SYNC_PLAN_SQL + "), ll AS (" + LEDGER_LATEST_SQL + ")\n"
    "SELECT CourseID, Course, CurrentCount AS CommentCount,"
    " '2024-03-31T12:00:00.000000' AS CourseUploadTime, false AS isPredicted"
    " FROM p WHERE Status <> 'unchanged'"
    " UNION ALL SELECT ll.* FROM ll JOIN p ON ll.CourseID = p.CourseID AND p.Status = 'unchanged'")


def next_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger the sync stores after its writes."""
    plan, latest = _pinned_plan(spark, source_dir)
    return led.next_ledger(plan, latest, PINNED_AS_OF)


def fresh_data_table(spark: SparkSession, purpose: str) -> str:
    """The name of a data table that does not exist yet, in a database of its own in the shared scratch folder."""
    root = scratch_path(spark, purpose)
    database = re.sub(r"\W", "_", root.rsplit("/", 1)[1])
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}'")
    return f"{database}.research_rows"


def fresh_targets(spark: SparkSession, purpose: str) -> SyncTargets:
    return SyncTargets(fresh_data_table(spark, purpose), f"{scratch_path(spark, purpose)}/ledger")


def pinned_sync(spark: SparkSession, tables: SourceTables, targets: SyncTargets,
                as_of: str = PINNED_AS_OF, stored_ledger: DataFrame | None = None,
                on_new: str = "replace"):
    courses = sel.active_courses(tables, as_of, PINNED_MONTHS)
    extract = materialize(ex.review_extract(tables, courses))
    return sync(courses, extract, targets, as_of, on_new=on_new, stored_ledger=stored_ledger)


INCREMENTAL_SYNC_SQL = (
    "WITH p AS (" + SYNC_PLAN_SQL + "), x AS (" + REVIEW_EXTRACT_SQL + ")\n"
    "SELECT x.* FROM x JOIN p ON x.CourseID = p.CourseID AND p.Status <> 'unchanged'")


def incremental_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync into an empty data table against the given ledger; returns the data table."""
    targets = fresh_targets(spark, "incremental-sync")
    pinned_sync(spark, load_tables(spark, source_dir), targets,
                stored_ledger=given_ledger(spark, source_dir))
    return data_table.read_data_table(spark, targets.data_table)


INITIAL_LOAD_SQL = (
    "WITH cc AS (" + COURSE_COMMENT_COUNTS_SQL + ")\n"
    "SELECT CourseID, Course, CommentCount, '2024-03-31T12:00:00.000000' AS CourseUploadTime,"
    " false AS isPredicted FROM cc")


def initial_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First sync into missing targets; returns the ledger it wrote."""
    targets = fresh_targets(spark, "initial-load")
    pinned_sync(spark, load_tables(spark, source_dir), targets)
    return ledger_store.read_ledger(spark, targets.ledger_root)


def two_run_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first load on 2024-03-01 (comments made by then), then a sync a month later
    against the state the first run left; returns the data table after both."""
    tables = load_tables(spark, source_dir)
    targets = fresh_targets(spark, "two-run-sync")
    pinned_sync(spark, tables.comments_as_of(EARLIER_AS_OF), targets, as_of=EARLIER_AS_OF)
    pinned_sync(spark, tables, targets)
    return data_table.read_data_table(spark, targets.data_table)


_LISTED_IDS_EARLIER = _LISTED_IDS.replace("2024-03-31 12:00:00", "2024-03-01 00:00:00")

TWO_RUN_SYNC_SQL = f"""
WITH s AS ({EXTRACT_AS_OF_SQL}), c AS ({REVIEW_EXTRACT_SQL}),
l1 AS (SELECT a.id AS CourseID, (SELECT count(*) FROM s WHERE s.CourseID = a.id) AS n
       FROM ({_LISTED_IDS_EARLIER}) a),
c2 AS (SELECT a.id AS CourseID, (SELECT count(*) FROM c WHERE c.CourseID = a.id) AS n
       FROM ({_LISTED_IDS}) a),
w AS (SELECT c2.CourseID FROM c2 LEFT JOIN l1 ON l1.CourseID = c2.CourseID
      WHERE l1.n IS NULL OR l1.n <> c2.n)
SELECT * FROM s WHERE CourseID NOT IN (SELECT CourseID FROM w)
UNION ALL SELECT * FROM c WHERE CourseID IN (SELECT CourseID FROM w)
"""


def write_ledger_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the given ledger, publish the next ledger over it, read the store back."""
    root = scratch_path(spark, "ledger-snapshot")
    ledger_store.seed_ledger(given_ledger(spark, source_dir), root)
    plan, latest = _pinned_plan(spark, source_dir)
    stored = ledger_store.read_ledger(spark, root)
    nxt = led.next_ledger(plan, led.ledger_latest(stored), PINNED_AS_OF)
    ledger_store.write_ledger(materialize(nxt), root)
    return ledger_store.read_ledger(spark, root)


WRITE_LEDGER_SNAPSHOT_SQL = NEXT_LEDGER_SQL

LEDGER_DRIFT_SQL = (
    "WITH ll AS (" + LEDGER_LATEST_SQL + "), fx AS (" + FULL_BACKFILL_EXTRACT_SQL + "),"
    " ac AS (" + ACTIVE_COURSES_SQL + ")\n"
    "SELECT ll.CourseID, ll.CommentCount AS LedgerCount,"
    " (SELECT count(*) FROM fx WHERE fx.CourseID = ll.CourseID) AS CurrentCount,"
    " (SELECT count(*) FROM fx WHERE fx.CourseID = ll.CourseID) - ll.CommentCount AS Difference,"
    " ll.CourseID IN (SELECT id FROM ac) AS Listed,"
    " ll.CourseID IN (SELECT id FROM canvas_courses) AS \"Exists\" FROM ll")


def ledger_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger counts against current full-table counts."""
    tables = load_tables(spark, source_dir)
    return led.ledger_drift(led.ledger_latest(given_ledger(spark, source_dir)),
                            ex.full_backfill_extract(tables), pinned_courses(tables),
                            tables.courses)


DROPPED_COURSES_SQL = (
    "WITH ll AS (" + LEDGER_LATEST_SQL + "), ac AS (" + ACTIVE_COURSES_SQL + ")\n"
    "SELECT CourseID, Course, CommentCount, CourseUploadTime FROM ll"
    " WHERE CourseID NOT IN (SELECT id FROM ac)")


def dropped_courses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger courses that left the window."""
    tables = load_tables(spark, source_dir)
    return led.dropped_courses(led.ledger_latest(given_ledger(spark, source_dir)),
                               pinned_courses(tables))


LEDGER_QUALITY_REPORT_SQL = (
    "WITH ll AS (" + LEDGER_LATEST_SQL + ")\n"
    "SELECT u.CourseID, count(*) AS entries,"
    " bool_or(c.id IS NOT NULL) AS course_exists,"
    " bool_or(c.id IS NOT NULL AND ll.Course IS NOT DISTINCT FROM c.name) AS name_matches,"
    " bool_or(NOT contains(u.CourseUploadTime, '.')) AS fraction_missing"
    " FROM upload_ledger u JOIN ll ON ll.CourseID = u.CourseID"
    " LEFT JOIN canvas_courses c ON c.id = u.CourseID GROUP BY u.CourseID")


def ledger_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated, vanished and renamed ledger entries."""
    tables = load_tables(spark, source_dir)
    return led.ledger_quality_report(given_ledger(spark, source_dir), tables.courses)


# --- activity reports -------------------------------------------------------------------


_DISTINCT_COMMENTS = "(SELECT DISTINCT * FROM peer_review_comments)"

COURSE_MONTHLY_ACTIVITY_SQL = f"""
SELECT a.course_id AS CourseID, CAST(date_trunc('month', c.commented_at_utc) AS DATE) AS month,
       count(DISTINCT c.id) AS comments, count(DISTINCT c.peer_review_id) AS reviews,
       count(DISTINCT r.student_id) AS reviewers
FROM {_DISTINCT_COMMENTS} c JOIN peer_reviews r ON c.peer_review_id = r.id
JOIN canvas_submissions s ON r.submission_id = s.id
JOIN canvas_assignments a ON s.assignment_id = a.id
WHERE c.commented_at_utc IS NOT NULL AND a.course_id IS NOT NULL
GROUP BY 1, 2
"""


def course_monthly_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments, reviews and reviewers per course and calendar month."""
    return act.course_monthly_activity(load_tables(spark, source_dir))


STUDENT_ACTIVITY_SUMMARY_SQL = f"""
SELECT st.id AS StudentID,
  (SELECT count(*) FROM canvas_submissions s WHERE s.author_id = st.id) AS submissions,
  (SELECT count(*) FROM peer_reviews r WHERE r.student_id = st.id) AS reviews_given,
  (SELECT count(DISTINCT c.id) FROM {_DISTINCT_COMMENTS} c JOIN peer_reviews r
     ON c.peer_review_id = r.id WHERE r.student_id = st.id) AS comments_written,
  (SELECT count(DISTINCT c.id) FROM {_DISTINCT_COMMENTS} c JOIN peer_reviews r
     ON c.peer_review_id = r.id JOIN canvas_submissions s ON r.submission_id = s.id
     WHERE s.author_id = st.id) AS comments_received
FROM canvas_students st
"""


def student_activity_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's submissions, reviews and comments written and received."""
    return act.student_activity_summary(load_tables(spark, source_dir))


ASSIGNMENT_REVIEW_SUMMARY_SQL = f"""
SELECT a.id AS PromptID, a.course_id AS CourseID,
  (SELECT count(*) FROM canvas_submissions s WHERE s.assignment_id = a.id) AS submissions,
  (SELECT count(*) FROM peer_reviews r JOIN canvas_submissions s ON r.submission_id = s.id
     WHERE s.assignment_id = a.id) AS reviews,
  (SELECT count(DISTINCT r.student_id) FROM peer_reviews r JOIN canvas_submissions s
     ON r.submission_id = s.id WHERE s.assignment_id = a.id) AS reviewers,
  (SELECT count(DISTINCT c.id) FROM {_DISTINCT_COMMENTS} c JOIN peer_reviews r
     ON c.peer_review_id = r.id JOIN canvas_submissions s ON r.submission_id = s.id
     WHERE s.assignment_id = a.id) AS comments,
  (SELECT count(*) FROM rubrics ru WHERE ru.reviewed_assignment_id = a.id) AS rubric_count
FROM canvas_assignments a
"""


def assignment_review_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each assignment's submissions, reviews, reviewers, comments and rubrics."""
    return act.assignment_review_summary(load_tables(spark, source_dir))


CRITERION_USAGE_SQL = f"""
SELECT c.criterion_id AS CriterionID, max(cr.description) AS Criterion,
       count(DISTINCT c.id) AS comments, count(DISTINCT a.course_id) AS courses
FROM {_DISTINCT_COMMENTS} c
LEFT JOIN peer_reviews r ON c.peer_review_id = r.id
LEFT JOIN canvas_submissions s ON r.submission_id = s.id
LEFT JOIN canvas_assignments a ON s.assignment_id = a.id
LEFT JOIN criteria cr ON cr.id = c.criterion_id
GROUP BY c.criterion_id
"""


def criterion_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments and courses per rubric criterion, unknown and missing included."""
    return act.criterion_usage(load_tables(spark, source_dir))


UNREVIEWED_SUBMISSIONS_SQL = f"""
SELECT s.id AS SubmissionID, s.assignment_id AS PromptID, a.course_id AS CourseID,
       s.author_id AS AuthorID
FROM canvas_submissions s JOIN canvas_assignments a ON s.assignment_id = a.id
WHERE a.course_id IN ({_LISTED_IDS})
  AND NOT EXISTS (SELECT 1 FROM peer_reviews r WHERE r.submission_id = s.id)
"""


def unreviewed_submissions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submissions in the active courses that nobody was assigned to review."""
    tables = load_tables(spark, source_dir)
    return act.unreviewed_submissions(tables, pinned_courses(tables))


REVIEWS_WITHOUT_COMMENTS_SQL = """
SELECT r.id AS ReviewID, r.submission_id AS SubmissionID, r.student_id AS ReviewerID,
       a.course_id AS CourseID
FROM peer_reviews r LEFT JOIN canvas_submissions s ON r.submission_id = s.id
LEFT JOIN canvas_assignments a ON s.assignment_id = a.id
WHERE NOT EXISTS (SELECT 1 FROM peer_review_comments c WHERE c.peer_review_id = r.id)
"""


def reviews_without_comments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assigned reviews that received no comment at all."""
    return act.reviews_without_comments(load_tables(spark, source_dir))


SELF_REVIEWS_SQL = f"""
SELECT r.id AS ReviewID, r.submission_id AS SubmissionID, r.student_id AS StudentID,
       s.assignment_id AS PromptID,
       (SELECT count(DISTINCT c.id) FROM {_DISTINCT_COMMENTS} c WHERE c.peer_review_id = r.id)
         AS comments
FROM peer_reviews r JOIN canvas_submissions s ON r.submission_id = s.id
WHERE s.author_id IS NOT NULL AND s.author_id = r.student_id
"""


def self_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of a student's own submission."""
    return act.self_reviews(load_tables(spark, source_dir))


RECIPROCAL_REVIEW_PAIRS_SQL = """
WITH d AS (
  SELECT s.assignment_id AS p, r.student_id AS rv, s.author_id AS au
  FROM peer_reviews r JOIN canvas_submissions s ON r.submission_id = s.id
  WHERE s.author_id IS NOT NULL AND s.author_id <> r.student_id)
SELECT p AS PromptID, least(rv, au) AS student_low, greatest(rv, au) AS student_high,
       count(*) FILTER (WHERE rv < au) AS low_to_high, count(*) FILTER (WHERE rv > au) AS high_to_low
FROM d GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE rv < au) > 0 AND count(*) FILTER (WHERE rv > au) > 0
"""


def reciprocal_review_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students who reviewed each other's drafts on the same assignment."""
    return act.reciprocal_review_pairs(load_tables(spark, source_dir))


_BLANK_SQL = ("(c.comment IS NULL OR length(regexp_replace(c.comment, "
              "'[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
              "\\x{202F}\\x{205F}\\x{3000}]+', '', 'g')) = 0)")

REVIEWER_WORKLOAD_SQL = f"""
WITH rv AS (
  SELECT s.assignment_id AS PromptID, r.student_id AS ReviewerID, count(*) AS reviews
  FROM peer_reviews r JOIN canvas_submissions s ON r.submission_id = s.id GROUP BY 1, 2),
cm AS (
  SELECT s.assignment_id AS PromptID, r.student_id AS ReviewerID, count(DISTINCT c.id) AS comments,
         count(DISTINCT c.id) FILTER (WHERE {_BLANK_SQL}) AS blank_comments
  FROM {_DISTINCT_COMMENTS} c JOIN peer_reviews r ON c.peer_review_id = r.id
  JOIN canvas_submissions s ON r.submission_id = s.id GROUP BY 1, 2)
SELECT rv.PromptID, rv.ReviewerID, rv.reviews, coalesce(cm.comments, 0) AS comments,
       coalesce(cm.blank_comments, 0) AS blank_comments
FROM rv LEFT JOIN cm ON rv.PromptID = cm.PromptID AND rv.ReviewerID IS NOT DISTINCT FROM cm.ReviewerID
"""


def reviewer_workload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and comments per reviewer and assignment."""
    return act.reviewer_workload(load_tables(spark, source_dir))


TOP_REVIEWERS_PER_COURSE_SQL = f"""
WITH x AS ({REVIEW_EXTRACT_SQL}),
per AS (SELECT CourseID, ReviewerID, max(Reviewer) AS Reviewer, count(DISTINCT CommentID) AS comments
        FROM x WHERE ReviewerID IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY CourseID ORDER BY comments DESC, ReviewerID)
              AS INTEGER) AS rank FROM per)
SELECT CourseID, rank, ReviewerID, Reviewer, comments FROM rk WHERE rank <= 5
"""


def top_reviewers_per_course_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most prolific reviewers of each active course."""
    return act.top_reviewers_per_course(pinned_extract(load_tables(spark, source_dir)))


COMMENT_TIMING_VS_DUE_SQL = f"""
SELECT a.id AS PromptID,
  count(*) FILTER (WHERE c.commented_at_utc <= a.due_date_utc) AS before_due,
  count(*) FILTER (WHERE c.commented_at_utc > a.due_date_utc
                   AND c.commented_at_utc <= a.due_date_utc + INTERVAL 7 DAY) AS within_week,
  count(*) FILTER (WHERE c.commented_at_utc > a.due_date_utc + INTERVAL 7 DAY) AS later,
  avg(epoch_us(c.commented_at_utc) - epoch_us(a.due_date_utc)) / 3600000000.0 AS mean_hours_after_due
FROM {_DISTINCT_COMMENTS} c JOIN peer_reviews r ON c.peer_review_id = r.id
JOIN canvas_submissions s ON r.submission_id = s.id
JOIN canvas_assignments a ON s.assignment_id = a.id
WHERE c.commented_at_utc IS NOT NULL AND a.due_date_utc IS NOT NULL
GROUP BY a.id
"""


def comment_timing_vs_due_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """When reviewers comment relative to the due date, per assignment."""
    return act.comment_timing_vs_due(load_tables(spark, source_dir))


_DISTINCT_EXTRACT = f"(SELECT DISTINCT CourseID, CommentID, Comment FROM ({REVIEW_EXTRACT_SQL}))"

COMMENT_LENGTH_STATS_SQL = f"""
SELECT CourseID, count(*) AS comments, CAST(min(length(Comment)) AS INTEGER) AS min_chars,
       CAST(max(length(Comment)) AS INTEGER) AS max_chars, avg(length(Comment)) AS mean_chars,
       count(*) FILTER (WHERE length(Comment) = 0) AS empty
FROM {_DISTINCT_EXTRACT} WHERE Comment IS NOT NULL GROUP BY CourseID
"""


def comment_length_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment length per active course."""
    return act.comment_length_stats(pinned_extract(load_tables(spark, source_dir)))


ACTIVE_STUDENTS_PER_COURSE_SQL = f"""
WITH x AS ({REVIEW_EXTRACT_SQL})
SELECT CourseID, count(DISTINCT AuthorID) AS authors, count(DISTINCT ReviewerID) AS reviewers,
  (SELECT count(DISTINCT sid) FROM (SELECT AuthorID AS sid FROM x x2 WHERE x2.CourseID = x.CourseID
     UNION ALL SELECT ReviewerID FROM x x3 WHERE x3.CourseID = x.CourseID)) AS students,
  count(DISTINCT PromptID) AS prompts
FROM x GROUP BY CourseID
"""


def active_students_per_course_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct authors, reviewers and prompts per active course."""
    return act.active_students_per_course(pinned_extract(load_tables(spark, source_dir)))


COURSE_SHARE_SQL = f"""
WITH cc AS ({COURSE_COMMENT_COUNTS_SQL})
SELECT CourseID, CommentCount AS rows,
  CASE WHEN sum(CommentCount) OVER () = 0 THEN 0.0
       ELSE CommentCount / sum(CommentCount) OVER () END AS share,
  CAST(row_number() OVER (ORDER BY CommentCount DESC, CourseID) AS INTEGER) AS size_rank
FROM cc
"""


def course_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active course's share of research-table rows."""
    return act.course_share(course_comment_counts_job(spark, source_dir))


PROMPT_CRITERION_MATRIX_SQL = f"""
SELECT PromptID, CriterionID, count(*) AS rows, count(DISTINCT CommentID) AS comments,
       count(DISTINCT ReviewerID) AS reviewers
FROM ({REVIEW_EXTRACT_SQL}) GROUP BY 1, 2
"""


def prompt_criterion_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, comments and reviewers per assignment and criterion."""
    return act.prompt_criterion_matrix(pinned_extract(load_tables(spark, source_dir)))


FIRST_COMMENT_LATENCY_SQL = f"""
SELECT s.id AS SubmissionID, min(c.commented_at_utc) AS first_comment_at,
  CAST(floor((epoch_us(min(c.commented_at_utc)) - epoch_us(s.submitted_at_utc)) / 1000000.0) AS BIGINT)
    AS latency_seconds,
  count(DISTINCT c.id) AS comments
FROM canvas_submissions s JOIN peer_reviews r ON r.submission_id = s.id
JOIN {_DISTINCT_COMMENTS} c ON c.peer_review_id = r.id
WHERE s.submitted_at_utc IS NOT NULL AND c.commented_at_utc IS NOT NULL
GROUP BY s.id, s.submitted_at_utc
"""


def first_comment_latency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each submission waited for its first peer comment."""
    return act.first_comment_latency(load_tables(spark, source_dir))


FEEDBACK_BEFORE_DRAFT_SQL = f"""
WITH c AS (SELECT x.id, x.commented_at_utc AS t, r.student_id AS reviewer, s.author_id AS author, s.id AS sub
           FROM {_DISTINCT_COMMENTS} x JOIN peer_reviews r ON r.id = x.peer_review_id
           JOIN canvas_submissions s ON s.id = r.submission_id WHERE r.student_id IS DISTINCT FROM s.author_id),
d AS (SELECT id, author_id AS a, submitted_at_utc AS t FROM canvas_submissions
      WHERE author_id IS NOT NULL AND submitted_at_utc IS NOT NULL),
e AS (SELECT d.id, count(*) AS n FROM d JOIN d o ON o.a = d.a AND o.id <> d.id AND o.t < d.t GROUP BY 1),
r AS (SELECT d.id, count(DISTINCT c.id) AS n, max(c.t) AS t FROM d JOIN c ON c.author = d.a AND c.sub <> d.id AND c.t < d.t GROUP BY 1),
g AS (SELECT d.id, count(DISTINCT c.id) AS n FROM d JOIN c ON c.reviewer = d.a AND c.t < d.t GROUP BY 1)
SELECT d.id AS SubmissionID, d.a AS AuthorID, d.t AS SubmittedAtUTC, coalesce(e.n, 0) AS earlier_drafts,
       coalesce(r.n, 0) AS received_comments, r.t AS last_received_at, coalesce(g.n, 0) AS given_comments
FROM d LEFT JOIN e ON e.id = d.id LEFT JOIN r ON r.id = d.id LEFT JOIN g ON g.id = d.id
"""


def feedback_before_draft_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The peer feedback that each draft's author had received and given before submitting it."""
    return writing_history.feedback_before_draft(load_tables(spark, source_dir))


LATE_COMMENTS_SQL = f"""
SELECT DISTINCT x.CommentID, x.CourseID, x.PromptID, a.due_date_utc, x.CommentTimeUTC,
  CAST(floor((epoch_us(x.CommentTimeUTC) - epoch_us(a.due_date_utc)) / 1000000.0) AS BIGINT)
    AS delay_seconds
FROM ({REVIEW_EXTRACT_SQL}) x JOIN canvas_assignments a ON a.id = x.PromptID
WHERE x.CommentTimeUTC IS NOT NULL AND a.due_date_utc IS NOT NULL
  AND x.CommentTimeUTC > a.due_date_utc + INTERVAL 7 DAY
"""


def late_comments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments made more than a week after the due date in the active courses."""
    tables = load_tables(spark, source_dir)
    return act.late_comments(pinned_extract(tables), tables.assignments)


BLANK_COMMENT_RATE_SQL = f"""
SELECT CourseID, count(*) AS rows, count(*) FILTER (WHERE {_BLANK_SQL.replace('c.comment', 'Comment')})
         AS blank_rows,
       (count(*) FILTER (WHERE {_BLANK_SQL.replace('c.comment', 'Comment')})) / count(*) AS blank_share
FROM ({REVIEW_EXTRACT_SQL}) GROUP BY CourseID
"""


def blank_comment_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of research rows without usable comment text, per active course."""
    return act.blank_comment_rate(pinned_extract(load_tables(spark, source_dir)))


NULL_FIELD_REPORT_SQL = f"""
SELECT CourseID, count(*) AS rows, count(*) FILTER (WHERE AuthorID IS NULL) AS null_author,
  count(*) FILTER (WHERE ReviewerID IS NULL) AS null_reviewer,
  count(*) FILTER (WHERE CriterionID IS NULL) AS null_criterion,
  count(*) FILTER (WHERE AuthorID IS NOT NULL AND Author IS NULL) AS null_author_name
FROM ({REVIEW_EXTRACT_SQL}) GROUP BY CourseID
"""


def null_field_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unresolved authors, reviewers and criteria per active course."""
    return act.null_field_report(pinned_extract(load_tables(spark, source_dir)))


def approx_distinct_reviewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reviewers and authors per active course."""
    return act.approx_distinct_reviewers(pinned_extract(load_tables(spark, source_dir)))


def approx_comment_length_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate comment length percentiles per active course."""
    return act.approx_comment_length_quantiles(pinned_extract(load_tables(spark, source_dir)))


# --- source quality -------------------------------------------------------------------

DANGLING_REFERENCE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{child}.{col}' AS reference, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.{col} IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.{col} IS NOT NULL
                        AND ch.{col} NOT IN (SELECT id FROM {parent})) AS dangling_refs
     FROM {_DISTINCT_COMMENTS if child == 'peer_review_comments' else child} ch"""
    for child, col, parent in qa.REFERENCES)


def dangling_reference_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and dangling references per foreign key."""
    return qa.dangling_reference_report(load_tables(spark, source_dir))


ORPHAN_COMMENT_QUARANTINE_SQL = f"""
SELECT c.id AS CommentID, c.peer_review_id,
  CASE WHEN r.id IS NULL THEN 'review_missing' WHEN s.id IS NULL THEN 'submission_missing'
       WHEN a.id IS NULL THEN 'assignment_missing' ELSE 'course_missing' END AS reason
FROM {_DISTINCT_COMMENTS} c LEFT JOIN peer_reviews r ON c.peer_review_id = r.id
LEFT JOIN canvas_submissions s ON r.submission_id = s.id
LEFT JOIN canvas_assignments a ON s.assignment_id = a.id
LEFT JOIN canvas_courses cc ON a.course_id = cc.id
WHERE cc.id IS NULL
"""


def orphan_comment_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments that cannot reach a course, written to their own table and read back."""
    path = scratch_path(spark, "orphan-comments")
    qa.orphan_comments(load_tables(spark, source_dir)).write.parquet(path)
    return spark.read.schema("CommentID BIGINT, peer_review_id BIGINT, reason STRING").parquet(path)


DUPLICATE_COMMENT_ROWS_SQL = """
SELECT id AS CommentID, count(*) AS copies,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM peer_review_comments c2 WHERE c2.id = c.id)) = 1
    AS identical
FROM peer_review_comments c GROUP BY id HAVING count(*) >= 2
"""


def duplicate_comment_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment ids held on more than one row."""
    return qa.duplicate_comment_rows(load_tables(spark, source_dir).comments)


RUBRIC_FANOUT_REPORT_SQL = f"""
WITH rc AS (SELECT reviewed_assignment_id AS PromptID, count(*) AS rubric_count FROM rubrics
            WHERE reviewed_assignment_id IN (SELECT id FROM canvas_assignments)
            GROUP BY 1 HAVING count(*) >= 2),
cm AS (SELECT s.assignment_id AS PromptID, count(DISTINCT c.id) AS comments
       FROM {_DISTINCT_COMMENTS} c JOIN peer_reviews r ON c.peer_review_id = r.id
       JOIN canvas_submissions s ON r.submission_id = s.id GROUP BY 1)
SELECT rc.PromptID, rc.rubric_count, coalesce(cm.comments, 0) AS comments,
       coalesce(cm.comments, 0) * (rc.rubric_count - 1) AS extra_rows
FROM rc LEFT JOIN cm ON rc.PromptID = cm.PromptID
"""


def rubric_fanout_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments with several rubrics and the extra rows they cause."""
    return qa.rubric_fanout_report(load_tables(spark, source_dir))


PROFILED_TABLES = ("canvas_courses", "canvas_assignments", "canvas_students", "canvas_submissions",
                   "peer_reviews", "peer_review_comments", "criteria", "rubrics", "upload_ledger",
                   "comment_codes")


# Columns of the profiled tables as stored, in order.
PROFILED_COLUMNS = {
    "canvas_courses": ("id", "name"),
    "canvas_assignments": ("id", "course_id", "title", "is_peer_review_assignment", "due_date_utc"),
    "canvas_students": ("id", "sortable_name"),
    "canvas_submissions": ("id", "assignment_id", "author_id", "submitted_at_utc"),
    "peer_reviews": ("id", "student_id", "submission_id"),
    "peer_review_comments": ("id", "peer_review_id", "criterion_id", "comment", "commented_at_utc"),
    "criteria": ("id", "description"),
    "rubrics": ("id", "reviewed_assignment_id", "title"),
    "upload_ledger": ("CourseID", "Course", "CommentCount", "CourseUploadTime", "isPredicted"),
    "comment_codes": ("comment_id", "coder_id", "code", "coded_at_utc"),
}

SOURCE_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows,"
    f" count(*) - count(\"{col}\") AS null_count, count(DISTINCT \"{col}\") AS distinct_count"
    f" FROM {table}"
    for table, cols in PROFILED_COLUMNS.items() for col in cols)


def source_table_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the input tables, as stored."""
    root = source_dir.rstrip("/")
    frames = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in PROFILED_TABLES}
    return qa.source_table_profile(frames)


# --- comment text -------------------------------------------------------------------------

def comment_text_normalized_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A cleaned form of every comment's text."""
    return txt.comment_text_normalized(load_tables(spark, source_dir).comments)


def repeated_comment_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewers who pasted the same substantial comment into several reviews."""
    return txt.repeated_comment_text(load_tables(spark, source_dir))


def top_terms_per_criterion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent words per rubric criterion."""
    return txt.top_terms_per_criterion(load_tables(spark, source_dir))


_WS_CLASS_SQL = ("[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
                 "\\x{202F}\\x{205F}\\x{3000}]+")
_TEXT_NORM_SQL = (f"nullif(trim(regexp_replace(nfc_normalize(c.comment), '{_WS_CLASS_SQL}', ' ', 'g')),"
                  " '')")

COMMENT_TEXT_NORMALIZED_SQL = f"""
SELECT c.id AS CommentID, {_TEXT_NORM_SQL} AS text_norm,
       CAST(coalesce(length({_TEXT_NORM_SQL}), 0) AS INTEGER) AS char_count
FROM {_DISTINCT_COMMENTS} c
"""

REPEATED_COMMENT_TEXT_SQL = f"""
SELECT r.student_id AS ReviewerID, {_TEXT_NORM_SQL} AS text_norm,
       count(DISTINCT c.peer_review_id) AS reviews, count(DISTINCT c.id) AS comments
FROM {_DISTINCT_COMMENTS} c JOIN peer_reviews r ON c.peer_review_id = r.id
WHERE length({_TEXT_NORM_SQL}) >= 20
GROUP BY 1, 2 HAVING count(DISTINCT c.peer_review_id) >= 2
"""


# --- ordering and export ------------------------------------------------------------------



def pinned_rows(tables: SourceTables) -> DataFrame:
    """The pinned extract with the internal sort key (for ordering and export)."""
    return ex.extract_rows(tables, pinned_courses(tables))


EXTRACT_SORT_ORDER_SQL = f"""
WITH x AS ({_EXTRACT_SELECT.replace('c.id AS CommentID,', 'c.id AS CommentID, c.criterion_id AS ck,')}
           {_EXTRACT_FROM} WHERE cc.id IN ({_LISTED_IDS}))
SELECT row_number() OVER (ORDER BY PromptID NULLS FIRST, Author NULLS FIRST, Reviewer NULLS FIRST,
                          ck NULLS FIRST, CommentID NULLS FIRST) - 1 AS row_pos,
       PromptID, Author, Reviewer, CriterionID, CommentID, CourseID
FROM x
"""


def extract_sort_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each research row's 0-based position in the files' sort order."""
    rows = order.extract_sort_order(pinned_rows(load_tables(spark, source_dir)).drop("Comment"))
    return rows.select("row_pos", "PromptID", "Author", "Reviewer", "CriterionID", "CommentID",
                       "CourseID")


def extract_unicode_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions with names compared ignoring case and accents."""
    rows = order.extract_sort_order(pinned_rows(load_tables(spark, source_dir)).drop("Comment"),
                                    order.CASE_ACCENT_INSENSITIVE)
    return rows.select("row_pos", "PromptID", "Author", "Reviewer", "CriterionID", "CommentID")


EXPORT_FILE_NAMES_SQL = f"""
SELECT id AS CourseID,
  CAST(id AS VARCHAR) || ' - ' || regexp_replace(coalesce(name, 'None'), '[/:\\x00-\\x1F\\x7F]', '_', 'g')
    || '.tsv' AS file_name
FROM ({ACTIVE_COURSES_SQL})
"""


def export_file_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The download file name of each active course's export."""
    return tsv.export_file_names(pinned_courses(load_tables(spark, source_dir)))


def _tsv_text(column: str) -> str:
    return (f"coalesce(replace(replace(replace({column}, chr(92), chr(92) || chr(92)), chr(9), "
            f"chr(92) || chr(9)), chr(10), chr(92) || chr(10)), '')")


TSV_LINES_SQL = f"""
WITH x AS ({_EXTRACT_SELECT.replace('c.id AS CommentID,', 'c.id AS CommentID, c.criterion_id AS ck,')}
           {_EXTRACT_FROM} WHERE cc.id IN ({_LISTED_IDS})),
p AS (SELECT *, row_number() OVER (ORDER BY PromptID NULLS FIRST, Author NULLS FIRST,
                                   Reviewer NULLS FIRST, ck NULLS FIRST, CommentID NULLS FIRST) - 1 AS row_pos
      FROM x),
n AS ({EXPORT_FILE_NAMES_SQL})
SELECT n.file_name, CAST(0 AS BIGINT) AS line_no,
       chr(9) || 'Course' || chr(9) || 'CourseID' || chr(9) || 'Prompt' || chr(9) || 'PromptID' || chr(9)
       || 'Author' || chr(9) || 'AuthorID' || chr(9) || 'Reviewer' || chr(9) || 'ReviewerID' || chr(9)
       || 'Criterion' || chr(9) || 'CriterionID' || chr(9) || 'Comment' || chr(9) || 'CommentID'
       || chr(9) || 'CommentTimeUTC' AS record
FROM n
UNION ALL
SELECT n.file_name, row_number() OVER (PARTITION BY p.CourseID ORDER BY p.row_pos) AS line_no,
       concat_ws(chr(9), CAST(p.row_pos AS VARCHAR), {_tsv_text('p.Course')},
                 coalesce(CAST(p.CourseID AS VARCHAR), ''), {_tsv_text('p.Prompt')},
                 coalesce(CAST(p.PromptID AS VARCHAR), ''), {_tsv_text('p.Author')},
                 coalesce(CAST(p.AuthorID AS VARCHAR), ''), {_tsv_text('p.Reviewer')},
                 coalesce(CAST(p.ReviewerID AS VARCHAR), ''), {_tsv_text('p.Criterion')},
                 coalesce(CAST(p.CriterionID AS VARCHAR), ''), {_tsv_text('p.Comment')},
                 coalesce(CAST(p.CommentID AS VARCHAR), ''),
                 coalesce(strftime(p.CommentTimeUTC, '%Y-%m-%d %H:%M:%S.%f'), '')) AS record
FROM p JOIN n ON n.CourseID = p.CourseID
"""

EXPORT_COURSE_TSV_SQL = f"""
WITH t AS ({TSV_LINES_SQL}), n AS ({EXPORT_FILE_NAMES_SQL})
SELECT n.CourseID, n.file_name, count(*) - 1 AS data_rows, sum(octet_length(encode(t.record)) + 1) AS bytes
FROM t JOIN n ON n.file_name = t.file_name GROUP BY n.CourseID, n.file_name
"""


def tsv_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact records of every per-course export file."""
    tables = load_tables(spark, source_dir)
    return export.course_tsv_lines(pinned_courses(tables), pinned_rows(tables))


def _export(spark: SparkSession, source_dir: str, purpose: str):
    tables = load_tables(spark, source_dir)
    folder = scratch_path(spark, purpose)
    summary = export.export_course_files(pinned_courses(tables), pinned_rows(tables), folder)
    return folder, summary


def export_course_tsv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the per-course files; one row per file written."""
    _, summary = _export(spark, source_dir, "export")
    return summary.select("CourseID", "file_name", "data_rows", "bytes")


def export_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course: whether its file was saved, and whether all were."""
    _, summary = _export(spark, source_dir, "export")
    return export.with_all_saved(summary).select("CourseID", "file_name", "saved", "error", "all_saved")


def exported_object_listing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export folder's objects with name, path, size and content type."""
    folder, summary = _export(spark, source_dir, "export")
    return objects.object_listing(spark, folder).select("name", "path", "size", "content_type")


def exported_object_content_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw bytes of the all-sections course's export file."""
    folder, _ = _export(spark, source_dir, "export")
    return objects.object_content(spark, folder, f"{ALL_SECTIONS_COURSE_ID} - *.tsv")


# --- comparison, merge, staging, the scheduled run ------------------------------------------



def content_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level differences between the table a 2024-03-01 run stored and today's rows."""
    tables = load_tables(spark, source_dir)
    stored = ex.extract_as_of(tables, EARLIER_AS_OF, PINNED_MONTHS)
    return compare.content_diff(stored, pinned_extract(tables))


CONTENT_DIFF_SQL = f"""
WITH s AS ({EXTRACT_AS_OF_SQL}), c AS ({REVIEW_EXTRACT_SQL}),
t AS (SELECT *, 1 AS ns, 0 AS nc FROM s UNION ALL SELECT *, 0, 1 FROM c),
g AS (SELECT CourseID, sum(ns) AS ns, sum(nc) AS nc FROM t
      GROUP BY Course, CourseID, Prompt, PromptID, Author, AuthorID, Reviewer, ReviewerID,
               Criterion, CriterionID, Comment, CommentID, CommentTimeUTC)
SELECT CourseID, CAST(sum(ns) AS BIGINT) AS stored_rows, CAST(sum(nc) AS BIGINT) AS current_rows,
       CAST(sum(greatest(nc - ns, 0)) AS BIGINT) AS added,
       CAST(sum(greatest(ns - nc, 0)) AS BIGINT) AS removed,
       sum(ns) = sum(nc) AND sum(greatest(nc - ns, 0)) > 0 AS same_count_changed
FROM g GROUP BY CourseID
"""


SOURCE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(*) AS rows_staged FROM {name}"
    for name in SOURCE_DDL)


def source_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage a typed copy of each source table; rows read and staged per table."""
    return staging.stage_sources(spark, source_dir, scratch_path(spark, "staged-sources"))


def full_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled run with export on, against the given ledger and an empty data
    table; returns the ledger it published."""
    targets = fresh_targets(spark, "full-run")
    ledger_store.seed_ledger(given_ledger(spark, source_dir), targets.ledger_root)
    settings = run.RunSettings(targets=targets, as_of=PINNED_AS_OF, months=PINNED_MONTHS,
                               export_folder=scratch_path(spark, "full-run-export"))
    run.full_run(spark, load_tables(spark, source_dir), settings)
    return ledger_store.read_ledger(spark, targets.ledger_root)


FULL_RUN_SQL = NEXT_LEDGER_SQL


# --- hand-coded labels and the code classifier ------------------------------------------------



def given_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "comment_codes")


CODER_AGREEMENT_SQL = """
WITH k AS (SELECT DISTINCT ON (comment_id, coder_id) comment_id, coder_id, lower(trim(code)) AS code
           FROM comment_codes),
p AS (SELECT comment_id, min(code) AS a, max(code) AS b FROM k GROUP BY 1 HAVING count(*) = 2),
o AS (SELECT count(*) AS double_coded, avg(CASE WHEN a = b THEN 1.0 ELSE 0.0 END) AS observed FROM p),
s AS (SELECT code, count(*) AS n FROM (SELECT a AS code FROM p UNION ALL SELECT b FROM p) GROUP BY 1),
e AS (SELECT sum(n * n) / (sum(n) * sum(n)) AS expected FROM s)
SELECT double_coded, observed, expected,
       CASE WHEN expected = 1 THEN NULL ELSE (observed - expected) / (1 - expected) END AS scott_pi
FROM o, e
"""


def coder_agreement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreement between human coders on double-coded comments."""
    return coding.coder_agreement(given_codes(spark, source_dir))


CODE_DISTRIBUTION_PER_COURSE_SQL = f"""
WITH lc AS (SELECT comment_id, lower(trim(code)) AS code FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY coded_at_utc DESC NULLS LAST, coder_id)
    AS rn FROM comment_codes) WHERE rn = 1),
x AS (SELECT DISTINCT CourseID, CommentID FROM ({REVIEW_EXTRACT_SQL})),
c AS (SELECT x.CourseID, lc.code, count(*) AS coded FROM x JOIN lc ON lc.comment_id = x.CommentID
      GROUP BY 1, 2)
SELECT CourseID, code, coded, coded / sum(coded) OVER (PARTITION BY CourseID) AS share FROM c
"""


def code_distribution_per_course_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How hand-coded comments split across the feedback codes, per active course."""
    tables = load_tables(spark, source_dir)
    return coding.code_distribution_per_course(pinned_extract(tables), given_codes(spark, source_dir))


def next_coding_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next comments to code by hand, shared evenly among the coders."""
    extract = ex.full_backfill_extract(load_tables(spark, source_dir))
    return coding.next_coding_batch(extract, given_codes(spark, source_dir), seed=CODING_SEED)


def code_model_folder(spark: SparkSession, source_dir: str) -> str:
    """Where the models trained on the labels of one folder are kept."""
    return f"{checkpoint_root(spark)}/peerlake/code-models/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"


def comment_code_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A predicted feedback code for every comment with usable text; the fitted model is kept."""
    tables = load_tables(spark, source_dir)
    model = coding.train_code_classifier(tables.comments, given_codes(spark, source_dir))
    coding.keep_model(model, code_model_folder(spark, source_dir))
    return coding.predict_codes(model, tables.comments)


def comment_topics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten topics of the comments as word shares. The fitted model and every comment's mixture of topics are kept."""
    work = Workspace(spark, "comment-topics")
    bags = work.store(topics.word_bags(load_tables(spark, source_dir).comments), "bags", "slice")
    model = topics.train_topics(bags)
    coding.keep_model(model, work.root)
    topics.topic_mixtures(model, bags).write.parquet(f"{work.root}/mixtures")
    work.drop("bags")
    return topics.topic_words(model)


PREDICTED_FLAG_UPDATE_SQL = f"""
SELECT CourseID, Course, CommentCount, CourseUploadTime,
       isPredicted OR CourseID IN (SELECT CourseID FROM ({FULL_BACKFILL_EXTRACT_SQL})
                                   WHERE NOT {_BLANK_SQL.replace('c.comment', 'Comment')}) AS isPredicted
FROM ({LEDGER_LATEST_SQL})
"""


def predicted_flag_update_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all comments with the kept model (training one if there is none) and publish the ledger
    with isPredicted set for their courses; returns the stored ledger."""
    tables = load_tables(spark, source_dir)
    folder = code_model_folder(spark, source_dir)
    if coding.kept_model(spark, folder) is None:
        coding.keep_model(coding.train_code_classifier(tables.comments, given_codes(spark, source_dir)), folder)
    predictions = materialize(coding.predict_codes(coding.kept_model(spark, folder), tables.comments), "predicted-codes")
    root = scratch_path(spark, "predicted-flags")
    ledger_store.seed_ledger(given_ledger(spark, source_dir), root)
    latest = led.ledger_latest(ledger_store.read_ledger(spark, root))
    ledger_store.write_ledger(coding.predicted_flag_update(latest, ex.full_backfill_extract(tables), predictions), root)
    return ledger_store.read_ledger(spark, root)


# --- the review graph -----------------------------------------------------------------



def review_network_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected communities of the reviewer-author graph."""
    return graph.review_network_components(load_tables(spark, source_dir))


def reviewer_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of students on the directed reviewer-to-author graph."""
    return graph.reviewer_rank(load_tables(spark, source_dir))


def near_duplicate_comments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-identical comments by different reviewers on the same assignment."""
    return txt.near_duplicate_comments(load_tables(spark, source_dir))


# --- streaming --------------------------------------------------------------------------



def _source_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.comment_stream(spark, source_dir, pattern="peer_review_comments.parquet")


def comment_stream_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The research table kept current from the comment stream."""
    tables = load_tables(spark, source_dir)
    root = scratch_path(spark, "stream-extract")
    query = streams.start_extract(_source_stream(spark, source_dir), tables, pinned_courses(tables),
                                  f"{root}/data", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(EXTRACT_DDL).parquet(f"{root}/data").select(*EXTRACT_COLUMNS)


COMMENT_STREAM_EXTRACT_SQL = REVIEW_EXTRACT_SQL


def comment_stream_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw comment stream landed with each id once."""
    root = scratch_path(spark, "stream-dedup")
    streams.start_unique_comments(_source_stream(spark, source_dir), f"{root}/data",
                                  f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(SOURCE_DDL["peer_review_comments"]).parquet(f"{root}/data")


COMMENT_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM peer_review_comments"


def comment_stream_daily_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live per-course daily comment counts from the comment stream."""
    tables = load_tables(spark, source_dir)
    root = scratch_path(spark, "stream-daily")
    streams.start_daily_counts(_source_stream(spark, source_dir), tables, pinned_courses(tables),
                               f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return streams.read_latest_counts(spark, f"{root}/counts")


COMMENT_STREAM_DAILY_COUNTS_SQL = f"""
SELECT CourseID, CAST(CommentTimeUTC AS DATE) AS day, count(DISTINCT CommentID) AS comments,
       count(*) AS rows
FROM ({REVIEW_EXTRACT_SQL}) WHERE CommentTimeUTC IS NOT NULL GROUP BY 1, 2
"""


def windowed_counts_with_watermark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments per course and day as they were delivered, without those more than seven days behind the stream."""
    arrivals = spark.read.parquet(f"{source_dir}/comment_arrivals.parquet")
    return streams.replay_deliveries(load_tables(spark, source_dir), arrivals, scratch_path(spark, "stream-windows"))


WINDOWED_COUNTS_WITH_WATERMARK_SQL = """
WITH log AS (
  SELECT c.id, c.peer_review_id, c.commented_at_utc AS t, a.arrived_at_utc AS night
  FROM comment_arrivals a JOIN peer_review_comments c ON c.id = a.comment_id WHERE c.commented_at_utc IS NOT NULL),
positions AS (
  SELECT night, max(max(t)) OVER (ORDER BY night ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS position
  FROM log GROUP BY night),
timely AS (SELECT DISTINCT id, peer_review_id, t FROM log JOIN positions USING (night)
           WHERE position IS NULL OR t >= position - INTERVAL 7 DAY)
SELECT a.course_id AS CourseID, CAST(t AS DATE) AS day, count(*) AS comments
FROM timely JOIN peer_reviews r ON r.id = timely.peer_review_id JOIN canvas_submissions s ON s.id = r.submission_id
JOIN canvas_assignments a ON a.id = s.assignment_id JOIN canvas_courses c ON c.id = a.course_id GROUP BY 1, 2
"""


def streaming_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger sync run on each micro-batch of the comment stream; returns the ledger."""
    tables = load_tables(spark, source_dir)
    root = scratch_path(spark, "stream-sync")
    targets = fresh_targets(spark, "stream-sync")
    ledger_store.seed_ledger(given_ledger(spark, source_dir), targets.ledger_root)
    streams.start_streaming_sync(_source_stream(spark, source_dir), tables, f"{root}/landed",
                                 targets, f"{root}/checkpoint", as_of=PINNED_AS_OF).awaitTermination()
    return ledger_store.read_ledger(spark, targets.ledger_root)


# --- a team's own queries, files read back, records for sharing and for coding -----------------

#: Courses with any assignment due in the window, peer review or not.
ANY_DUE_COURSE_QUERY = """
SELECT id, name FROM canvas_courses
WHERE EXISTS (SELECT 1 FROM canvas_assignments a WHERE a.course_id = canvas_courses.id
              AND a.due_date_utc BETWEEN :as_of - make_ym_interval(0, :months) AND :as_of)
"""
#: Each comment of the listed courses once.
PLAIN_COMMENT_QUERY = """
WITH located AS (
  SELECT r.id AS peer_review_id, l.id AS CourseID
  FROM listed_courses l JOIN canvas_assignments a ON a.course_id = l.id
  JOIN canvas_submissions s ON s.assignment_id = a.id JOIN peer_reviews r ON r.submission_id = s.id)
SELECT CourseID, c.id AS CommentID, first(c.comment) AS Comment
FROM peer_review_comments c JOIN located USING (peer_review_id) GROUP BY CourseID, c.id
"""

CUSTOM_QUERY_RUN_SQL = f"""
WITH listed AS (
  SELECT DISTINCT c.id, c.name FROM canvas_courses c JOIN canvas_assignments a ON a.course_id = c.id
  WHERE a.due_date_utc BETWEEN TIMESTAMP '2024-03-31 12:00:00' - INTERVAL 4 MONTH AND TIMESTAMP '2024-03-31 12:00:00'),
n AS (SELECT a.course_id AS id, count(DISTINCT c.id) AS n FROM peer_review_comments c
      JOIN peer_reviews r ON c.peer_review_id = r.id JOIN canvas_submissions s ON r.submission_id = s.id
      JOIN canvas_assignments a ON s.assignment_id = a.id GROUP BY 1),
now AS (SELECT listed.id, name, coalesce(n, 0) AS n FROM listed LEFT JOIN n ON n.id = listed.id),
ll AS ({LEDGER_LATEST_SQL})
SELECT now.id AS CourseID, CASE WHEN ll.CommentCount = n THEN ll.Course ELSE name END AS Course, n AS CommentCount,
       CASE WHEN ll.CommentCount = n THEN ll.CourseUploadTime ELSE '2024-03-31T12:00:00.000000' END AS CourseUploadTime,
       CASE WHEN ll.CommentCount = n THEN ll.isPredicted ELSE false END AS isPredicted
FROM now LEFT JOIN ll ON ll.CourseID = now.id
"""


def custom_query_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled run with a team's own course query and extract query; returns the ledger it stored."""
    targets = fresh_targets(spark, "custom-run")
    ledger_store.seed_ledger(given_ledger(spark, source_dir), targets.ledger_root)
    run.full_run(spark, load_tables(spark, source_dir), run.RunSettings(
        targets, PINNED_AS_OF, PINNED_MONTHS, course_query=ANY_DUE_COURSE_QUERY, extract_query=PLAIN_COMMENT_QUERY))
    return ledger_store.read_ledger(spark, targets.ledger_root)


IMPORT_EXPORTED_TSV_SQL = f"""
WITH x AS ({_EXTRACT_SELECT.replace('c.id AS CommentID,', 'c.id AS CommentID, c.criterion_id AS ck,')}
           {_EXTRACT_FROM} WHERE cc.id IN ({_LISTED_IDS})),
n AS ({EXPORT_FILE_NAMES_SQL})
SELECT n.file_name, row_number() OVER (ORDER BY PromptID NULLS FIRST, Author NULLS FIRST, Reviewer NULLS FIRST,
                                       ck NULLS FIRST, CommentID NULLS FIRST) - 1 AS row_pos,
       nullif(Course, '') AS Course, CourseID, nullif(Prompt, '') AS Prompt, PromptID, nullif(Author, '') AS Author,
       AuthorID, nullif(Reviewer, '') AS Reviewer, ReviewerID, nullif(Criterion, '') AS Criterion, CriterionID,
       nullif(Comment, '') AS Comment, CommentID, CommentTimeUTC
FROM x JOIN n USING (CourseID)
"""


def import_exported_tsv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the course files, then read them back as one typed table."""
    folder, _ = _export(spark, source_dir, "export")
    return tsv_import.read_course_files(spark, folder)


def pseudonymized_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The research table with students' names and ids replaced by pseudonyms.

    They depend on the environment variable PSEUDONYM_SECRET. Without it every run draws a secret of its
    own, so that its pseudonyms match those of no other run.
    """
    secret = os.environ.get("PSEUDONYM_SECRET", "").encode() or secrets.token_bytes(32)
    tables = load_tables(spark, source_dir)
    return pseudonyms.pseudonymized_extract(tables, pinned_courses(tables), secret)


def submission_feedback_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All peer feedback on each submitted draft as one nested record."""
    return feedback_records.submission_feedback_records(load_tables(spark, source_dir))
