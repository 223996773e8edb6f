"""Hand-built cases for course selection, the extract and the sync decision table."""

import datetime as dt

import pytest

from peerlake.operators import extract as ex
from peerlake.operators import ledger as led
from peerlake.operators.selection import active_courses
from peerlake.sinks import data_table
from peerlake.sources.tables import SourceTables

AS_OF = "2024-03-31 12:00:00"
START = dt.datetime(2023, 11, 30, 12, 0)
END = dt.datetime(2024, 3, 31, 12, 0)
US = dt.timedelta(microseconds=1)


def make_tables(spark, assignments, comments=None, courses=None, flag_type="INT"):
    courses = courses if courses is not None else [(1, "One"), (2, "Two"), (3, "Three")]
    empty = {
        "canvas_students": ("id BIGINT, sortable_name STRING", [(10, "Adams"), (11, "Zed")]),
        "canvas_submissions": ("id BIGINT, assignment_id BIGINT, author_id BIGINT",
                               [(100, 1000, 10), (101, 2000, 11)]),
        "peer_reviews": ("id BIGINT, student_id BIGINT, submission_id BIGINT",
                         [(500, 11, 100), (501, 10, 101), (502, 10, 999)]),
        "criteria": ("id BIGINT, description STRING", [(7, "Thesis")]),
        "rubrics": ("id BIGINT, reviewed_assignment_id BIGINT", [(1, 1000), (2, 1000)]),
    }
    frames = {name: spark.createDataFrame(rows, ddl) for name, (ddl, rows) in empty.items()}
    frames["canvas_courses"] = spark.createDataFrame(courses, "id BIGINT, name STRING")
    frames["canvas_assignments"] = spark.createDataFrame(
        assignments, f"id BIGINT, course_id BIGINT, title STRING, "
                     f"is_peer_review_assignment {flag_type}, due_date_utc TIMESTAMP_NTZ")
    frames["peer_review_comments"] = spark.createDataFrame(
        comments or [], "id BIGINT, peer_review_id BIGINT, criterion_id BIGINT, comment STRING, "
                        "commented_at_utc TIMESTAMP_NTZ")
    return SourceTables.from_frames(frames)


def ids(df, col="id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_window_bounds_are_inclusive(spark):
    rows = [(1, 1, "on start", 1, START), (2, 2, "on end", 1, END),
            (3, 3, "before start", 1, START - US), (4, 4, "after end", 1, END + US),
            (5, 5, "no date", 1, None), (6, 6, "not peer review", 0, END)]
    got = active_courses(make_tables(spark, rows), AS_OF, 4)
    assert ids(got) == [1, 2]
    ranks = {r.id: r.course_rank for r in got.collect()}
    assert ranks == {2: 1, 1: 2}


def test_boolean_flag_reads_as_zero_one(spark):
    rows = [(1, 1, "a", True, END), (2, 2, "b", False, END)]
    assert ids(active_courses(make_tables(spark, rows, flag_type="BOOLEAN"), AS_OF, 4)) == [1]


@pytest.mark.parametrize("months", [0, -1, 1.5])
def test_months_must_be_positive(spark, months):
    with pytest.raises(ValueError):
        active_courses(make_tables(spark, [(1, 1, "a", 1, END)]), AS_OF, months)


def test_unknown_course_is_listed_without_rows(spark):
    tables = make_tables(spark, [(1000, 9, "a", 1, END)], courses=[(1, "One")])
    listed = active_courses(tables, AS_OF, 4)
    assert [(r.id, r.name) for r in listed.collect()] == [(9, None)]
    counts = ex.course_comment_counts(listed, ex.review_extract(tables, listed))
    assert [(r.CourseID, r.CommentCount) for r in counts.collect()] == [(9, 0)]


def test_extract_drops_broken_chains_and_repeats_rubrics(spark):
    comments = [(1, 500, 7, "ok", END), (1, 500, 7, "ok", END),   # a copied row
                (2, 502, 7, "review of a missing submission", END),
                (3, 999, None, "missing review", END),
                (4, 500, 8, "unknown criterion", END)]
    tables = make_tables(spark, [(1000, 1, "a", 1, END)], comments)
    rows = ex.review_extract(tables, active_courses(tables, AS_OF, 4)).collect()
    # Two rubrics on assignment 1000: every surviving comment appears twice.
    assert sorted(r.CommentID for r in rows) == [1, 1, 4, 4]
    unknown = [r for r in rows if r.CommentID == 4][0]
    assert unknown.Criterion is None and unknown.CriterionID is None
    assert unknown.Author == "Adams" and unknown.Reviewer == "Zed"


def test_ledger_latest_prefers_latest_time_then_count(spark):
    ledger = spark.createDataFrame(
        [(1, "old", 5, "2024-01-01T00:00:00", True),
         (1, "new", 6, "2024-02-01T00:00:00.000001", False),
         (2, "b", 3, "2024-02-01T00:00:00", False),
         (2, "a", 4, "2024-02-01T00:00:00.000000", False)],
        "CourseID BIGINT, Course STRING, CommentCount BIGINT, CourseUploadTime STRING, isPredicted BOOLEAN")
    got = {r.CourseID: (r.Course, r.CommentCount) for r in led.ledger_latest(ledger).collect()}
    assert got == {1: ("new", 6), 2: ("a", 4)}


def test_ledger_latest_matches_brute_force_on_random_ledgers(spark):
    import random

    from peerlake.operators.ledger import ledger_latest

    rng = random.Random(7)
    rows = []
    for _ in range(300):
        course = rng.randint(1, 25)
        stamp = dt.datetime(2024, 1, rng.randint(1, 3), rng.randint(0, 1), 0, 0, rng.choice([0, 1, 500000]))
        text = stamp.isoformat() if stamp.microsecond else stamp.strftime("%Y-%m-%dT%H:%M:%S")
        rows.append((course, rng.choice([None, "a", "b"]), rng.randint(0, 3), text, rng.random() < 0.5))
    ledger = spark.createDataFrame(
        rows, "CourseID BIGINT, Course STRING, CommentCount BIGINT, CourseUploadTime STRING, isPredicted BOOLEAN")

    def rank(r):
        # latest time, then higher count, then name ascending with NULL last, then True first
        stamp = dt.datetime.fromisoformat(r[3])
        return (-stamp.timestamp(), -r[2], r[1] is None, r[1] or "", not r[4])

    expected = {}
    for r in sorted(rows, key=rank):
        expected.setdefault(r[0], r)
    got = {r.CourseID: tuple(r) for r in ledger_latest(ledger).collect()}
    assert got == expected
