"""Declared schemas of every table the library reads or writes (Spark DDL)."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Source tables of the course platform, as the extract reads them.
SOURCE_DDL: dict[str, str] = {
    "canvas_courses": "id BIGINT, name STRING",
    "canvas_assignments": (
        "id BIGINT, course_id BIGINT, title STRING, is_peer_review_assignment INT, "
        "due_date_utc TIMESTAMP_NTZ"
    ),
    "canvas_students": "id BIGINT, sortable_name STRING",
    "canvas_submissions": (
        "id BIGINT, assignment_id BIGINT, author_id BIGINT, submitted_at_utc TIMESTAMP_NTZ"
    ),
    "peer_reviews": "id BIGINT, student_id BIGINT, submission_id BIGINT",
    "peer_review_comments": (
        "id BIGINT, peer_review_id BIGINT, criterion_id BIGINT, comment STRING, "
        "commented_at_utc TIMESTAMP_NTZ"
    ),
    "criteria": "id BIGINT, description STRING",
    "rubrics": "id BIGINT, reviewed_assignment_id BIGINT, title STRING",
}

# Columns a source must have; the rest of SOURCE_DDL is optional (e.g. a rubrics
# copy with only the assignment link, or submissions without a timestamp).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "canvas_courses": ("id", "name"),
    "canvas_assignments": ("id", "course_id", "title", "is_peer_review_assignment", "due_date_utc"),
    "canvas_students": ("id", "sortable_name"),
    "canvas_submissions": ("id", "assignment_id", "author_id"),
    "peer_reviews": ("id", "student_id", "submission_id"),
    "peer_review_comments": ("id", "peer_review_id", "criterion_id", "comment", "commented_at_utc"),
    "criteria": ("id", "description"),
    "rubrics": ("reviewed_assignment_id",),
}

# Hand-coded feedback labels for comments.
COMMENT_CODES_DDL = "comment_id BIGINT, coder_id BIGINT, code STRING, coded_at_utc TIMESTAMP_NTZ"

# The flat research table: one row per comment per rubric of its assignment.
EXTRACT_COLUMNS: tuple[str, ...] = (
    "Course", "CourseID", "Prompt", "PromptID", "Author", "AuthorID", "Reviewer",
    "ReviewerID", "Criterion", "CriterionID", "Comment", "CommentID", "CommentTimeUTC",
)
EXTRACT_DDL = (
    "Course STRING, CourseID BIGINT, Prompt STRING, PromptID BIGINT, Author STRING, "
    "AuthorID BIGINT, Reviewer STRING, ReviewerID BIGINT, Criterion STRING, "
    "CriterionID BIGINT, Comment STRING, CommentID BIGINT, CommentTimeUTC TIMESTAMP_NTZ"
)

# The per-course row-count ledger the sync reads and replaces.
LEDGER_COLUMNS: tuple[str, ...] = (
    "CourseID", "Course", "CommentCount", "CourseUploadTime", "isPredicted",
)
LEDGER_DDL = (
    "CourseID BIGINT, Course STRING, CommentCount BIGINT, CourseUploadTime STRING, "
    "isPredicted BOOLEAN"
)

# The course list produced by the selection step.
COURSE_LIST_DDL = "id BIGINT, name STRING, latest_due TIMESTAMP_NTZ, course_rank INT"


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType (needs an active session)."""
    return StructType.fromDDL(ddl)

