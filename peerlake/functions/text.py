"""Text expressions: blank tests, code-point lengths, normalisation, TSV fields."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from peerlake.functions.shipping import ship_by_value

ship_by_value(__name__)

# Characters with the Unicode White_Space property (Unicode 15), as a regex class.
WHITE_SPACE_CLASS = (
    "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
_WHITE_SPACE_RUN = re.compile(WHITE_SPACE_CLASS + "+")

# Java regex equivalents, for JVM-side expressions.
JAVA_WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)


def code_points(text: Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(text)


def is_blank(text: Column) -> Column:
    """True when text is NULL, empty, or only Unicode white space."""
    stripped = F.regexp_replace(text, JAVA_WHITE_SPACE_CLASS + "+", "")
    return text.isNull() | (F.char_length(stripped) == 0)


def normalize_text_py(value: str | None) -> str | None:
    """NFC, white-space runs to one space, trimmed; None when nothing remains."""
    if value is None:
        return None
    cleaned = _WHITE_SPACE_RUN.sub(" ", unicodedata.normalize("NFC", value)).strip(" ")
    return cleaned or None


@F.pandas_udf(StringType())
def _normalize_text_udf(values: pd.Series) -> pd.Series:
    return values.map(normalize_text_py, na_action="ignore")


def normalize_text(text: Column) -> Column:
    """Cleaned comment text for analysis (see :func:`normalize_text_py`).

    Unicode NFC composition has no JVM built-in, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return _normalize_text_udf(text)


def tsv_field(value: Column) -> Column:
    """One TSV field: a backslash before each tab, LF and backslash; NULL -> empty.

    Non-string columns must be formatted to text first.
    """
    return F.coalesce(F.regexp_replace(value, r"([\\\t\n])", r"\\$1"), F.lit(""))


# Pure-ASCII text is already in NFC and folds case like lower(); only other text
# needs the Python path.
_NON_ASCII = r"[^\x00-\x7F]"
_ASCII_WHITE_SPACE_RUN = r"[\t\n\x0B\f\r ]+"


def by_ascii(df: DataFrame, source: str, target: str, jvm: Column, python: Callable[[Column], Column]) -> DataFrame:
    """Compute ``target`` with a JVM expression for ASCII (or NULL) text and a pandas UDF for
    the rest, in one pass: Python gets NULL in place of the texts it is not needed for."""
    plain = F.col(source).isNull() | ~F.col(source).rlike(_NON_ASCII)
    return df.withColumn(target, F.when(plain, jvm).otherwise(python(F.when(~plain, F.col(source)))))


def with_normalized_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: :func:`normalize_text_py` of ``source``."""
    collapsed = F.trim(F.regexp_replace(F.col(source), _ASCII_WHITE_SPACE_RUN, " "))
    jvm = F.when(F.char_length(collapsed) > 0, collapsed)
    return by_ascii(df, source, target, jvm, normalize_text)


@F.pandas_udf(ArrayType(StringType()))
def _terms_udf(values: pd.Series) -> pd.Series:
    return values.map(terms_py, na_action="ignore")


_TERM = regex.compile(r"[\p{L}\p{Nd}]+")
# For each byte of a text whose other words are case-folded already: its lower-case form, or 0 between words.
_TERM_BYTES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b > 127) for b in range(256)], np.uint8)


def terms_py(value: str | None) -> list[str]:
    """Maximal runs of Unicode letters and decimal digits of the NFC, case-folded text."""
    if value is None:
        return []
    return _TERM.findall(unicodedata.normalize("NFC", value).casefold())


def terms_of(texts: pa.Array) -> pa.Array:
    """:func:`terms_py` of every text. ASCII texts, which are in NFC already, are split all at once."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    other = pc.invert(pc.string_is_ascii(texts))
    folded = pa.array([" ".join(terms_py(t)) for t in texts.filter(other).to_pylist()], pa.large_string())
    texts = pc.binary_join_element_wise(pc.replace_with_mask(texts, other, folded), *(pa.scalar(s, texts.type) for s in ("", "\n")))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
    inside = data != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    lengths = edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return pa.ListArray.from_arrays(np.searchsorted(edges[::2], ends - ends[0]).astype(np.int32), words)


def with_terms(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: :func:`terms_py` of ``source`` (an empty list for NULL)."""
    jvm = F.coalesce(F.regexp_extract_all(F.lower(F.col(source)), F.lit("[a-z0-9]+"), 0),
                     F.array().cast("array<string>"))
    return by_ascii(df, source, target, jvm, lambda text: F.coalesce(_terms_udf(text), F.array().cast("array<string>")))
