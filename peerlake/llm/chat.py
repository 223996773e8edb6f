"""Chat formatting by prefix-target expansion: every assistant turn becomes an example of its
own, with all turns before it as context and only that reply under the loss mask.

A turn is written as ``### <Role>: <text></turn>`` and a line end. A backslash goes before every
backslash, ``###`` and ``</turn>`` of a text, so the texts can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

CONTROL = re.compile(r"\\|###|</turn>")
ESCAPED = re.compile(r"\\(\\|###|</turn>)")
TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)

READ_BACK = "struct<n_turns:bigint,turns:string,loss:string,length:bigint>"
#: Characters of examples that leave a task at once.
PORTION = 16 << 20


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[dict]) -> Iterator[dict]:
    """The examples of one conversation, one at a time; see chat_examples."""
    text, length, done = [], 0, 0
    for k, turn in enumerate(turns):
        head = f"### {escape(turn['role']).replace(':', chr(92) + ':')}: "
        body = escape(turn["text"])
        text.append(f"{head}{body}</turn>\n")
        start = length + len(head)
        length += len(text[-1])
        if turn["role"] == "assistant":
            done = k + 1
            yield {"last": done == len(turns), "text": "".join(text), "loss_start": start, "loss_end": start + len(body)}
    if done < len(turns):
        yield {"last": True, "text": "".join(text), "loss_start": length, "loss_end": length}


def parse_turns(text: str) -> list[tuple[str, str]]:
    return [(unescape(role.replace("\\:", ":")), unescape(body)) for role, body in TURN.findall(text)]


def chat_examples(rows: DataFrame) -> DataFrame:
    """Return (conv_id, example, last, text, loss_start, loss_end) for rows (conv_id, turn, role, text).

    ``example`` counts from 0 inside a conversation and ``last`` marks its last one; the loss mask covers
    the code points from ``loss_start`` up to ``loss_end``. Turns after the last reply form a last example
    with an empty mask, so no turn is lost. NULL roles and texts are empty; turns with equal numbers go by
    role and text, and repeated rows are repeated turns. Examples leave a task in portions, as those of a
    long conversation add up to much more than its text.
    """
    kind = rows.schema["conv_id"].dataType

    def expand(batches):
        for batch in batches:
            found, size = [], 0
            for conv_id, turns in zip(batch.column(0), batch.column(1)):
                for k, x in enumerate(format_turns(turns.as_py())):
                    found.append({"conv_id": conv_id.as_py(), "example": k, **x})
                    size += len(x["text"])
                    if size > PORTION:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("example", pa.int32()), ("last", pa.bool_()), ("text", pa.string()),
                        ("loss_start", pa.int32()), ("loss_end", pa.int32())])
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return talks.mapInArrow(expand, f"conv_id {kind.simpleString()}, example int, last boolean, text string, loss_start int, loss_end int")


def read_examples(examples: DataFrame) -> DataFrame:
    """Read formatted examples back: one row per conversation with its number of turns, digests of
    its turns and of the text under the loss masks, and lengths in code points. The last example of a
    conversation holds all its turns."""
    @F.arrow_udf(READ_BACK)
    def read(text: pa.Array, last: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        found = []
        for t, whole, s, e in zip(text, last.to_pylist(), start.to_pylist(), end.to_pylist()):
            t = t.as_py()
            turns = parse_turns(t) if whole else []
            digest = hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
            found.append({"n_turns": len(turns), "turns": digest, "loss": unescape(t[s:e]), "length": len(t)})
        return pa.array(found, pa.struct([("n_turns", pa.int64()), ("turns", pa.string()), ("loss", pa.string()), ("length", pa.int64())]))

    seen = examples.select("conv_id", "example", read("text", "last", "loss_start", "loss_end").alias("x"))
    losses = F.array_sort(F.collect_list(F.struct("example", "x.loss")))
    whole = F.concat_ws("", F.transform(losses, lambda x: x["loss"]))
    return (seen.groupBy("conv_id")
            .agg(F.max(F.struct("example", "x.n_turns", "x.turns")).alias("last"), whole.alias("loss"),
                 F.sum("x.length").alias("formatted_chars"))
            .select("conv_id", "last.n_turns", F.col("last.turns").alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
