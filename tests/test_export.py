"""TSV records, file names and the per-course file writer."""

import os
import subprocess
import sys
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerlake.functions.text import tsv_field
from peerlake.plans import jobs


def unescape(field: str) -> str:
    out, i = [], 0
    while i < len(field):
        if field[i] == "\\" and i + 1 < len(field):
            out.append(field[i + 1])
            i += 2
        else:
            out.append(field[i])
            i += 1
    return "".join(out)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from("ab\t\n\\\r\"' é"), max_size=8)),
                min_size=1, max_size=5))
def test_tsv_fields_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    encoded = [r[0] for r in df.select(tsv_field(F.col("v"))).collect()]
    for raw, enc in zip(values, encoded):
        # Unescaped tabs and LFs never appear inside a field.
        assert "\t" not in enc.replace("\\\t", "") and "\n" not in enc.replace("\\\n", "")
        assert unescape(enc) == (raw or "")


FAILS_ONCE = """
import os, sys
from pyspark.sql import SparkSession
from peerlake.sinks import tsv_export

folder, marker, checkpoints = sys.argv[1:]
whole = tsv_export._stretches

def broken_once(names):
    if names[0].as_py() == "b" and not os.path.exists(marker):
        open(marker, "w").close()
        raise OSError("made up for the test")
    return whole(names)

tsv_export._stretches = broken_once
spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", checkpoints)
         .config("spark.sql.execution.arrow.maxRecordsPerBatch", "10").getOrCreate())
lines = spark.range(200).selectExpr("if(id < 50, 'a', 'b') as file_name", "id as line_no", "cast(id as string) as record")
assert all(r.saved for r in tsv_export.write_tsv_files(lines, folder).collect())
"""


def test_an_export_sorts_comment_text_once(spark, sf0001):
    lines = jobs.tsv_lines_job(spark, sf0001).repartitionByRange("file_name", "line_no")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1
