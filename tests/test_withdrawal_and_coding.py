"""Withdrawn students leave every copy for good; coding batches are fair and repeatable."""

from collections import Counter

import pytest

from peerlake.operators import coding
from peerlake.plans import jobs
from peerlake.sinks import data_table, ledger_store
from tests.helpers import normalized, spark_rows


def _state(spark, targets, folder):
    table = spark.table(targets.data_table)
    return (normalized(spark_rows(table)), sorted(table.inputFiles()), sorted(map(tuple, ledger_store.read_ledger(spark, targets.ledger_root).collect())),
            {p.name: p.read_bytes() for p in folder.iterdir() if p.suffix == ".tsv"})


def test_a_coding_batch_is_shared_evenly_and_repeats_with_its_seed(spark, sf001):
    extract = ex = jobs.ex.full_backfill_extract(jobs.load_tables(spark, sf001))
    codes = jobs.given_codes(spark, sf001)
    batch = coding.next_coding_batch(extract, codes, seed=5)
    rows = spark_rows(batch)
    assert normalized(rows) == normalized(spark_rows(coding.next_coding_batch(ex.repartition(7), codes.repartition(3), seed=5)))
    assert {r[0] for r in rows} != {r[0] for r in spark_rows(coding.next_coding_batch(extract, codes, seed=6))}
    coded = {r[0] for r in codes.select("comment_id").collect()}
    candidates = {r[0]: (r[1], r[2]) for r in spark_rows(extract.select("CommentID", "CourseID", "Comment"))
                  if r[0] not in coded and (r[2] or "").strip()}
    assert all(candidates[r[0]] == (r[2], r[3]) for r in rows)
    sizes, drawn = Counter(c for c, _ in candidates.values()), {r[0]: r[2] for r in rows}
    assert Counter(drawn.values()) == {c: -(-n // 25) for c, n in sizes.items()}
    assert len({(r[0], r[1]) for r in rows}) == len(rows) == len(drawn) + len(drawn) // 4
    shares = Counter(r[1] for r in rows)
    assert set(shares) == {r[0] for r in codes.select("coder_id").distinct().collect()} and max(shares.values()) - min(shares.values()) <= 1
    with pytest.raises(ValueError):
        coding.next_coding_batch(extract, codes.where("coder_id = 1"), seed=5)
