"""Long chains, odd object names, emptied tables, failing exports and cut-offs in other time zones."""

import datetime as dt

import pytest

from peerlake.operators.graph import connected_components
from peerlake.sinks.data_table import append_slices, read_data_table, wipe
from peerlake.sources.schemas import EXTRACT_DDL
from peerlake.sources.staging import stage_sources
from peerlake.sources.tables import SourceTables


def test_a_long_chain_is_one_component(spark):
    chain = [((i * 37) % 701, ((i + 1) * 37) % 701) for i in range(700)]
    found = connected_components(spark.createDataFrame([*chain, (900, 901), (950, 950)], "src bigint, dst bigint")).collect()
    assert {r.component for r in found if r.node < 701} == {0}
    assert {r.node: r.component for r in found if r.node > 701} == {900: 900, 901: 900, 950: 950}


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_wipe_empties_the_table_in_either_overwrite_mode(spark, table_name, mode):
    row = ("Course", 5, "P", 1, "A", 2, "R", 3, "C", 4, "text", 6, dt.datetime(2024, 1, 1))
    append_slices(spark.createDataFrame([row], EXTRACT_DDL), table_name)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        wipe(spark, table_name)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert read_data_table(spark, table_name).count() == 0


def test_staging_needs_every_declared_column(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/rubrics.parquet").drop("title").write.parquet(f"{tmp_path}/in/rubrics.parquet")
    with pytest.raises(Exception, match="title"):
        stage_sources(spark, f"{tmp_path}/in", f"{tmp_path}/out", ("rubrics",))
    assert not (tmp_path / "out").exists()


def test_a_cutoff_means_utc_in_any_session_zone(spark, sf0001):
    tables = SourceTables.from_parquet(spark, sf0001)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        counts = {tables.comments_as_of(c).comments.count() for c in ("2023-11-30 12:00:00", dt.datetime(2023, 11, 30, 12))}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(counts) == 1
