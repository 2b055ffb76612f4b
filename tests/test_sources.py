"""Test read/write round trips and overwrite and append semantics for each storage type."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, lit, raise_error, when

from tests.awkward_shop import EDGE_CASE_STRINGS
from tests.helpers import (
    append_input_file,
    assert_same_rows,
    physical_plan,
    session,
    create_sessions_df,
)
from visitloom import Period, Workspace, plans
from visitloom.runtime import create_local_dataframe
from visitloom.sources.chunks import ChunkDirectory
from visitloom.sources.csv_files import read_csv, read_csv_columns
from visitloom.sources.partitions import (
    read_partitions,
    overwrite_partitions_without_null_columns,
)
from visitloom.sources.session_store import SessionStore
from visitloom.sources.tables import read_sessions

TWO_WEEK_PERIOD = Period("20170701", "20170715")


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


class TestWorkspace:
    def test_overwrites_table_with_different_schema(self, spark, workspace):
        workspace.save_tables(first=spark.range(5), second=spark.range(2))
        workspace.save_table("first", spark.range(1).select(lit("x").alias("text")))
        assert [row.text for row in workspace.table("first").collect()] == ["x"]
        assert workspace.table("second").count() == 2

    def test_registers_catalog_tables_with_relative_root(self, spark, tmp_path):
        spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/catalog'")
        workspace = Workspace(spark, os.path.relpath(tmp_path), database="shop")
        workspace.save_table("numbers", spark.range(5))
        workspace.save_table("numbers", spark.range(3).toDF("n"))
        assert spark.sql("SELECT sum(n) FROM shop.numbers").first()[0] == 3

    @pytest.mark.parametrize("name", ["", "..", "a/b"])
    def test_rejects_unsafe_table_names(self, workspace, name):
        with pytest.raises(ValueError):
            workspace.table_path(name)


class TestCsv:
    def test_round_trip_preserves_strings(self, spark, workspace):
        texts = [
            *EDGE_CASE_STRINGS,
            None,
            "007",
            '"',
            '""',
            "\r",
            "\n",
            "#x",
            "\\N",
            "a\x00b",
            "x" * 50_000,
        ]
        rows = [(text, 1 / 3, text) for text in texts]
        df = create_local_dataframe(spark, rows, "a string, x double, z string")
        workspace.save_export("rows", spark.range(9))
        assert_same_rows(workspace.save_export("rows", df).collect(), df.collect())

    def test_export_of_wide_rows_respects_max_file_size(self, spark, workspace):
        df = spark.range(0, 800, 1, 1).withColumn("text", lit("x" * 100_000 + "\ny"))
        exported_df = workspace.save_export("rows", df)
        sizes = [
            file.stat().st_size
            for file in Path(workspace.export_path("rows")).glob("*.csv")
        ]
        assert max(sizes) <= 64 * 2**20
        assert len(sizes) == 2
        lengths = exported_df.select("id", length("text")).collect()
        assert_same_rows(lengths, [(row_id, 100_002) for row_id in range(800)])

    def test_empty_export_preserves_header(self, spark, workspace):
        empty_df = spark.range(0).withColumn("device.browser", lit("Firefox"))
        assert workspace.save_export("rows", empty_df).count() == 0
        assert read_csv(spark, workspace.export_path("rows")).columns == [
            "id",
            "device.browser",
        ]

    def test_types_are_inferred_or_specified_by_column_name(self, spark, tmp_path):
        (tmp_path / "rows.csv").write_text("id,x,y\n007,1.5,n/a\n")
        inferred_df = read_csv(spark, str(tmp_path))
        assert inferred_df.dtypes == [("id", "int"), ("x", "double"), ("y", "string")]
        typed_df = read_csv_columns(
            spark, str(tmp_path), {"y": "double", "id": "string"}
        )
        assert typed_df.collect() == [(None, "007")]


class TestSessionStore:
    def test_redelivery_overwrites_only_target_date_partition(
        self, spark, awkward_dir, tmp_path
    ):
        sessions_df = read_sessions(spark, awkward_dir)
        store = SessionStore(spark, str(tmp_path))
        store.deliver(sessions_df)
        assert_same_rows(store.read().collect(), sessions_df.collect())

        other_date_files = list_parquet_files(tmp_path) - list_parquet_files(
            tmp_path / "date=20170801"
        )
        replacement_df = create_sessions_df(
            spark, [session(date="20170801", pageviews=99)]
        )
        store.deliver(replacement_df, replacing=["20170801"])
        expected_df = sessions_df.filter("date != '20170801'").union(replacement_df)
        assert_same_rows(store.read().collect(), expected_df.collect())
        assert other_date_files < list_parquet_files(tmp_path)

    def test_late_arriving_rows_are_appended_idempotently(
        self, spark, medium_dir, tmp_path
    ):
        rows = pq.read_table(f"{medium_dir}/web_sessions.parquet").to_pylist()
        midpoint = len(rows) // 2
        folder = str(tmp_path / "store")
        first_dir = append_input_file(
            tmp_path / "first", "web_sessions", rows[:midpoint]
        )
        second_dir = append_input_file(
            tmp_path / "second", "web_sessions", rows[midpoint:]
        )
        for input_dir in (first_dir, second_dir, first_dir):
            daily_df = plans.store_sessions_by_day(spark, input_dir, folder=folder)
        daily_counts = dict(daily_df.select("date", "sessions").collect())
        assert daily_counts == Counter(row["date"] for row in rows)

    def test_jobs_prune_partitions_outside_period(self, spark, awkward_dir, tmp_path):
        folder = tmp_path / "web_sessions.parquet"
        SessionStore(spark, str(folder)).deliver(read_sessions(spark, awkward_dir))
        # Deliberately corrupt this partition so that any job reading it fails.
        for file in list_parquet_files(folder / "date=20170731"):
            file.write_bytes(b"not Parquet")
        report_df = plans.traffic_day_report_job(spark, str(tmp_path))
        assert "PartitionFilters" in physical_plan(report_df)
        expected_df = plans.traffic_day_report_job(spark, awkward_dir)
        assert_same_rows(report_df.collect(), expected_df.collect())


class TestChunks:
    @pytest.fixture
    def chunks(self, spark, tmp_path):
        return ChunkDirectory(
            spark, str(tmp_path / "chunks"), TWO_WEEK_PERIOD, chunk_days=7
        )

    @pytest.fixture
    def days(self, spark):
        dates = ["20170630", "20170701", "20170707", "20170708", "20170715", "20170716"]
        return create_local_dataframe(
            spark, [(date, "old") for date in dates], "date string, version string"
        )

    def test_chunks_are_numbered_from_period_start(self, chunks, days):
        chunks.write(days)
        chunks.write(days)
        expected = [("20170701", 1), ("20170707", 1), ("20170708", 2), ("20170715", 3)]
        assert_same_rows(chunks.read().select("date", "chunk").collect(), expected)

    def test_partial_overwrite_preserves_other_chunks(self, chunks, days):
        chunks.write(days)
        updated_df = days.filter("date != '20170715'").withColumn("version", lit("new"))
        chunks.write(updated_df, only={2, 3})
        stored_rows = chunks.read().select("chunk", "version").collect()
        assert_same_rows(stored_rows, [(1, "old"), (1, "old"), (2, "new")])

    def test_failed_write_preserves_existing_data(self, chunks, days):
        chunks.write(days)
        original_rows = chunks.read().collect()
        failing_expr = when(col("date") < "20170715", "new").otherwise(
            raise_error("lost")
        )
        with pytest.raises(PySparkException):
            chunks.write(days.repartition(3).withColumn("version", failing_expr))
        assert_same_rows(chunks.read().collect(), original_rows)

    def test_rejects_incompatible_chunk_numbering(self, spark, chunks, days):
        chunks.write(days)
        with pytest.raises(ValueError, match="numbered by"):
            ChunkDirectory(spark, chunks.folder, TWO_WEEK_PERIOD, chunk_days=1).write(
                days
            )

    def test_read_without_chunks_raises_unless_empty_is_allowed(self, chunks, days):
        with pytest.raises(FileNotFoundError):
            chunks.read()
        chunks.write(days.filter("false"))
        with pytest.raises(FileNotFoundError):
            chunks.read()
        assert chunks.read(may_be_empty=True).isEmpty()

    @pytest.mark.parametrize("stop", ["20170707", "20170710"])
    def test_interrupted_backfill_resumes_with_missing_chunks(
        self, spark, tmp_path, stop
    ):
        rows = [session(visit=day, date=f"201707{day:02}") for day in range(1, 16)]
        data_dir = append_input_file(tmp_path, "web_sessions", rows)
        folder = str(tmp_path / "chunks")
        partial_period = Period("20170701", stop)
        plans.weekly_extract_job(spark, data_dir, period=partial_period, folder=folder)
        first_week_files = list_parquet_files(f"{folder}/chunk=1")
        for _ in range(2):
            resumed_df = plans.weekly_extract_job(
                spark, data_dir, period=TWO_WEEK_PERIOD, folder=folder, resume=True
            )
            assert sorted(resumed_df.select("chunk", "sessions").collect()) == [
                (1, 7),
                (2, 7),
                (3, 1),
            ]
            assert first_week_files < list_parquet_files(folder)
        assert dict(spark.read.parquet(folder).dtypes)["date"] == "date"

    def test_chunk_date_filter_is_pushed_down(self, spark, chunks, small_dir):
        plan = physical_plan(
            read_sessions(spark, small_dir).filter(chunks.covers({2, 3}))
        )
        assert (
            "GreaterThanOrEqual(date,20170708), LessThanOrEqual(date,20170715)" in plan
        )

    def test_partition_schemas_are_merged_by_column_name(self, spark, tmp_path):
        rows = [(1, 5, None), (1, None, None), (2, None, "b"), (3, 6, "c")]
        df = create_local_dataframe(spark, rows, "day int, a int, b string").withColumn(
            "id", lit(0)
        )
        overwrite_partitions_without_null_columns(df, str(tmp_path), "day", ["a", "b"])
        assert spark.read.parquet(str(tmp_path / "day=1")).columns == ["a", "id"]
        for schema in (None, df.schema):
            merged_df = read_partitions(spark, str(tmp_path), schema)
            assert_same_rows(merged_df.select("day", "a", "b").collect(), rows)
