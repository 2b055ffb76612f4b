"""Storage for a job's named tables, models and exports."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitloom.runtime import map_concurrently, get_checkpoint_dir
from visitloom.sources.csv_files import create_csv_writer, read_csv
from visitloom.sources.folders import qualify_path


@dataclass(frozen=True)
class Workspace:
    """Named outputs under one root directory. Reusing a name overwrites only that output.

    If ``database`` is set, tables are also registered in the Spark catalog for use from SQL.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create a workspace in the checkpoint directory, for runs that do not specify one."""
        return cls(spark, f"{get_checkpoint_dir(spark)}/visitloom-{uuid.uuid4().hex}")

    def table_path(self, name: str) -> str:
        return self._path("tables", name)

    def model_path(self, name: str) -> str:
        return self._path("models", name)

    def export_path(self, name: str) -> str:
        return self._path("exports", name)

    def progress_path(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return self._path("progress", name)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table, regardless of its previous schema, and read it back."""
        path = self.table_path(name)
        writer = df.write.mode("overwrite").format("parquet")
        if self.database:
            # The catalog would resolve a relative path against its own warehouse location.
            writer.saveAsTable(
                f"{self.database}.{name}", path=qualify_path(self.spark, path)
            )
        else:
            writer.save(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Save independent tables concurrently."""
        saved_tables = map_concurrently(
            self.spark, lambda name: self.save_table(name, tables[name]), tables
        )
        return dict(zip(tables, saved_tables, strict=True))

    def save_export(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a CSV export and read it back."""
        create_csv_writer(df).mode("overwrite").save(self.export_path(name))
        return read_csv(self.spark, self.export_path(name), df.schema)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def _path(self, subdir: str, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(
                f"A name consists of letters, digits and underscores, unlike {name!r}"
            )
        return f"{self.root}/{subdir}/{name}"
