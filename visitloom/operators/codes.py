"""Label encoding of strings as dense integers, stored in a table to scale to billions of values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from visitloom.functions.arithmetic import flag
from visitloom.operators.joins import LookupTable, row_bytes
from visitloom.operators.ordering import with_running_totals
from visitloom.runtime import materialize, create_local_dataframe
from visitloom.sources.folders import read_json, write_json

NULL_CODE = -1


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``row_count`` per ``column_name`` and ``value``, plus ``label_sum`` if given a label.

    ``weight_col`` names an optional column of frequency weights.
    """
    weight = col(weight_col) if weight_col else lit(1)
    agg_exprs = [F.sum(weight).alias("row_count")]
    if label_col:
        agg_exprs.append(F.sum(col(label_col) * weight).alias("label_sum"))
    id_cols = [name for name in (label_col, weight_col) if name]
    unpivoted_df = df.unpivot(id_cols, list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(*agg_exprs)


def most_frequent_value() -> Column:
    """Aggregate value counts to the mode, ignoring nulls and breaking ties by code-point order."""
    sort_key = struct(-col("row_count"), "value")
    return F.min(when(col("value").isNotNull(), sort_key))["value"]


@dataclass(frozen=True)
class Vocabulary:
    """Summary statistics for one encoded column. ``size`` counts its distinct non-null values."""

    size: int = 0
    size_bytes: int = 0
    most_frequent: str | None = None

    @property
    def code_type(self) -> str:
        return "int" if self.size < 2**31 else "bigint"


@dataclass(frozen=True)
class CodeBook:
    """Zero-based codes for each column's values, in code-point order. Null maps to ``NULL_CODE``.

    ``entries`` holds the value counts with an additional ``code`` column.
    """

    entries: DataFrame
    vocabularies: Mapping[str, Vocabulary]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label_col: str | None = None,
        weight_col: str | None = None,
    ) -> CodeBook:
        """Assign codes to each column's values and, if given, sum ``label_col`` per value."""
        if not columns:
            return cls._empty(df.sparkSession)
        counts_df = value_counts(df, columns, label_col, weight_col)
        has_value = col("value").isNotNull()
        ranked_df = with_running_totals(
            counts_df.withColumn("values", flag(has_value)),
            ["column_name"],
            ["value"],
            ["values"],
        )
        code = when(has_value, col("values_so_far") - 1).otherwise(NULL_CODE)
        entries_df = materialize(
            ranked_df.select(*counts_df.columns, code.alias("code"))
        )
        summaries_df = entries_df.groupBy("column_name").agg(
            count("value"), F.sum(row_bytes(entries_df.schema)), most_frequent_value()
        )
        vocabularies = {
            name: Vocabulary(*summary) for name, *summary in summaries_df.collect()
        }
        return cls(
            entries_df, {name: vocabularies.get(name, Vocabulary()) for name in columns}
        )

    @classmethod
    def _empty(cls, spark: SparkSession) -> CodeBook:
        schema = "column_name string, value string, row_count bigint, code bigint"
        return cls(create_local_dataframe(spark, [], schema), {})

    @property
    def spark(self) -> SparkSession:
        return self.entries.sparkSession

    @property
    def modes(self) -> dict[str, str | None]:
        return {
            name: vocabulary.most_frequent
            for name, vocabulary in self.vocabularies.items()
        }

    def lookup(self, column: str, *value_cols: Column) -> LookupTable:
        """Build a lookup table of ``value_cols`` for one column, with that column as join key."""
        entries_df = self.entries.filter(col("column_name") == column)
        lookup_df = entries_df.select(col("value").alias(column), *value_cols)
        return LookupTable(lookup_df, [column], self.vocabularies[column].size_bytes)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace values with their codes. Unseen values map to ``NULL_CODE``."""
        for column, vocabulary in self.vocabularies.items():
            joined_df = self.lookup(column, col("code").alias("_code")).attach_to(df)
            code = coalesce("_code", lit(NULL_CODE)).cast(vocabulary.code_type)
            df = joined_df.withColumn(column, code).drop("_code")
        return df

    def save(self, path: str) -> None:
        self.entries.write.mode("overwrite").parquet(f"{path}/entries")
        summaries = {
            name: asdict(vocabulary) for name, vocabulary in self.vocabularies.items()
        }
        write_json(self.spark, f"{path}/vocabularies.json", summaries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CodeBook:
        summaries = read_json(spark, f"{path}/vocabularies.json")
        vocabularies = {
            name: Vocabulary(**summary) for name, summary in summaries.items()
        }
        return cls(spark.read.parquet(f"{path}/entries"), vocabularies)
