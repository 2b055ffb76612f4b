"""Imputation, scaling and encoding for the columns of a flat table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, first, stddev_pop, struct, when

from visitloom.functions.arithmetic import to_finite_double
from visitloom.operators.codes import CodeBook
from visitloom.operators.imputation import FillValue, fill_missing, medians
from visitloom.operators.joins import LookupTable
from visitloom.operators.quantiles import HALF, exact_quantiles
from visitloom.operators.scaling import Moments, measure, standardized
from visitloom.runtime import run_concurrently
from visitloom.sources.folders import read_json, write_json


@dataclass(frozen=True)
class Cleaner:
    """Fill values, scaling statistics and category codes, fitted once and applied consistently.

    Numeric columns are imputed with the median and standardised. String columns are imputed with
    the mode and label-encoded.
    """

    fills: Mapping[str, FillValue]
    scales: Mapping[str, Moments]
    codes: CodeBook

    @classmethod
    def learn(
        cls, df: DataFrame, numeric: Sequence[str], text: Sequence[str]
    ) -> Cleaner:
        """Fit a cleaner on the given numeric and string columns."""
        fill_values, moments, codes = run_concurrently(
            df.sparkSession,
            lambda: medians(df, numeric),
            lambda: measure(df, numeric),
            lambda: CodeBook.learn(df, text),
        )
        scales = {
            name: moments[name].filled_with(fill_values[name]) for name in numeric
        }
        return cls(fill_values | codes.modes, scales, codes)

    def clean(self, df: DataFrame) -> DataFrame:
        """Impute, scale and encode a DataFrame. Each row is transformed independently."""
        scaled_cols = {
            name: standardized(name, moments) for name, moments in self.scales.items()
        }
        return self.codes.encode(fill_missing(df, self.fills).withColumns(scaled_cols))

    def save(self, path: str) -> None:
        self.codes.save(f"{path}/codes")
        scales = {name: asdict(moments) for name, moments in self.scales.items()}
        metadata = {"fills": self.fills, "scales": scales}
        write_json(self.codes.spark, f"{path}/cleaner.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Cleaner:
        metadata = read_json(spark, f"{path}/cleaner.json")
        scales = {
            name: Moments(**moments) for name, moments in metadata["scales"].items()
        }
        return cls(metadata["fills"], scales, CodeBook.load(spark, f"{path}/codes"))


def standardize_within(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Impute missing values with the group median, then standardise within each group.

    The result is 0 for constant groups and null for groups with no values.
    """
    medians_df = (
        exact_quantiles(df, columns, [HALF], group_cols)
        .groupBy(*group_cols)
        .pivot("column_name", list(columns))
        .agg(first(col("quantiles")[0]))
        .select(*group_cols, struct(*columns).alias("_median"))
    )
    imputed_df = (
        LookupTable.of(medians_df, group_cols)
        .attach_to(df)
        .withColumns(
            {
                name: coalesce(to_finite_double(name), f"_median.{name}")
                for name in columns
            }
        )
    )
    stats = struct(*[_mean_and_stddev(name).alias(name) for name in columns])
    stats_lookup = LookupTable.of(
        imputed_df.groupBy(*group_cols).agg(stats.alias("_scale")), group_cols
    )
    scaled_cols = {
        name: (col(name) - col(f"_scale.{name}.centre")) / col(f"_scale.{name}.spread")
        for name in columns
    }
    return (
        stats_lookup.attach_to(imputed_df)
        .withColumns(scaled_cols)
        .drop("_median", "_scale")
    )


def _mean_and_stddev(column: str) -> Column:
    has_variance = F.min(column) < F.max(column)
    return struct(
        when(has_variance, avg(column)).otherwise(F.min(column)).alias("centre"),
        when(has_variance, stddev_pop(column)).otherwise(1.0).alias("spread"),
    )
