"""Encode raw categorical and nullable numeric columns as model feature vectors."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import FeatureHasher, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_arrays,
    sequence,
    unwrap_udt,
)

from visitloom.functions.arithmetic import to_finite_double, map_values, zero_if_null
from visitloom.operators.codes import NULL_CODE, CodeBook
from visitloom.operators.columns import require_columns
from visitloom.operators.scaling import Moments, measure, z_score
from visitloom.runtime import run_concurrently, create_local_dataframe
from visitloom.sources.folders import read_json, write_json

VECTOR_COL = "_inputs"

HASHED_WIDTH = 32

# Pseudo-count that smooths each category's label mean toward the global mean.
_PRIOR_ROWS = 20


class CategoryEncoding(StrEnum):
    """Encoding of categorical features, which follow the numeric features in the vector."""

    INDICATORS = "indicators"
    """One-hot encoding with null as its own category, for linear models and k-means."""

    EFFECTS = "effects"
    """Target encoding with one entry per column regardless of cardinality, for tree models."""

    HASHED = "hashed"
    """Feature hashing into a fixed number of shared buckets, for neural networks."""


@dataclass(frozen=True)
class Features:
    """A model's input columns. ``standardize`` converts numeric features to z-scores."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    standardize: bool = False

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def keeping(self, names: Collection[str]) -> Features:
        return replace(
            self,
            numeric=[name for name in self.numeric if name in names],
            categorical=[name for name in self.categorical if name in names],
        )


@dataclass(frozen=True)
class InputEncoder:
    """Encodes rows as feature vectors using statistics from the training data.

    Missing numeric values are imputed with the training mean. Unseen categories have no effect.
    """

    features: Features
    label: str | None
    moments: Mapping[str, Moments]
    codes: CodeBook

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: Features,
        label: str | None = None,
        weight_col: str | None = None,
    ) -> InputEncoder:
        """Compute numeric moments and category vocabularies.

        Only ``CategoryEncoding.EFFECTS`` requires ``label``. ``weight_col`` names a column holding
        the number of examples each row represents.
        """
        label_cols = [label] if label else []
        require_columns(df, [*features.names, *label_cols])
        moments, codes = run_concurrently(
            df.sparkSession,
            lambda: measure(df, [*features.numeric, *label_cols], weight_col),
            lambda: CodeBook.learn(df, features.categorical, label, weight_col),
        )
        return cls(features, label, moments, codes)

    def standardizing(self) -> InputEncoder:
        return replace(self, features=replace(self.features, standardize=True))

    def scaled_after_filling(self) -> InputEncoder:
        """Include imputed values in the moments so standardized features have equal variance."""
        imputed = {
            name: stats.filled_with(stats.mean) for name, stats in self.moments.items()
        }
        return replace(self, moments=imputed)

    @property
    def spark(self) -> SparkSession:
        return self.codes.spark

    @property
    def label_moments(self) -> Moments:
        return self.moments[self.label]

    def with_vectors(self, df: DataFrame, layout: CategoryEncoding) -> DataFrame:
        """Add the feature vector column ``VECTOR_COL``."""
        categorical = self.features.categorical
        if not categorical:
            return df.select("*", _dense_vector(self.numbers, VECTOR_COL))
        if layout is CategoryEncoding.EFFECTS:
            return self._with_effect_vectors(df)
        if layout is CategoryEncoding.HASHED:
            encoded_cols = ["_hashed"]
            encoded_df = with_hashed_categories(
                df, categorical, HASHED_WIDTH, *encoded_cols
            )
        else:
            encoded_cols = [f"_{name}_indicators" for name in categorical]
            encoded_df = self._with_indicators(df, encoded_cols)
        assembler = VectorAssembler(
            inputCols=["_numbers", *encoded_cols], outputCol=VECTOR_COL
        )
        assembled_df = assembler.transform(
            encoded_df.select("*", _dense_vector(self.numbers, "_numbers"))
        )
        return assembled_df.select(
            *df.columns,
            _with_vector_size(col(VECTOR_COL), VECTOR_COL, self.width(layout)),
        )

    @cached_property
    def numbers(self) -> list[Column]:
        """Column expressions for the numeric features."""
        return [self._number(name) for name in self.features.numeric]

    def width(self, layout: CategoryEncoding) -> int:
        """Return the feature vector size for the given encoding."""
        num_numeric = len(self.features.numeric)
        categorical = self.features.categorical
        if layout is CategoryEncoding.INDICATORS:
            return num_numeric + sum(map(self._indicator_count, categorical))
        if layout is CategoryEncoding.HASHED and categorical:
            return num_numeric + HASHED_WIDTH
        return num_numeric + len(categorical)

    def indicator_positions(self) -> DataFrame:
        """Map each ``position`` of the one-hot vector to its ``feature`` and ``category``."""
        numeric = self.features.numeric
        categorical = self.features.categorical
        numeric_df = create_local_dataframe(
            self.spark,
            [(position, name, None) for position, name in enumerate(numeric)],
            "position bigint, feature string, category string",
        )
        if not categorical:
            return numeric_df
        offsets = accumulate(
            map(self._indicator_count, categorical), initial=len(numeric)
        )
        position = (
            map_values("column_name", dict(zip(categorical, offsets)))
            + col("code")
            - NULL_CODE
        )
        categories_df = self.codes.entries.filter(position.isNotNull())
        return numeric_df.union(categories_df.select(position, "column_name", "value"))

    def _number(self, name: str) -> Column:
        moments = self.moments[name]
        if self.features.standardize:
            return zero_if_null(z_score(name, moments))
        return coalesce(to_finite_double(name), lit(moments.mean or 0.0))

    def _with_effect_vectors(self, df: DataFrame) -> DataFrame:
        centered_sum = col("label_sum") - col("row_count") * self.label_moments.mean
        effect = centered_sum / (col("row_count") + _PRIOR_ROWS)
        joined_df, elements = df, list(self.numbers)
        for name in self.features.categorical:
            joined_df = self.codes.lookup(
                name, effect.alias(f"_{name}_effect")
            ).attach_to(joined_df)
            elements.append(zero_if_null(f"_{name}_effect"))
        return joined_df.select(*df.columns, _dense_vector(elements, VECTOR_COL))

    def _indicator_count(self, name: str) -> int:
        return self.codes.vocabularies[name].size + 1

    def _with_indicators(self, df: DataFrame, output_cols: list[str]) -> DataFrame:
        """One-hot encode with null at index 0. Unseen values get the last index, which is dropped."""
        joined_df, indices = df, {}
        for name in self.features.categorical:
            index_col = f"_{name}_index"
            unseen_index = self._indicator_count(name)
            lookup = self.codes.lookup(name, (col("code") - NULL_CODE).alias(index_col))
            joined_df = lookup.attach_to(joined_df)
            indices[index_col] = as_nominal(
                coalesce(index_col, lit(unseen_index)), index_col, unseen_index + 1
            )
        indexed_df = joined_df.select(*df.columns, *indices.values())
        encoder = OneHotEncoder(inputCols=list(indices), outputCols=output_cols)
        return encoder.fit(indexed_df).transform(indexed_df)

    def save(self, path: str) -> None:
        self.codes.save(f"{path}/codes")
        moments = {name: asdict(stats) for name, stats in self.moments.items()}
        metadata = {
            "features": asdict(self.features),
            "label": self.label,
            "moments": moments,
        }
        write_json(self.spark, f"{path}/inputs.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> InputEncoder:
        metadata = read_json(spark, f"{path}/inputs.json")
        features = Features(**metadata["features"])
        moments = {
            name: Moments(**stats) for name, stats in metadata["moments"].items()
        }
        return cls(
            features, metadata["label"], moments, CodeBook.load(spark, f"{path}/codes")
        )


def _dense_vector(elements: Sequence[Column], name: str) -> Column:
    return _with_vector_size(
        array_to_vector(array(*elements).cast("array<double>")), name, len(elements)
    )


def _with_vector_size(vector: Column, name: str, size: int) -> Column:
    """Set size-only metadata, as MLlib's per-attribute names would add overhead to every task."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def as_nominal(index: Column, name: str, cardinality: int) -> Column:
    """Record an index column's cardinality in its metadata so MLlib does not scan the data."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    return index.cast("double").alias(name, metadata=metadata)


def with_hashed_categories(
    df: DataFrame, columns: Sequence[str], num_features: int, output_col: str
) -> DataFrame:
    """Add a hashed feature vector. Each bucket index depends only on the column name and value."""
    hasher = FeatureHasher(
        inputCols=list(columns),
        categoricalCols=list(columns),
        numFeatures=num_features,
        outputCol=output_col,
    )
    return hasher.transform(df)


def nonzero_entries(vector_col: str) -> Column:
    """Return a map of index to nonzero value, in index order, without densifying the vector."""
    unwrapped = unwrap_udt(vector_col)
    indices = coalesce(
        unwrapped["indices"], sequence(lit(0), F.size(unwrapped["values"]) - 1)
    )
    return map_filter(
        map_from_arrays(indices, unwrapped["values"]), lambda _, value: value != 0
    )
