"""Check general-purpose operators against plain Python, mostly using the large-data plans."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.helpers import assert_same_rows, physical_plan, session, create_sessions_df
from visitloom.operators import columns, sampling
from visitloom.operators.cleaning import Cleaner, standardize_within
from visitloom.operators.codes import CodeBook
from visitloom.operators.correlation import find_correlated_pairs
from visitloom.operators.discovery import discover_fields
from visitloom.operators.imputation import fill_missing, means, medians, modes
from visitloom.operators.joins import LookupTable
from visitloom.operators.nested import flatten_records
from visitloom.operators.ordering import count_transitions, with_running_totals
from visitloom.operators.quantiles import exact_quantiles, with_quantile_segments
from visitloom.operators.scaling import measure, with_z_scores
from visitloom.runtime import create_local_dataframe


@pytest.mark.usefixtures("as_if_large")
class TestOrdering:
    def test_running_totals_carry_across_blocks(self, spark):
        groups = {"large": range(600), None: range(250), "a": range(3), "z": range(1)}
        rows = [
            (key, pos, pos % 7)
            for key, positions in groups.items()
            for pos in positions
        ]
        df = create_local_dataframe(spark, rows, "key string, place int, amount int")
        expected = []
        for key, positions in groups.items():
            amounts = [pos % 7 for pos in reversed(positions)]
            totals = zip(reversed(positions), amounts, accumulate(amounts))
            expected += [(key, *row, sum(amounts)) for row in totals]
        result_df = with_running_totals(df, ["key"], [desc("place")], ["amount"])
        assert_same_rows(result_df.collect(), expected)

    def test_single_group_is_distributed_across_partitions(self, spark):
        df = spark.range(8000).withColumns({"key": lit("only"), "one": lit(1)})
        partitions = with_running_totals(df, ["key"], ["id"], ["one"]).groupBy(
            spark_partition_id()
        )
        assert (
            max(row[1] for row in partitions.agg(F.count("one_so_far")).collect())
            < 4000
        )

    def test_counts_transitions_across_blocks_and_between_duplicates(self, spark):
        rng = random.Random(4)
        rows = [
            (
                rng.choice([1, 1, 1, 2, None]),
                rng.randrange(40),
                rng.choice([*"abc", None]),
            )
            for _ in range(900)
        ]
        sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, row[1], row[2] or ""))
        expected = Counter(
            (a[2], b[2]) for a, b in pairwise(sorted_rows) if a[0] == b[0] and b[2]
        )
        df = create_local_dataframe(spark, rows, "visit int, step int, page string")
        actual = count_transitions(df, ["visit"], ["step"], "page").collect()
        assert {row[:2]: row[2] for row in actual} == expected

    def test_quantiles_match_numpy(self, spark):
        rng = random.Random(3)
        groups = {
            n: [rng.randint(-9, 40) / 2 for _ in range(n)] for n in (1, 2, 7, 900)
        }
        rows = [
            (size, value)
            for size in groups
            for value in [*groups[size], None, math.nan]
        ]
        df = create_local_dataframe(spark, [*rows, (0, None)], "size int, value double")
        probabilities = [
            Fraction(0),
            Fraction(1, 3),
            Fraction(1, 2),
            Fraction(3, 4),
            Fraction(1),
        ]
        actual = exact_quantiles(df, ["value"], probabilities, ["size"]).collect()
        assert {row.size for row in actual} == set(groups)
        for row in actual:
            expected = np.quantile(groups[row.size], list(map(float, probabilities)))
            assert row.quantiles == pytest.approx(expected)

    def test_quantile_segments_handle_duplicate_bin_edges(self, spark):
        df = create_local_dataframe(spark, [(0,)] * 9 + [(5,)], "revenue int")
        segmented_df = with_quantile_segments(df, {"segment": (col("revenue"), "ABCD")})
        assert Counter(segmented_df.collect()) == {(0, "A"): 9, (5, "D"): 1}


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        key = when(col("id") % 3 == 0, "hot").when(
            col("id") > 9, col("id").cast("string")
        )
        return spark.range(3000, numPartitions=16).select(key.alias("key"))

    @pytest.fixture
    def lookup(self, spark):
        names = [("hot", "H"), (None, "null"), ("10", "ten"), ("unused", "U")]
        return LookupTable.of(
            create_local_dataframe(spark, names, "key string, name string"), ["key"]
        )

    def test_small_lookup_uses_broadcast_join(self, rows, lookup):
        joined_df = lookup.attach_to(rows)
        assert "BroadcastHashJoin" in physical_plan(joined_df)
        name_counts = Counter(row.name for row in joined_df.collect())
        assert name_counts == {"H": 1000, "null": 6, "ten": 1, None: 1993}

    def test_large_lookup_uses_shuffle_join_and_splits_skewed_keys(
        self, rows, lookup, as_if_large
    ):
        joined_df = lookup.attach_to(rows)
        assert "SortMergeJoin" in physical_plan(joined_df)
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
        assert Counter(row.name for row in actual) == {
            "H": 1000,
            "null": 6,
            "ten": 1,
            None: 1993,
        }
        assert (
            max(Counter(row.task for row in actual if row.name == "H").values()) < 500
        )


class TestCleaning:
    @pytest.fixture
    def rows(self, spark):
        values = [
            (1.0, "b"),
            (2.0, "b"),
            (3.0, "B"),
            (10.0, "B"),
            (None, None),
            (math.nan, None),
        ]
        return create_local_dataframe(
            spark, values, "x double, text string"
        ).withColumns(
            {
                "constant": lit(0.1),
                "no_number": lit(None).cast("long"),
                "no_text": lit(None).cast("string"),
            }
        )

    def test_imputes_missing_values(self, rows):
        assert medians(rows, ["x", "no_number"]) == {"x": 2.5, "no_number": None}
        assert means(rows, ["x", "no_number"]) == {"x": 4.0, "no_number": None}
        assert modes(rows, ["text", "no_text"]) == {"text": "B", "no_text": None}
        imputed_df = fill_missing(rows, {"x": 2.5})
        assert [row.x for row in imputed_df.collect()] == [1, 2, 3, 10, 2.5, 2.5]

    def test_computes_imputed_moments_without_second_pass(self, rows):
        moments = measure(rows, ["x"])["x"].filled_with(2.5)
        values = np.array([1, 2, 3, 10, 2.5, 2.5])
        assert (moments.mean, moments.variance) == pytest.approx(
            (values.mean(), values.var())
        )

    def test_constant_column_has_null_z_score_across_partitions(self, spark):
        df = spark.range(1000, numPartitions=7).select(lit(0.1).alias("x"))
        assert with_z_scores(df, z="x").where("z IS NOT NULL").isEmpty()

    def test_loaded_cleaner_applies_fitted_parameters_to_new_rows(
        self, spark, rows, tmp_path
    ):
        cleaner = Cleaner.learn(
            rows, ["x", "constant", "no_number"], ["text", "no_text"]
        )
        cleaner.save(str(tmp_path))
        new_rows = [
            (None, None, 9.0, 9, "z"),
            (3.5, "b", None, None, None),
            (0.0, "c", 0.0, 0, ""),
        ]
        loaded_cleaner = Cleaner.load(spark, str(tmp_path))
        cleaned_df = loaded_cleaner.clean(spark.createDataFrame(new_rows, rows.columns))
        stddev = np.std([1, 2, 3, 10, 2.5, 2.5])
        expected = [(-1 / stddev, 0), (0.0, 1), (-3.5 / stddev, -1)]
        assert_same_rows(
            cleaned_df.collect(), [(*row, 0.0, 0.0, -1) for row in expected]
        )

    def test_category_codes_are_contiguous_in_code_point_order(
        self, spark, as_if_large
    ):
        values = [*map(str, range(300)), "", " ", "Z", "a", "é", "Ａ", "\U0001f6d2"]
        df = create_local_dataframe(
            spark, [(v, v) for v in [*values, None] * 2], "a string, b string"
        )
        expected = {
            None: -1,
            **{value: code for code, value in enumerate(sorted(values))},
        }
        encoded = CodeBook.learn(df, ["b"]).encode(df).collect()
        assert_same_rows(encoded, list(expected.items()) * 2)

    def test_standardizes_within_groups(self, spark):
        values = [
            (None, 1),
            (None, 3),
            (None, None),
            ("one", 5),
            ("one", None),
            ("none", None),
        ]
        df = create_local_dataframe(spark, values, "day string, x long")
        scaled_df = standardize_within(df, ["day"], ["x"])
        z_score = math.sqrt(1.5)
        expected = [-z_score, z_score, 0.0, 0.0, 0.0, None]
        assert_same_rows(
            scaled_df.collect(), [(day, x) for (day, _), x in zip(values, expected)]
        )


class TestColumns:
    def test_error_lists_missing_columns(self, spark):
        with pytest.raises(ValueError, match="date, country"):
            columns.require_columns(spark.range(1), ["id", "date", "country"])

    def test_downcasts_only_integer_columns_within_int_range(self, spark):
        values = [
            (-(2**31), -(2**31) - 1, 0, "1", None, []),
            (2**31 - 1, 0, 2**31, "2", None, [1]),
        ]
        schema = (
            "fits long, low long, high long, digits string, empty long, list array<int>"
        )
        df = create_local_dataframe(spark, values, schema)
        compacted_df = columns.compact(df, columns.choose_compaction(df))
        assert [dtype for _, dtype in compacted_df.dtypes] == [
            "int",
            "bigint",
            "bigint",
            "string",
        ]
        assert compacted_df.collect() == [row[:4] for row in values]

    def test_flatten_records_handles_structs_json_and_missing_columns(self, spark):
        df = create_sessions_df(spark, [session(pageviews=3)]).drop(
            "trafficSource", "geoNetwork"
        )
        row = flatten_records(
            df.withColumn("device", lit('{"deviceCategory": "tv"}'))
        ).first()
        assert (row.totals_pageviews, row.device_deviceCategory) == (3, "tv")
        assert "geoNetwork_country" not in row

    def test_discovery_handles_nesting_duplicate_keys_and_empty_objects(self, spark):
        texts = [
            '{"a": {"b": {"c": null}}, "A": [], "none": {}}',
            '{"\\u0061": {"b": {"c": 1}}}',
            '{"a.b.c": 1, "a": {"b": {"c": null}}}',
            '{"A": 1, "A": 2}',
        ]
        rows = [(f"2017010{day}", text) for day, text in enumerate(texts, start=1)]
        actual = discover_fields(
            create_local_dataframe(spark, rows, "date string, r string"), ["r"]
        ).collect()
        assert_same_rows(
            [(*row[:3], row.first_date.day, row.last_date.day) for row in actual],
            [("r_a.b.c", 3, 2, 1, 3), ("r_A", 2, 2, 1, 4)],
        )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=600)
    pdf = pd.DataFrame({"a": base + 1e9, "b": rng.normal(-base), "constant": 0.3})
    pdf["gappy"] = np.where(base > 0, base**2, np.nan)
    pdf["flat_where_gappy"] = np.where(base > 0, 0.7, base)
    df = spark.createDataFrame(pdf).repartition(5)
    actual = {
        row[:2]: row[2:] for row in find_correlated_pairs(df, df.columns, 0.0).collect()
    }
    assert len(actual) == 5
    for (a, b), (correlation, count) in actual.items():
        assert correlation == pytest.approx(pdf[a].corr(pdf[b]))
        assert count == len(pdf[[a, b]].dropna())


class TestSampling:
    def test_stratum_sample_sizes_round_half_to_even(self, spark, as_if_large):
        sizes = {4: 0, 5: 0, 6: 1, 15: 2, 25: 2, 35: 4, 999: 100}
        df = create_local_dataframe(
            spark, [(n, i // 2) for n in sizes for i in range(n)], "size int, x int"
        )
        sample = sampling.stratified_sample(df, ["size"], 0.1).collect()
        assert Counter(row.size for row in sample) == Counter(sizes)
        assert Counter(sample) <= Counter(df.collect())

    def test_sample_depends_on_seed_but_not_row_order_or_partitioning(self, spark):
        df = spark.range(500).select(lit(1).alias("day"), (col("id") % 400).alias("x"))
        baseline, shuffled, reseeded = (
            sorted(sampling.stratified_sample(input_df, ["day"], 0.1, seed).collect())
            for input_df, seed in [
                (df, 1),
                (df.orderBy(desc("x")).repartition(3), 1),
                (df, 2),
            ]
        )
        assert baseline == shuffled != reseeded

    def test_sampling_probability_is_uniform_including_duplicates(self, spark):
        values = [None, 1, 1, 2, 2, 2, 2, 2, 3, 4]
        df = create_local_dataframe(
            spark, product(range(2000), values), "day int, x int"
        )
        counts = Counter(
            row.x for row in sampling.stratified_sample(df, ["day"], 0.3).collect()
        )
        for value, frequency in Counter(values).items():
            assert counts[value] / (2000 * frequency) == pytest.approx(0.3, abs=0.04)

    def test_repeat_rows_distributes_large_counts_across_partitions(self, spark):
        df = create_local_dataframe(
            spark, [(0,), (1,), (10_000,), (45_001,)], "times int"
        )
        repeated_df = sampling.repeat_rows(df, col("times"), 4)
        actual = repeated_df.withColumn("task", spark_partition_id()).collect()
        assert Counter(row.times for row in actual) == {
            n: n for n in (1, 10_000, 45_001)
        }
        assert len({row.task for row in actual if row.times == 45_001}) == 4

    def test_single_class_has_weight_one(self, spark):
        df = spark.range(3).select(lit(0).alias("label"))
        assert sampling.with_class_weights(df, "label").collect() == [(0, 1.0)] * 3
