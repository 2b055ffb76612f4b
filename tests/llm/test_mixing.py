"""Tests for source mixing against a sequential earliest-deadline-first reference scheduler."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, physical_plan
from visitloom.llm import mixing
from visitloom.llm.mixing import capped_weights, mix_sources
from visitloom.runtime import create_local_dataframe


def create_source_docs(spark, sizes):
    sources = list(Counter(sizes).elements())
    random.Random(0).shuffle(sources)
    return create_local_dataframe(
        spark, enumerate(sources), "doc_id long, source string"
    )


def earliest_deadline_first(weights, block_counts):
    period = sum(weights.values())
    emitted = Counter()
    schedule = []
    while True:
        released = [
            s for s in weights if emitted[s] * period // weights[s] <= len(schedule)
        ]
        source = min(
            released, key=lambda s: (-(-(emitted[s] + 1) * period // weights[s]), s)
        )
        if emitted[source] == block_counts[source]:
            return schedule
        emitted[source] += 1
        schedule.append(source)


def test_every_prefix_is_within_one_block_of_target_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_ROWS_PER_CELL", 20)
    # Scheduling by deadline alone would put the highest-weight source several blocks over target.
    weights = {"a": 17, "b": 3, **dict.fromkeys("cdefghijk", 1)}
    sizes = {"a": 400, "b": 31, **dict.fromkeys("cdefghijk", 20)}
    docs = create_source_docs(spark, sizes)
    mixed_df = mix_sources(docs, weights, block_rows=2)
    rows = mixed_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    assert len({(row.slot, row.place) for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)

    source_by_slot = {row.slot: row.source for row in rows if row.in_mix}
    schedule = [source_by_slot[slot] for slot in range(len(source_by_slot))]
    assert schedule == earliest_deadline_first(
        weights, {s: -(-n // 2) for s, n in sizes.items()}
    )
    for length in range(len(schedule) + 1):
        for source, weight in weights.items():
            assert (
                abs(schedule[:length].count(source) - Fraction(weight * length, 29)) < 1
            )

    assert_same_rows(
        mix_sources(docs.repartition(3), weights, block_rows=2).collect(), rows
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(mixed_df)
    )


def test_unlisted_sources_share_default_weight_and_edge_case_rows_are_preserved(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (None, "other"), (3, "off")]
    docs = create_local_dataframe(spark, rows, "doc_id long, source string")
    docs = docs.withColumns(
        {name: lit("mine") for name in ("slot", "_lane", "count", "share")}
    )
    weights = {"a": 0.3, None: 0.1, "off": 0, "absent": 0.6}
    mixed_rows = mix_sources(docs, weights, block_rows=1).collect()
    counts = Counter((row.source, row.target_weight) for row in mixed_rows)
    assert counts == {
        ("a", 0.75): 3,
        (None, 0.25): 1,
        ("other", 0.25): 1,
        ("off", None): 1,
    }
    assert sorted(row.slot for row in mixed_rows if row.in_mix) == [0, 1, 2, 3]
    assert {
        row[name] for row in mixed_rows for name in ("_lane", "count", "share")
    } == {"mine"}


def test_capped_weights_downsample_dominant_source_and_pool_small_sources(spark):
    small_sources = {f"tiny {n}": 1 for n in range(12)}
    docs = create_source_docs(
        spark, {"hot": 600, "b": 100, "c": 100, "d": 100, None: 3, **small_sources}
    )
    weights = capped_weights(docs, block_rows=1, cycle=128)
    assert weights == {"hot": 60, "b": 20, "c": 20, "d": 20, None: 3}


@pytest.mark.parametrize(
    "sizes",
    [
        {"hot": 40_000, "b": 9_001, "c": 7_003, "small": 23, "tiny": 2, None: 1},
        {None: 40_000, "b": 9_001, "c": 7_003, **{f"tiny {n}": 2 for n in range(30)}},
    ],
    ids=["a named source dominates", "null dominates"],
)
def test_multi_cycle_mix_drops_only_rows_above_cap(spark, sizes):
    docs = create_source_docs(spark, sizes)
    rows = mix_sources(docs, capped_weights(docs)).collect()
    mixed_counts = Counter(row.source for row in rows if row.in_mix)
    dominant, *others = sizes
    assert {source: mixed_counts[source] for source in others} == {
        s: sizes[s] for s in others
    }

    block_counts = [-(-size // 4) for size in sizes.values()]
    cap = round(
        math.exp(sum(n * math.log(n) for n in block_counts) / sum(block_counts))
    )
    assert cap * 4 <= mixed_counts[dominant] <= (cap + 1) * 4
    assert len({(row.slot, row.place) for row in rows}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_rejects_weights_exceeding_max_cycle_length(spark):
    with pytest.raises(ValueError, match="Round the weights"):
        mix_sources(create_source_docs(spark, {"a": 1, "b": 1}), {"a": 1 / 3, "b": 0.5})
