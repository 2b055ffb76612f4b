"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks. With weight w, block i is released at
slot floor(i / w) and due before slot ceil((i + 1) / w). Every slot takes the released block with
the earliest deadline. After any t slots, each source's block count differs from w * t by less than
one (Baruah, Cohen, Plaxton and Varvel, "Proportionate Progress", 1996).

With integer weights the schedule repeats with a period equal to their sum. One cycle is computed
and joined to the blocks, which avoids a sequential pass over the corpus. Only built-in DataFrame
functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from enum import Enum
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_size,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    get,
    isnull,
    least,
    lit,
    log,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from visitloom.llm.common.frames import (
    checkpoint_and_free_shuffles,
    unique_column_names,
)
from visitloom.llm.common.numbering import with_row_numbers
from visitloom.runtime import create_local_dataframe


class Source(Enum):
    """Sentinel weight key for rows with a null source, distinct from the catch-all key None."""

    NULL = "null"


Weights = Mapping[str | Source | None, int | float]

BLOCK_ROWS = 4

# Maximum cycle length. Allows weights in steps of 0.01% and bounds the size of all broadcasts.
MAX_CYCLE = 10_000

_ROWS_PER_CELL = 100


class CappedWeights(dict):
    """Weights that require the mix to include all rows of each source, up to ``cap_rows``."""

    def __init__(self, weights: Weights, cap_rows: int) -> None:
        super().__init__(weights)
        self.cap_rows = cap_rows


def mix_sources(
    docs: DataFrame, weights: Weights, block_rows: int = BLOCK_ROWS, seed: int = 42
) -> DataFrame:
    """Assign each document a position in a stream that interleaves sources by ``weights``.

    ``weights`` maps ``source`` values to relative shares. The key None is a catch-all for unlisted
    sources, including null unless ``Source.NULL`` is a key. Listed sources with no documents are
    excluded when the weights are normalised.

    Adds these columns, replacing any of the same name: ``target_weight`` (the normalised share),
    ``block``, its ``release`` and ``deadline``, its ``slot`` in the stream, the document's
    ``place`` in the block, and ``in_mix``. The mix ends at the first slot whose source is
    exhausted; later blocks have ``in_mix`` set to false. No document is dropped or duplicated,
    and a source's last block may be partial.

    With ``CappedWeights`` the mix continues until every source is exhausted or reaches the cap, and
    includes all rows under None. Sources that are exhausted earlier leave their slots empty.

    Rows without a positive weight get nulls and are not in the mix. Rows with the same id, or a
    null id, get separate, adjacent positions. Texts are not read. Empty input gives no rows.
    """
    if block_rows < 1:
        raise ValueError("A block holds at least one document")
    spark = docs.sparkSession
    lane_col, row_number_col, turn_col, schedule_col = unique_column_names(
        docs, "lane", "number", "turn", "plan"
    )
    source_names = sorted(
        weights, key=lambda name: (name is None, name is Source.NULL, name)
    )
    indexed_docs = _with_source_index(docs, source_names, lane_col)
    row_counts = dict(indexed_docs.groupBy(lane_col).count().collect())
    shares = _to_integer_weights(
        {i: weights[name] for i, name in enumerate(source_names) if i in row_counts}
    )
    period = sum(shares.values())

    lanes = [(i, share, -(-row_counts[i] // block_rows)) for i, share in shares.items()]
    cycle = checkpoint_and_free_shuffles(_pfair_cycle(spark, lanes))
    first_gap = cycle.filter(col("turn") == col("blocks") % col("share"))
    n_slots = (
        first_gap.agg(F.min(expr(f"blocks div share * {period} + step"))).first()[0]
        or 0
    )
    if isinstance(weights, CappedWeights) and lanes:
        cap_blocks = -(-weights.cap_rows // block_rows)
        n_slots = max(
            n_slots,
            _required_slots(
                cycle, period, cap_blocks, _get_source_index(None, source_names, -1)
            ),
        )

    shuffle_key = xxhash64(lit(seed), "doc_id")
    # Bucket rows by the leading bits of the hash, using more bits for larger sources.
    bucket_bits = [
        max(row_counts.get(i, 0) // _ROWS_PER_CELL, 1).bit_length()
        for i in range(-1, len(source_names))
    ]
    bucket = call_function(
        "shiftright", shuffle_key, 64 - get(lit(bucket_bits), col(lane_col) + 1)
    )
    numbered = with_row_numbers(
        indexed_docs, row_number_col, [lane_col], bucket, [shuffle_key, col("doc_id")]
    )

    schedules = cycle.groupBy(col("lane").alias(lane_col)).agg(
        sort_array(collect_list("step")).alias(schedule_col)
    )
    block = expr(f"{row_number_col} div {block_rows}")
    share = array_size(schedule_col)
    slot = _div(block, share) * period + get(schedule_col, col(turn_col))
    output_columns = {
        "target_weight": share / max(period, 1),
        "block": when(share.isNotNull(), block),
        "release": _release_time(block, share, period),
        "deadline": _deadline(block, share, period),
        "slot": slot,
        "place": when(share.isNotNull(), col(row_number_col) % block_rows).cast("int"),
        "in_mix": coalesce(slot < n_slots, lit(False)),
    }
    return (
        numbered.join(broadcast(schedules), lane_col, "left")
        .withColumn(turn_col, (block % share).cast("int"))
        .withColumns(output_columns)
        .drop(lane_col, row_number_col, turn_col, schedule_col)
    )


def capped_weights(
    docs: DataFrame, block_rows: int = BLOCK_ROWS, cycle: int = 4096
) -> Weights:
    """Compute weights that cap dominant sources and include all other sources in full.

    A source's weight is its block count, capped at the typical source size (the geometric mean
    weighted by block count). The cap is exact, and only blocks beyond it can be excluded.

    Weights are scaled to sum to at most ``cycle`` and then rounded to positive integers, so that
    no source below the cap finishes later than those that reach it. Sources too small for their
    own weight are pooled under None. Null is treated like any other source.
    """
    counts = docs.groupBy(col("source").cast("string").alias("source")).count()
    sizes = checkpoint_and_free_shuffles(
        counts.withColumn("blocks", expr(f"(count - 1) div {block_rows} + 1"))
    )
    blocks = col("blocks")
    geometric_mean = sizes.agg(
        exp(F.sum(blocks * log(blocks)) / F.sum(blocks))
    ).first()[0]
    if geometric_mean is None:
        return {}
    cap_blocks = round(geometric_mean)
    usable_blocks = least(blocks, lit(cap_blocks))
    n_cycles = math.ceil(sizes.agg(F.sum(usable_blocks)).first()[0] / cycle)
    has_own_weight = usable_blocks >= n_cycles
    keyed_counts = sizes.select(
        has_own_weight.alias("apart"),
        when(has_own_weight, sizes.source).alias("source"),
        "count",
    )
    weights = {}
    for is_separate, source, count in (
        keyed_counts.groupBy("apart", "source").sum("count").collect()
    ):
        weight = -(-count // (block_rows * n_cycles))
        if is_separate:
            weights[Source.NULL if source is None else source] = min(
                weight, cap_blocks // n_cycles
            )
        else:
            weights[None] = weight
    return CappedWeights(weights, cap_blocks * block_rows)


def _required_slots(
    cycle: DataFrame, period: int, cap_blocks: int, pool_idx: int
) -> int:
    """Return the slots needed for all of source ``pool_idx`` and the rest up to ``cap_blocks``."""
    blocks, share = col("blocks"), col("share")
    last_block = (
        when(col("lane") == pool_idx, blocks).otherwise(least(blocks, lit(cap_blocks)))
        - 1
    )
    last_steps = cycle.filter(col("turn") == last_block % share)
    return (
        last_steps.agg(F.max(_div(last_block, share) * period + col("step"))).first()[0]
        + 1
    )


def _get_source_index(
    name: Source | None, source_names: Sequence[str | Source | None], default: int
) -> int:
    return source_names.index(name) if name in source_names else default


def _with_source_index(
    docs: DataFrame, source_names: Sequence[str | Source | None], index_col: str
) -> DataFrame:
    """Add each row's source index in ``source_names``, falling back to that of None, then -1."""
    (name_col,) = unique_column_names(docs, "lane_name")
    lookup_rows = [
        (i, source)
        for i, source in enumerate(source_names)
        if source not in (None, Source.NULL)
    ]
    lookup_df = create_local_dataframe(
        docs.sparkSession, lookup_rows, f"{index_col} int, {name_col} string"
    )
    pool_idx = _get_source_index(None, source_names, -1)
    fallback = when(
        isnull("source"), _get_source_index(Source.NULL, source_names, pool_idx)
    ).otherwise(pool_idx)
    joined = docs.join(
        broadcast(lookup_df), col("source").cast("string") == col(name_col), "left"
    )
    return joined.withColumn(index_col, coalesce(index_col, fallback)).drop(name_col)


def _to_integer_weights(weights: Mapping[int, int | float]) -> dict[int, int]:
    """Scale the positive weights to the smallest integers with the same ratios."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative")
    exact_weights = {
        source_idx: Fraction(str(weight))
        for source_idx, weight in weights.items()
        if weight
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    if period > MAX_CYCLE:
        raise ValueError(
            f"Round the weights to whole numbers that add up to {MAX_CYCLE} at most"
        )
    return {
        source_idx: int(weight / total * period)
        for source_idx, weight in exact_weights.items()
    }


def _pfair_cycle(
    spark: SparkSession, lanes: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Compute one Pfair cycle for ``lanes`` given as (source index, share, block count).

    Each row maps a source's block index within the cycle (``turn``) to its slot (``step``).
    """
    period = sum(share for _, share, _ in lanes)
    lane_type = "struct<lane int, share int, blocks long, turn int>"
    initial_lanes = [
        dict(zip(("lane", "share", "blocks"), lane), turn=0) for lane in lanes
    ]

    def build_candidate(lane: Column, step: Column) -> Column:
        deadline = _deadline(lane["turn"], lane["share"], period)
        is_released = _release_time(lane["turn"], lane["share"], period) <= step
        return when(is_released, struct(deadline.alias("due"), lane.alias("lane")))

    def advance_state(state: Column, selected: Column) -> Column:
        advanced = selected.withField("turn", selected["turn"] + 1)
        updated_lanes = transform(
            state["lanes"], lambda x: when(x == selected, advanced).otherwise(x)
        )
        return struct(
            updated_lanes.alias("lanes"),
            array_append(state["order"], selected).alias("order"),
        )

    def fill_slot(state: Column, step: Column) -> Column:
        earliest = array_min(
            transform(state["lanes"], lambda lane: build_candidate(lane, step))
        )["lane"]
        # Bind the selection via a one-element array so it is not re-evaluated for each source.
        return transform(
            array(earliest), lambda selected: advance_state(state, selected)
        )[0]

    initial_state = struct("lanes", array().cast(f"array<{lane_type}>").alias("order"))
    steps = F.slice(sequence(lit(0), lit(period)), 1, period)
    schedule = aggregate(steps, initial_state, fill_slot, lambda state: state["order"])
    lanes_df = create_local_dataframe(
        spark, [(initial_lanes,)], f"lanes array<{lane_type}>"
    )
    return lanes_df.select(posexplode_outer(schedule).alias("step", "x")).select(
        "step", "x.*"
    )


def _release_time(block: Column, share: Column, period: int) -> Column:
    return _div(block * period, share)


def _deadline(block: Column, share: Column, period: int) -> Column:
    return _div((block + 1) * period + share - 1, share)


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
