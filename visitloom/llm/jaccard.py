"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Each set is sorted by corpus frequency, rarest shingle first. Similar sets must
then share a shingle in their short prefixes, so only prefixes are joined. Length, positional and
suffix filters prune most candidate pairs, and each remaining pair is verified once.

Shingles are compared by 58-bit fingerprints. Both sides of every join are materialised tables or
plain shuffles, so Spark's skew join can split a frequent shingle or a heavily duplicated document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from visitloom.functions.arithmetic import sum_columns
from visitloom.llm.common.arrays import from_binary
from visitloom.llm.common.components import connected_components
from visitloom.llm.common.frames import (
    checkpoint_and_free_shuffles,
    unique_column_names,
)
from visitloom.llm.shingles import PARITY_WORDS, build_ordered_shingle_sets

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Limits how many sets a task buffers for one prefix shingle while generating pairs.
SETS_PER_TILE = 2_000

_SUFFIX_PARTS = 16


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the similarity join; call ``components`` or ``links`` for results.

    Text is split into words on ASCII whitespace, with A to Z lower-cased. A document's set holds
    its distinct shingles, or the whole word sequence if that is shorter than a shingle. Texts are
    never truncated. A null text or one without words has an empty set and matches nothing. Rows
    with a null id also match nothing, and rows that share an id count as one document with several
    texts. Other columns are ignored, and empty input gives empty results.
    """

    documents: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
    ) -> JaccardJoin:
        """Build frequency-ordered shingle sets; documents match at similarity >= ``threshold``."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold lies in (0, 1]"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        documents = checkpoint_and_free_shuffles(
            build_ordered_shingle_sets(docs, shingle_words, exact_threshold)
        )
        sets = (
            documents.filter(col("content").isNotNull())
            .groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"), first("content").alias("content"))
            .select("digest", "set_id", "content.*")
        )
        return cls(
            documents.drop("content"),
            checkpoint_and_free_shuffles(sets),
            exact_threshold,
        )

    def copies(self) -> DataFrame:
        """Return ``doc_id, set_id`` for documents that duplicate the set of a smaller ``set_id``."""
        members = self.documents.join(self.sets.select("digest", "set_id"), "digest")
        return members.filter(col("doc_id") != col("set_id")).select("doc_id", "set_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``left_id < right_id`` and ``similarity``.

        Together with ``copies`` this is the full join result. The output is quadratic in the size
        of a near-duplicate cluster, so prefer ``components`` if only the clusters are needed.
        """
        postings = self._postings(self.sets.withColumn("component", col("set_id")))
        return self._verified(self._pairs_across_components(postings))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id) per row.

        Each set is first compared with one hub per prefix shingle, which connects a near-duplicate
        cluster in linear work. A second pass joins all pairs still in different components, so the
        only edges skipped are those that cannot change the result.
        """
        hub_pairs = checkpoint_and_free_shuffles(
            self._pairs_with_hubs(self._postings(self.sets))
        )
        roots = connected_components(
            self.copies().union(self._verified(hub_pairs).drop("similarity"))
        )

        labelled = self.sets.join(roots.toDF("set_id", "root"), "set_id", "left")
        postings = self._postings(
            labelled.withColumn("component", coalesce("root", "set_id"))
        )
        remaining_pairs = self._pairs_across_components(postings).join(
            hub_pairs, hub_pairs.columns, "left_anti"
        )
        new_edges = checkpoint_and_free_shuffles(
            self._verified(remaining_pairs).drop("similarity")
        )
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges))

        joined = self.documents.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        component = coalesce("root", "doc_id").alias("component_id")
        return joined.select("doc_id", "n_shingles", component)

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build the inverted index, with one row per set and prefix ``shingle``.

        ``reach`` is the size of the largest set that could still meet the threshold if this were
        the first common shingle: the overlap is then bounded by the shingles from this position on.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        exploded = sets.select("*", posexplode("prefix").alias("skipped", "shingle"))
        max_match_size = expr(
            f"(n_shared - skipped) * {numerator + denominator} div {numerator} - size"
        )
        return exploded.withColumn("reach", max_match_size).drop(
            "digest", "shared", "prefix", "skipped"
        )

    def _pairs_with_hubs(self, postings: DataFrame) -> DataFrame:
        """Pair each set with the hub of each of its prefix shingles.

        The hub is the set in which the shingle appears earliest, taken as the least edited copy.
        """
        hub_priority = struct(col("reach") / col("size"), bitwise_not("set_id"))
        hub = max_by(struct("set_id", "size", "reach"), hub_priority)
        hubs = postings.groupBy("shingle").agg(
            hub.alias("hub"), count("*").alias("sets")
        )
        hubs = checkpoint_and_free_shuffles(
            hubs.filter(col("sets") > 1).select("shingle", "hub.*")
        )
        candidates = postings.alias("a").join(hubs.alias("b"), "shingle")
        return _distinct_pairs(candidates.filter(self._fit_by_length_and_position()))

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component pairs that share a prefix shingle and pass the filters.

        At least one set of each pair is outside the shingle's largest component, so only those
        sets go on the probe side of the join. The indexed side is salted into tiles.
        """
        cross_component_shingles = checkpoint_and_free_shuffles(
            postings.groupBy("shingle", "component")
            .agg(count("*").alias("sets"), F.min("size").alias("shortest"))
            .groupBy("shingle")
            .agg(
                count("*").alias("components"),
                max_by("component", "sets").alias("largest"),
                F.min("shortest").alias("shortest"),
                ceil(F.sum("sets") / SETS_PER_TILE).alias("tiles"),
            )
            .filter(col("components") > 1)
        )
        eligible = checkpoint_and_free_shuffles(
            postings.join(cross_component_shingles, "shingle").filter(
                "reach >= shortest"
            )
        )
        probes = eligible.filter(col("component") != col("largest")).withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )
        indexed = eligible.withColumn("tile", pmod(xxhash64("set_id"), "tiles"))
        is_canonical_order = expr(
            "b.component = b.largest OR a.component < b.component"
        )
        candidates = probes.alias("a").join(
            indexed.alias("b").hint("merge"), ["shingle", "tile"]
        )
        passes_filters = (
            is_canonical_order
            & self._fit_by_length_and_position()
            & self._fit_by_parity()
        )
        return _distinct_pairs(candidates.filter(passes_filters))

    def _fit_by_length_and_position(self) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        length_filter = (
            least("a.size", "b.size") * denominator
            >= greatest("a.size", "b.size") * numerator
        )
        return length_filter & expr("a.size <= b.reach AND b.size <= a.reach")

    def _fit_by_parity(self) -> Column:
        """Build a suffix filter from parity bits alone: buckets with unequal parity must differ."""
        numerator, denominator = self.threshold.as_integer_ratio()
        mismatches = [
            expr(f"bit_count(a.parity[{i}] ^ b.parity[{i}])")
            for i in range(PARITY_WORDS)
        ]
        twice_max_overlap = (
            col("a.n_shared") + col("b.n_shared") - sum_columns(mismatches)
        )
        return (
            twice_max_overlap * (numerator + denominator)
            >= (col("a.size") + col("b.size")) * 2 * numerator
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        contents = self.sets.select("set_id", "size", "shared")
        for side in ("right", "left"):
            side_contents = contents.toDF(
                f"{side}_id", f"{side}_size", f"{side}_shared"
            )
            pairs = pairs.join(side_contents.hint("merge"), f"{side}_id")
        verify = partial(_verify_candidates, threshold=self.threshold)
        return pairs.mapInArrow(
            verify, "left_id long, right_id long, similarity double"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    components = JaccardJoin.of(docs, shingle_words, threshold).components()
    duplicate_ids = components.filter(col("component_id") != col("doc_id")).select(
        "doc_id"
    )
    (row_number_col,) = unique_column_names(docs, "turn")
    representatives = docs.filter(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    deduplicated = representatives.withColumn(
        row_number_col, row_number().over(window)
    ).filter(col(row_number_col) == 1)
    return docs.filter(col("doc_id").isNull()).unionByName(
        deduplicated.drop(row_number_col)
    )


def suffix_distance_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return a lower bound on the size of the symmetric difference of two sorted sets.

    Both are split at the same pivots, and each pair of parts contributes its difference in size.
    """
    pivot_indices = np.arange(0, len(left), len(left) // _SUFFIX_PARTS + 1)
    rank_diffs = pivot_indices - np.searchsorted(right, left[pivot_indices])
    outer_distance = abs(rank_diffs[0]) + abs(len(left) - len(right) - rank_diffs[-1])
    return outer_distance + np.abs(rank_diffs[1:] - rank_diffs[:-1]).sum()


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    id_cols = "a.set_id", "b.set_id"
    pairs = candidates.select(
        least(*id_cols).alias("left_id"), greatest(*id_cols).alias("right_id")
    )
    return pairs.filter(col("left_id") != col("right_id")).distinct()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = threshold.as_integer_ratio()
    for pairs in batches:
        left_values, left_offsets = from_binary(pairs["left_shared"], np.int64)
        right_values, right_offsets = from_binary(pairs["right_shared"], np.int64)
        total_sizes = pairs["left_size"].to_numpy() + pairs["right_size"].to_numpy()
        min_overlaps = -(-total_sizes * numerator // (numerator + denominator))
        overlaps = np.zeros(len(pairs), np.int64)
        for i in range(len(pairs)):
            left = left_values[left_offsets[i] : left_offsets[i + 1]]
            right = right_values[right_offsets[i] : right_offsets[i + 1]]
            if (
                suffix_distance_bound(left, right)
                <= len(left) + len(right) - 2 * min_overlaps[i]
            ):
                overlaps[i] = len(np.intersect1d(left, right, assume_unique=True))
        edges = pairs.select(["left_id", "right_id"])
        edges = edges.append_column(
            "similarity", pa.array(overlaps / (total_sizes - overlaps))
        )
        yield edges.filter(overlaps >= min_overlaps)
