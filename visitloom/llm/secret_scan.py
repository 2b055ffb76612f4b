"""Incremental secret scanning, with a ledger that tracks which rules have scanned which content.

Each version of a path maps to a blob, identified by the SHA-256 of its text. The ledger records each
(blob, rule version) pair once, along with its findings. A run scans only the missing pairs, so
unchanged texts, copies and reverts are skipped, and editing a rule reruns only that rule. The ledger
stores offsets, never the secrets themselves. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from visitloom.llm.common.frames import (
    checkpoint_and_free_shuffles,
    unique_column_names,
)
from visitloom.runtime import create_local_dataframe
from visitloom.sources.folders import exists

# Broadcast up to this many unscanned blob ids (8 MB) to filter texts before shuffling them.
MAX_BROADCAST_BLOBS = 100_000

_LEDGER_SCHEMA = "blob_id string, rule_version string, start long, end long"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is reported only if its capture ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A version derived from the rule's content hash, so edits invalidate earlier results."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"


# Password and token assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules, plus rules for credentials with well-known formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}+:[^\s/@]{3,128}+@"),
    SecretRule(
        "service_token", r"(?:gh[opsur]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
)


@dataclass(frozen=True)
class BlobLedger:
    """Scan history, stored as an append-only Parquet table at ``path``.

    The methods take ``versions``: any table with a ``text`` column and one row per version of a path
    or document. Texts are never truncated, and null texts are treated as empty.
    """

    spark: SparkSession
    path: str
    rules: Sequence[SecretRule] = RULES

    def entries(self) -> DataFrame:
        """Return one row per finding, plus a marker row with null offsets per scanned pair."""
        if not exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger, and add ``blob_id`` and ``findings`` to every row.

        ``findings`` is an array of ``kind, start, end`` structs, sorted by start and then by rule
        order. Offsets are in code points, zero-based and end-exclusive. Existing ``blob_id`` and
        ``findings`` columns are replaced, other columns pass through unchanged, and duplicate rows
        are preserved. Empty input returns no rows.
        """
        self.update(versions)
        blob_col, findings_col = unique_column_names(versions, "blob", "found")
        # Checkpoint first so that Spark's skew join can split a blob shared by many paths.
        blob_findings = checkpoint_and_free_shuffles(self._findings_per_blob()).toDF(
            blob_col, findings_col
        )
        joined = versions.withColumn(blob_col, _blob_id()).join(
            blob_findings, blob_col, "left"
        )
        output_columns = {
            "blob_id": col(blob_col),
            "findings": coalesce(findings_col, array()),
        }
        return joined.withColumns(output_columns).drop(blob_col, findings_col)

    def update(self, versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger, and return their count.

        A pair's rows are written by one task into one file, so an interrupted run leaves each pair
        either fully recorded or absent.
        """
        blobs = versions.select(_blob_id().alias("blob_id"), _text().alias("text"))
        pending = checkpoint_and_free_shuffles(self._unseen(blobs))
        blob_count, pair_count = pending.agg(
            count("*"), F.sum(array_size("unseen"))
        ).first()
        if not blob_count:
            return 0
        if blob_count <= MAX_BROADCAST_BLOBS:
            blobs = blobs.join(
                broadcast(pending.select("blob_id")), "blob_id", "left_semi"
            )
        texts = blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")
        _scan_blobs(texts, self.rules).write.option("maxRecordsPerFile", 0).parquet(
            self.path, "append"
        )
        return pair_count

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        rule_versions = [rule.version for rule in self.rules]
        scan_markers = self.entries().filter(
            col("start").isNull() & col("rule_version").isin(rule_versions)
        )
        scanned_rules = scan_markers.groupBy("blob_id").agg(
            collect_set("rule_version").alias("seen")
        )
        pending_rules = array_except(
            lit(rule_versions), coalesce("seen", array())
        ).alias("unseen")
        joined = (
            blobs.select("blob_id").distinct().join(scanned_rules, "blob_id", "left")
        )
        return joined.select("blob_id", pending_rules).filter(array_size("unseen") > 0)

    def _findings_per_blob(self) -> DataFrame:
        """Collect each blob's findings, deduplicated since concurrent runs may record the same pair."""
        rule_versions = [rule.version for rule in self.rules]
        kinds = [rule.kind for rule in self.rules]
        rule_index = array_position(lit(rule_versions), col("rule_version")).cast("int")
        spans = sort_array(
            collect_set(struct("start", rule_index.alias("rule"), "end"))
        )

        def to_finding(span: Column) -> Column:
            kind = element_at(lit(kinds), span["rule"]).alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        findings = self.entries().filter(col("start").isNotNull() & (rule_index > 0))
        return findings.groupBy("blob_id").agg(transform(spans, to_finding))


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _blob_id() -> Column:
    return sha2(_text(), 256)


def _scan_blobs(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with its ``unseen`` rules and return the new ledger entries.

    Spark returns the matches and the gaps between them but not their offsets, so offsets are computed
    as a running sum of the lengths. Rows are already partitioned by blob, so the window needs no
    shuffle.
    """
    scans = [
        struct(
            lit(rule.version).alias("rule_version"),
            when(
                array_contains("unseen", rule.version), _gap_and_match_lengths(rule)
            ).alias("strides"),
        )
        for rule in dict.fromkeys(rules)
    ]
    segments = texts.select("blob_id", inline(array(*scans))).select(
        "blob_id", "rule_version", posexplode("strides").alias("number", "stride")
    )
    scan_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    cumulative_window = scan_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    match_length = col("stride.match")
    start = (
        F.sum(col("stride.gap") + match_length).over(cumulative_window) - match_length
    )
    return (
        segments.withColumn("start", start)
        .filter(match_length.isNull() | col("stride.counts"))
        .select(
            "blob_id",
            "rule_version",
            "start",
            (col("start") + match_length).alias("end"),
        )
    )


def _gap_and_match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of each gap and the match that follows it. The last element has no match."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def measure_segment(segment: Column) -> Column:
        return struct(
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("match"),
            (length(segment["secret"]) >= rule.min_length).alias("counts"),
        )

    has_match = regexp_like("text", pattern)
    return when(has_match, transform(segments, measure_segment)).otherwise(
        array(lit(None))
    )
