"""Storage that partitions a period into numbered chunks of a fixed number of days."""

from __future__ import annotations

import math
import operator
from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, datediff, least, lit
from pyspark.sql.types import IntegerType, StringType, StructType

from visitloom.functions.arithmetic import integer_divide
from visitloom.functions.sessions import session_day
from visitloom.periods import Period
from visitloom.sources.folders import exists, read_json, write_json
from visitloom.sources.partitions import (
    list_partitions,
    read_partitions,
    overwrite_partitions,
    require_partitions,
)


@dataclass(frozen=True)
class ChunkDirectory:
    """A Parquet directory partitioned by chunk number.

    Chunk 1 starts on the period's first day. The last chunk may be shorter than ``chunk_days``.
    """

    spark: SparkSession
    folder: str
    period: Period
    chunk_days: int = 1

    def __post_init__(self) -> None:
        if self.chunk_days < 1:
            raise ValueError("A chunk is at least one day long")

    @property
    def numbers(self) -> range:
        return range(1, math.ceil(self.period.days / self.chunk_days) + 1)

    def first_day(self, chunk: Column) -> Column:
        return date_add(lit(self.period.first_day), (chunk - 1) * self.chunk_days)

    def last_day(self, chunk: Column) -> Column:
        return least(date_sub(self.first_day(chunk + 1), 1), lit(self.period.last_day))

    def written(self) -> set[int]:
        return {
            int(chunk) for chunk in list_partitions(self.spark, self.folder, "chunk")
        }

    def missing(self) -> set[int]:
        """Return the missing or incomplete chunks that a resumed backfill must write."""
        day_counts = self._layout()["days"]
        complete = {
            n
            for n in self.numbers
            if day_counts.get(str(n), 0) >= self._days_of(n, n).days
        }
        return set(self.numbers) - (complete & self.written())

    def covers(self, chunks: Collection[int]) -> Column:
        """Build a pushdown-friendly predicate on the ``date`` string column for these chunks."""
        predicates = [lit(False)]
        for _, group in groupby(
            enumerate(sorted(chunks)), lambda pair: pair[1] - pair[0]
        ):
            consecutive = [chunk for _, chunk in group]
            predicates.append(
                self._days_of(consecutive[0], consecutive[-1]).covers("date")
            )
        return reduce(operator.or_, predicates)

    def write(self, df: DataFrame, only: Collection[int] | None = None) -> None:
        """Overwrite all chunks, or those listed in ``only``, with the rows in their date ranges.

        Each chunk's day count is recorded as 0 in the layout file until the write succeeds.
        """
        chunks = [chunk for chunk in self.numbers if only is None or chunk in only]
        self._record_layout(df.schema, dict.fromkeys(chunks, 0))
        chunked = self._numbered(df)
        if only is not None:
            chunked = chunked.filter(col("chunk").isin(chunks))
        existing_chunks = self.written().intersection(chunks)
        overwrite_partitions(chunked, self.folder, "chunk")
        if existing_chunks:
            non_empty_chunks = {
                row.chunk for row in chunked.select("chunk").distinct().collect()
            }
            for chunk in existing_chunks - non_empty_chunks:
                df.limit(0).write.mode("overwrite").parquet(
                    f"{self.folder}/chunk={chunk}"
                )
        self._record_layout(df.schema, {n: self._days_of(n, n).days for n in chunks})

    def read(self, *, may_be_empty: bool = False) -> DataFrame:
        """Read all chunks into one DataFrame with a ``chunk`` column.

        Raises ``FileNotFoundError`` if there are no chunks, unless ``may_be_empty`` is set.
        """
        if not may_be_empty:
            require_partitions(self.spark, self.folder, "chunk")
        schema = StructType.fromJson(read_json(self.spark, self._layout_path)["schema"])
        return read_partitions(
            self.spark, self.folder, schema.add("chunk", IntegerType())
        )

    @property
    def _layout_path(self) -> str:
        return f"{self.folder}/_layout.json"

    def _days_of(self, first_chunk: int, last_chunk: int) -> Period:
        end = min(last_chunk * self.chunk_days, self.period.days)
        offsets = (first_chunk - 1) * self.chunk_days, end - 1
        return Period(
            *(f"{self.period.first_day + timedelta(days):%Y%m%d}" for days in offsets)
        )

    def _layout(self) -> dict:
        """Load the layout, rejecting a conflicting chunk numbering that would duplicate days."""
        numbering = {"start": self.period.start, "chunk_days": self.chunk_days}
        layout = {"numbering": numbering, "days": {}}
        if exists(self.spark, self._layout_path):
            layout |= read_json(self.spark, self._layout_path)
        if (stored_numbering := layout["numbering"]) != numbering:
            raise ValueError(
                f"{self.folder} is numbered by {stored_numbering}, not by {numbering}"
            )
        return layout

    def _record_layout(self, schema: StructType, day_counts: dict[int, int]) -> None:
        layout = self._layout() | {"schema": schema.jsonValue()}
        layout["days"] |= {str(chunk): count for chunk, count in day_counts.items()}
        write_json(self.spark, self._layout_path, layout)

    def _numbered(self, df: DataFrame) -> DataFrame:
        is_string = isinstance(df.schema["date"].dataType, StringType)
        offset = datediff(
            session_day() if is_string else "date", lit(self.period.first_day)
        )
        chunk = (integer_divide(offset, self.chunk_days) + 1).cast("int")
        return df.filter(offset.between(0, self.period.days - 1)).withColumn(
            "chunk", chunk
        )
