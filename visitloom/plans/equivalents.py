"""Reference SQL queries used to document and test job output.

Each query is stored next to its job's module as ``<job>.sql``. It uses the DuckDB dialect,
references the input tables by name and matches the job's output with default parameters.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

# Matches "-- include: <file>" directives, which inline SQL fragments shared between queries.
_INCLUDE_PATTERN = re.compile(r"^ *-- include: (\S+)$", re.MULTILINE)


def has_equivalent_sql(job: Callable[..., DataFrame]) -> bool:
    return _statement_path(job).exists()


def load_equivalent_sql(job: Callable[..., DataFrame]) -> str:
    """Load the job's reference SQL with its include directives expanded."""
    return _expand_includes(_statement_path(job))


def _statement_path(job: Callable[..., DataFrame]) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(path.parent / match[1]), path.read_text("utf-8")
    )
