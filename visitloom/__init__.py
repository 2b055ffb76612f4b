"""Spark jobs that build reports, feature tables and models from e-commerce session data."""

from visitloom.periods import Period
from visitloom.runtime import build_session
from visitloom.sources.workspace import Workspace

__all__ = ["Period", "Workspace", "build_session"]
