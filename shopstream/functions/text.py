"""Text cleaning used by the ingest jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_blanks(col: Column | str) -> Column:
    """Strip leading and trailing space characters."""
    return F.trim(_c(col))


def trim_blanks_tabs(col: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs (log fields)."""
    return F.trim(_c(col), F.lit(" \t"))


def empty_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c != F.lit(""), c)
