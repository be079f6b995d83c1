"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``expression`` references it."""
    return F.get(F.transform(F.array(value), expression), 0)


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns without downstream filters recomputing it."""
    return F.inline(F.array(struct))
