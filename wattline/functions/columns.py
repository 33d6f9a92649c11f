"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that downstream filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the projection's expressions into the predicate, but it
    cannot push filters on a generator's output. Use at most one barrier per ``select``.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
