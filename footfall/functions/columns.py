"""Small building blocks for column expressions."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Caches functions that build the same long list of expressions for every query. Each column
# operation makes about a dozen JVM calls, which adds up to about a second for the session models.
cached_expression = cache


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def first_matching_label(
    cases: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Build a CASE WHEN that returns the first label in ``cases`` whose condition is true."""
    case_expr = F
    for label, condition in cases.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def sort_key_struct(value_col: str, *order_by: ColumnOrName) -> Column:
    """Return a struct that sorts by ``order_by``, then ``value_col``; null if the value is null."""
    return F.when(F.isnotnull(value_col), F.struct(*order_by, value_col))


def first_non_null_by(value_col: str, *order_by: ColumnOrName) -> Column:
    """Aggregate to the first non-null value by ``order_by``, breaking ties by the smallest value.

    Using ``min`` allows partial aggregation before the shuffle and makes the result independent of
    duplicates and row order.
    """
    return F.min(sort_key_struct(value_col, *order_by)).getField(value_col)


def stack_records(records: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Generate one output row per record, using the record keys as column names."""
    return F.inline(
        F.array(*(F.struct(*alias_columns(**record)) for record in records))
    )
