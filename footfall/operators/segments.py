"""Segmentation helpers for unpivoting dimensions and applying report filters."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column, stack_records

# Maps each session column to the saved filter column that lists its allowed values.
SESSION_FILTER_COLUMNS = {
    "channel_group": "channel_groups",
    "device_category": "device_categories",
    "country": "countries",
    "user_type": "user_types",
}


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str] | Mapping[str, ColumnOrName]
) -> DataFrame:
    """Emit each row once per ``dimension``, with the dimension value as the string ``segment``.

    Grouping the result aggregates by every dimension in a single pass.
    """
    dimension_cols = (
        dimensions
        if isinstance(dimensions, Mapping)
        else {name: name for name in dimensions}
    )
    segments = stack_records(
        {"dimension": F.lit(name), "segment": as_column(column).cast("string")}
        for name, column in dimension_cols.items()
    )
    return df.select(segments, "*")


def build_filter_predicate(
    allowed_values: Mapping[str, Sequence[object] | None],
    first_day: date | None = None,
    last_day: date | None = None,
    date_col: str = "session_date",
) -> Column:
    """Build a predicate for a multi-select filter: OR within a column, AND across columns.

    An empty list leaves its column unfiltered. Values are always literals, never parsed as SQL.
    """
    conditions = [
        F.col(column).isin(list(values))
        for column, values in allowed_values.items()
        if values
    ]
    if first_day:
        conditions.append(F.col(date_col) >= first_day)
    if last_day:
        conditions.append(F.col(date_col) <= last_day)
    return reduce(and_, conditions, F.lit(True))


def apply_saved_filters(
    facts: DataFrame,
    filters: DataFrame,
    filter_cols: Mapping[str, str],
    date_col: str | None = None,
) -> DataFrame:
    """Join each fact row to every saved filter it matches, adding that filter's columns.

    ``filter_cols`` maps fact columns to the filter columns listing their allowed values, and
    ``date_col`` must be between ``date_from`` and ``date_to``. A null bound or a null or empty list
    imposes no restriction; otherwise a null value never matches.

    Implemented as a hash join on the first of ``filter_cols``. A filter's join keys are its listed
    values, or a wildcard if it has none. Each fact joins on both its own value and the wildcard.
    """
    (join_col, join_list_col), *remaining_cols = filter_cols.items()
    wildcard = F.lit("*")

    def to_join_key(value: Column) -> Column:
        return F.concat(F.lit("="), value)

    def has_values(list_col: str) -> Column:
        return F.zeroifnull(F.array_size(list_col)) > 0

    value_keys = F.transform(F.array_distinct(join_list_col), to_join_key)
    filter_keys = F.when(has_values(join_list_col), value_keys).otherwise(
        F.array(wildcard)
    )
    joined = (
        facts.withColumn(
            "_key", F.explode(F.array(to_join_key(F.col(join_col)), wildcard))
        )
        .join(filters.withColumn("_key", F.explode(filter_keys)), "_key")
        .drop("_key")
    )
    conditions = [
        ~has_values(list_col) | F.array_contains(list_col, F.col(c))
        for c, list_col in remaining_cols
    ]
    if date_col:
        conditions.append(
            F.col(date_col).between(
                F.ifnull("date_from", date_col), F.ifnull("date_to", date_col)
            )
        )
    return joined.where(reduce(and_, conditions, F.lit(True)))
