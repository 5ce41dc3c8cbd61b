"""Window functions over groups that are too large for one task.

A standard window sends a whole group to one task, which fails for a global ranking or a skewed key
such as the id shared by all in-store kiosks. ``split_window`` gets the same result in three passes:

1. Split each group into ordered blocks and evaluate the window within each block.
2. Run a window over the first rows of the group's blocks, each holding a summary of its block.
3. Propagate the cross-block result from each first row to the rest of its block.

The passes form one linear plan, so the input is computed once, nothing is cached or broadcast, and
Spark prunes any pass whose columns a query does not use.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column

_BLOCK, _HEAD, _LANE = "_block", "_head", "_lane"

HASH_BLOCKS = 4096
RANGE_BLOCK_BITS = 11
BLOCKS_PER_DOUBLING = 64


@dataclass(frozen=True)
class SplitWindowFunction:
    """A window function decomposed into the passes of ``split_window``."""

    within: Callable[[WindowSpec], Column]
    """Compute the row's local value, treating its block as the whole group."""
    summary: Callable[[Column, WindowSpec], Column]
    """Compute the block's partial aggregate, given its rows' ``within`` values."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute the value carried into the block from the summaries of all blocks."""
    finish: Callable[[Column, Column], Column]
    """Combine ``within`` and ``across`` into the row's final value."""
    spreads: bool = True
    """False if only a block's first row depends on other blocks, which skips the third pass."""


def split_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column | None = None,
    **window_functions: SplitWindowFunction,
) -> DataFrame:
    """Add a column for each of ``window_functions``, partitioned by ``by`` and sorted by ``order``.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in that order.
    By default, blocks come from ``with_range_blocks`` and are balanced regardless of skew.
    ``total``, ``is_first`` and ``is_only_row`` do not need ordered blocks, so they also work with
    ``hash_block``.
    """
    if block is None:
        rows = with_range_blocks(rows, [*by, *order], _BLOCK)
        block = F.col(_BLOCK)
    block_window = Window.partitionBy(*by, _BLOCK).orderBy(*order)
    # The first rows of a group's blocks have a null _LANE and so share one window partition.
    # All other rows stay partitioned by block.
    cross_block_window = Window.partitionBy(*by, _LANE).orderBy(*order)

    local_cols = {_HEAD: F.row_number().over(block_window) == 1}
    summary_cols = {_LANE: F.when(~F.col(_HEAD), F.col(_BLOCK))}
    carry_cols, result_cols = {}, {}
    for name, window_fn in window_functions.items():
        local = f"_own_{name}"
        summary = f"_summary_{name}"
        carry = f"_carry_{name}"
        local_cols[local] = window_fn.within(block_window)
        summary_cols[summary] = window_fn.summary(
            F.col(local), full_frame(block_window)
        )
        carry_cols[carry] = window_fn.across(F.col(summary), cross_block_window)
        carry_value = (
            F.first(carry).over(so_far(block_window))
            if window_fn.spreads
            else F.col(carry)
        )
        result_cols[name] = window_fn.finish(F.col(local), carry_value)
    for columns in ({_BLOCK: block}, local_cols, summary_cols, carry_cols, result_cols):
        rows = rows.withColumns(columns)
    return rows.drop(_BLOCK, *local_cols, *summary_cols, *carry_cols)


def with_range_blocks(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a block id for any unique ordering. Spark samples the data for balanced range bounds.

    Blocks are hash-partitioned, so with as many blocks as tasks, some tasks would get several.
    Each range is therefore split into blocks of ``2 ** RANGE_BLOCK_BITS`` rows to balance the load.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    block = F.shiftright(F.monotonically_increasing_id(), RANGE_BLOCK_BITS)
    return sorted_rows.withColumn(name, block)


def with_group_totals(
    rows: DataFrame, by: Sequence[str], key: str, **values: ColumnOrName
) -> DataFrame:
    """Add the group sum of each of ``values`` to every row. ``key`` must be unique in a group."""
    totals = {name: total(value) for name, value in values.items()}
    return split_window(rows, by, [key], hash_block(key), **totals)


def hash_block(key: str) -> Column:
    """Hash ``key`` into balanced, unordered blocks.

    Unlike range blocks, these need no sampling or extra shuffle.
    """
    return F.pmod(F.xxhash64(key), F.lit(HASH_BLOCKS))


def log_scale_block(value: ColumnOrName) -> Column:
    """Bucket distinct numbers into ascending log-scale blocks, each about 1% wide."""
    number = as_column(value).cast("double")
    return F.floor(F.signum(number) * F.log2(1 + F.abs(number)) * BLOCKS_PER_DOUBLING)


def row_number() -> SplitWindowFunction:
    """Compute the 1-based row number within the group."""
    return SplitWindowFunction(
        within=lambda block: F.row_number().over(block),
        summary=lambda _, block: F.count("*").over(block),
        across=_sum_preceding_blocks,
        finish=lambda local, offset: local + offset,
    )


def is_first() -> SplitWindowFunction:
    """Flag the first row of each group."""
    return SplitWindowFunction(
        within=lambda _: F.lit(None),
        summary=lambda *_: F.lit(None),
        across=lambda _, blocks: F.row_number().over(blocks) == 1,
        finish=lambda _, is_first_block: F.col(_HEAD) & is_first_block,
        spreads=False,
    )


def is_only_row() -> SplitWindowFunction:
    """Flag a row if it is the only one in its group."""
    return SplitWindowFunction(
        within=lambda _: F.lit(None),
        summary=lambda _, block: F.count("*").over(block),
        across=lambda rows, blocks: F.sum(rows).over(full_frame(blocks)) == 1,
        finish=lambda _, has_one_row: F.col(_HEAD) & has_one_row,
        spreads=False,
    )


def previous(value: ColumnOrName) -> SplitWindowFunction:
    """Lag ``value`` by one row. The group's first row gets null."""
    return SplitWindowFunction(
        within=lambda block: F.lag(value).over(block),
        summary=lambda _, block: F.last(value).over(block),
        across=lambda last_value, blocks: F.lag(last_value).over(blocks),
        finish=lambda local, carry: F.when(F.col(_HEAD), carry).otherwise(local),
        spreads=False,
    )


def running_sum(value: ColumnOrName) -> SplitWindowFunction:
    """Sum ``value`` through the current row, giving 0 if all values are null."""
    return SplitWindowFunction(
        within=lambda block: F.sum(value).over(so_far(block)),
        summary=lambda _, block: F.sum(value).over(block),
        across=_sum_preceding_blocks,
        finish=lambda local, offset: F.zeroifnull(local) + offset,
    )


def running_min(value: ColumnOrName) -> SplitWindowFunction:
    """Compute the minimum ``value`` through the current row, or null if all values are null."""
    return SplitWindowFunction(
        within=lambda block: F.min(value).over(so_far(block)),
        summary=lambda _, block: F.min(value).over(block),
        across=lambda part, blocks: F.min(part).over(_preceding_frame(blocks)),
        finish=F.least,
    )


def reverse_running_min(value: ColumnOrName, order: str) -> SplitWindowFunction:
    """Compute the minimum ``value`` from the current row onwards, sorted by column ``order``."""

    def reverse_order(window: WindowSpec) -> WindowSpec:
        return window.orderBy(F.desc(order))

    return SplitWindowFunction(
        within=lambda block: F.min(value).over(so_far(reverse_order(block))),
        summary=lambda _, block: F.min(value).over(block),
        across=lambda part, blocks: F.min(part).over(
            _preceding_frame(reverse_order(blocks))
        ),
        finish=F.least,
    )


def total(value: ColumnOrName) -> SplitWindowFunction:
    """Sum ``value`` over the whole group, giving null if all values are null."""
    return SplitWindowFunction(
        within=lambda _: F.lit(None),
        summary=lambda _, block: F.sum(value).over(block),
        across=lambda part, blocks: F.sum(part).over(full_frame(blocks)),
        finish=lambda _, carry: carry,
    )


def dense_rank_descending(value: str) -> SplitWindowFunction:
    """Compute the descending dense rank. The sort order must begin with ``value`` descending.

    Ties may span several blocks. A value continued from the previous block is not counted again.
    """

    def compute_rank_offset(block: Column, blocks: WindowSpec) -> Column:
        prev_block = F.lag(block).over(blocks)
        continues_tie = prev_block.isNotNull() & prev_block["last"].eqNullSafe(
            block["first"]
        )
        return _sum_preceding_blocks(block["ranks"], blocks) - F.count_if(
            continues_tie
        ).over(so_far(blocks))

    return SplitWindowFunction(
        within=lambda block: F.dense_rank().over(block.orderBy(F.desc(value))),
        summary=lambda rank, block: F.struct(
            F.first(value).over(block).alias("first"),
            F.last(value).over(block).alias("last"),
            F.max(rank).over(block).alias("ranks"),
        ),
        across=compute_rank_offset,
        finish=lambda local, offset: local + offset,
    )


def bounded_window(*order: ColumnOrName) -> WindowSpec:
    """Return an unpartitioned window for small tables, such as one row per date or fixed category.

    Spark warns that it runs in one task. For anything that grows with traffic use ``split_window``.
    """
    return Window.partitionBy().orderBy(*order)


def full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding_blocks(part: Column, blocks: WindowSpec) -> Column:
    return F.coalesce(F.sum(part).over(_preceding_frame(blocks)), F.lit(0))
