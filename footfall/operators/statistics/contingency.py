"""Contingency tables and chi-square tests of funnel drop-off by dimension."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.distributions import chi_square_p_value
from footfall.functions.exact import ratio, rounded_ratio
from footfall.operators.segments import unpivot_dimensions
from footfall.vocabulary import DIMENSIONS, MAIN_DIMENSIONS, STEPS, validate_names

YATES_CORRECTION = 0.5


def dropoff_distribution(
    funnel: DataFrame, dimension: str = "device_category"
) -> DataFrame:
    """Count sessions by segment and furthest step, zero-filling steps seen only in other segments."""
    validate_names(dimension, DIMENSIONS, "dimension")
    dropoff_counts = F.array(
        *(F.count_if(F.col("furthest_step") == step) for step in range(len(STEPS) + 1))
    )
    return (
        funnel.groupBy(dimension)
        .agg(*alias_columns(size=F.count("*"), stops=dropoff_counts))
        .select(dimension, "size", F.posexplode("stops").alias("step", "sessions"))
        .withColumn(
            "in_all_segments", F.sum("sessions").over(Window.partitionBy("step"))
        )
        .where(F.col("in_all_segments") > 0)
        .select(
            dimension,
            F.col("step").cast("long").alias("furthest_step"),
            "sessions",
            rounded_ratio(100 * F.col("sessions"), "size", 2).alias("row_percent"),
        )
    )


def dropoff_chi_square(
    funnel: DataFrame, dimensions: str | Iterable[str] = MAIN_DIMENSIONS
) -> DataFrame:
    """Run a chi-square test of segment against furthest step for each dimension."""
    dimensions = validate_names(dimensions, DIMENSIONS, "dimension")
    cells = (
        unpivot_dimensions(funnel, dimensions)
        .groupBy("dimension", "segment", "furthest_step")
        .count()
    )
    return chi_square(cells, ["dimension"], "segment", "furthest_step")


def chi_square(
    cells: DataFrame,
    group_cols: Sequence[str],
    row_key: str,
    column_key: str,
    count_col: str = "count",
) -> DataFrame:
    """Compute Pearson's test of independence and Cramér's V per group, given one row per cell.

    Empty cells can be omitted: each contributes its expected count, and their sum is derived from
    the marginal totals. Yates's correction is applied to 2x2 tables.
    """
    observed = F.col(count_col).cast("double")
    table_window = Window.partitionBy(*group_cols)
    row_window = Window.partitionBy(*group_cols, row_key)
    column_window = Window.partitionBy(*group_cols, column_key)
    margins = cells.where(observed > 0).withColumns(
        {
            "n": F.sum(observed).over(table_window),
            "row_total": F.sum(observed).over(row_window),
            "column_total": F.sum(observed).over(column_window),
            "share_of_row": 1 / F.count("*").over(row_window),
            "share_of_column": 1 / F.count("*").over(column_window),
        }
    )
    n = F.col("n")
    row_total = F.col("row_total")
    column_total = F.col("column_total")
    expected = row_total * column_total / n
    expected_in_empty_cells = row_total * (n - F.sum(column_total).over(row_window)) / n
    # All cells of a 2x2 table have the same absolute deviation, so any one gives the statistic.
    corrected_deviation = F.greatest(
        F.abs(observed - expected) - YATES_CORRECTION, F.lit(0)
    )
    margin_product = row_total * (n - row_total) * column_total * (n - column_total)
    table_stats = (
        margins.withColumn("empty", expected_in_empty_cells * F.col("share_of_row"))
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                n=F.sum(count_col),
                rows=F.round(F.sum("share_of_row")).cast("long"),
                columns=F.round(F.sum("share_of_column")).cast("long"),
                pearson=F.sum((observed - expected) ** 2 / expected + F.col("empty")),
                yates=F.max(ratio(corrected_deviation**2 * n**3, margin_product)),
            )
        )
    )
    dof = (F.col("rows") - 1) * (F.col("columns") - 1)
    chi2 = (
        F.when(dof == 0, 0.0).when(dof == 1, F.col("yates")).otherwise(F.col("pearson"))
    )
    return table_stats.select(
        *group_cols,
        *alias_columns(
            chi2=chi2,
            p_value=chi_square_p_value(chi2, dof),
            dof=dof,
            n="n",
            cramers_v=F.sqrt(ratio(chi2, n * (F.least("rows", "columns") - 1))),
        ),
    )
