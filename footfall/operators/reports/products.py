"""Product performance reports: top sellers, low-converting products and revenue concentration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, alias_columns
from footfall.functions.exact import (
    amount_sum,
    amount_sum_or_zero,
    rounded_mean,
    rounded_ratio,
)
from footfall.functions.steps import sum_counts
from footfall.operators.models.products import revenue_sort_order
from footfall.operators.windows import bounded_window, row_number, split_window, total

SHORTLIST_COLUMNS = (
    "list_position",
    "product_id",
    "product_name",
    "product_category",
    "avg_price",
    "sessions_viewed",
    "view_to_cart_rate",
)


def product_performance(products: DataFrame, min_views: int = 200) -> DataFrame:
    """List products that meet ``min_views``. Revenue ranks and shares still refer to all products."""
    eligible = products.where(F.col("sessions_viewed") >= min_views)
    ranked = split_window(
        eligible, [], revenue_sort_order(), list_position=row_number()
    )
    return ranked.select("list_position", *products.columns)


def category_performance(products: DataFrame) -> DataFrame:
    """Aggregate product metrics by category. A session or order is counted once per product."""
    views = F.sum("sessions_viewed")
    return products.groupBy("product_category").agg(
        F.count("*").alias("products"),
        *sum_counts(["sessions_viewed", "sessions_added", "orders", "units_sold"]),
        *alias_columns(
            revenue=amount_sum_or_zero("revenue"),
            view_to_cart_rate=rounded_ratio(F.sum("sessions_added"), views, 4),
            view_to_order_rate=rounded_ratio(F.sum("orders"), views, 4),
            avg_price=rounded_mean("avg_price", 2),
            revenue_per_view_session=rounded_ratio(amount_sum("revenue"), views, 2),
        ),
    )


def top_products(
    products: DataFrame, limit: int = 15, min_views: int = 300
) -> DataFrame:
    """Return the top products by revenue among those that meet ``min_views``."""
    top_sellers = _top_n(
        products.where(F.col("sessions_viewed") >= min_views),
        revenue_sort_order(),
        limit,
    )
    return top_sellers.select(
        *SHORTLIST_COLUMNS, "view_to_order_rate", "units_sold", "revenue"
    )


def weak_products(
    products: DataFrame, limit: int = 10, more_views_than: int = 800
) -> DataFrame:
    """Return the high-traffic products with the lowest view-to-cart rates."""
    eligible = products.where(F.col("sessions_viewed") > more_views_than)
    lowest_converting = _top_n(
        eligible, ["view_to_cart_rate", *revenue_sort_order()], limit
    )
    return lowest_converting.select(*SHORTLIST_COLUMNS, "revenue")


def revenue_pareto(products: DataFrame, share: float = 0.8) -> DataFrame:
    """Compute the revenue Pareto curve and the number of products needed to reach ``share``."""
    curve = split_window(
        products,
        by=[],
        order=revenue_sort_order(),
        list_position=row_number(),
        short_of_share=total((F.col("cumulative_revenue_share") < share).cast("int")),
    )
    cutoff = F.zeroifnull("short_of_share") + 1
    return curve.select(
        "product_id",
        "list_position",
        "revenue_rank",
        "cumulative_revenue_share",
        *alias_columns(
            products_for_80=cutoff, in_head=F.col("list_position") <= cutoff
        ),
    )


def _top_n(
    products: DataFrame, sort_order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with row numbers. Only each partition's top rows are merged."""
    position = F.row_number().over(bounded_window(*sort_order)).cast("long")
    return (
        products.orderBy(*sort_order).limit(limit).withColumn("list_position", position)
    )
