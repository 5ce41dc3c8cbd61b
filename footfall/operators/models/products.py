"""Product models: aggregate item rows to one row per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, first_non_null_by, alias_columns
from footfall.functions.events import is_event
from footfall.functions.exact import to_decimal_amount, rounded_ratio, round_to_cents
from footfall.layouts import FCT_PRODUCT_PERFORMANCE, PRODUCT_FUNNEL
from footfall.operators.windows import (
    dense_rank_descending,
    running_sum,
    split_window,
    total,
    with_range_blocks,
)

# Maps each product attribute to its column name in the catalog.
PRODUCT_ATTRIBUTES = {
    "product_name": "item_name",
    "product_category": "item_category",
    "price": "price",
}

# Maps each count column to its event. Purchases count distinct orders; the rest, distinct sessions.
SESSION_COUNT_EVENTS = {
    "sessions_viewed": "view_item",
    "sessions_added": "add_to_cart",
    "sessions_removed": "remove_from_cart",
    "sessions_checkout": "begin_checkout",
    "orders": "purchase",
}


def revenue_sort_order() -> list[ColumnOrName]:
    """Return the sort order for all product lists: revenue descending, then product id."""
    return [F.desc("revenue"), "product_id"]


def product_funnel(staged: DataFrame) -> DataFrame:
    """Build the view-cart-order funnel per product. Rates can exceed 1, as steps can be skipped."""
    rates = {
        "view_to_cart_rate": rounded_ratio("sessions_added", "sessions_viewed", 4),
        "cart_to_order_rate": rounded_ratio("orders", "sessions_added", 4),
        "view_to_order_rate": rounded_ratio("orders", "sessions_viewed", 4),
        "cart_removal_rate": rounded_ratio("sessions_removed", "sessions_added", 4),
    }
    return PRODUCT_FUNNEL.select(
        _aggregate_observed_products(staged).withColumns(rates)
    )


def fct_product_performance(products: DataFrame) -> DataFrame:
    """Add revenue ranks and shares to ``product_funnel``.

    Tied products get the same rank, but the cumulative share still accumulates row by row.
    """
    ranked_overall = split_window(
        with_range_blocks(products, revenue_sort_order(), "revenue_range"),
        by=[],
        order=revenue_sort_order(),
        block=F.col("revenue_range"),
        revenue_rank=dense_rank_descending("revenue"),
        revenue_so_far=running_sum(to_decimal_amount("revenue")),
        all_revenue=total(to_decimal_amount("revenue")),
    )
    ranked = split_window(
        ranked_overall,
        by=["product_category"],
        order=revenue_sort_order(),
        block=F.col("revenue_range"),
        revenue_rank_in_category=dense_rank_descending("revenue"),
    )
    shares = {
        "revenue_share": rounded_ratio("revenue", "all_revenue", 4),
        "cumulative_revenue_share": rounded_ratio("revenue_so_far", "all_revenue", 4),
    }
    return FCT_PRODUCT_PERFORMANCE.select(ranked.withColumns(shares))


def dim_products(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the product dimension from every product in the catalog or the events.

    Attributes come from the catalog. Products missing from it use their latest event values.
    """
    catalog_products = catalog.select(
        *alias_columns(product_id="item_id", listed=F.lit(True)),
        *alias_columns(
            **{f"listed_{name}": field for name, field in PRODUCT_ATTRIBUTES.items()}
        ),
    )
    in_catalog = F.isnotnull("listed")
    attributes = {
        name: F.when(in_catalog, F.col(f"listed_{name}")).otherwise(
            F.col(f"latest_{name}")
        )
        for name in PRODUCT_ATTRIBUTES
    }
    return catalog_products.join(
        _aggregate_observed_products(staged), "product_id", "full"
    ).select(
        "product_id",
        *alias_columns(**attributes, in_catalog=in_catalog),
        "sessions_viewed",
        "revenue",
    )


def _aggregate_observed_products(staged: DataFrame) -> DataFrame:
    items = staged.where(F.isnotnull("product_id"))
    return (
        _aggregate_sales(items)
        .join(_count_product_sessions(items), "product_id", "left")
        .fillna(0, list(SESSION_COUNT_EVENTS))
    )


def _aggregate_sales(items: DataFrame) -> DataFrame:
    # A product has few distinct names and prices. Pre-aggregating by variant avoids string
    # comparisons and decimal arithmetic on every item row.
    variants = items.groupBy("product_id", *PRODUCT_ATTRIBUTES).agg(
        *alias_columns(
            priced_rows=F.count("price"),
            units=F.sum(F.when(is_event("purchase"), F.col("quantity"))),
            last_seen=F.max(F.unix_micros("event_timestamp")),
        )
    )
    price = to_decimal_amount("price")
    return variants.groupBy("product_id").agg(
        *alias_columns(
            product_name=F.min("product_name"),
            product_category=F.min("product_category"),
            avg_price=rounded_ratio(
                F.sum(price * F.col("priced_rows")), F.sum("priced_rows"), 2
            ),
            units_sold=F.zeroifnull(F.sum("units")),
            revenue=round_to_cents(F.zeroifnull(F.sum(price * F.col("units")))),
            **{
                f"latest_{name}": first_non_null_by(name, -F.col("last_seen"))
                for name in PRODUCT_ATTRIBUTES
            },
        )
    )


def _count_product_sessions(items: DataFrame) -> DataFrame:
    count_key = F.when(is_event("purchase"), F.col("transaction_id")).otherwise(
        F.col("session_id")
    )
    has_key = F.isnotnull("unit")
    return (
        items.where(F.col("event_name").isin(*SESSION_COUNT_EVENTS.values()))
        .select("product_id", "event_name", count_key.alias("unit"))
        .distinct()
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(has_key & is_event(event)).alias(name)
                for name, event in SESSION_COUNT_EVENTS.items()
            )
        )
    )
