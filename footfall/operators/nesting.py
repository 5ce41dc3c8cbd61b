"""Convert a flat tracker feed to the nested export schema, so the same models can read it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.dates import format_day, utc_date
from footfall.functions.events import is_event
from footfall.functions.exact import to_decimal_amount, round_to_cents
from footfall.operators.joins import SaltedJoin

# Hit columns that become ``event_params`` entries, in output order.
INTEGER_PARAMS = ("ga_session_id", "ga_session_number", "engagement_time_msec")
TEXT_PARAMS = ("page_location", "page_title")

MICROS_PER_DAY = 86_400_000_000


def nest_events(
    hits: DataFrame, line_items: DataFrame, profiles: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build one export row per hit, enriched with its line items and visitor profile.

    The feed has at-least-once delivery, so hits and line items are deduplicated. Hits with unknown
    visitors or products are kept; line items without a matching hit are dropped. Salted joins
    spread skewed keys (high-volume or null visitors, popular products) across tasks.
    """
    hits_with_baskets = hits.dropDuplicates(["hit_id"]).join(
        _aggregate_baskets(line_items, catalog), "hit_id", "left"
    )
    events = SaltedJoin.sized_by(hits, "visitor_key")(
        hits_with_baskets, profiles, "left"
    )
    purchase_fields = {
        "purchase_revenue": round_to_cents(F.zeroifnull("basket_value")),
        "transaction_id": F.col("transaction_id"),
        "total_item_quantity": F.zeroifnull("basket_quantity"),
    }
    return events.select(
        *alias_columns(
            hit_id="hit_id",
            event_date=format_day(utc_date(F.timestamp_micros("event_timestamp"))),
            event_timestamp="event_timestamp",
            event_name="event_name",
            event_params=F.array(
                *map(_build_event_param, INTEGER_PARAMS + TEXT_PARAMS)
            ),
            user_pseudo_id="user_pseudo_id",
            user_first_touch_timestamp=F.unix_date("first_touch_date") * MICROS_PER_DAY,
            device=F.struct(
                F.col("device_category").alias("category"),
                "operating_system",
                F.struct("browser").alias("web_info"),
            ),
            geo=F.struct("country", "region", "city"),
            traffic_source=F.struct(
                F.col("campaign").alias("name"), "medium", "source"
            ),
            items=F.coalesce("items", F.array()),
            ecommerce=F.struct(
                *(
                    F.when(is_event("purchase"), value).alias(name)
                    for name, value in purchase_fields.items()
                )
            ),
        )
    )


def _aggregate_baskets(line_items: DataFrame, catalog: DataFrame) -> DataFrame:
    item = F.struct("item_id", "item_name", "item_category", "price", "quantity").alias(
        "item"
    )
    priced_items = SaltedJoin.sized_by(line_items, "item_id")(
        line_items.distinct(), catalog, "left"
    )
    return priced_items.groupBy("hit_id").agg(
        *alias_columns(
            items=F.sort_array(F.collect_list(F.struct("line_no", item))).getField(
                "item"
            ),
            basket_value=F.sum(to_decimal_amount("price") * F.col("quantity")),
            basket_quantity=F.sum("quantity"),
        )
    )


def _build_event_param(key: str) -> Column:
    value_fields = alias_columns(
        string_value=key if key in TEXT_PARAMS else F.lit(None).cast("string"),
        int_value=key if key in INTEGER_PARAMS else F.lit(None).cast("long"),
        double_value=F.lit(None).cast("double"),
    )
    return F.struct(F.lit(key).alias("key"), F.struct(*value_fields).alias("value"))
