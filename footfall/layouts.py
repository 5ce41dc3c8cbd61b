"""Schemas for the event export and for the tables read by downstream tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

EXPORT_SCHEMA = """
    event_date string,
    event_timestamp bigint,
    event_name string,
    event_params array<struct<
        key: string,
        value: struct<string_value: string, int_value: bigint, double_value: double>>>,
    user_pseudo_id string,
    user_first_touch_timestamp bigint,
    device struct<category: string, operating_system: string, web_info: struct<browser: string>>,
    geo struct<country: string, region: string, city: string>,
    traffic_source struct<name: string, medium: string, source: string>,
    items array<struct<
        item_id: string, item_name: string, item_category: string,
        price: double, quantity: bigint>>,
    ecommerce struct<purchase_revenue: double, transaction_id: string, total_item_quantity: bigint>
"""


@dataclass(frozen=True)
class Layout:
    """A flat table schema, defined in column order by a DDL string: ``name type, name type``."""

    ddl: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def names(self) -> list[str]:
        return list(self.types)

    def select(self, df: DataFrame) -> DataFrame:
        """Select only the schema's columns from ``df``, in order and cast to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )

    def plus(self, ddl: str) -> "Layout":
        return Layout(f"{self.ddl}, {ddl}")


STG_EVENTS = Layout("""
    event_id string, session_id string, event_date date, event_timestamp timestamp,
    event_name string, user_id string, ga_session_id bigint, session_number bigint,
    engagement_time_msec bigint, page_location string, page_title string,
    device_category string, operating_system string, browser string,
    country string, region string, city string,
    source string, medium string, campaign string, source_medium string, channel_group string,
    product_id string, product_name string, product_category string,
    price double, quantity bigint, item_revenue double,
    transaction_id string, purchase_revenue double, total_item_quantity bigint,
    event_hour bigint, day_of_week string
""")

FCT_SESSIONS = Layout("""
    session_id string, user_id string, session_date date,
    session_start timestamp, session_end timestamp, session_duration_sec bigint,
    session_number bigint, is_first_session boolean,
    device_category string, operating_system string, browser string, country string, region string,
    source string, medium string, campaign string, channel_group string, source_medium string,
    events bigint, pageviews bigint, view_item_events bigint, add_to_cart_events bigint,
    remove_from_cart_events bigint, transactions bigint,
    session_revenue double, engagement_time_sec double,
    products_viewed bigint, products_added bigint, avg_viewed_price double,
    categories_seen bigint, primary_category string,
    day_of_week string, is_weekend boolean, session_hour bigint, day_part string
""")

FCT_FUNNEL = Layout("""
    session_id string, user_id string, session_date date,
    session_seq bigint, user_total_sessions bigint, days_since_previous_session bigint,
    user_type string,
    device_category string, operating_system string, browser string, country string,
    source string, medium string, campaign string, channel_group string, source_medium string,
    primary_category string,
    day_of_week string, is_weekend boolean, session_hour bigint, day_part string,
    session_duration_sec bigint, pageviews bigint, products_viewed bigint,
    avg_viewed_price double, price_band string,
    session_started boolean, viewed_product boolean, added_to_cart boolean, viewed_cart boolean,
    began_checkout boolean, added_shipping boolean, added_payment boolean, purchased boolean,
    sec_view_to_cart bigint, sec_cart_to_checkout bigint,
    sec_shipping_to_payment bigint, sec_checkout_to_purchase bigint,
    furthest_step bigint, furthest_step_name string, session_revenue double
""")

ORDER_ROLLUP = Layout("""
    transaction_id string, session_id string, user_id string,
    order_timestamp timestamp, order_date date, device_category string, country string,
    source string, medium string, campaign string, channel_group string,
    order_value double, item_revenue_sum double, item_count bigint,
    distinct_products bigint, distinct_categories bigint, categories array<string>
""")

FCT_ORDERS = ORDER_ROLLUP.plus("""
    order_seq bigint, is_first_order boolean, days_since_previous_order bigint,
    avg_item_value double, order_hour bigint, order_day_of_week string, order_value_rank bigint
""")

PRODUCT_FUNNEL = Layout("""
    product_id string, product_name string, product_category string, avg_price double,
    sessions_viewed bigint, sessions_added bigint, sessions_removed bigint,
    sessions_checkout bigint, orders bigint, units_sold bigint, revenue double,
    view_to_cart_rate double, cart_to_order_rate double, view_to_order_rate double,
    cart_removal_rate double
""")

FCT_PRODUCT_PERFORMANCE = PRODUCT_FUNNEL.plus("""
    revenue_rank bigint, revenue_rank_in_category bigint,
    revenue_share double, cumulative_revenue_share double
""")

DIM_USERS = Layout("""
    user_id string, first_seen_date date, last_seen_date date,
    acquisition_week date, acquisition_month date,
    acquisition_source string, acquisition_medium string, acquisition_campaign string,
    acquisition_channel string, first_device string, country string,
    total_sessions bigint, active_days bigint, total_events bigint, total_pageviews bigint,
    total_product_views bigint, total_cart_additions bigint, total_time_on_site_sec bigint,
    sessions_with_cart bigint, sessions_with_checkout bigint, sessions_with_purchase bigint,
    total_orders bigint, total_revenue double, total_items_bought bigint,
    first_purchase_date date, second_purchase_date date, last_purchase_date date,
    average_order_value double, items_per_order double,
    days_to_first_purchase bigint, days_to_second_purchase bigint, lifespan_days bigint,
    is_returning_user boolean, is_customer boolean, is_repeat_customer boolean,
    lifecycle_segment string
""")

FCT_DAILY_KPIS = Layout("""
    event_date date, day_of_week string, users bigint, new_users bigint, returning_users bigint,
    sessions bigint, transactions bigint, revenue double, items_sold bigint,
    first_orders bigint, repeat_orders bigint, repeat_revenue double, sessions_per_user double,
    product_view_rate double, view_to_cart_rate double, cart_to_checkout_rate double,
    checkout_to_purchase_rate double, session_conversion_rate double,
    cart_abandonment_rate double, checkout_abandonment_rate double,
    average_order_value double, revenue_per_user double, revenue_per_session double,
    items_per_order double, repeat_revenue_share double,
    revenue_7d_avg double, sessions_7d_avg double,
    revenue_wow_growth double, users_wow_growth double, new_users_wow_growth double
""")

FCT_COHORT_RETENTION = Layout("""
    acquisition_week date, acquisition_channel string, week_index bigint, cohort_users bigint,
    active_users bigint, purchasing_users bigint, orders bigint, revenue double,
    retention_rate double, purchase_rate double, revenue_per_cohort_user double,
    weeks_observed bigint
""")

FUNNEL_DAILY_SEGMENTS = Layout("""
    session_date date, device_category string, channel_group string, country string,
    user_type string, sessions bigint, viewed_product bigint, added_to_cart bigint,
    began_checkout bigint, added_shipping bigint, added_payment bigint, purchased bigint,
    revenue double
""")

FUNNEL_BY = Layout("""
    dimension string, segment string, sessions bigint, users bigint,
    viewed_product bigint, added_to_cart bigint, viewed_cart bigint, began_checkout bigint,
    added_shipping bigint, added_payment bigint, purchased bigint, revenue double,
    product_view_rate double, view_to_cart_rate double, cart_to_checkout_rate double,
    shipping_to_payment_rate double, checkout_to_purchase_rate double,
    session_conversion_rate double, cart_abandonment_rate double,
    checkout_abandonment_rate double, revenue_per_session double
""")

ACQUISITION_QUALITY = Layout("""
    segment string, acquired_users bigint, returning_users bigint, customers bigint,
    repeat_customers bigint, revenue double, sessions_per_user double,
    product_views_per_user double, avg_days_to_first_purchase double,
    sessions bigint, added_to_cart bigint, began_checkout bigint, purchased bigint,
    view_to_cart_rate double, session_conversion_rate double, revenue_per_session double,
    user_conversion_rate double, repeat_customer_rate double, revenue_per_user double,
    returning_user_rate double, user_share double, revenue_share double
""")

PRODUCT_DIMENSION = Layout(
    "product_id string, product_name string, product_category string, price double"
)
