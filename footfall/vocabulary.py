"""Business definitions shared by all tables and reports: steps, rates, dimensions and labels."""

from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple


class Step(NamedTuple):
    """A funnel step: its session flag, the event that sets the flag, and its report label."""

    flag: str
    event: str
    label: str


class Rate(NamedTuple):
    """A funnel rate, defined by the names of its numerator and denominator session counts."""

    successes: str
    trials: str


class Period(NamedTuple):
    """An inclusive date range."""

    first_day: date
    last_day: date


# Steps 1 to 7 of the purchase funnel. Step 0 is the session itself.
STEPS = (
    Step("viewed_product", "view_item", "Product view"),
    Step("added_to_cart", "add_to_cart", "Add to cart"),
    Step("viewed_cart", "view_cart", "View cart"),
    Step("began_checkout", "begin_checkout", "Begin checkout"),
    Step("added_shipping", "add_shipping_info", "Shipping info"),
    Step("added_payment", "add_payment_info", "Payment info"),
    Step("purchased", "purchase", "Purchase"),
)
STEP_FLAGS = tuple(step.flag for step in STEPS)

# Events that trackers commonly send. Other events give the same results at a slightly higher cost.
COMMON_EVENTS = (
    *("session_start", "first_visit", "page_view", "scroll", "user_engagement"),
    *(
        "view_item_list",
        "select_item",
        "remove_from_cart",
        *(step.event for step in STEPS),
    ),
)

# Funnel transitions whose duration is measured, as (from step, to step).
STEP_TRANSITIONS = {
    "sec_view_to_cart": ("viewed_product", "added_to_cart"),
    "sec_cart_to_checkout": ("added_to_cart", "began_checkout"),
    "sec_shipping_to_payment": ("added_shipping", "added_payment"),
    "sec_checkout_to_purchase": ("began_checkout", "purchased"),
}

# Conversion rates used to compare segments.
RATES = {
    "product_view_rate": Rate("viewed_product", "sessions"),
    "view_to_cart_rate": Rate("added_to_cart", "viewed_product"),
    "cart_to_checkout_rate": Rate("began_checkout", "added_to_cart"),
    "shipping_to_payment_rate": Rate("added_payment", "added_shipping"),
    "checkout_to_purchase_rate": Rate("purchased", "began_checkout"),
    "session_conversion_rate": Rate("purchased", "sessions"),
}

# Each abandonment rate is one minus a conversion rate.
ABANDONMENT_RATES = {
    "cart_abandonment_rate": RATES["cart_to_checkout_rate"],
    "checkout_abandonment_rate": RATES["checkout_to_purchase_rate"],
}

# Session columns that a funnel can be segmented by.
DIMENSIONS = (
    "device_category",
    "operating_system",
    "browser",
    "country",
    "channel_group",
    "source_medium",
    "source",
    "medium",
    "campaign",
    "user_type",
    "primary_category",
    "price_band",
    "day_of_week",
    "day_part",
    "session_hour",
    "is_weekend",
)

# Low-cardinality dimensions that get their own mart and significance tests.
MAIN_DIMENSIONS = (
    "device_category",
    "channel_group",
    "country",
    "user_type",
    "price_band",
    "day_part",
)

# Marketing channels by traffic medium. Any other medium is Direct or Other, based on its source.
CHANNEL_MEDIA = {
    "Paid": ("cpc", "ppc", "paid_social", "display"),
    "Organic Search": ("organic",),
    "Referral": ("referral",),
    "Email": ("email",),
    "Affiliate": ("affiliate",),
}
ALL_CHANNELS = "All"

# Placeholders for a missing traffic source, medium and campaign.
DIRECT_SOURCE = "(direct)"
NO_MEDIUM = "(none)"
NO_CAMPAIGN = "(not set)"

# Bands of a session's mean viewed price, each with its exclusive upper bound.
PRICE_BANDS = {
    "1. Under $15": 15,
    "2. $15-30": 30,
    "3. $30-60": 60,
    "4. $60-100": 100,
    "5. $100+": float("inf"),
}
NO_PRICE_BAND = "No product view"

# Day parts as inclusive UTC hour ranges. All other hours count as night.
DAY_PARTS = {"Morning": (6, 11), "Afternoon": (12, 17), "Evening": (18, 22)}

# Default reporting period, and the promotion period that overlaps its end.
REPORTING_PERIOD = Period(date(2024, 9, 1), date(2024, 11, 30))
PROMOTION_PERIOD = Period(date(2024, 11, 25), date(2024, 12, 2))


def validate_names(
    names: str | Iterable[str], allowed: Collection[str], kind: str
) -> tuple[str, ...]:
    """Return ``names`` as a deduplicated tuple. Raise ``ValueError`` if empty or any is unknown."""
    selected = (names,) if isinstance(names, str) else tuple(dict.fromkeys(names))
    unknown = [name for name in selected if name not in allowed]
    if unknown or not selected:
        message = f"unknown {kind} {unknown[0]!r}" if unknown else f"no {kind} given"
        raise ValueError(f"{message}; choose from {', '.join(allowed)}")
    return selected
