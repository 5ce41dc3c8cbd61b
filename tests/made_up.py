"""Synthetic test data. All users, products, orders and edge-case strings are fictional."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.plans.models import Models
from footfall.vocabulary import STEP_FLAGS, STEPS

MONDAY = datetime(2024, 9, 2, tzinfo=UTC)
HOUR, DAY = 3600, 86400

EDGE_CASE_STRINGS = (
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nbreaks",
    "#hash",
    "NULL",
    "Côte d'Ombrelle",
    "\U0001f6d2",
    "～",
)


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


def _int_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.int64())


def _double_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.float64())


def _params_type(*double_names: str) -> pa.DataType:
    value_type = pa.struct(
        _string_fields("string_value")
        | _int_fields("int_value")
        | _double_fields(*double_names)
    )
    return pa.list_(pa.struct({"key": pa.string(), "value": value_type}))


_PRODUCT_FIELDS = _string_fields(
    "item_id", "item_name", "item_category"
) | _double_fields("price")
_PROFILE_COLUMNS = (
    "operating_system",
    "browser",
    "country",
    "region",
    "city",
    "source",
    "medium",
)
_FILTER_COLUMNS = (
    "device_categories",
    "channel_groups",
    "countries",
    "user_types",
    "product_categories",
)
_EXPORT_FIELDS = {
    "event_date": pa.string(),
    "event_timestamp": pa.int64(),
    "event_name": pa.string(),
    "event_params": _params_type("double_value"),
    "user_pseudo_id": pa.string(),
    "user_first_touch_timestamp": pa.int64(),
    "device": pa.struct(
        _string_fields("category", "operating_system")
        | {"web_info": pa.struct(_string_fields("browser"))}
    ),
    "geo": pa.struct(_string_fields("country", "region", "city")),
    "traffic_source": pa.struct(_string_fields("name", "medium", "source")),
    "items": pa.list_(pa.struct(_PRODUCT_FIELDS | _int_fields("quantity"))),
    "ecommerce": pa.struct(
        _double_fields("purchase_revenue")
        | _string_fields("transaction_id")
        | _int_fields("total_item_quantity")
    ),
}
SCHEMAS = {
    "raw_events": _EXPORT_FIELDS,
    # Newer schema version: columns reordered, one column dropped, and extra fields added.
    "late_events": {
        **{
            name: dtype
            for name, dtype in reversed(_EXPORT_FIELDS.items())
            if "first_touch" not in name
        },
        "event_params": _params_type("float_value", "double_value"),
        "platform": pa.string(),
        "delivery_no": pa.int32(),
    },
    "tracker_hits": {
        **_int_fields("hit_id", "visitor_key", "event_timestamp"),
        **_int_fields("ga_session_id", "ga_session_number", "engagement_time_msec"),
        **_string_fields("event_name", "page_location", "page_title", "transaction_id"),
    },
    "tracker_hit_lines": _int_fields("hit_id", "line_no", "quantity")
    | _string_fields("item_id"),
    "visitor_profiles": {
        "visitor_key": pa.int64(),
        "first_touch_date": pa.date32(),
        **_string_fields(
            "user_pseudo_id", "device_category", *_PROFILE_COLUMNS, "campaign"
        ),
    },
    "product_catalog": _PRODUCT_FIELDS,
    "report_filters": {
        "filter_id": pa.int64(),
        **dict.fromkeys(["date_from", "date_to"], pa.date32()),
        **dict.fromkeys(_FILTER_COLUMNS, pa.list_(pa.string())),
    },
    "experiment_backlog": {
        "experiment_id": pa.int64(),
        **_string_fields(
            "experiment_name",
            "from_step",
            "to_step",
            "device_category",
            "channel_group",
        ),
        **_double_fields("traffic_share", "relative_mde", "target_power", "alpha"),
    },
}


def item(
    product="p1", price=10.0, quantity=None, category="Tools", name="Hammer"
) -> dict:
    return {
        "item_id": product,
        "item_name": name,
        "item_category": category,
        "price": price,
        "quantity": quantity,
    }


def event(
    name="page_view",
    at=0.0,
    user="1.1",
    session=1,
    *,
    days_late=0,
    number=None,
    engagement=None,
    device="desktop",
    country="Varn",
    source=None,
    medium=None,
    items=(),
    order=None,
    revenue=None,
    page=None,
) -> dict:
    """Build an export row timestamped ``at`` seconds after ``MONDAY`` (midnight UTC)."""
    params = {
        "engagement_time_msec": engagement,
        "ga_session_id": session,
        "ga_session_number": number,
    }
    return {
        "event_date": f"{MONDAY + timedelta(days=days_late, seconds=at):%Y%m%d}",
        "event_timestamp": int(MONDAY.timestamp()) * 10**6 + round(at * 10**6),
        "event_name": name,
        "event_params": [
            {"key": key, "value": {"int_value": value}}
            for key, value in params.items()
            if value is not None
        ]
        + [{"key": "page_location", "value": {"string_value": page}}]
        * (page is not None),
        "user_pseudo_id": user,
        "device": {"category": device},
        "geo": {"country": country},
        "traffic_source": {"source": source, "medium": medium},
        "items": None if items is None else list(items),
        "ecommerce": {"purchase_revenue": revenue, "transaction_id": order},
    }


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def export(spark: SparkSession, *events: dict) -> DataFrame:
    return spark.createDataFrame(table("raw_events", list(events)))


def models(spark: SparkSession, *events: dict) -> Models:
    return Models(export(spark, *events))


def write_input_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_messy_tables(seed: int, num_sessions: int = 900) -> dict[str, list[dict]]:
    """Generate all input tables with low cardinality so ties, rounding midpoints and duplicates are common."""
    rng = _MessyDataGenerator(seed)
    events = [row for _ in range(num_sessions) for row in rng.session()]
    rng.shuffle(events)
    num_delayed = len(events) // 20
    late_events = events[:num_delayed] + rng.sample(events, num_delayed // 4)
    return {
        "raw_events": events[num_delayed:],
        "late_events": [
            {**row, "delivery_no": rng.randint(1, 2)} for row in late_events
        ],
        "product_catalog": [{**rng.item(), "item_id": f"p{n}"} for n in range(10, 50)],
        "report_filters": [{"filter_id": 0}, *map(rng.saved_filter, range(1, 16))],
        "experiment_backlog": list(map(rng.proposal, range(60))),
        **rng.tracker_feed(),
    }


class _MessyDataGenerator(random.Random):
    DEVICES = (
        "desktop",
        "desktop",
        "desktop",
        "mobile",
        "mobile",
        "mobile",
        "tablet",
        "Mobile",
    )
    MEDIA = (
        "cpc",
        "CPC",
        "organic",
        "organic",
        "referral",
        "email",
        "affiliate",
        "",
        None,
        None,
    )
    CATEGORIES = ("Tools", "Bed, Bath", "Décor", "", 'The "best"')
    PRICES = (14.99, 15.0, 0.005, 1.005, 29.995, 60.0, 100.0, 0.0, -3.0, 7.123456)
    PAGES = ("/", "/?from=mail", "/Cart", "/cart#sum?", "#", "/é", "/", None)
    REVENUES = (10.0, 10.0, 10.005, 29.97, 0.0, -5.0, 1.0049, 120.5, 333.3333, 47.11)

    def maybe(self, options, missing=0.1):
        return None if self.random() < missing else self.choice(options)

    def item(self) -> dict:
        return item(
            product=self.maybe([f"p{n}" for n in [0] * 15 + list(range(40))]),
            price=self.maybe(self.PRICES),
            quantity=self.maybe([1, 1, 2, 3, 0, -1]),
            category=self.maybe(self.CATEGORIES),
            name=self.maybe(EDGE_CASE_STRINGS[1:], missing=0.9),
        )

    def context(self) -> dict:
        return {
            "device": self.maybe(self.DEVICES),
            "country": self.maybe(("Varn",) * 20 + EDGE_CASE_STRINGS),
            "source": self.maybe(
                ["seek", "a / b", "a", "(direct)", 'q"\n'], missing=0.3
            ),
            "medium": self.choice(self.MEDIA),
        }

    def session(self) -> list[dict]:
        user_ids = ["kiosk"] * 150 + [""] * 3 + [f"{n}.1" for n in range(300)]
        user_id = self.maybe(user_ids, missing=0.03)
        session_id = self.maybe(range(-2, 2000), missing=0.05)
        start = self.randint(-3, 95) * DAY + self.choice(
            [0, 6 * HOUR - 1, 12 * HOUR, DAY - 2]
        )
        funnel_events = [
            step.event for step in STEPS[: self.choice([0, 1, 1, 2, 4, 5, 7, 7])]
        ]
        extra_events = self.sample(
            ["page_view", "view_item", "remove_from_cart", "Add_To_Cart"], 2
        )
        context, rows = self.context(), []
        for name in (
            name for name in extra_events + funnel_events if self.random() < 0.85
        ):
            event_time = start + self.choice([0, 0, 0, 0.9, 1.1, 5, 61, 400])
            transaction_id = self.maybe(
                ["(not set)", *[f"T{self.randrange(10**4)}"] * 4]
            )
            for _ in range(self.choice([1, 1, 1, 2])):
                items = [
                    self.maybe([self.item()]) for _ in range(self.choice([0, 1, 1, 3]))
                ]
                row = event(
                    *(name, event_time, user_id, session_id),
                    days_late=self.choice([0] * 15 + [-1, 1, 3]),
                    number=self.maybe([1, 1, 2], missing=0.3),
                    engagement=self.maybe([1, 1500, 20_001]),
                    items=self.maybe([items]),
                    order=transaction_id,
                    revenue=self.maybe(self.REVENUES),
                    page=self.PAGES[
                        (len(rows) ** 2 + len(items) + start) % len(self.PAGES)
                    ],
                    **(context if self.random() < 0.8 else self.context()),
                )
                nullable_columns = [
                    "event_params",
                    "device",
                    "geo",
                    "traffic_source",
                    "ecommerce",
                ]
                row |= {
                    column: None for column in nullable_columns if self.random() < 0.02
                }
                rows += [row] * self.choice([1] * 9 + [2])
        return rows

    def saved_filter(self, number: int) -> dict:
        days = [date(2024, 9, 1) + timedelta(offset) for offset in range(0, 100, 9)]
        filter_options = (
            self.DEVICES,
            ("Paid", "Direct", "Other", "Email", "paid", "*"),
            ("Varn", "Varn", "", "x') OR ('1'='1"),
            ("New", "Returning"),
            self.CATEGORIES,
        )
        filter_values = {
            name: self.maybe(
                [[self.maybe(options) for _ in range(self.randrange(4))]], missing=0.4
            )
            for name, options in zip(_FILTER_COLUMNS, filter_options, strict=True)
        }
        date_bounds = {
            name: self.maybe(days, missing=0.5) for name in ("date_from", "date_to")
        }
        return {"filter_id": number, **date_bounds, **filter_values}

    def proposal(self, number: int) -> dict:
        return {
            "experiment_id": number,
            "experiment_name": self.maybe(EDGE_CASE_STRINGS),
            "from_step": self.maybe(
                ["session_started", *STEP_FLAGS[:3], "sessions"], missing=0.05
            ),
            "to_step": self.maybe(STEP_FLAGS, missing=0.05),
            "device_category": self.maybe(["mobile", "desktop", "watch"], missing=0.6),
            "channel_group": self.maybe(["Paid", "Other"], missing=0.6),
            "traffic_share": self.maybe([1.0, 0.16, 0.5, 0.0, -1.0]),
            "relative_mde": self.maybe([0.02, 0.05, 0.1, 0.25, 0.25, 0.0, -0.1, 5.0]),
            "target_power": self.maybe([0.8, 0.9, 0.95, 0.11, 1.0], missing=0.3),
            "alpha": self.maybe([0.05, 0.01, 0.1, 1e-9, 0.0], missing=0.3),
        }

    def tracker_feed(self) -> dict[str, list[dict]]:
        hits = [
            {
                "hit_id": hit_id,
                "visitor_key": self.maybe(range(12)),
                "event_timestamp": event(at=self.randrange(3 * DAY))["event_timestamp"],
                "event_name": self.choice(["purchase", "view_item", "Purchase"]),
                "ga_session_id": self.maybe([1, 2**40]),
                "page_title": self.maybe(EDGE_CASE_STRINGS),
                "transaction_id": self.maybe([f"S{hit_id}"]),
            }
            for hit_id in range(120)
        ]
        lines = [
            {**self.item(), "hit_id": hit_id, "line_no": line_no}
            for hit_id in range(130)
            for line_no in self.sample(range(1, 12), self.randrange(4))
        ]
        profiles = [
            {
                "visitor_key": key,
                "user_pseudo_id": f"{key}.2",
                "first_touch_date": self.maybe([date(2024, 8, 31)]),
                **{name: self.maybe(EDGE_CASE_STRINGS) for name in _PROFILE_COLUMNS},
            }
            for key in range(10)
        ]
        return {
            "tracker_hits": hits + hits[:20],
            "tracker_hit_lines": lines + lines[:30],
            "visitor_profiles": profiles,
        }
