"""Test cart reminders, welcome series, page flow and quarantine against hand-computed results."""

from datetime import date

from footfall.operators.reports.pages import page_flow
from footfall.operators.reports.welcome import welcome_series
from footfall.plans.publishing import publish_reminders, get_published_table
from footfall.plans.quarantine import quarantine, quarantine_events
from footfall.sources.export import read_landed_events
from tests import made_up
from tests.made_up import DAY, event, item
from tests.support import assert_row_contains, assert_same_rows, index_by_key

ADD = "add_to_cart"
REMOVE = "remove_from_cart"
BUY = "purchase"


def test_classifies_cart_outcomes_and_publishes_reminders(spark, tmp_path):
    actions_by_product = {
        "bought": [(ADD, 0, 1), (BUY, 5, 1), (REMOVE, 6, 1)],
        "recovered": [(ADD, 0, 1), (BUY, DAY, 2)],
        "removed": [(ADD, 0, 1), (REMOVE, 5, 2), (BUY, 6, 2)],
        "left twice": [(BUY, 0, 1), (ADD, 1, 1), (ADD, DAY, 2)],
        "added again": [(ADD, 0, 1), (REMOVE, 1, 1), (ADD, 2, 1)],
        "closed at once": [(ADD, 0, 1), (REMOVE, 0, 1)],
        "sold and removed at once": [(ADD, 0, 1), (REMOVE, 5, 1), (BUY, 5, 2)],
        "left in two tabs": [(ADD, 0, 2), (ADD, 0, 1)],
    }
    events = [
        event(
            name,
            event_time,
            session=session,
            items=[item(product, price=2.5, quantity=2)],
        )
        for product, actions in actions_by_product.items()
        for name, event_time, session in actions
    ]
    report_df = publish_reminders(
        made_up.models(spark, *events).stg_events, str(tmp_path)
    )
    additions = index_by_key(report_df, "product_id", "session_id")
    assert {key: (row["outcome"], row["remind"]) for key, row in additions.items()} == {
        ("bought", "1.1.1"): ("bought", False),
        ("recovered", "1.1.1"): ("recovered", False),
        ("removed", "1.1.1"): ("removed", False),
        ("left twice", "1.1.1"): ("left", False),
        ("left twice", "1.1.2"): ("left", True),
        ("added again", "1.1.1"): ("left", True),
        ("closed at once", "1.1.1"): ("removed", False),
        ("sold and removed at once", "1.1.1"): ("recovered", False),
        ("left in two tabs", "1.1.1"): ("left", True),
        ("left in two tabs", "1.1.2"): ("left", False),
    }
    reminders = index_by_key(
        get_published_table(spark, str(tmp_path), "carts", "reminders").read(),
        "product_id",
    )
    cart_values = {product: row["cart_value"] for product, row in reminders.items()}
    assert cart_values == {
        "left twice": 5.0,
        "added again": 5.0,
        "left in two tabs": 5.0,
    }


def test_quarantine_classifies_rows_by_first_matching_rule(spark, tmp_path):
    purchase = event(BUY, order="T1", revenue=4.0)
    rejected = [
        ("no user", event(BUY, user=None, session=None)),
        *[("no session id", event(BUY, session=None, revenue=1.0))] * 2,
        ("no transaction id", event(BUY, order="(not set)", revenue=-2.0)),
        ("bad order value", event(BUY, order="T1", revenue=0.0)),
        *[("copy", purchase)] * 2,
    ]
    accepted = [purchase, purchase | {"items": None}, event(session=0)]
    events_df = made_up.export(spark, *accepted, *(row for _, row in rejected))
    report = index_by_key(quarantine_events(events_df, str(tmp_path)), "verdict")
    assert {verdict: tuple(row.values())[2:] for verdict, row in report.items()} == {
        "no user": (1, 0.1, 0.0),
        "no session id": (2, 0.2, 2.0),
        "no transaction id": (1, 0.1, -2.0),
        "bad order value": (1, 0.1, 0.0),
        "copy": (2, 0.2, 8.0),
        "accepted": (3, 0.3, 8.0),
    }
    assert_same_rows(
        read_landed_events(spark, str(tmp_path)), made_up.export(spark, *accepted)
    )
    quarantined_df = quarantine(spark, str(tmp_path)).read().drop("verdict")
    assert_same_rows(
        quarantined_df, made_up.export(spark, *(row for _, row in rejected))
    )


def test_welcome_series_computes_first_week_activity_and_baselines(spark):
    def event_on_day(day, name="page_view", user="wednesday", second=0, **kwargs):
        return event(name, day * DAY + second, user, session=day + 1, **kwargs)

    models = made_up.models(
        spark,
        event_on_day(
            2,
            "view_item",
            items=[item(category="b"), item(category="B"), item(category=None)],
        ),
        event_on_day(8, "view_item", items=[item(category="day six")]),
        event_on_day(9, "view_item", items=[item(category="day seven")]),
        event_on_day(
            3,
            ADD,
            items=[
                item(name) for name in ("kept", "tied", "back", "bought later", None)
            ],
        ),
        event_on_day(3, REMOVE, items=[item("tied"), item("back")]),
        event_on_day(3, ADD, second=1, items=[item("back")]),
        event_on_day(
            15, BUY, items=[item("bought later")], order="day 13", revenue=10.005
        ),
        event_on_day(16, BUY, order="day 14", revenue=99.0),
        event_on_day(0, user="gone"),
        event_on_day(14, user="gone"),
        event_on_day(4, BUY, user="friday", order="recent", revenue=1.0),
        event_on_day(7, user="too new"),
    )
    welcome_df = welcome_series(models.stg_events, models.session_facts, models.orders)
    users = {
        user: tuple(row.values())[1:]
        for user, row in index_by_key(welcome_df, "user_id").items()
    }
    interests = ["B", "b", "day six"], ["back", "bought later", "kept"]
    assert users == {
        "wednesday": (date(2024, 9, 4), *interests, True, True, 10.005),
        "gone": (date(2024, 9, 2), [], [], False, False, 0.0),
        "friday": (date(2024, 9, 6), [], [], False, None, None),
        "too new": (date(2024, 9, 9), [], [], None, None, None),
    }


def test_page_flow_collapses_consecutive_duplicates_breaks_ties_by_page_and_adds_exits(
    spark,
):
    models = made_up.models(
        spark,
        event(at=0, page="/home?utm=1#top"),
        event(at=1, page="/home#top?x"),
        event(at=2, page="/toy"),
        event(at=2, page="/Toy"),
        event(at=3),
        event(at=4, page="/home"),
        event(BUY, 5, page="/Toy"),
        event(session=2, page="/home"),
        event(session=3, page="?only=query", source="mail", medium="email"),
        event(user=None, page="/unknown"),
    )
    key_columns = "source_medium", "from_page", "to_page"
    transitions = index_by_key(
        page_flow(models.stg_events, models.funnel), *key_columns
    )
    assert_row_contains(
        transitions.pop(("mail / email", None, "")), moves=1, move_share=1.0
    )
    assert_row_contains(
        transitions.pop(("mail / email", "", None)), moves=1, bounced_sessions=1
    )
    assert {key[1:]: tuple(row.values())[3:] for key, row in transitions.items()} == {
        (None, "/home"): (2, 2, 1, 1, 1.0),
        ("/home", "/Toy"): (2, 1, 0, 1, 2 / 3),
        ("/home", None): (1, 1, 1, 0, 1 / 3),
        ("/Toy", "/toy"): (1, 1, 0, 1, 0.5),
        ("/Toy", None): (1, 1, 0, 1, 0.5),
        ("/toy", "/home"): (1, 1, 0, 1, 1.0),
    }
