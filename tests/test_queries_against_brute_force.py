"""Check queries with no SQL equivalent against brute-force Python over the SQL reference tables."""

import hashlib
import math
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from statistics import fmean, median, stdev

import numpy as np
import pytest

from footfall.queries.statistics import SCENARIOS
from footfall.vocabulary import MAIN_DIMENSIONS, STEP_TRANSITIONS, STEP_FLAGS
from tests import brute_force as brute
from tests.support import (
    assert_row_contains,
    assert_same_rows,
    index_by_key,
    collect_rows,
)

REFERENCE_LEVELS = {
    "device_category": "desktop",
    "channel_group": "Direct",
    "user_type": "New",
}


@pytest.fixture(scope="module")
def sessions(expected):
    return expected.rows("fct_funnel")


@pytest.fixture(scope="module")
def days(sessions):
    return len({session["session_date"] for session in sessions})


@pytest.fixture(scope="module")
def comparisons(expected):
    return brute.compare_segments(expected.rows("segment_rate_intervals"))


@pytest.fixture(scope="module")
def values_by_device(expected, sessions):
    devices = {
        session["session_id"]: session["device_category"] for session in sessions
    }
    values = defaultdict(list)
    for order in expected.rows("fct_orders"):
        if devices.get(order["session_id"]) is not None:
            values[devices[order["session_id"]]].append(order["order_value"])
    return dict(values)


@pytest.fixture(scope="module")
def key_rates(sessions, days):
    """Map each metric to (reported rate, rate rounded to four decimals, daily traffic)."""
    mobile = where(sessions, device_category="mobile")
    counts = {
        "session_conversion_rate": (count(sessions, "purchased"), len(sessions)),
        "view_to_cart_rate": count(sessions, "added_to_cart", "viewed_product"),
        "cart_to_checkout_rate": count(sessions, "began_checkout", "added_to_cart"),
        "mobile_shipping_to_payment_rate": count(
            mobile, "added_payment", "added_shipping"
        ),
    }
    return {
        metric: (
            (
                brute.safe_divide(successes, trials)
                if metric.startswith("mobile")
                else brute.round_ratio(successes, trials, 4)
            ),
            brute.round_ratio(successes, trials, 4),
            int(brute.round_ratio(trials, days, 0)) if days else None,
        )
        for metric, (successes, trials) in counts.items()
    }


def where(rows, **values):
    return [
        row for row in rows if all(row[name] == value for name, value in values.items())
    ]


def count(rows, *flags):
    counts = tuple(sum(row[flag] for row in rows) for flag in flags)
    return counts if len(flags) > 1 else counts[0]


@pytest.mark.parametrize("query", ["two_proportion_test"])
def test_two_proportion_test(result, sessions):
    expected_rows = []
    for channel in {session["channel_group"] for session in sessions}:
        a, b = (
            where(sessions, channel_group=channel, device_category=device)
            for device in ("desktop", "mobile")
        )
        steps = ("added_payment", "added_shipping")
        counts = (*count(a, *steps), *count(b, *steps))
        named_counts = dict(
            zip(("successes_a", "n_a", "successes_b", "n_b"), counts, strict=True)
        )
        expected_rows.append(
            {"channel_group": channel, **named_counts, **brute.z_test(*counts)}
        )
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("query", ["compare_segments"])
def test_compare_segments(result, comparisons):
    assert_same_rows(result, comparisons)


@pytest.mark.parametrize("query", ["funnel_stage_comparison"])
def test_funnel_stage_comparison(result, comparisons):
    def get_stage_stats(prefix, metric):
        return {
            comparison["segment"]: {
                f"{prefix}_baseline": comparison["baseline"],
                f"{prefix}_rate": comparison["rate_b"],
                f"{prefix}_diff": comparison["absolute_diff"],
                f"{prefix}_p_adjusted": comparison["p_adjusted"],
                f"{prefix}_significant": comparison["significant"],
            }
            for comparison in where(
                comparisons, dimension="channel_group", metric=metric
            )
        }

    top = get_stage_stats("top", "view_to_cart_rate")
    bottom = get_stage_stats("bottom", "checkout_to_purchase_rate")
    expected_rows = [
        {"channel_group": name} | top[name] | bottom[name]
        for name in top
        if name in bottom
    ]
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("query", ["chi_square"])
def test_chi_square(result, sessions):
    expected_rows = [
        {"dimension": name}
        | brute.chi_square([(s[name], s["furthest_step"]) for s in sessions])
        for name in MAIN_DIMENSIONS
        if sessions
    ]
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("query", ["mann_whitney"])
def test_mann_whitney(result, values_by_device):
    a, b = (
        [value for value in values_by_device.get(device, []) if value is not None]
        for device in ("desktop", "mobile")
    )
    assert_same_rows(result, [brute.mann_whitney(a, b)])


@pytest.mark.parametrize("query", ["bootstrap_mean_ci"])
def test_bootstrap_mean_ci(result, values_by_device):
    intervals = index_by_key(result, "device_category")
    assert intervals.keys() == values_by_device.keys()
    for device, row in intervals.items():
        values = [value for value in values_by_device[device] if value is not None]
        assert row["orders"] == len(values_by_device[device])
        if not values:
            assert_row_contains(
                row, mean_aov=None, median_aov=None, ci_low=None, ci_high=None
            )
            continue
        assert row["mean_aov"] == pytest.approx(fmean(values))
        assert row["median_aov"] == median(values)
        assert min(values) <= row["ci_low"] <= row["ci_high"] <= max(values)
        if len(values) >= 30:
            means = (
                np.random.default_rng(0)
                .choice(values, (40_000, len(values)))
                .mean(axis=1)
            )
            std_error = stdev(values) / math.sqrt(len(values))
            bounds = pytest.approx(
                np.quantile(means, [0.025, 0.975]), abs=0.2 * std_error
            )
            assert [row["ci_low"], row["ci_high"]] == bounds


@pytest.mark.parametrize("query", ["purchase_odds_ratios"])
def test_purchase_odds_ratios(result, expected):
    numeric_features = ["log_price", "products_viewed", "log_duration"]
    _, *expected_rows = brute.logit(
        expected.rows("session_model_frame"),
        "purchased",
        numeric_features,
        REFERENCE_LEVELS,
    )
    assert_same_rows(result, expected_rows, tolerance=1e-8)


@pytest.mark.parametrize("query", ["payment_odds_ratios"])
def test_payment_odds_ratios(result, sessions):
    rows = [
        session | {"log_price": math.log10(session["avg_viewed_price"] + 1)}
        for session in where(sessions, added_shipping=True)
        if session["avg_viewed_price"] is not None and session["avg_viewed_price"] > -1
    ]
    expected_rows = [
        {name: value for name, value in term.items() if not name.startswith("ci_")}
        for term in brute.logit(rows, "added_payment", ["log_price"], REFERENCE_LEVELS)
    ]
    assert_same_rows(result, expected_rows, tolerance=1e-8)


@pytest.mark.parametrize("query", ["sample_size_grid"])
def test_sample_size_grid(result, key_rates):
    expected_rows = []
    for metric, (rate, _, _) in key_rates.items():
        for lift in (0.03, 0.05, 0.1, 0.2):
            feasible = (
                bool(rate)
                and brute.to_fraction(rate) * (1 + brute.to_fraction(lift)) < 1
            )
            n_per_arm = brute.sample_size(rate, rate * (1 + lift)) if feasible else None
            expected_rows.append(
                {"metric": metric, "relative_mde": lift, "baseline_rate": rate}
                | {"feasible": feasible, "n_per_arm": n_per_arm}
            )
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("query", ["detectable_lift"])
def test_detectable_lift(result, key_rates):
    expected_rows = []
    for metric, (rate, _, daily_units) in key_rates.items():
        n_per_arm = None if daily_units is None else daily_units * 7
        lift = None
        if n_per_arm and rate and rate < 1:
            angle = (
                math.asin(math.sqrt(rate))
                + brute.solve_noncentrality() * math.sqrt(2 / n_per_arm) / 2
            )
            lift = math.sin(angle) ** 2 / rate - 1 if angle <= math.pi / 2 else None
        expected_rows.append(
            {"metric": metric, "baseline_rate": rate, "daily_units": daily_units}
            | {"n_per_arm": n_per_arm, "detectable_relative_lift": lift}
        )
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("query", ["experiment_duration_curve"])
def test_experiment_duration_curve(result, key_rates):
    expected_rows = []
    for metric, (_, rate, daily_units) in key_rates.items():
        for lift in (0.02, 0.03, 0.05, 0.08, 0.1, 0.15, 0.2, 0.3):
            if rate and brute.to_fraction(rate) * (1 + brute.to_fraction(lift)) < 1:
                n_per_arm = brute.sample_size(rate, rate * (1 + lift))
                expected_rows.append(
                    {"metric": metric, "relative_mde": lift, "baseline_rate": rate}
                    | {"daily_units": daily_units, "n_per_arm": n_per_arm}
                    | {
                        "days_needed": (
                            math.ceil(Fraction(2 * n_per_arm, daily_units))
                            if daily_units
                            else None
                        )
                    }
                )
    assert_same_rows(result, expected_rows)


@pytest.fixture(scope="module")
def backlog(expected):
    return collect_rows(expected.connection.view("experiment_backlog"))


def filter_audience(proposal, sessions):
    return where(
        sessions,
        **{n: proposal[n] for n in REFERENCE_LEVELS if proposal.get(n) is not None},
    )


def count_entrants_and_completers(proposal, sessions):
    steps = (proposal["from_step"], proposal["to_step"])
    return [
        count(sessions, s) if s in ("session_started", *STEP_FLAGS) else 0
        for s in steps
    ]


def build_experiment_plan(proposal, sessions, days, rate=None, daily_units=None):
    params = {name: value for name, value in proposal.items() if value is not None}
    entrants, completers = count_entrants_and_completers(
        proposal, filter_audience(proposal, sessions)
    )
    rate = rate or brute.round_ratio(completers, entrants, 4)
    lift = params.get("relative_mde", 0)
    power = params.get("target_power", 0.8)
    alpha = params.get("alpha", 0.05)
    daily_units = daily_units or (
        int(brute.round_ratio(entrants, days, 0)) if days else None
    )
    feasible = bool(rate) and lift > 0 and 0 < alpha < power < 1
    feasible = feasible and brute.to_fraction(rate) * (1 + brute.to_fraction(lift)) < 1
    n_per_arm = (
        brute.sample_size(rate, rate * (1 + lift), power, alpha) if feasible else None
    )
    daily_enrolled = (daily_units or 0) * brute.to_fraction(
        params.get("traffic_share", 1)
    )
    return {
        "experiment_id": proposal["experiment_id"],
        "experiment_name": proposal["experiment_name"],
        "baseline_rate": rate,
        "relative_mde": proposal["relative_mde"],
        "target_power": power,
        "alpha": alpha,
        "daily_units": daily_units,
        "feasible": feasible,
        "n_per_arm": n_per_arm,
        "days_needed": (
            math.ceil(2 * n_per_arm / daily_enrolled)
            if feasible and daily_enrolled > 0
            else None
        ),
    }


@pytest.mark.parametrize("query", ["experiment_plan"])
def test_experiment_plan(result, backlog, sessions, days):
    assert_same_rows(
        result,
        [build_experiment_plan(proposal, sessions, days) for proposal in backlog],
    )


@pytest.mark.parametrize("query", ["experiment_what_if"])
def test_experiment_what_if(result, backlog, sessions, days):
    def build_scenario_row(proposal, scenario_name, rate, daily_units):
        row = build_experiment_plan(proposal, sessions, days, rate, daily_units)
        row |= {
            "scenario": scenario_name,
            "daily_units": brute.safe_divide(row["daily_units"], 1),
            "fits_six_weeks": row["days_needed"] is not None
            and row["days_needed"] <= 42,
            "observed_days_needed": build_experiment_plan(proposal, sessions, days)[
                "days_needed"
            ],
        }
        return {column: row[column] for column in result.column_names}

    assert_same_rows(
        result,
        [build_scenario_row(p, *scenario) for p in backlog for scenario in SCENARIOS],
    )


@pytest.mark.parametrize("query", ["experiment_aa_check"])
def test_experiment_aa_check(result, backlog, sessions):
    def run_aa_test(proposal):
        row = {"experiment_id": proposal["experiment_id"]}
        arms = {"a": [], "b": []}
        for session in filter_audience(proposal, sessions):
            digest = hashlib.md5(
                f"{row['experiment_id']}|{session['user_id']}".encode()
            )
            arms["a" if digest.hexdigest()[0] in "01234567" else "b"].append(session)
        for arm, arm_sessions in arms.items():
            row[f"users_{arm}"] = len({session["user_id"] for session in arm_sessions})
            row[f"n_{arm}"], row[f"successes_{arm}"] = count_entrants_and_completers(
                proposal, arm_sessions
            )
            revenue = math.fsum(session["session_revenue"] for session in arm_sessions)
            row[f"revenue_per_session_{arm}"] = brute.safe_divide(
                revenue, len(arm_sessions)
            )
        a, b = row["users_a"], row["users_b"]
        row["split_p_value"] = (
            brute.two_sided((b - a) / math.sqrt(a + b)) if a + b else None
        )
        z_test_result = brute.z_test(
            row["successes_a"], row["n_a"], row["successes_b"], row["n_b"]
        )
        return row | z_test_result | {"p_adjusted": None, "significant": False}

    rows = list(map(run_aa_test, backlog))
    p_adjusted = 0.0
    ranked_rows = sorted(
        (row for row in rows if row["p_value"] is not None), key=lambda r: r["p_value"]
    )
    for rank, row in enumerate(ranked_rows):
        p_adjusted = min(
            max(p_adjusted, (len(ranked_rows) - rank) * row["p_value"]), 1.0
        )
        row |= {"p_adjusted": p_adjusted, "significant": p_adjusted < 0.05}
    assert_same_rows(
        result, [{name: row[name] for name in result.column_names} for row in rows]
    )


@pytest.mark.parametrize("query", ["gap_to_experiment"])
def test_gap_to_experiment(result, expected, comparisons, days):
    counts = index_by_key(
        expected["segment_rate_intervals"], "dimension", "metric", "segment"
    )
    passthrough_columns = (
        "dimension",
        "metric",
        "segment",
        "baseline",
        "rate_a",
        "rate_b",
        "p_adjusted",
    )
    expected_rows = []
    for comparison in where(comparisons, significant=True):
        a, b = comparison["rate_a"], comparison["rate_b"]
        if b < a:
            trials = counts[
                comparison["dimension"], comparison["metric"], comparison["segment"]
            ]["trials"]
            n_per_arm = brute.sample_size(b, a) if b > 0 and a < 1 else None
            days_needed = n_per_arm and math.ceil(
                Fraction(2 * n_per_arm * days, trials)
            )
            expected_rows.append(
                {name: comparison[name] for name in passthrough_columns}
                | {"trials": trials, "lost_completions": trials * (a - b)}
                | {"relative_mde": a / b - 1 if b else None, "n_per_arm": n_per_arm}
                | {
                    "days_needed": days_needed,
                    "fits_six_weeks": days_needed is not None and days_needed <= 42,
                }
            )
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("query", ["approx_active_users"])
def test_approx_active_users(result, expected):
    weekly_users = defaultdict(list)
    for row in collect_rows(
        expected["selected_sessions"].select("filter_id, session_date, user_id")
    ):
        week_start = row["session_date"] - timedelta(row["session_date"].weekday())
        weekly_users[row["filter_id"], week_start].append(row["user_id"])
    estimates = index_by_key(result, "filter_id", "week_start")
    assert estimates.keys() == weekly_users.keys()
    cumulative_users = defaultdict(set)
    for (filter_id, week_start), users in sorted(weekly_users.items()):
        cumulative_users[filter_id].update(users)
        row = estimates[filter_id, week_start]
        assert row["sessions"] == len(users)
        assert row["users"] == pytest.approx(len(set(users)), rel=0.03, abs=1)
        assert row["users_to_date"] == pytest.approx(
            len(cumulative_users[filter_id]), rel=0.03, abs=1
        )


@pytest.mark.parametrize("query", ["approx_checkout_timing"])
def test_approx_checkout_timing(result, sessions):
    durations = defaultdict(list)
    for session in sessions:
        for transition in STEP_TRANSITIONS:
            if session[transition] is not None:
                durations[session["device_category"], transition].append(
                    session[transition]
                )
    estimates = index_by_key(result, "device_category", "duration")
    assert estimates.keys() == durations.keys()
    for key, values in durations.items():
        row, n = estimates[key], len(values)
        assert (row["sessions"], row["min_sec"], row["max_sec"]) == (
            n,
            min(values),
            max(values),
        )
        for name, quantile in (("p50_sec", 0.5), ("p90_sec", 0.9), ("p99_sec", 0.99)):
            ranks = [
                rank
                for rank, value in enumerate(sorted(values), 1)
                if value == row[name]
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1
