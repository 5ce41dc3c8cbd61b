"""Tests for the statistical operators on degenerate inputs and inputs with known results."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.statistics import elimination, logit
from footfall.operators.statistics.bootstrap import bootstrap_mean_intervals
from footfall.operators.statistics.contingency import chi_square
from footfall.operators.statistics.logit import FitStatus, fit_logit
from footfall.operators.statistics.order_values import bootstrap_mean_ci, mann_whitney
from footfall.operators.statistics.rates import compare_segments, holm_adjust
from footfall.session import create_small_dataframe
from tests import brute_force as brute
from tests.support import (
    assert_row_contains,
    assert_same_rows,
    index_by_key,
    collect_rows,
)

COUNTS_SCHEMA = (
    "dimension string, segment string, metric string, successes bigint, trials bigint"
)
ORDER_VALUE_SCHEMA = "device_category string, order_value double"


def fit_device_model(spark, rows, numeric=("x",), **options):
    observations = create_small_dataframe(
        spark, rows, "device string, x double, y boolean"
    )
    return fit_logit(observations, "y", numeric, {"device": "desktop"}, **options)


def make_outcomes(device, x, successes, failures):
    return [(device, x, True)] * successes + [(device, x, False)] * failures


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the row count of every result collected to the driver."""
    row_counts = []
    dataframe_cls = type(spark.range(0))

    def track_row_counts(fetch):
        def fetch_and_count(df):
            result = fetch(df)
            row_counts.append(len(result))
            return result

        return fetch_and_count

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, track_row_counts(getattr(dataframe_cls, name))
        )
    return row_counts


def fit_two_factor_model(spark, rows):
    observations = create_small_dataframe(
        spark, rows, "a int, b int, x double, y boolean"
    )
    return fit_logit(observations, "y", ["x"], {"a": "0", "b": "0"})


def test_holm_adjusts_p_values_within_each_family(spark):
    p_values = [("a", p) for p in (0.01, 0.01, 0.04, 0.03, None)] + [
        ("b", 0.7),
        ("b", 0.6),
    ]
    adjusted_df = holm_adjust(
        create_small_dataframe(spark, p_values, "family string, p_value double"),
        ["family"],
    )
    actual = (
        adjusted_df.orderBy("family", "p_value")
        .select("p_adjusted", "significant")
        .collect()
    )
    assert actual == [
        (None, False),
        *[(0.04, True)] * 2,
        *[(0.06, False)] * 2,
        *[(1.0, False)] * 2,
    ]


def test_segment_comparison_requires_baseline_and_another_segment(spark):
    counts = [
        ("device_category", "desktop", "paid", 2970, 3342),
        ("device_category", "mobile", "paid", 1981, 2496),
        ("device_category", "tablet", "paid", 347, 405),
        ("device_category", "mobile", "no desktop", 1, 2),
        ("device_category", "tablet", "no desktop", 1, 2),
        ("country", "Varn", "alone", 1, 2),
        ("country", None, "alone", 5, 9),
    ]
    comparisons = index_by_key(
        compare_segments(create_small_dataframe(spark, counts, COUNTS_SCHEMA)),
        "segment",
    )
    assert comparisons.keys() == {"mobile", "tablet"}
    assert comparisons["mobile"]["z_stat"] == pytest.approx(-10.006039)
    assert comparisons["tablet"]["p_adjusted"] == pytest.approx(0.057151, abs=1e-6)


def test_chi_square_of_small_and_sparse_tables(spark):
    tables = {
        "two by two": {("a", 0): 12, ("a", 1): 5, ("b", 0): 7, ("b", 1): 19},
        "diagonal": {("a", 0): 9, (None, 1): 4},
        "within the correction": {("a", 0): 5, ("a", 1): 5, ("b", 0): 5, ("b", 1): 6},
        "empty cells": {
            ("a", 0): 3,
            ("a", 2): 8,
            ("b", 1): 6,
            ("c", 0): 1,
            ("c", 1): 2,
        },
        "one row": {("a", 0): 3, ("a", 1): 8},
    }
    cells = [
        (name, *cell, n) for name, table in tables.items() for cell, n in table.items()
    ]
    cells_df = create_small_dataframe(
        spark, cells, "name string, segment string, step bigint, count bigint"
    )
    expected = [
        {"name": name} | brute.chi_square(list(Counter(table).elements()))
        for name, table in tables.items()
    ]
    assert_same_rows(chi_square(cells_df, ["name"], "segment", "step"), expected)


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1.0, 2.0, 2.0, -7.0], [2.0, 9.0]),
        ([4.0, 4.0], [4.0]),
        ([1.0, 3.0], [2.0]),
        ([1.0], []),
    ],
)
def test_mann_whitney_matches_brute_force(spark, a, b):
    rows = [("desktop", value) for value in a] + [("mobile", value) for value in b]
    rows += [("mobile", None), ("tablet", 5.0)]
    assert_same_rows(
        mann_whitney(create_small_dataframe(spark, rows, ORDER_VALUE_SCHEMA)),
        [brute.mann_whitney(a, b)],
    )


def test_bootstrap_of_degenerate_groups(spark):
    rows = [("no values", None), *[("constant", 14.99)] * 3, ("two", 1.0), ("two", 3.0)]
    groups = index_by_key(
        bootstrap_mean_ci(create_small_dataframe(spark, rows, ORDER_VALUE_SCHEMA)),
        "device_category",
    )
    assert_row_contains(
        groups["no values"], orders=1, mean_aov=None, median_aov=None, ci_low=None
    )
    assert_row_contains(groups["constant"], ci_low=14.99, ci_high=14.99)
    assert_row_contains(groups["two"], median_aov=2.0, ci_low=1.0, ci_high=3.0)


def test_sharded_bootstrap_resamples_whole_group_and_is_deterministic(spark):
    # With a large offset, one extra or missing draw would shift the mean by many standard errors.
    histogram_df = spark.range(400).select(
        F.lit("all").alias("team"),
        (1e6 + F.col("id")).alias("value"),
        F.lit(25).alias("copies"),
    )

    def compute_ci(df, seed=1):
        intervals = bootstrap_mean_intervals(
            df, "team", "value", seed=seed, values_per_shard=60
        )
        return intervals.first()[1:]

    std_error = math.sqrt((400**2 - 1) / 12 / 10_000)
    actual_ci = compute_ci(histogram_df)
    expected_ci = (1e6 + 199.5 - brute.Z * std_error, 1e6 + 199.5 + brute.Z * std_error)
    assert actual_ci == pytest.approx(expected_ci, abs=0.15 * std_error)
    assert (
        compute_ci(histogram_df.repartition(5))
        == actual_ci
        != compute_ci(histogram_df, seed=2)
    )


def test_single_indicator_odds_ratio_matches_contingency_table(spark):
    rows = make_outcomes("desktop", 0.0, 2970, 372) + make_outcomes(
        "mobile", 0.0, 1981, 515
    )
    result = fit_device_model(spark, rows, numeric=[])
    mobile_term = index_by_key(result.terms, "term")["device: mobile"]
    std_error = math.sqrt(1 / 2970 + 1 / 372 + 1 / 1981 + 1 / 515)
    assert result.converged
    assert mobile_term["odds_ratio"] == pytest.approx(
        1981 / 515 / (2970 / 372), rel=1e-12
    )
    assert mobile_term["ci_high"] / mobile_term["odds_ratio"] == pytest.approx(
        math.exp(brute.Z * std_error)
    )


def test_fit_is_stable_with_extreme_outlier(spark):
    rng = random.Random(3)
    xs = [rng.uniform(0, 6) for _ in range(500)]
    rows = [("desktop", x, rng.random() < 1 / (1 + math.exp(3 - x))) for x in xs]
    baseline_fit = fit_device_model(spark, rows)
    outlier_fit = fit_device_model(spark, [*rows, ("desktop", 5e6, True)])
    assert outlier_fit.converged
    assert_same_rows(
        outlier_fit.terms.drop("sessions"), baseline_fit.terms.drop("sessions"), 1e-6
    )


def test_fit_excludes_level_with_constant_outcome(spark):
    rows = make_outcomes("desktop", 1.0, 3, 5) + make_outcomes("desktop", 2.0, 6, 2)
    rows += make_outcomes("tv", 1.0, 0, 9)
    result = fit_device_model(spark, [*rows, (None, 1.0, True), ("watch", None, True)])
    terms = index_by_key(result.terms, "term")
    assert result.converged and terms.keys() == {"Intercept", "x", "device: tv"}
    assert_row_contains(terms["device: tv"], odds_ratio=None, p_value=None, sessions=16)
    assert terms["x"]["odds_ratio"] == pytest.approx(5)


@pytest.mark.parametrize("levels", [1_500, 12_000])
def test_fit_supports_high_cardinality_factor(spark, fetched, levels):
    # The odds are 1 on desktop and 1, 2 or 3 elsewhere, and x doubles them.
    odds = {"desktop": 1} | {f"model {n}": n % 3 + 1 for n in range(levels)}
    rows = [
        r
        for d, o in odds.items()
        for x in (0, 1)
        for r in make_outcomes(d, 1.0 * x, o * 2**x, 1)
    ]
    result = fit_device_model(spark, rows)
    assert max(fetched) <= 3
    odds_ratios = {
        name: row["odds_ratio"]
        for name, row in index_by_key(result.terms, "term").items()
    }
    expected = {
        f"device: {device}": device_odds
        for device, device_odds in odds.items()
        if device != "desktop"
    }
    assert odds_ratios == pytest.approx(expected | {"Intercept": 1, "x": 2})


def test_two_high_cardinality_factors_converge_with_exact_standard_errors(
    spark, fetched
):
    # Each level of a is paired with five levels of b. The odds are the effect of a (1, 2 or 3)
    # times the effect of b (1 or 2), doubled when x is 1.
    rng, num_levels = random.Random(0), 2000
    cells = [
        (a, b, rng.randrange(2))
        for a in range(num_levels)
        for b in (a, *rng.sample(range(num_levels), 4))
    ]
    odds = np.array([(a % 3 + 1) * (b % 2 + 1) * 2**x for a, b, x in cells])
    rows = [
        (a, b, 1.0 * x, n > 0)
        for (a, b, x), cell_odds in zip(cells, odds)
        for n in range(cell_odds + 1)
    ]
    result = fit_two_factor_model(spark, rows)
    assert result.converged and max(fetched) <= num_levels + 2

    term_names = [
        "Intercept",
        "x",
        *(f"{factor}: {n}" for factor in "ab" for n in range(num_levels)),
    ]
    fisher_information = np.zeros((len(term_names),) * 2)
    for (a, b, x), weight in zip(cells, odds / (odds + 1), strict=True):
        active_indices = [0, 2 + a, 2 + num_levels + b, *[1] * x]
        fisher_information[np.ix_(active_indices, active_indices)] += weight
    fitted_indices = [
        n for n, name in enumerate(term_names) if not name.endswith(": 0")
    ]
    std_errors = np.sqrt(
        np.diag(
            np.linalg.inv(fisher_information[np.ix_(fitted_indices, fitted_indices)])
        )
    )
    expected_ratios = np.array(
        [1, 2, *(n % m + 1 for m in (3, 2) for n in range(num_levels))]
    )[fitted_indices]
    terms = index_by_key(result.terms, "term")
    assert [
        terms[term_names[n]]["odds_ratio"] for n in fitted_indices
    ] == pytest.approx(expected_ratios)
    expected_ci_high = expected_ratios * np.exp(brute.Z * std_errors)
    assert [terms[term_names[n]]["ci_high"] for n in fitted_indices] == pytest.approx(
        expected_ci_high
    )


def test_distributed_fit_matches_dense_fit(spark, monkeypatch):
    rng = random.Random(1)
    predictors = [
        (rng.randrange(9), rng.randrange(7), rng.gauss(0, 2)) for _ in range(3000)
    ]
    rows = [(a, b, x, rng.gauss(0, 4) < x + a / 3 - b / 2) for a, b, x in predictors]
    rows += [(9, 1, 0.0, True), (None, 1, 0.0, True)]
    dense_fit = fit_two_factor_model(spark, rows)
    monkeypatch.setattr(logit, "DENSE_TERMS", 0)
    monkeypatch.setattr(elimination, "BLOCK_NUMBERS", 40)
    assert_same_rows(
        fit_two_factor_model(spark, rows).terms, dense_fit.terms, tolerance=1e-7
    )


def test_nested_high_cardinality_factors_are_collinear(spark):
    rows = [
        (a, a // 2, x, y) for a in range(300) for x in (0.0, 1.0) for y in (True, False)
    ]
    assert fit_two_factor_model(spark, rows).ending is FitStatus.COLLINEAR


def test_reaching_max_iterations_is_not_reported_as_separation(spark):
    rows = make_outcomes("desktop", 1.0, 3, 5) + make_outcomes("desktop", 2.0, 6, 2)
    assert (
        fit_device_model(spark, rows, max_iterations=2).ending
        is FitStatus.OUT_OF_ITERATIONS
    )


@pytest.mark.parametrize(
    ("rows", "ending"),
    [
        (
            make_outcomes("desktop", 1.0, 0, 5) + make_outcomes("desktop", 2.0, 5, 0),
            FitStatus.SEPARATED,
        ),
        (
            make_outcomes("desktop", 1.0, 4, 5) + make_outcomes("desktop", 2.0, 5, 0),
            FitStatus.SEPARATED,
        ),
        (make_outcomes("desktop", 3.0, 4, 5), FitStatus.COLLINEAR),
        (make_outcomes("desktop", 0.0, 4, 5), FitStatus.COLLINEAR),
        (
            make_outcomes("mobile", 1.0, 4, 5) + make_outcomes("mobile", 2.0, 3, 1),
            FitStatus.COLLINEAR,
        ),
    ],
    ids=[
        "separated",
        "nearly separated",
        "constant predictor",
        "zero predictor",
        "no base level",
    ],
)
def test_estimates_are_null_without_unique_finite_mle(spark, rows, ending):
    result = fit_device_model(spark, rows)
    assert result.ending is ending and not result.converged
    assert {
        (row["odds_ratio"], row["sessions"]) for row in collect_rows(result.terms)
    } == {(None, len(rows))}
