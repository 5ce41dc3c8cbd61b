"""Test column expressions against exact arithmetic and known values."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from footfall.functions import dates, exact
from footfall.functions.columns import alias_columns
from footfall.session import create_small_dataframe
from footfall.vocabulary import Period


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


@pytest.fixture
def evaluate_named(spark):
    return (
        lambda columns: spark.range(1).select(alias_columns(**columns)).first().asDict()
    )


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_is_exact_at_and_near_midpoints(spark, places):
    rng = random.Random(places)
    pairs = [
        (1.005, 1.0),
        (-1.005, 1.0),
        (29.99, 2.0),
        (1.0, -8.0),
        (123_449_999_999.0, 1e12),
    ]
    divisors = (1.0, 1.5, 4.0, 20.0)
    pairs += [
        (rng.randint(-9999, 9999) / 1000, rng.choice(divisors)) for _ in range(300)
    ]
    df = create_small_dataframe(spark, pairs, "a double, b double")
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for a, b, actual in df.select(
            "a", "b", exact.rounded_ratio("a", "b", places)
        ).collect():
            assert actual == float(round(Decimal(str(a)) / Decimal(str(b)), places)), (
                a,
                b,
            )


def test_zero_or_null_denominator_returns_null(evaluate):
    one, zero, null = F.lit(1), F.lit(0), F.lit(None)
    quotients = [
        exact.ratio(one, zero),
        exact.rounded_ratio(one, zero, 2),
        exact.ratio(one, null),
    ]
    assert evaluate(*quotients) == [None] * 3


def test_amount_sum_has_no_floating_point_error(spark):
    amounts_df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("value"))
    assert amounts_df.agg(exact.amount_sum_or_zero("value")).first()[0] == 100.0


def test_equal_fractions_compare_equal(evaluate):
    assert 0.3 / 3 != 0.1
    assert evaluate(exact.comparable_ratio(F.lit(0.3), F.lit(3))) == [0.1]


def test_utc_hour_and_date_handle_pre_epoch_timestamps(evaluate):
    timestamp = F.timestamp_micros(F.lit(-1))
    assert evaluate(dates.utc_hour(timestamp), dates.utc_date(timestamp)) == [
        23,
        date(1969, 12, 31),
    ]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before"):
        dates.explode_date_range(Period(date(2024, 2, 1), date(2024, 1, 1)))
