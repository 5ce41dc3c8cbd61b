"""Logistic models of conversion by device, controlling for channel, user type and basket."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.operators.statistics.logit import INTERCEPT, LogitFit, fit_logit

# The categorical predictors of both models, mapped to their reference levels.
BASE_LEVELS = {
    "device_category": "desktop",
    "channel_group": "Direct",
    "user_type": "New",
}


def session_model_frame(funnel: DataFrame) -> DataFrame:
    """Return regression outcomes and covariates for sessions that viewed a product."""
    price = F.zeroifnull("avg_viewed_price")
    return funnel.where("viewed_product").select(
        "session_id",
        F.col("purchased").cast("long"),
        F.col("added_to_cart").cast("long"),
        *BASE_LEVELS,
        "country",
        "day_part",
        F.coalesce("primary_category", F.lit("None")).alias("primary_category"),
        "products_viewed",
        "pageviews",
        "session_duration_sec",
        *alias_columns(
            avg_viewed_price=price,
            log_duration=F.log1p("session_duration_sec"),
            log_price=F.log1p(price),
        ),
    )


def purchase_model(funnel: DataFrame) -> LogitFit:
    """Model view-to-purchase odds by device, channel, user type, price and browsing activity."""
    numeric = ["log_price", "products_viewed", "log_duration"]
    fit = fit_logit(session_model_frame(funnel), "purchased", numeric, BASE_LEVELS)
    return replace(fit, terms=fit.terms.where(F.col("term") != INTERCEPT))


def payment_model(funnel: DataFrame) -> LogitFit:
    """Model shipping-to-payment odds. The odds ratio for price is per tenfold increase."""
    shipping_sessions = funnel.where("added_shipping").withColumn(
        "log_price", F.log10(F.col("avg_viewed_price") + 1)
    )
    fit = fit_logit(shipping_sessions, "added_payment", ["log_price"], BASE_LEVELS)
    return replace(fit, terms=fit.terms.drop("ci_low", "ci_high"))
