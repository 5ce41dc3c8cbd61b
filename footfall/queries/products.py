"""Product performance and revenue queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.reports import affinity, products
from footfall.plans.models import Models


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that meet the minimum view count, ranked by revenue."""
    return products.product_performance(
        Models.of(spark, data_dir).fct_product_performance
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product performance by category."""
    return products.category_performance(Models.of(spark, data_dir).product_funnel)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen best-selling products that meet the minimum view count."""
    return products.top_products(Models.of(spark, data_dir).product_funnel)


def weak_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten high-traffic products with the lowest add-to-cart rate."""
    return products.weak_products(Models.of(spark, data_dir).product_funnel)


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue Pareto curve and the number of products that make up 80% of revenue."""
    return products.revenue_pareto(Models.of(spark, data_dir).fct_product_performance)


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the three products most often viewed in the same session."""
    return affinity.related_products(Models.of(spark, data_dir).stg_events)
