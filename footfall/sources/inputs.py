"""Readers for the shop's input tables, each a file or directory ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.export import read_deliveries, read_export

TRACKER_TABLES = (
    "tracker_hits",
    "tracker_hit_lines",
    "visitor_profiles",
    "product_catalog",
)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, f"{data_dir}/raw_events.parquet")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, f"{data_dir}/late_events.parquet")


def read_side_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a flat input table, such as the product catalog, saved filters or experiment backlog."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tracker_feed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the inputs to ``nest_events``: hits, product lines, visitor profiles and catalog."""
    return [read_side_table(spark, data_dir, name) for name in TRACKER_TABLES]
