"""Product affinity based on co-views within a session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.events import is_event
from footfall.functions.exact import ratio
from footfall.sources.scratch import materialize

PRODUCTS_PER_SALT_BUCKET = 64


def related_products(staged: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each product's ``top_n`` co-viewed products by session count, breaking ties by id.

    ``confidence`` is the share of the product's sessions that also view the related product.
    ``lift`` is the confidence divided by the related product's share of all viewing sessions.
    """
    view_events = staged.where(is_event("view_item")).select("session_id", "product_id")
    views = materialize(view_events.dropna().distinct())
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("count"), "related_product_id"
    )
    session_counts = views.groupBy("product_id").count()
    total_sessions = views.agg(F.count_distinct("session_id")).scalar()
    confidence = ratio("count", "own_sessions")
    return (
        _count_co_views(views)
        .withColumn("related_rank", F.row_number().over(rank_window))
        .where(F.col("related_rank") <= top_n)
        .join(session_counts.toDF("product_id", "own_sessions"), "product_id")
        .join(
            session_counts.toDF("related_product_id", "partner_sessions"),
            "related_product_id",
        )
        .select(
            "product_id",
            F.col("related_rank").cast("long"),
            "related_product_id",
            *alias_columns(
                sessions_together="count",
                confidence=confidence,
                lift=ratio(confidence * total_sessions, "partner_sessions"),
            ),
        )
    )


def _count_co_views(views: DataFrame) -> DataFrame:
    """Count sessions per product pair, aggregating map-side before the pairs are shuffled.

    A crawler's session can contain the whole catalog, so the self-join is salted: one side is
    hashed into buckets and the other is replicated to each, spreading the pairs across tasks.
    """
    num_buckets = F.ceil(
        F.count("*").over(Window.partitionBy("session_id")) / PRODUCTS_PER_SALT_BUCKET
    )
    with_bucket_count = views.withColumn("lanes", num_buckets)
    salted = with_bucket_count.withColumn(
        "lane", F.pmod(F.xxhash64("product_id"), "lanes")
    )
    replicated = with_bucket_count.select(
        "session_id",
        F.col("product_id").alias("related_product_id"),
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
    )
    join_keys = ["session_id", "lane"]
    pairs = salted.repartition(*join_keys).join(
        replicated.repartition(*join_keys), join_keys
    )
    non_self_pairs = pairs.where(F.col("product_id") != F.col("related_product_id"))
    return non_self_pairs.groupBy("product_id", "related_product_id").count()
