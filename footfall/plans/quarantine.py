"""Validates an export before a build, quarantining invalid and duplicate rows with a reason."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import first_matching_label, alias_columns
from footfall.functions.events import event_param, is_event
from footfall.functions.exact import amount_sum_or_zero, ratio
from footfall.operators.joins import fits_broadcast, count_rows_by_key, lookup_join
from footfall.sources.export import write_event_shards
from footfall.sources.replaced import SnapshotTable
from footfall.sources.scratch import temporary_tables

MISSING_TRANSACTION_ID = "(not set)"

_COPIES_PER_BATCH = 10_000
# Narrow columns that distinguish nearly all non-duplicate rows.
_DISCRIMINATOR_COLUMNS = (
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
)
# Duplicate hashes go in a bitmap of 64-bit words, with at most about an eighth of the bits set.
_FEWEST_WORDS = 1 << 20
_HASHES_PER_WORD = 8


def quarantine_events(events: DataFrame, shards_dir: str) -> DataFrame:
    """Write valid rows to ``shards_dir`` and all others to the adjacent ``quarantine`` table.

    Rows are written unchanged, and both tables are overwritten. Returns the row count and purchase
    revenue per day and ``verdict``, computed from the stored data.

    Counting rows by a hash of four narrow columns finds the few candidate duplicates, whose hashes
    are recorded in a bitmap. Only rows whose bit is set are shuffled and compared on all columns.
    The rest are written without a shuffle, unless the bitmap is too large to broadcast, in which
    case they go through one shuffle join.
    """
    spark = events.sparkSession
    columns = events.columns
    flagged = events.withColumns(
        {"verdict": _rejection_reason(), "hash": F.xxhash64(*_DISCRIMINATOR_COLUMNS)}
    )
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    is_valid_and_unique = F.isnull("verdict") & (
        F.zeroifnull("bits").bitwiseAND(bit_mask) == 0
    )
    with temporary_tables(spark) as write_temp:
        duplicate_hashes = write_temp(
            count_rows_by_key(flagged, ["hash"]).where("n_rows > 1")
        )
        num_words = max(_FEWEST_WORDS, duplicate_hashes.count() // _HASHES_PER_WORD)
        word_index = F.pmod(F.shiftright("hash", 6), F.lit(num_words)).alias("word")
        bitmap = write_temp(
            duplicate_hashes.groupBy(word_index).agg(
                *alias_columns(bits=F.bit_or(bit_mask), n_rows=F.sum("n_rows"))
            )
        )
        flagged = lookup_join(
            flagged.select("*", word_index), bitmap, "word", how="left"
        )
        if not fits_broadcast(bitmap):
            flagged = write_temp(flagged)
        candidates = write_temp(
            flagged.where(~is_valid_and_unique).select(*columns, "verdict")
        )
        distinct_rows = write_temp(
            candidates.where(F.isnull("verdict")).groupBy(columns).count()
        )
        duplicates = _expand_duplicates(distinct_rows).select(
            *columns, F.lit("copy").alias("verdict")
        )
        rejected = candidates.dropna(subset="verdict").union(duplicates)
        rejected = quarantine(spark, shards_dir).replace(rejected)
        deduplicated = distinct_rows.select(columns).hint("rebalance", "event_date")
        valid_events = (
            flagged.where(is_valid_and_unique).select(columns).union(deduplicated)
        )
        accepted = write_event_shards(valid_events, shards_dir)
    return _summarize_by_day(
        rejected.unionByName(accepted.withColumn("verdict", F.lit("accepted")))
    )


def quarantine(spark: SparkSession, shards_dir: str) -> SnapshotTable:
    """Return the table of rejected rows, with the rejection reason in ``verdict``."""
    return SnapshotTable(spark, shards_dir, "quarantine")


def _rejection_reason() -> Column:
    transaction_id = F.coalesce(
        "ecommerce.transaction_id", F.lit(MISSING_TRANSACTION_ID)
    )
    return first_matching_label(
        {
            "no user": F.isnull("user_pseudo_id"),
            "no session id": F.isnull(event_param("ga_session_id", "int_value")),
            "no transaction id": is_event("purchase")
            & (transaction_id == MISSING_TRANSACTION_ID),
            "bad order value": is_event("purchase")
            & (F.zeroifnull("ecommerce.purchase_revenue") <= 0),
        }
    )


def _expand_duplicates(distinct_rows: DataFrame) -> DataFrame:
    """Return ``count - 1`` copies of each row, spreading large counts across tasks."""
    batch_starts = F.sequence(F.lit(2), "count", F.lit(_COPIES_PER_BATCH))
    batch_end = F.least("count", F.col("first") + _COPIES_PER_BATCH - 1)
    batches = distinct_rows.where(F.col("count") > 1).withColumn(
        "first", F.explode(batch_starts)
    )
    return batches.hint("rebalance").withColumn(
        "copy", F.explode(F.sequence("first", batch_end))
    )


def _summarize_by_day(classified_events: DataFrame) -> DataFrame:
    revenue = amount_sum_or_zero(
        F.when(is_event("purchase"), F.col("ecommerce.purchase_revenue"))
    )
    share = ratio(
        "event_rows", F.sum("event_rows").over(Window.partitionBy("event_date"))
    )
    return (
        classified_events.groupBy("event_date", "verdict")
        .agg(*alias_columns(event_rows=F.count("*"), purchase_revenue=revenue))
        .withColumn("share_of_day", share)
        .select(
            "event_date", "verdict", "event_rows", "share_of_day", "purchase_revenue"
        )
    )
