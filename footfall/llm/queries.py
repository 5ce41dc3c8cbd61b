"""Queries that run each corpus operator on a full table and return a compact per-row report.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding). Long outputs are reported as SHA-256 digests so that runs
can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import Tokenizer, encode_documents
from footfall.llm.columns import extract_words
from footfall.llm.jaccard_join import jaccard_components
from footfall.llm.language_model import score_documents
from footfall.llm.licenses import find_licenses
from footfall.llm.mixing import plan_mix
from footfall.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from footfall.llm.neighbours import build_index, search_index
from footfall.llm.quality_classifier import (
    DEFAULT_QUALITY_THRESHOLD,
    score_quality,
    train_quality_model,
)
from footfall.llm.quality_rules import apply_quality_rules
from footfall.llm.randomness import train_randomness_model
from footfall.llm.repeats import remove_repeats
from footfall.llm.secret_scan import (
    PATTERN_KINDS,
    Scanner,
    find_secrets,
    generate_labelled_samples,
)
from footfall.sources.inputs import read_side_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load ``VOCABULARY_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the 20% holdout used to measure classifier accuracy."""
    return read_side_table(spark, data_dir, "labels").where(~_in_fold(0, of=5))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest of regex matches."""
    docs = read_side_table(spark, data_dir, "documents")
    scanner = Scanner(train_randomness_model(generate_labelled_samples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(docs, scanner).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_side_table(spark, data_dir, "documents")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_documents(docs, load_multilingual_tokenizer(), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_side_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_quality_model(docs, load_training_labels(spark, data_dir))
    predicted = (F.col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    vectors = read_side_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    evaluated = apply_quality_rules(
        read_side_table(spark, data_dir, "documents"), ["doc_id"]
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on four-word shingles."""
    docs = read_side_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4, similarity=0.8))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licences, with the notice spans as ``license:start:end``."""
    matches = F.col("license_matches")
    spans = F.transform(
        matches, lambda m: F.concat_ws(":", m["license"], m["start"], m["end"])
    )
    return find_licenses(read_side_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        F.array_join(spans, ",").alias("spans"),
        F.array_max(matches["containment"]).alias("best_containment"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing word 13-grams that occur in an earlier document."""
    cleaned = remove_repeats(
        read_side_table(spark, data_dir, "documents"), min_words=13
    )
    text_digest = F.sha2(F.array_join(extract_words(F.col("text")), " "), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of the corpus's seven folds."""
    scores = score_documents(
        read_side_table(spark, data_dir, "documents"), ~_in_fold(2, of=7)
    )
    return scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
        "left_out_score",
        "left_out_perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(
        read_side_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        columns=["doc_id"],
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with the exact join, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_side_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using a deterministic hash of ``doc_id``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
