"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, including any extra columns regardless of name. In every
stage, null text is treated as empty, a null source is treated as a separate source, text is never
truncated, ties are broken by the smaller id or by a hash, and empty input produces empty output.
Deduplication keeps one row from each set of duplicate rows. Usage:

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import encode_documents
from footfall.llm.mixing import mix_sources
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.quality_classifier import filter_by_quality_score, train_quality_model
from footfall.llm.queries import (
    SOURCE_WEIGHTS,
    load_multilingual_tokenizer,
    load_training_labels,
)
from footfall.llm.randomness import train_randomness_model
from footfall.llm.secret_scan import Scanner, generate_labelled_samples, redact_secrets
from footfall.llm.steps import releasing_results, materialise_result, working_tables
from footfall.session import get_spark_session
from footfall.sources.inputs import read_side_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null or empty text or are rejected by the quality classifier.

    The classifier is trained on the labels in ``sf_dir``. If there are none, all rows are kept.
    """
    return filter_by_quality_score(
        docs, train_quality_model(docs, load_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 similarity, 5-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` if present. No rows are dropped."""
    scanner = Scanner(train_randomness_model(generate_labelled_samples(docs)))
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, scanner)
    # Adjust n_chars by the length delta so that unredacted rows keep their original value.
    n_chars = F.col("n_chars")
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", n_chars - text_length), scanner
    )
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to source weights that cycle through 1, 2 and 3. Copies keep their id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row. Null text produces no tokens."""
    return encode_documents(docs, load_multilingual_tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materialising to Parquet between stages."""
    docs = read_side_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as materialise:
        for stage in upstream_stages:
            with releasing_results(spark):
                docs = materialise(stage(spark, docs, sf_dir))
        return materialise_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(get_spark_session(), args.data).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
