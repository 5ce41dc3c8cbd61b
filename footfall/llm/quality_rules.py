"""Quality rules with adaptive thresholds per language and source, using only Spark built-ins.

Distributions vary by group: German has long words and forums have many symbols. Each rule's
statistic is summarised in a KLL quantile sketch per language and source, and a document fails if
it lies far outside its group's interquartile range (IQR). Sketches are mergeable, so a small
group's quartiles can be shrunk towards those of its language and the corpus without another pass,
and stored sketches from several batches can be unioned before computing thresholds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.steps import sum_counts
from footfall.llm.columns import (
    WORD_PATTERN,
    pack_row,
    let,
    unpack_row,
    sanitized_text,
    extract_words,
)
from footfall.llm.steps import materialise_result, working_tables
from footfall.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Quartiles are exact for groups of up to this many documents; above it, rank error is within 0.04%.
SKETCH_SIZE = 8192

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_dup_lines",
    "n_repeat_words",
)

# Number of salt buckets at each level of the tree aggregation that merges a group's sketches.
MERGE_LANES = (512, 16, 1)


@dataclass(frozen=True)
class Rule:
    """An outlier check on ``statistic``, a SQL expression over ``COUNT_COLUMNS`` and ``n_lines``.

    Only high outliers fail, unless ``two_sided`` is set. ``min_spread`` is a lower bound on the
    IQR, for groups in which most documents have similar values.
    """

    name: str
    statistic: str
    min_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols / n_words", 0.03),
    Rule("capitals", "n_capitals / word_chars", 0.05),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.15),
    Rule("repeated_words", "n_repeat_words / n_words", 0.12),
)


def apply_quality_rules(
    docs: DataFrame,
    columns: Sequence[str] | None = None,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    prior_documents: float = 30,
) -> DataFrame:
    """Return the ``columns`` of ``docs`` (default: all) with ``COUNT_COLUMNS`` and rule results.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, including null and empty ones,
    or with over ``MAX_REPEAT_PERCENT`` of their words in repeated trigrams. These texts do not
    affect the thresholds. For other texts, ``failed_rules`` lists the rules whose statistic is more
    than ``iqr_multiplier`` IQRs outside the group's quartiles; a value equal to a threshold passes.
    ``kept`` is true if both checks pass. See ``compute_thresholds`` for ``prior_documents``.

    A null ``lang`` or ``source`` forms its own group, and rows are not deduplicated. Counts are
    computed once and materialised with the rows, so select only the ``columns`` you need. Texts are
    not truncated, empty input gives empty output, and added columns overwrite any of the same name.
    """
    text_counts = materialise_result(compute_text_counts(docs, columns))
    thresholds = compute_thresholds(
        build_sketches(text_counts, rules), rules, iqr_multiplier, prior_documents
    )
    return apply_thresholds(text_counts, thresholds, rules)


def filter_by_quality_rules(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that pass ``apply_quality_rules``.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together. Texts are not
    truncated, all columns pass through unchanged, and empty input gives empty output.
    """
    inputs = pack_row(
        docs, text=F.col("text"), lang=F.col("lang"), source=F.col("source")
    )
    return unpack_row(apply_quality_rules(inputs, ["row"], **options).where("kept"))


def compute_text_counts(
    docs: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``lang``, ``source``, ``COUNT_COLUMNS``, ``n_lines`` and a ``row`` struct of ``columns``."""
    counts = let(
        sanitized_text(),
        lambda text: let(extract_words(text), lambda words: _text_counts(text, words)),
    )
    row = F.struct(*(["*"] if columns is None else columns)).alias("row")
    # Unlike a projection, a generator is never re-evaluated for each field that is read.
    return docs.select(row, "lang", "source", F.inline(F.array(counts)))


def build_sketches(text_counts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Aggregate ``n_rows``, ``n_sketched`` and a KLL sketch per rule by ``lang`` and ``source``."""
    base_passed = ~_base_failed()
    salt = F.spark_partition_id() % MERGE_LANES[0]
    salted_groups = text_counts.withColumn("lane", salt).groupBy(
        "lang", "source", "lane"
    )
    partial_sketches = salted_groups.agg(
        F.count("*").alias("n_rows"),
        F.count_if(base_passed).alias("n_sketched"),
        *(
            F.kll_sketch_agg_double(
                F.when(base_passed, _rule_statistic(rule)), SKETCH_SIZE
            ).alias(rule.name)
            for rule in rules
        ),
    )
    return _merge_sketches(partial_sketches, ["lang", "source"], rules, MERGE_LANES[1:])


def compute_thresholds(
    group_sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    prior_documents: float = 30,
) -> DataFrame:
    """Materialise the ``limits`` per ``group`` from one or more unioned ``build_sketches`` outputs.

    Group quartiles are shrunk towards the language's, which are shrunk towards the corpus's. With
    n documents, a group's own quartiles have weight n^2 / (n^2 + ``prior_documents``^2), so there
    is no hard cutoff on group size.
    """

    def shrink_quartiles(sketches: DataFrame, parent: Column) -> DataFrame:
        n = F.col("n_sketched").cast("double")
        weight = F.try_divide(n * n, n * n + prior_documents**2)
        shrunk = F.zip_with(
            _quartiles(rules), parent, lambda q, prior: prior + weight * (q - prior)
        )
        return sketches.withColumn("quartiles", F.coalesce(shrunk, parent))

    def roll_up(sketches: DataFrame, dropped_key: str, *keys: str) -> DataFrame:
        return _merge_sketches(
            sketches.withColumn("lane", F.xxhash64(dropped_key)),
            keys,
            rules,
            MERGE_LANES,
        )

    with working_tables(group_sketches.sparkSession) as materialise:
        single_bucket = group_sketches.withColumn("lane", F.lit(0))
        groups = materialise(
            _merge_sketches(single_bucket, ["lang", "source"], rules, [1])
        )
        languages = materialise(roll_up(groups, "source", "lang"))
        corpus = materialise(
            roll_up(languages, "lang").select(_quartiles(rules).alias("quartiles"))
        )
        languages = shrink_quartiles(
            languages.withColumn("parent", corpus.scalar()), F.col("parent")
        )
        priors = materialise(
            languages.select(
                _null_safe_join_key("lang"),
                "n_rows",
                *alias_columns(parent="quartiles"),
            )
        )
        groups = groups.withColumnRenamed("n_rows", "own_rows").select(
            "*", _null_safe_join_key("lang")
        )
        groups = shrink_quartiles(lookup_join(groups, priors, "group"), F.col("parent"))
        limits = F.struct(
            *(
                _rule_limits(rule, rule_index, iqr_multiplier)
                for rule_index, rule in enumerate(rules)
            )
        )
        output_columns = alias_columns(n_rows="own_rows", limits=limits)
        return materialise_result(
            groups.select(_null_safe_join_key("lang", "source"), *output_columns)
        )


def apply_thresholds(
    text_counts: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Join each row to its group's materialised ``thresholds`` and evaluate the rules."""
    text_counts = lookup_join(
        text_counts.select("*", _null_safe_join_key("lang", "source")),
        thresholds,
        "group",
        how="left",
    )

    def check_rule(rule: Rule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(
            ~_rule_statistic(rule).between(bounds["low"], bounds["high"]), rule.name
        )

    failures = F.array(*(F.when(~_base_failed(), check_rule(rule)) for rule in rules))
    evaluated = text_counts.withColumns(
        {"base_failed": _base_failed(), "failed_rules": F.array_compact(failures)}
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    return unpack_row(evaluated, *COUNT_COLUMNS, "base_failed", "failed_rules", "kept")


def _null_safe_join_key(*keys: str) -> Column:
    """Build a join key that treats nulls as equal."""
    return F.to_json(F.array(*(F.col(key).cast("string") for key in keys))).alias(
        "group"
    )


def _merge_sketches(
    sketches: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule],
    bucket_counts: Sequence[int],
) -> DataFrame:
    """Tree-aggregate sketches into one row per ``keys``, limiting how many each task merges."""
    for n_buckets in bucket_counts:
        sketches = sketches.groupBy(
            *keys, F.pmod("lane", F.lit(n_buckets)).alias("lane")
        ).agg(
            *sum_counts(["n_rows", "n_sketched"]),
            *(
                F.kll_merge_agg_double(rule.name, SKETCH_SIZE).alias(rule.name)
                for rule in rules
            ),
        )
    return sketches.drop("lane")


def _quartiles(rules: Sequence[Rule]) -> Column:
    """Return a flat array of Q1 and Q3 for each rule, or null if the sketches are empty."""
    quantile_args = [
        (rule.name, F.lit(rank)) for rule in rules for rank in (0.25, 0.75)
    ]
    values = F.array(
        *(F.kll_sketch_get_quantile_double(*args) for args in quantile_args)
    )
    return F.when(F.col("n_sketched") > 0, values)


def _rule_statistic(rule: Rule) -> Column:
    return F.expr(rule.statistic).cast("double")


def _base_failed() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _rule_limits(rule: Rule, rule_index: int, iqr_multiplier: float) -> Column:
    q1 = F.col("quartiles")[2 * rule_index]
    q3 = F.col("quartiles")[2 * rule_index + 1]
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.min_spread))
    low = q1 - margin if rule.two_sided else F.lit(float("-inf"))
    return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)


def _text_counts(text: Column, words: Column) -> Column:
    def build_counts(lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_words_in_repeats(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        build_counts,
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    trigrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("start"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_trigrams) - 1),
            lambda i: sorted_trigrams[i]["words"] == sorted_trigrams[i - 1]["words"],
        )
        positions = F.transform(
            duplicate_indices,
            lambda i: F.array(
                *(sorted_trigrams[j]["start"] + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(F.sort_array(trigrams), count_covered_words)
