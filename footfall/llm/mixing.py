"""Downsample and upsample documents to target source weights, using only Spark built-ins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.balancing import allocate_copies, fit_sampling_rates
from footfall.llm.columns import (
    WORD_PATTERN,
    pack_row,
    doc_key,
    unpack_row,
    sanitized_text,
)
from footfall.llm.steps import Materialiser, materialise_result, working_tables
from footfall.operators.joins import count_rows_by_key, lookup_join
from footfall.operators.windows import row_number, running_sum, split_window

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``columns`` of ``docs`` (default: all) with the number of ``copies`` to sample.

    ``weights`` is either a mapping by source, where unlisted sources get zero weight, or a sequence
    that is cycled over the sources in code point order, nulls last. A total of ``budget`` times the
    corpus word count is allocated to the sources by weight. Each source is capped at ``max_copies``
    times its own word count, and the excess is redistributed to the others. See ``balancing`` for
    how targets are converted to copy counts.

    The output also includes ``size`` in words, the source's ``source_size`` and ``target``, and the
    sampling ``rate`` before rounding. Texts that are null or have no words have size 0 and are not
    sampled. Documents with the same source and size are ordered by a hash of id and text, so the
    result is deterministic. Duplicate rows count as separate documents. The rows are materialised,
    so select only the ``columns`` you need.
    Long texts are not truncated, empty input gives empty output, and added columns overwrite
    existing columns of the same name.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "weights and budget must not be negative, and max_copies at least 1"
        )
    rows = materialise_result(
        docs.select(
            F.struct(*(["*"] if columns is None else columns)).alias("row"),
            _source_group_key(F.col("source").cast("string")).alias("group"),
            F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            doc_key().alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    with working_tables(docs.sparkSession) as materialise:
        strata = materialise(count_rows_by_key(rows, ["group", "size"]))
        targets = _compute_targets(strata, weights, budget, max_copies, materialise)
        strata = materialise(
            allocate_copies(
                fit_sampling_rates(strata, targets, max_copies, materialise)
            )
        )
        plan = materialise_result(
            strata.join(
                _find_extra_copy_cutoffs(rows, strata), ["group", "size"], "left"
            )
        )
    has_extra = F.coalesce(
        F.struct("draw", "serial") <= F.col("last_extra"), F.lit(False)
    )
    planned = lookup_join(rows, plan, "group", "size").withColumns(
        {
            "source_size": F.col("total"),
            "copies": F.col("base") + has_extra.cast("long"),
        }
    )
    return unpack_row(planned, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, according to its copy count from ``plan_mix``.

    Texts that are null or have no words are dropped, and duplicate rows are sampled separately.
    Long texts are not truncated, other columns pass through regardless of name, and empty input
    gives empty output.
    """
    inputs = pack_row(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    planned = plan_mix(inputs, weights, budget, max_copies, ["row"])
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unpack_row(planned.select("row", exploded_copies))


def _source_group_key(source: Column) -> Column:
    """Build a non-null grouping key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("-"))


def _compute_targets(
    strata: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    materialise: Materialiser,
) -> DataFrame:
    """Compute each group's ``total`` word count and allocate its ``target`` by water-filling.

    Groups saturate in order of their limit-to-weight ratio. Assuming the first k are saturated
    gives a level, in words per unit weight, for the rest. The true level is the maximum over k.
    """
    groups = strata.groupBy("group").agg(
        F.sum(F.col("n_rows") * F.col("size")).alias("total")
    )
    groups = materialise(_assign_weights(groups, weights))
    weight = F.col("weight")
    limit = F.col("total") * max_copies
    word_budget = budget * (groups.agg(F.sum("total")).first()[0] or 0)
    # Summing in reverse saturation order gives the remaining weight without a subtraction.
    suffix_sums = split_window(
        groups.where(weight > 0),
        [],
        [-limit / weight, "group"],
        open_weight=running_sum(weight),
        open_limit=running_sum(limit),
    )
    total_limit = groups.where(weight > 0).agg(F.sum(limit)).first()[0] or 0
    levels = (word_budget - (total_limit - F.col("open_limit"))) / F.col("open_weight")
    level = suffix_sums.agg(F.max(levels)).first()[0] or 0.0
    return groups.withColumn("target", F.least(limit.cast("double"), weight * level))


def _assign_weights(groups: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        group_keys = F.transform(
            F.lit(list(weights)).cast("array<string>"), _source_group_key
        )
        weight_map = F.map_from_arrays(
            group_keys, F.lit([float(w) for w in weights.values()])
        )
        return groups.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, F.col("group")))
        )
    weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
    numbered = split_window(groups, [], ["group"], number=row_number())
    return numbered.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_idx)
    )


def _find_extra_copy_cutoffs(rows: DataFrame, strata: DataFrame) -> DataFrame:
    """For each stratum with extra copies, find the last document in hash order that gets one."""
    strata_with_extras = strata.where(F.col("extras") > 0).select(
        "group", "size", "n_rows", "extras"
    )
    eligible = lookup_join(rows.drop("row"), strata_with_extras, "group", "size")
    ranked = split_window(
        eligible, ["group", "size"], ["draw", "serial"], place=row_number()
    )
    cutoffs = ranked.where(F.col("place") == F.col("extras"))
    return cutoffs.select(
        "group", "size", F.struct("draw", "serial").alias("last_extra")
    )
