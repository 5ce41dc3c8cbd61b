import math
import random
from collections import Counter, defaultdict

import pytest

from footfall.llm import queries
from footfall.llm.mixing import mix_sources, plan_mix
from footfall.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    read,
    with_conflicting_columns,
    words,
)
from tests.support import collect_rows


def compute_reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(uncapped_weights.values())
        capped_sources = [
            name
            for name, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(0)
    counts = {
        "hot": 600,
        "": 60,
        "B": 40,
        "a": 3,
        "￿": 80,
        "🙂": 45,
        None: 70,
        "one": 1,
    }
    sources = Counter(counts).elements()
    texts = [("w " * int(rng.lognormvariate(4, 1.2)), source) for source in sources]
    texts += [*((text, "hot") for text in EDGE_CASE_TEXTS), (None, "wordless")]
    duplicate_rows = [(None, "w " * 50, None, "same")] * 200
    return [
        (i, text, "en", source) for i, (text, source) in enumerate(texts)
    ] + duplicate_rows


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        with_conflicting_columns(documents(spark, make_skewed_corpus())), (1, 2, 3)
    )


def test_exponentially_tilted_rates_and_rounded_copies_match_targets(plan):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in collect_rows(plan):
        assert row["size"] == len(words(row["text"]))
        assert row["copies"] in (math.floor(row["rate"]), math.ceil(row["rate"]))
        assert row["copies"] <= (3 if row["size"] else 0)
        sizes[row["source"]] += row["size"]
        rows_by_source[row["source"]].append(row)
    assert sum(map(len, rows_by_source.values())) == len(make_skewed_corpus())
    for source, target in compute_reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target
        )
        assert sum(row["copies"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=0.005
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 1e-200 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs_df = with_conflicting_columns(
        documents(spark, make_skewed_corpus()[::-1], partitions=7)
    )
    mixed_df = mix_sources(docs_df, (1, 2, 3))
    assert mixed_df.columns == docs_df.columns
    expected_df = plan.where("copies > 0").groupBy("doc_id").sum("copies")
    assert collect_sorted_tuples(
        mixed_df.groupBy("doc_id").count()
    ) == collect_sorted_tuples(expected_df)


def test_named_weights_split_budget_and_exclude_unlisted_sources(spark):
    rows = [(i, "a b c d", "en", ["books", None, "spam"][i % 3]) for i in range(60)]
    plan_df = plan_mix(
        documents(spark, rows), {"books": 4, None: 1, "absent": 9}, budget=0.5
    )
    copies = dict(collect_sorted_tuples(plan_df.groupBy("source").sum("copies")))
    assert copies == {"books": 24, "spam": 0, None: 6}


def test_source_mix_report_samples_each_source_close_to_target(spark, shop):
    source_by_doc_id = {doc["doc_id"]: doc["source"] for doc in read(shop)}
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in collect_rows(queries.source_mix(spark, shop)):
        source = source_by_doc_id.pop(row["doc_id"])
        sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
        targets[source] = row["target"]
    assert not source_by_doc_id
    assert targets == pytest.approx(compute_reference_targets(sizes))
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)
