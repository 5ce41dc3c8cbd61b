import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import meetings
from footfall.llm.jaccard_join import JaccardConfig, jaccard_components, jaccard_join
from footfall.llm.segments import PartitionScheme, select_cheapest_probes
from footfall.llm.shingle_sets import ExactSets
from tests.llm.corpora import (
    collect_sorted_tuples,
    brute_force_components,
    make_near_duplicate_corpus,
    documents,
    sort_rows,
    shingle_set,
    make_templated_pages,
    with_conflicting_columns,
)


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(meetings, "TILE_BYTES", 400_000)
    rows = [
        *make_near_duplicate_corpus(),
        *enumerate(make_templated_pages(300, choices=2), 2000),
    ]
    rows += [(3000 + n, " ".join(map(str, range(n, 150_000)))) for n in (0, 9000)]
    components_df = jaccard_components(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(components_df) == brute_force_components(rows, 5)


@pytest.mark.parametrize(
    "overlap", [JaccardConfig(), JaccardConfig(1, 0.6)], ids=["default", "loose words"]
)
def test_join_returns_each_similar_pair_of_distinct_sets_once(spark, overlap):
    texts = [
        text for _, text in make_near_duplicate_corpus()[::2]
    ] + make_templated_pages(100, choices=2)
    sets = [frozenset(shingle_set(text, overlap.shingle_words)) for text in texts]
    expected_classes = [
        (i, len(shingles), sets.index(shingles) if shingles else i)
        for i, shingles in enumerate(sets)
    ]
    expected_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [
                i
                for i, size, canonical_id in expected_classes
                if size and i == canonical_id
            ],
            2,
        )
        if len(sets[a] & sets[b]) >= overlap.threshold * len(sets[a] | sets[b])
    ]
    result = jaccard_join(documents(spark, enumerate(texts)), overlap)
    assert len(expected_pairs) > 300
    assert collect_sorted_tuples(result.pairs) == sort_rows(expected_pairs)
    assert collect_sorted_tuples(result.classes) == sort_rows(expected_classes)


def test_edited_copies_are_clustered_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(meetings, "map_tiles", None)
    rng = random.Random(0)
    original = [f"w{n}" for n in range(133)]
    texts = [" ".join(original)]
    for copy_id in range(1500):
        edit_positions = rng.sample(range(130), 2)
        words = [
            f"x{copy_id}" if n in edit_positions else word
            for n, word in enumerate(original)
        ]
        texts.append(" ".join(words[: rng.randint(130, 133)]))
    components_df = jaccard_components(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(components_df.groupBy("component_id").count()) == [
        (0, 1501)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 90),
    st.sampled_from(["1/2", "4/5", "9/10", "1"]),
    st.integers(0, 2**32),
)
def test_any_probe_allocation_finds_pair_at_threshold(
    intersection_size, threshold, seed
):
    scheme = PartitionScheme(Fraction(threshold))
    rng = np.random.default_rng(seed)
    union = rng.integers(
        2**64, size=int(intersection_size / scheme.threshold), dtype=np.uint64
    )
    left_only_size = rng.integers(len(union) - intersection_size + 1)
    sets = [
        np.sort(union[: intersection_size + left_only_size]),
        np.sort(union[left_only_size:]),
    ]
    band = scheme.bands(max(map(len, sets)))[0]
    assert all(band in scheme.bands(len(shingles)) for shingles in sets)

    left, right = (scheme.cut([shingles], [band]) for shingles in sets)
    exact_matches = left.subsets.key == right.subsets.key
    deletion_matches = np.isin(left.subsets.key, right.deletions().key)
    deletion_matches |= np.isin(right.subsets.key, left.deletions().key)
    matches = np.column_stack([exact_matches, deletion_matches])
    # Use adversarial costs so the allocation avoids matching probes wherever possible.
    assert matches[
        select_cheapest_probes(matches * 1.0, scheme.probes_needed(len(sets[0]), band))
    ].any()


def test_probe_allocation_cost_is_within_half_a_segment_of_optimal():
    rng = np.random.default_rng(0)
    for required_probes in [*range(1, 11)] * 5:
        costs = rng.integers(0, 4, (5, 2)) ** 4
        selected = select_cheapest_probes(costs, required_probes)
        optimal_cost = min(
            sum(
                segment_costs[:probes].sum()
                for segment_costs, probes in zip(costs, allocation, strict=True)
            )
            for allocation in product(range(3), repeat=5)
            if sum(allocation) == required_probes
        )
        assert (
            selected.sum() == required_probes
            and (selected[:, 0] >= selected[:, 1]).all()
        )
        assert costs[selected].sum() <= optimal_cost + costs[selected].max() / 2


def test_exact_sets_compare_shingles_word_by_word():
    texts = ["ab c", "a bc", "AB\tc", "ab c d", "ab c ab c", "é", "É", "ab"]
    sets = ExactSets(pa.array(texts), 2, Fraction(1, 2))
    matches, intersection_sizes = sets.links(0, np.arange(1, len(texts)))
    assert (matches.tolist(), intersection_sizes.tolist()) == ([2, 3, 4], [1, 1, 1])
    assert sets.links(5, np.array([6]))[0].size == 0
