import random
from contextlib import contextmanager
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import near_duplicates
from footfall.llm.candidates import compute_max_partner_sizes, filter_by_partner_size
from footfall.llm.minhash import (
    SequentialTest,
    bands_needed,
    min_required_matches,
    compute_signatures,
)
from footfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from footfall.llm.steps import working_tables
from footfall.session import create_small_dataframe
from tests.llm.corpora import (
    collect_sorted_tuples,
    brute_force_components,
    make_near_duplicate_corpus,
    documents,
    is_near_duplicate,
    generate_prose,
    make_templated_pages,
    with_conflicting_columns,
)
from tests.support import index_by_key


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    components_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), SimilarityConfig(4)
    )
    assert collect_sorted_tuples(components_df) == [
        (*row, row[0] == row[2]) for row in brute_force_components(rows, 4)
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_prose(random.Random(1), 200)
    other_text = generate_prose(random.Random(2), 200)
    expected_rows = [
        (2, text + " more"),
        (9, other_text),
        (4, None),
        (5, None),
        (None, "alone"),
    ]
    duplicate_rows = [(9, text), (None, text.upper()), *expected_rows]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_partner_size_filter_keeps_true_matches_and_prunes_boilerplate_only_overlap(
    spark,
):
    rng = random.Random(3)
    sets = [
        {
            *rng.sample(range(14), rng.randint(1, 13)),
            *range(-9 * n, -9 * n + rng.randrange(4)),
        }
        for n in range(1, 121)
    ]
    sets += [{*range(100, 130), *range(1000 * n, 1000 * n + 6)} for n in range(1, 60)]
    rows = [
        (node, node // 120, len(shingles), s)
        for node, shingles in enumerate(sets)
        for s in shingles
    ]
    shingles_df = create_small_dataframe(
        spark, rows, "node long, bucket long, size long, shingle long"
    )
    with working_tables(spark) as materialise:
        members_df = shingles_df.select("bucket", "node").distinct()
        candidates = index_by_key(
            filter_by_partner_size(
                members_df,
                compute_max_partner_sizes(shingles_df, Fraction(4, 5)),
                materialise,
            ),
            "node",
        )
    true_pairs = [
        pair
        for pair in combinations(range(120), 2)
        if is_near_duplicate(*(sets[n] for n in pair))
    ]
    assert (
        {node for pair in true_pairs for node in pair}
        <= candidates.keys()
        < set(range(120))
    )


def test_templated_pages_match_brute_force_without_materialising_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_working_tables = near_duplicates.working_tables

    @contextmanager
    def spy_working_tables(session):
        with original_working_tables(session) as materialise:

            def materialise_and_count_pairs(df):
                df = materialise(df)
                if {"left", "a"} & set(df.columns):
                    pair_counts.append(df.count())
                return df

            yield materialise_and_count_pairs

    monkeypatch.setattr(near_duplicates, "working_tables", spy_working_tables)
    rows = list(enumerate(make_templated_pages(1000)))
    components_df = find_near_duplicates(documents(spark, rows), SimilarityConfig(4))
    assert collect_sorted_tuples(components_df.drop("kept")) == brute_force_components(
        rows, 4
    )
    assert max(pair_counts) < 60 * len(rows)


def make_signature_pairs(shared: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        2**64, size=(3000, shared + 2 * own), dtype=np.uint64
    )
    offsets = np.arange(3001) * (shared + own)
    sets = hashes[:, own:], hashes[:, :-own]
    return tuple(compute_signatures(side.ravel(), offsets, 175) for side in sets)


def test_minhash_signature_matches_follow_binomial_distribution():
    left, right = make_signature_pairs(shared=80, own=10)
    matches = (left == right).sum(axis=1)
    assert matches.mean() == pytest.approx(175 * 0.8, rel=0.005)
    assert matches.var() == pytest.approx(175 * 0.8 * 0.2, rel=0.1)
    matching_bands = (
        (left == right).reshape(3000, bands_needed(0.8, 5, 1e-6), 5).all(axis=2)
    )
    assert matching_bands.any(axis=1).all()


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    sequential_test = SequentialTest(175, 32, 0.8, 1e-6)
    assert (
        len(sequential_test.survivors(*make_signature_pairs(shared=80, own=10))) == 3000
    )
    assert len(sequential_test.survivors(*make_signature_pairs(shared=40, own=30))) == 0


def test_min_required_matches_is_where_posterior_crosses_miss_probability():
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(64, 0.8, 1e-4)
    assert posterior(min_matches - 1) < 1e-4 <= posterior(min_matches)
