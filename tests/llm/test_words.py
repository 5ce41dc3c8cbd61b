import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.batches import iter_slices
from footfall.llm.words import Words, factorize_hashes
from tests.llm.corpora import words

TEXTS = st.lists(st.text("aaaaaab\x00é🙂 \n\t\x1c", max_size=40), max_size=6)


def has_same_grouping(values: list, hashes: np.ndarray) -> bool:
    pairs = set(zip(values, hashes.tolist(), strict=True))
    return len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(texts, pa.string()))
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert has_same_grouping(
        [word for text in texts for word in words(text)], tokenized.hashes()
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingles_respect_text_boundaries_and_short_texts_yield_one_shingle(
    texts, width
):
    hashes, offsets = Words.of(pa.array(texts, pa.string())).shingles(width)
    expected = [
        (
            [
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, 1))
            ]
            if tokens
            else []
        )
        for tokens in map(words, texts)
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert has_same_grouping(
        [shingle for shingles in expected for shingle in shingles], hashes
    )


def test_slices_cover_each_value_once_without_splitting_values():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 10)
    ] == [
        ["aaaa", None, "b" * 50],
        ["", "cc"],
    ]
    assert list(iter_slices(texts[:0])) == []


def test_factorize_hashes_distinguishes_values_differing_only_in_low_bits():
    rng = np.random.default_rng(0)
    for size in (0, 1, 2, 5000):
        base_hashes = rng.choice(rng.integers(2**64, size=300, dtype=np.uint64), size)
        for hashes in (
            base_hashes,
            base_hashes ^ rng.integers(4, size=size, dtype=np.uint64),
        ):
            distinct, codes = factorize_hashes(hashes)
            assert distinct.tolist() == sorted(set(hashes.tolist()))
            assert distinct[codes].tolist() == hashes.tolist()
