import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    sort_rows,
    read,
    sha256,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    batches = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids for _, batch in batches for ids in batch.to_pylist()]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_reference_encoder(tokenizer.ranks)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text(max_size=60) | st.text("the s'\n\t0é", max_size=60), max_size=8)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    assert encode(tokenizer, texts) == [expected_ids(text) for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(tokenizer, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    samples = [f"{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points]
    texts = ["".join(samples[i : i + 512]) for i in range(0, len(samples), 512)]
    encoded = zip(texts, encode(tokenizer, texts), strict=True)
    mismatches = [text[0] for text, ids in encoded if ids != expected_ids(text)]
    assert mismatches == []


@pytest.mark.parametrize("seed", range(30))
def test_encoding_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)}
    )
    ranks = BYTE_RANKS | {
        token: 256 + i for i, token in enumerate(rng.sample(tokens, len(tokens)))
    }
    texts = [
        "".join(rng.choices(["a", "b", "aaaa", "abab"], k=rng.randint(0, 25)))
        for _ in range(60)
    ]
    assert encode(Tokenizer(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_edge_case_rows_round_trip_losslessly(spark, tokenizer, expected_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    expected_tokens = [(doc_id, expected_ids(text or "")) for doc_id, text in rows]
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (doc_id, ids, len(ids)) for doc_id, ids in expected_tokens
    )
    expected_texts = sort_rows((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert (
        collect_sorted_tuples(decode_documents(encoded_df, tokenizer)) == expected_texts
    )


def test_null_and_unknown_ids_decode_to_null():
    ids = pa.array(
        [[104, 105], None, [], [104, None], [-1], [256], [195]], pa.list_(pa.int32())
    )
    assert Tokenizer(BYTE_RANKS).decode(ids).to_pylist() == [
        b"hi",
        None,
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_rejects_vocabulary_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_bpe_round_trip_report_matches_tiktoken(spark, shop, expected_ids):
    expected = [
        (doc["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        for doc in read(shop)
        for ids in [expected_ids(doc["text"])]
    ]
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, shop)) == sort_rows(
        expected
    )
