import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import ngram_counts, queries
from footfall.llm.columns import doc_key
from footfall.llm.language_model import (
    MAGNITUDES,
    count_corpus,
    fit_weights,
    maximise_likelihood,
    score_documents,
)
from footfall.llm.steps import working_tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    tokenize_lowercase,
    read,
    with_conflicting_columns,
)
from tests.support import index_by_key, collect_rows

START, END = object(), object()
STATES = [f"w{i}" for i in range(30)]


class ReferenceTrigramModel:
    def __init__(self, texts):
        self.counts = Counter(
            trigram[-n:]
            for text in texts
            for trigram in self.trigrams(text)
            for n in (1, 2, 3)
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    @staticmethod
    def trigrams(text):
        tokens = [START, START, *tokenize_lowercase(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def events(self, text):
        """Yield each token's weight bucket and its probability estimates for orders 0 to 3."""
        for trigram in self.trigrams(text):
            ngrams = [trigram[-n:] for n in (1, 2, 3) if self.contexts[trigram[-n:-1]]]
            estimates = [
                self.counts[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams
            ]
            bucket = (
                len(ngrams) * MAGNITUDES + self.contexts[ngrams[-1][:-1]].bit_length()
            )
            yield bucket, [1 / (self.vocabulary + 1), *estimates, 0, 0][:4]


def generate_markov_text(rng: random.Random) -> str:
    states = [0, 1]
    for _ in range(rng.randint(0, 80)):
        likely_state = (states[-1] + 2 * states[-2]) % 30
        states.append(likely_state if rng.random() < 0.7 else rng.randrange(30))
    return " ".join(
        rng.choice([str.upper, str.lower])(STATES[state]) for state in states
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_markov_text(rng) for _ in range(300))])
    ]
    eval_rows = [
        (-i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS[:3], generate_markov_text(rng), "new w1 new"], 1
        )
    ]
    return [*train_rows, train_rows[20], *eval_rows, (None, "w0 w1")]


@pytest.fixture(scope="module")
def weights(spark, rows):
    with working_tables(spark) as materialise:
        corpus = count_corpus(
            documents(spark, rows), F.col("doc_id") >= 0, 3, 10, materialise
        )
        return fit_weights(corpus, materialise)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"BLOCK_BYTES": 4000, "SHARD_TOKENS": 2000, "FAN_OUT": 3}],
    ids=["direct", "through relays"],
)
def test_scores_match_reference_model_with_same_weights(
    spark, rows, weights, sizes, monkeypatch
):
    for name, size in sizes.items():
        monkeypatch.setattr(ngram_counts, name, size)
    reference = ReferenceTrigramModel(
        text for doc_id, text in rows if doc_id is not None and doc_id >= 0
    )
    docs_df = with_conflicting_columns(documents(spark, rows, partitions=5))
    scored_rows = collect_rows(score_documents(docs_df, F.col("doc_id") >= 0))
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        events = list(reference.events(dict(rows)[row["doc_id"]]))
        assert row["score"] == pytest.approx(
            sum(math.log10(weights[b] @ e) for b, e in events)
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(events),
            sum(e[1] > 0 for _, e in events),
        )


def test_leave_one_out_scores_match_recounting_without_the_row(spark):
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        " ",
        "once",
        "only here only here only",
        "w0 w0 w0 w0",
        "W0 w1 \u00e9",
    ]
    train_rows = [
        *enumerate([*edge_cases, *(generate_markov_text(rng) for _ in range(60))])
    ]
    train_rows.append(train_rows[10])
    texts = dict([*train_rows, (-1, generate_markov_text(rng)), (-2, "new new")])
    docs_df = documents(
        spark, [*train_rows, (-1, texts[-1]), (-2, texts[-2])], partitions=3
    )
    with working_tables(spark) as materialise:
        weights = fit_weights(
            count_corpus(docs_df, F.col("doc_id") >= 0, 3, 10, materialise), materialise
        )

    scored_rows = collect_rows(score_documents(docs_df, F.col("doc_id") >= 0))
    assert len(scored_rows) == len(train_rows) + 2
    for row in scored_rows:
        text, train_texts = texts[row["doc_id"]], [text for _, text in train_rows]
        if row["training"]:
            train_texts.remove(text)
        log_probs = [
            math.log10(weights[b] @ e)
            for b, e in ReferenceTrigramModel(train_texts).events(text)
        ]
        assert row["left_out_score"] == pytest.approx(sum(log_probs))
        assert row["left_out_perplexity"] == pytest.approx(10 ** -np.mean(log_probs))


@pytest.mark.parametrize(
    ("shards", "depth"), [(1, 1), (1024, 1), (1025, 2), (20_000_000, 3)]
)
def test_plan_hops_reaches_all_shards_with_bounded_fan_out(shards, depth):
    hops = ngram_counts.plan_hops(shards)
    range_counts = [1, *(hop.ranges for hop in hops)]
    assert (len(hops), hops[-1].lanes) == (depth, 1)
    assert max(b / a for a, b in pairwise(range_counts)) <= ngram_counts.FAN_OUT
    assert all(shards <= hop.ranges * hop.lanes <= 1.1 * shards for hop in hops)


def test_receiver_fan_in_is_bounded_for_hot_key():
    hot_key = np.array([1 << 63], np.uint64)
    counts = np.ones((1, 2), np.int64)
    senders = range(30_000)
    for hop in ngram_counts.plan_hops(20_000):
        senders = Counter(
            hop.requests(sender, hot_key, counts)["receiver"][0] for sender in senders
        )
        assert max(senders.values()) <= ngram_counts.FAN_OUT
    assert len(senders) == 1


def test_weights_match_per_token_expectation_maximisation(spark, rows, weights):
    folds_df = (
        documents(spark, rows)
        .where("doc_id >= 0")
        .select("text", F.pmod(doc_key(), F.lit(10)))
    )
    text_folds = collect_sorted_tuples(folds_df)
    reference = ReferenceTrigramModel(text for text, fold in text_folds if fold)
    reference.vocabulary = ReferenceTrigramModel(
        text for text, _ in text_folds
    ).vocabulary
    events = [
        event
        for text, fold in text_folds
        if not fold
        for event in reference.events(text)
    ]
    buckets, estimates = map(np.array, zip(*events, strict=True))
    exact_weights = maximise_likelihood(buckets, estimates, np.ones(len(buckets)))

    def mean_log_likelihood(mixture: np.ndarray) -> float:
        return np.log((mixture[buckets] * estimates).sum(axis=1)).mean()

    assert weights.sum(axis=1) == pytest.approx(1)
    assert mean_log_likelihood(weights) == pytest.approx(
        mean_log_likelihood(exact_weights), abs=0.002
    )


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0]]).T
    fitted = maximise_likelihood(
        np.full(4, MAGNITUDES), components, 1e6 * components @ [0.2, 0.8]
    )
    assert fitted[MAGNITUDES] == pytest.approx([0.2, 0.8], abs=1e-4)


def test_scores_are_zero_without_training_rows(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    scored_df = score_documents(docs_df, F.lit(None).cast("boolean"), order=2)
    untrained_metrics = (0, 0, 0, 0, 0, 1, 1)
    assert collect_sorted_tuples(scored_df) == [
        (1, False, 3, *untrained_metrics),
        (2, False, 1, *untrained_metrics),
    ]


def test_leave_one_out_score_is_zero_for_single_training_row(spark):
    [row] = collect_rows(score_documents(documents(spark, [(1, "a b a")])))
    assert row["score"] < 0 and (row["left_out_score"], row["left_out_perplexity"]) == (
        0,
        1,
    )


def test_report_has_correct_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, shop
):
    report = index_by_key(queries.language_model_scores(spark, shop), "doc_id")
    tokens = {
        doc["doc_id"]: [*tokenize_lowercase(doc["text"]), END] for doc in read(shop)
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    assert report.keys() == tokens.keys()
    for doc_id, row in report.items():
        token_counts = [counts[token] for token in tokens[doc_id]]
        assert (row["held_out"], row["train_tokens"]) == (doc_id in held_out_ids, total)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        add_one_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(add_one_score)
    assert sum(report[i]["score"] - report[i]["base_score"] for i in held_out_ids) > 0

    def median(column, doc_ids):
        return np.median([report[doc_id][column] for doc_id in doc_ids])

    held_out_perplexity = median("perplexity", held_out_ids)
    train_ids = tokens.keys() - held_out_ids
    assert median("perplexity", train_ids) < held_out_perplexity / 10
    assert median("left_out_perplexity", train_ids) == pytest.approx(
        held_out_perplexity, rel=0.25
    )
