"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of each order. Mixture weights are bucketed by the longest context seen in training and the binary
exponent of its count. They are fitted by expectation-maximisation on a fraction of the training
documents that is held out from the counts. Each text is then scored twice: with the full training
counts, and with its own counts subtracted (leave-one-out), because a model overestimates the
likelihood of text it has memorised.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import list_array_to_matrix, matrix_to_list_array
from footfall.llm.columns import doc_key, sanitized_text
from footfall.llm.ngram_counts import Block, CountedCorpus, count_ngrams
from footfall.llm.steps import Materialiser, materialise_result, working_tables
from footfall.llm.words import factorize_hashes, extend_hashes, mix64

MAGNITUDES = 64
MAX_ORDER = 3
TOLERANCE = 1e-6

_TOKENS_PER_BATCH = 16_384
_CELL_SCHEMA = "cell long, bucket long, n long, sums array<double>"
_SCORE_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double, left_out_score double"
)


def score_documents(
    docs: DataFrame,
    is_training: Column | None = None,
    order: int = 3,
    hold_out_one_in: int = 10,
) -> DataFrame:
    """Score every row with a model trained on the rows matching ``is_training`` (default: all).

    Texts are tokenised into words with A-Z lowercased, plus an end token. A null or empty text has
    only the end token. Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (total training tokens), ``unigram_score`` (an add-one smoothed
    baseline), ``score`` and ``perplexity``. Scores are log10 probabilities of the whole text.

    ``left_out_score`` and ``left_out_perplexity`` are leave-one-out metrics: they use the same
    mixture weights, but the counts and vocabulary of all other training rows. They are comparable
    across training and non-training rows, so use them to filter a corpus. For non-training rows
    they equal ``score`` and ``perplexity``.

    Duplicate rows are counted, scored and left out individually, so they inflate each other's
    scores. Rows where ``is_training`` is null are scored but not trained on. With no training rows,
    every token maps to the unknown word and all scores are 0. Long texts are not truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    with working_tables(docs.sparkSession) as materialise:
        corpus = count_corpus(docs, is_training, order, hold_out_one_in, materialise)
        score_fn = partial(
            _score_block, fit_weights(corpus, materialise), corpus.vocabulary
        )
        scores = materialise_result(
            corpus.map_blocks("training", score_fn, _SCORE_SCHEMA)
        )
    return scores.withColumns(
        {
            "perplexity": _perplexity("score"),
            "left_out_perplexity": _perplexity("left_out_score"),
        }
    )


def count_corpus(
    docs: DataFrame,
    is_training: Column | None,
    order: int,
    hold_out_one_in: int,
    materialise: Materialiser,
) -> CountedCorpus:
    """Count n-grams in the training documents, both with and without the held-out split."""
    if not 1 <= order <= MAX_ORDER or hold_out_one_in < 2:
        raise ValueError(
            f"order must be from 1 to {MAX_ORDER}, and delete_one_in at least 2"
        )
    training = (
        F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    )
    documents = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        training.alias("training"),
        (training & (F.pmod(doc_key(), F.lit(hold_out_one_in)) != 0)).alias("retained"),
    )
    return count_ngrams(documents, order, materialise)


def fit_weights(corpus: CountedCorpus, materialise: Materialiser) -> np.ndarray:
    """Fit the mixture weights, with one row per bucket and one column per order starting at 0.

    Spark aggregates the held-out tokens into cells whose estimates agree within a factor of two.
    The range of the counts bounds the number of cells, so the iterations can run on the driver.
    """
    aggregate_fn = partial(_aggregate_held_out, corpus.vocabulary)
    partial_sums = corpus.map_blocks("retained", aggregate_fn, _CELL_SCHEMA)
    means = F.array(
        *(F.sum(F.col("sums")[i]) / F.sum("n") for i in range(corpus.order + 1))
    )
    cell_stats = partial_sums.groupBy("cell", "bucket").agg(
        F.sum("n").alias("n"), means.alias("estimates")
    )
    cells = materialise(cell_stats).toArrow().sort_by("cell")
    estimates = (
        list_array_to_matrix(cells["estimates"])
        if len(cells)
        else np.empty((0, corpus.order + 1))
    )
    return maximise_likelihood(
        cells["bucket"].to_numpy(), estimates, cells["n"].to_numpy()
    )


def maximise_likelihood(
    buckets: np.ndarray, estimates: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Run expectation-maximisation over held-out events weighted by ``event_counts``.

    Every order with a seen context gets a pseudocount of 1, so its weight is never 0 and an empty
    bucket has uniform weights. Orders with an unseen context have no estimate and zero weight.
    """
    order = estimates.shape[1] - 1
    max_seen_order = np.arange((order + 1) * MAGNITUDES) // MAGNITUDES
    pseudocounts = (np.arange(order + 1) <= max_seen_order[:, None]).astype(float)
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    prev_weights = 0
    while np.abs(weights - prev_weights).max() > TOLERANCE:
        joint = weights[buckets] * estimates
        joint *= (event_counts / joint.sum(axis=1))[:, None]
        bucket_totals = [
            np.bincount(buckets, column, len(max_seen_order)) for column in joint.T
        ]
        expected_counts = pseudocounts + np.column_stack(bucket_totals)
        weights, prev_weights = (
            expected_counts / expected_counts.sum(axis=1, keepdims=True),
            weights,
        )
    return weights


def _perplexity(score_col: str) -> Column:
    return F.pow(10, -F.col(score_col) / F.col("n_tokens"))


def _assign_buckets(contexts: np.ndarray) -> np.ndarray:
    max_seen_order = np.count_nonzero(contexts, axis=0)
    context_count = np.take_along_axis(
        contexts, np.maximum(max_seen_order - 1, 0)[None], axis=0
    )[0]
    return max_seen_order * MAGNITUDES + np.frexp(context_count)[1]


def _estimate_probabilities(
    vocabulary: int | np.ndarray, counts: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return one row of estimates per order. Order 0 is uniform, with one slot for unknown words."""
    estimates = np.zeros((len(counts) + 1, counts.shape[1]))
    estimates[0] = 1 / (vocabulary + 1)
    np.divide(counts, contexts, out=estimates[1:], where=contexts > 0)
    return estimates


def _aggregate_held_out(
    vocabulary: int, block: Block, counts: np.ndarray, contexts: np.ndarray
) -> dict:
    is_held_out = block.in_part("training") & ~block.in_part("retained")
    counts = counts[:, is_held_out]
    contexts = contexts[:, is_held_out]
    estimates = _estimate_probabilities(vocabulary, counts, contexts)
    buckets = _assign_buckets(contexts)
    cell_ids = buckets
    for estimate in estimates[1:]:
        cell_ids = cell_ids * MAGNITUDES + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    cells, first_idx, inverse = np.unique(
        cell_ids, return_index=True, return_inverse=True
    )
    sums = np.column_stack(
        [np.bincount(inverse, estimate) for estimate in estimates]
    ).astype(float)
    cell_counts = np.bincount(inverse)
    return {
        "cell": cells,
        "bucket": buckets[first_idx],
        "n": cell_counts,
        "sums": matrix_to_list_array(sums),
    }


def _log_probabilities(
    weights: np.ndarray,
    vocabulary: int | np.ndarray,
    counts: np.ndarray,
    contexts: np.ndarray,
) -> np.ndarray:
    """Return each token's log10 mixture probability. The ``vocabulary`` size may vary by token."""
    log_probs = np.empty(counts.shape[1])
    vocab_sizes = np.broadcast_to(vocabulary, log_probs.shape)
    # Process tokens in small batches so that the intermediate arrays fit in the CPU cache.
    for start in range(0, len(log_probs), _TOKENS_PER_BATCH):
        batch = slice(start, start + _TOKENS_PER_BATCH)
        buckets = _assign_buckets(contexts[:, batch])
        estimates = _estimate_probabilities(
            vocab_sizes[batch], counts[:, batch], contexts[:, batch]
        )
        mixture = zip(weights.T, estimates, strict=True)
        log_probs[batch] = np.log10(
            sum(weight.take(buckets) * estimate for weight, estimate in mixture)
        )
    return log_probs


def _subtract_own_counts(
    block: Block, counts: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Subtract each training text's own n-grams from its ``counts`` and ``contexts``, in place.

    Returns the number of distinct tokens removed from the vocabulary when each text is left out.
    """
    is_training = block.in_part("training")
    tokens = block.vocabulary[block.numbers]
    # Seed the hashes per document so that identical n-grams in different texts are counted separately.
    doc_seeds = mix64(np.arange(1, len(block.lengths) + 1, dtype=np.uint64))
    context_hashes = np.repeat(doc_seeds, block.lengths)
    own_contexts = np.repeat(block.lengths, block.lengths) * is_training
    for n in range(len(counts)):
        ngram_hashes = mix64(extend_hashes(context_hashes, tokens))
        ngram_ids = factorize_hashes(ngram_hashes)[1]
        own_counts = np.bincount(ngram_ids)[ngram_ids] * is_training
        counts[n] -= own_counts
        contexts[n] -= own_contexts
        if n == 0:
            n_removed = np.add.reduceat(
                (is_training & (counts[0] == 0)) / np.maximum(own_counts, 1),
                block.starts,
            )
        context_hashes = block.before(ngram_hashes, doc_seeds)
        own_contexts = block.before(own_counts, is_training[block.starts])
    return np.rint(n_removed).astype(np.int64)


def _score_block(
    weights: np.ndarray,
    vocabulary: int,
    block: Block,
    counts: np.ndarray,
    contexts: np.ndarray,
) -> dict:
    sum_by_doc = partial(np.add.reduceat, indices=block.starts)
    scores = {
        "doc_id": block.documents["doc_id"],
        "training": block.documents["training"],
        "n_tokens": block.lengths,
        "n_known": sum_by_doc(counts[0] > 0, dtype=np.int64),
        "train_tokens": contexts[0, block.starts],
        "unigram_score": sum_by_doc(
            np.log10((counts[0] + 1) / (contexts[0] + vocabulary + 1))
        ),
        "score": sum_by_doc(_log_probabilities(weights, vocabulary, counts, contexts)),
    }
    vocab_sizes = np.repeat(
        vocabulary - _subtract_own_counts(block, counts, contexts), block.lengths
    )
    left_out_log_probs = _log_probabilities(weights, vocab_sizes, counts, contexts)
    return scores | {"left_out_score": sum_by_doc(left_out_log_probs)}
