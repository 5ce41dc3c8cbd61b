"""Compute corpus-wide n-gram counts and join them back to the documents.

One row per token would shuffle many times the corpus size, and the counts are too large to
broadcast, so documents are stored in blocks. Each block sends its distinct n-grams, as sorted
64-bit hashes with local counts, to the shards that own their hash ranges. A shard sums the counts
and responds to each block in request order, so responses need no join keys.

In a large corpus, a block would have only a few n-grams per shard, and a shard with a hot key
would receive requests from every block. Requests are therefore routed in hops with a fan-out of at
most ``FAN_OUT``. A relay pre-aggregates its senders' requests for one hash range and forwards them
to the next hop as if it were a block. This keeps requests well batched and every task's input
bounded at any corpus size.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import arrow_schema, map_slices, iter_slices
from footfall.llm.steps import Materialiser, working_tables
from footfall.llm.words import (
    Words,
    counts_to_offsets,
    changes,
    factorize_hashes,
    extend_hashes,
    mix64,
)

BLOCK_BYTES = 4 << 20
SHARD_TOKENS = 1_000_000
FAN_OUT = 1024

# The two document subsets that are counted, each flagged by a boolean column.
PARTS = ("training", "retained")

_END, _START = np.uint64(1), np.uint64(2)
# Tokenise in slices small enough for the working arrays to fit in the CPU cache.
_SPLIT_BYTES = 256 << 10
_BLOCK_SCHEMA = (
    "content struct<documents: binary, vocabulary: binary, numbers: binary>, "
    "n_tokens long, part_documents array<long>, part_tokens array<long>"
)
_REQUEST_SCHEMA = "receiver long, sender long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "receiver long, sender long, counts binary, n_distinct long"


class Block:
    """A batch of documents as one token sequence: ASCII-lowercased words and an end token per text.

    Texts are tokenised and hashed once, then dictionary-encoded: ``vocabulary`` holds the distinct
    hashes in ascending order, and ``numbers`` holds each token's index into it.
    """

    def __init__(
        self, documents: pa.RecordBatch, vocabulary: np.ndarray, token_ids: np.ndarray
    ):
        self.documents = documents
        self.vocabulary = vocabulary
        self.numbers = token_ids
        self.lengths = documents["n_tokens"].to_numpy()
        self.starts = counts_to_offsets(self.lengths)[:-1]

    @classmethod
    def of(cls, documents: pa.RecordBatch) -> "Block":
        tokens, lengths = [], []
        for row_slice in iter_slices(documents["text"], _SPLIT_BYTES):
            words = Words.of(pc.ascii_lower(documents["text"][row_slice]))
            tokens.append(np.insert(words.hashes(), words.bounds[1:], _END))
            lengths.append(words.counts + 1)
        metadata = documents.drop_columns("text").append_column(
            "n_tokens", np.concatenate(lengths)
        )
        return cls(metadata, *factorize_hashes(np.concatenate(tokens)))

    @classmethod
    def load(cls, content: pa.StructScalar) -> "Block":
        documents, vocabulary, token_ids = (
            field.as_buffer() for field in content.values()
        )
        documents = pa.ipc.open_stream(documents).read_next_batch()
        return cls(
            documents, _unpack_ascending(vocabulary), _unpack(token_ids).view(np.int64)
        )

    def packed(self) -> tuple[bytes, bytes, bytes]:
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, self.documents.schema) as writer:
            writer.write_batch(self.documents)
        return (
            stream.getvalue().to_pybytes(),
            _pack_ascending(self.vocabulary),
            _pack(self.numbers),
        )

    def in_part(self, part: str) -> np.ndarray:
        """Return a mask of the tokens whose document belongs to ``part``, one of ``PARTS``."""
        return np.repeat(
            self.documents[part].to_numpy(zero_copy_only=False), self.lengths
        )

    def before(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for each document's first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
        if order == 1:
            return self.vocabulary, self.numbers
        hashes = tokens = self.vocabulary[self.numbers]
        for _ in range(order - 1):
            hashes = mix64(extend_hashes(self.before(hashes, _START), tokens))
        return factorize_hashes(hashes)

    def counted(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and their counts, with one column per part."""
        hashes, inverse = self.ngrams(order)
        counts = [
            np.bincount(inverse[self.in_part(part)], minlength=len(hashes))
            for part in PARTS
        ]
        return hashes, np.column_stack(counts)


@dataclass(frozen=True)
class Hop:
    """One routing stage, with ``ranges`` hash ranges and ``lanes`` receivers per range."""

    ranges: int
    lanes: int

    def requests(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> dict:
        """Split sorted ``hashes`` and their counts into one request per range, salted by sender."""
        scaled = (hashes >> np.uint64(32)) * np.uint64(self.ranges)
        range_ids = (scaled >> np.uint64(32)).view(np.int64)
        range_starts = np.flatnonzero(changes(range_ids))
        range_slices = [
            slice(start, end) for start, end in pairwise([*range_starts, len(hashes)])
        ]
        return {
            "receiver": range_ids[range_starts] * self.lanes + sender % self.lanes,
            "sender": np.full(len(range_slices), sender),
            "hashes": [
                _pack_ascending(hashes[range_slice]) for range_slice in range_slices
            ],
            "counts": [
                _pack(counts[range_slice].ravel()) for range_slice in range_slices
            ],
        }


class RequestBatch:
    """All requests sent to one receiver, with their sorted distinct ``hashes``."""

    def __init__(self, requests: pa.Table):
        request_hashes = [
            _unpack_ascending(hashes) for hashes in requests["hashes"].to_pylist()
        ]
        self.hashes, self._which = factorize_hashes(np.concatenate(request_hashes))
        self._bounds = counts_to_offsets([len(hashes) for hashes in request_hashes])
        self._requests = requests

    def sums(self) -> np.ndarray:
        """Sum the counts for each of ``hashes`` across all senders."""
        sums = np.zeros((len(self.hashes), len(PARTS)), np.int64)
        for total, counts in zip(
            sums.T, _unpack_counts(self._requests["counts"]).T, strict=True
        ):
            np.add.at(total, self._which, counts)
        return sums

    def answers(self, totals: np.ndarray, n_distinct: int) -> dict:
        """Build one response per request from ``totals``. Only the first carries ``n_distinct``."""
        request_indices = [
            self._which[start:end] for start, end in pairwise(self._bounds)
        ]
        return {
            "receiver": self._requests["receiver"],
            "sender": self._requests["sender"],
            "counts": [
                _pack(totals.take(indices, axis=0).ravel())
                for indices in request_indices
            ],
            "n_distinct": [n_distinct] + [0] * (len(request_indices) - 1),
        }


@dataclass(frozen=True)
class CountedCorpus:
    """Materialised blocks, their n-gram counts up to ``order``, and totals for each part."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    documents: Mapping[str, int]
    tokens: Mapping[str, int]
    vocabulary: int
    """The number of distinct training tokens."""

    def map_blocks(
        self,
        part: str,
        compute: Callable[[Block, np.ndarray, np.ndarray], Mapping[str, object]],
        ddl: str,
    ) -> DataFrame:
        """Apply ``compute(block, counts, contexts)`` to each block and return the resulting rows.

        Row ``n - 1`` of ``counts`` holds the frequency in ``part`` of the n-gram ending at each
        token. The same row of ``contexts`` holds the frequency of the preceding n - 1 tokens.
        """
        schema, order = arrow_schema(ddl), self.order
        n_documents = self.documents[part]
        n_tokens = self.tokens[part]

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.load(block_table["content"][0])
            counts = np.empty((order, len(block.numbers)), np.int64)
            contexts = np.full_like(counts, n_tokens)
            for n in range(order):
                totals = _response_counts(responses.filter(pc.field("order") == n + 1))[
                    :, PARTS.index(part)
                ]
                counts[n] = totals[block.ngrams(n + 1)[1]]
                if n:
                    contexts[n] = block.before(counts[n - 1], n_documents)
            return pa.table(compute(block, counts, contexts), schema)

        cogrouped = self.blocks.groupBy("block").cogroup(self.answers.groupBy("sender"))
        return cogrouped.applyInArrow(process_block, ddl)


def count_ngrams(
    documents: DataFrame, order: int, materialise: Materialiser
) -> CountedCorpus:
    """Count n-grams in ``documents``, which must have non-null ``text`` and ``PARTS`` columns."""
    packed = map_slices(documents, _build_block, _BLOCK_SCHEMA, limit=BLOCK_BYTES)
    # xxhash64 is collision-free on 64-bit integers and spreads blocks evenly over any lane count.
    blocks = materialise(
        packed.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))
    )

    def sum_by_part(column: str):
        sums = (
            (F.lit(p), F.zeroifnull(F.sum(F.col(column)[i])))
            for i, p in enumerate(PARTS)
        )
        return F.create_map(*(item for entry in sums for item in entry))

    total_tokens, part_documents, part_tokens = blocks.agg(
        F.zeroifnull(F.sum("n_tokens")),
        sum_by_part("part_documents"),
        sum_by_part("part_tokens"),
    ).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    first_hop, *remaining_hops = plan_hops(
        max(math.ceil(total_tokens / SHARD_TOKENS), parallelism)
    )
    blocks = blocks.select("block", "content")

    def compute_responses(n: int) -> DataFrame:
        requests = _build_requests(blocks, n, first_hop)
        with working_tables(documents.sparkSession) as materialise_temp:
            return materialise(
                _resolve_requests(requests, remaining_hops, materialise_temp)
            ).withColumn("order", F.lit(n))

    responses = compute_responses(1)
    vocabulary_size = responses.agg(F.zeroifnull(F.sum("n_distinct"))).first()[0]
    for n in range(2, order + 1):
        responses = responses.union(compute_responses(n))
    return CountedCorpus(
        blocks, responses, order, part_documents, part_tokens, vocabulary_size
    )


def plan_hops(min_shards: int) -> list[Hop]:
    """Plan the fewest hops of equal fan-out that reach at least ``min_shards`` shards."""
    depth = next(n_hops for n_hops in count(1) if FAN_OUT**n_hops >= min_shards)
    fan_out = next(
        candidate for candidate in count(1) if candidate**depth >= min_shards
    )
    return [Hop(fan_out**hop, fan_out ** (depth - hop)) for hop in range(1, depth + 1)]


def _resolve_requests(
    requests: DataFrame, hops: Sequence[Hop], materialise: Materialiser
) -> DataFrame:
    """Route ``requests`` through the remaining ``hops`` to the shards and return the responses."""
    request_schema = arrow_schema(_REQUEST_SCHEMA)
    response_schema = arrow_schema(_RESPONSE_SCHEMA)
    if not hops:
        shards = requests.groupBy("receiver")
        return shards.applyInArrow(
            lambda group: pa.table(_build_responses(group), response_schema),
            _RESPONSE_SCHEMA,
        )
    hop, *remaining_hops = hops
    relays = materialise(requests).groupBy("receiver")
    forwarded = relays.applyInArrow(
        lambda group: pa.table(_forward_requests(hop, group), request_schema),
        _REQUEST_SCHEMA,
    )
    cogrouped = relays.cogroup(
        materialise(_resolve_requests(forwarded, remaining_hops, materialise)).groupBy(
            "sender"
        )
    )
    return cogrouped.applyInArrow(
        lambda group, responses: pa.table(
            _relay_responses(group, responses), response_schema
        ),
        _RESPONSE_SCHEMA,
    )


def _build_block(documents: pa.RecordBatch) -> dict:
    block = Block.of(documents)
    part_masks = [documents[part].to_numpy(zero_copy_only=False) for part in PARTS]
    return {
        "content": [block.packed()],
        "n_tokens": [block.lengths.sum()],
        "part_documents": [[mask.sum() for mask in part_masks]],
        "part_tokens": [[block.lengths[mask].sum() for mask in part_masks]],
    }


def _build_requests(blocks: DataFrame, order: int, hop: Hop) -> DataFrame:
    """Build each block's count requests for its n-grams of the given ``order``."""
    schema = arrow_schema(_REQUEST_SCHEMA)

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, content in zip(
                batch["block"].to_pylist(), batch["content"], strict=True
            ):
                requests = hop.requests(sender, *Block.load(content).counted(order))
                yield pa.RecordBatch.from_pydict(requests, schema)

    return blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA)


def _forward_requests(hop: Hop, requests: pa.Table) -> dict:
    batch = RequestBatch(requests)
    return hop.requests(requests["receiver"][0].as_py(), batch.hashes, batch.sums())


def _build_responses(requests: pa.Table) -> dict:
    batch = RequestBatch(requests)
    totals = batch.sums()
    return batch.answers(totals, np.count_nonzero(totals[:, 0]))


def _relay_responses(requests: pa.Table, responses: pa.Table) -> dict:
    return RequestBatch(requests).answers(
        _response_counts(responses), pc.sum(responses["n_distinct"]).as_py()
    )


def _response_counts(responses: pa.Table) -> np.ndarray:
    """Unpack the counts returned to one sender, in the order of its requested hashes."""
    return _unpack_counts(responses.sort_by("receiver")["counts"])


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle 64-bit integers, drop the unused high bytes and compress with Zstandard."""
    byte_width = max(-(-int(values.max()).bit_length() // 8), 1)
    planes = values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def _unpack(packed: bytes | pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(np.uint64).ravel()


def _pack_ascending(hashes: np.ndarray) -> bytes:
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_ascending(packed: bytes | pa.Buffer) -> np.ndarray:
    return np.cumsum(_unpack(packed))


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    counts = np.concatenate([_unpack(payload) for payload in packed.to_pylist()])
    return counts.view(np.int64).reshape(-1, len(PARTS))
