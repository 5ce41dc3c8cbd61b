"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Each task pre-tokenises a block of its documents into pieces and applies the merges once per
distinct piece in the block (see ``merge_replay``). There is no shuffle: re-encoding a piece in
another block is far cheaper than sending its occurrences through a join.
"""

import base64
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    arrow_schema,
    to_list_array,
    map_slices,
    matrix_to_list_array,
    iter_slices,
)
from footfall.llm.columns import select_keyed_docs
from footfall.llm.merge_replay import MergeTable, replay_merges
from footfall.llm.words import counts_to_offsets

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 16 << 20

_UNASSIGNED = "\uffff"


class Tokenizer:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.merges = MergeTable(ranks)
        self.too_new = _unsupported_char_class()
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.token_bytes = pa.array(
            map(id_to_token.get, range(self.merges.gap)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Read a local ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode a block of texts, yielding small row slices with their token ids."""
        chunks, text_offsets = self._chunks(texts)
        chunk_token_ids = self._encode_chunks(chunks.dictionary)
        for row_slice in iter_slices(texts):
            offsets = text_offsets[row_slice.start : row_slice.stop + 1]
            token_ids = chunk_token_ids.take(chunks.indices[offsets[0] : offsets[-1]])
            yield row_slice, _concat_lists(token_ids, offsets - offsets[0])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(in_range, flat_ids, None))
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at guaranteed piece boundaries, returning the chunks and per-text offsets.

        With ``SPLIT_PATTERN``, a piece always ends between a visible ASCII character and a space.
        Chunks are dictionary-encoded, so the pattern only has to run on the distinct ones.
        """
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_starts = counts_to_offsets(np.fromiter(map(len, encoded), np.int64))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.pattern.pattern == SPLIT_PATTERN:
            is_boundary[1:-1] = (
                (data[:-1] > ord(" "))
                & (data[:-1] <= ord("~"))
                & (data[1:] == ord(" "))
            )
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return chunks.dictionary_encode(), offsets.searchsorted(text_starts)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        piece_to_index = defaultdict(count().__next__)
        indices = array("i")
        offsets = array("i", [0])
        for chunk_pieces in self._split(chunks):
            indices.extend(map(piece_to_index.__getitem__, chunk_pieces))
            offsets.append(len(indices))
        distinct_pieces = [piece.encode() for piece in piece_to_index]
        piece_to_index.clear()
        return _concat_lists(
            self._encode_pieces(distinct_pieces).take(np.array(indices)),
            np.array(offsets),
        )

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        unsupported_flags = pc.match_substring_regex(texts, self.too_new).to_pylist()
        for text, has_unsupported in zip(
            texts.to_pylist(), unsupported_flags, strict=True
        ):
            if has_unsupported:
                masked_text = regex.sub(self.too_new, _UNASSIGNED, text)
                yield [
                    text[slice(*match.span())]
                    for match in self.pattern.finditer(masked_text)
                ]
            else:
                yield self.pattern.findall(text)

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        vocab_ids = np.array([self.ranks.get(piece, -1) for piece in pieces], np.int32)
        oov_indices = np.flatnonzero(vocab_ids < 0)
        merged_ids = to_list_array(
            *replay_merges([pieces[i] for i in oov_indices.tolist()], self.merges)
        )
        take_indices = np.arange(len(pieces))
        take_indices[oov_indices] = len(pieces) + np.arange(len(oov_indices))
        return pa.concat_arrays(
            [matrix_to_list_array(vocab_ids[:, None]), merged_ids]
        ).take(take_indices)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per input row, without special tokens.

    A null or empty text has no tokens. With ``decode``, the same task also decodes the ids into
    a binary ``decoded`` column, which is a cheap way to verify the round trip.
    Duplicate rows are each encoded.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    ddl = "doc_id long, token_ids array<int>" + (", decoded binary" if decode else "")
    schema = arrow_schema(ddl)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["text"], BLOCK_BYTES)
        )
        for block in blocks:
            for row_slice, ids in tokenizer.encode(block["text"]):
                decoded = [tokenizer.decode(ids)] if decode else []
                yield pa.record_batch(
                    [block["doc_id"][row_slice], ids, *decoded], schema
                )

    encoded = (
        select_keyed_docs(docs).select("doc_id", "text").mapInArrow(encode_batches, ddl)
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` (null for a null or unknown id).

    The result is binary because a partial token sequence may not end on a character boundary.
    """
    return map_slices(
        encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids"),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "decoded": tokenizer.decode(batch["token_ids"]),
        },
        "doc_id long, decoded binary",
        by="token_ids",
    )


def _concat_lists(ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each range ``ids[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


@cache
def _unsupported_char_class() -> str:
    """Build a character class of the letters and digits recognised by ``regex`` but not Arrow.

    ``regex`` adopts Unicode releases sooner than Arrow and tiktoken, which agree with each other.
    Treating these characters as unassigned when splitting keeps the ids identical to tiktoken's.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    code_points = np.array(
        [*map(ord, alnum.filter(pc.invert(pc.utf8_is_alnum(alnum))).to_pylist())]
    )
    runs = filter(
        len, np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    )
    return f"[{_UNASSIGNED}{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"
