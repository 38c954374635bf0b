"""Byte-level BPE encoding and decoding from a token ranks file, producing the same token IDs as tiktoken.

No shuffle is needed. Each task pre-tokenizes a batch of texts into pieces with vectorized scans, runs BPE merges
only on the distinct pieces missing from its cache, and gathers the token IDs of all pieces at once.
"""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import to_list_array, counts_to_offsets, slice_by_weight
from aidmatch.llm.piece_cache import BATCH_BYTES, PieceCache
from aidmatch.llm.pretokenize import Pretokenizer
from aidmatch.llm.texts import (
    CHUNK_BYTES,
    Kernel,
    TextBuffer,
    annotate,
    valid_utf8_text,
    with_struct_fields,
)

_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging is quadratic in the piece length, so longer pieces use the heap-based algorithm.
_ROW_BYTES = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line has a base64 token and its rank, which is also its token ID."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


class Vocabulary:
    """A BPE vocabulary: token ranks and a merge table that maps adjacent token pairs to their merged rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()

    def new_cache(self) -> PieceCache:
        """Create a cache of token IDs by piece, seeded with the vocabulary because whole-token pieces skip merging."""
        ids = np.fromiter(self._ranks.values(), np.int32)
        return PieceCache(
            self._merge,
            pa.array(self._ranks, pa.large_binary()),
            to_list_array(np.ones_like(ids), ids),
        )

    def spell(self, ids: pa.Array) -> TextBuffer:
        """Decode each token ID to its bytes."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        return TextBuffer.of(tokens)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_MERGE
        )

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token IDs of each piece.

        Pieces with the same number of parts form the rows of a matrix. Each iteration merges the leftmost
        lowest-rank pair in every row, then stacks the result with the pieces that are one part shorter.
        """
        piece_buffer = TextBuffer.of(pieces)
        lengths = piece_buffer.lengths
        long_indices = np.flatnonzero(lengths > _ROW_BYTES)
        finished_indices = [long_indices]
        ids = [
            pa.array(
                [
                    self._merge_long(piece)
                    for piece in pieces.take(long_indices).to_pylist()
                ],
                pa.list_(pa.int32()),
            )
        ]
        active_indices = long_indices[:0]
        parts = ranks = np.zeros((0, _ROW_BYTES), np.int32)
        for width in range(_ROW_BYTES, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_parts = self._byte_ids[
                piece_buffer.data[
                    piece_buffer.offsets[new_indices, None] + np.arange(width)
                ]
            ]
            new_ranks = np.full_like(new_parts, _NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_parts[:, :-1], new_parts[:, 1:])
            active_indices = np.concatenate([active_indices, new_indices])
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, new_ranks])
            can_merge = ranks.min(axis=1) != _NO_MERGE
            finished_indices.append(active_indices[~can_merge])
            ids.append(
                to_list_array(
                    np.full(len(finished_indices[-1]), width), parts[~can_merge].ravel()
                )
            )
            active_indices = active_indices[can_merge]
            parts, ranks = self._merge_best_pairs(parts[can_merge], ranks[can_merge])
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(finished_indices)))

    def _merge_best_pairs(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-rank pair in each row. ``ranks[row, i]`` is the merge rank of parts ``i`` and ``i + 1``."""
        (num_rows, width), merge_pos = parts.shape, ranks.argmin(axis=1)
        rows = np.arange(num_rows)
        parts[rows, merge_pos], ranks[rows, merge_pos] = (
            ranks[rows, merge_pos],
            _NO_MERGE,
        )
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        parts = parts[keep_mask].reshape(num_rows, width - 1)
        ranks = ranks[keep_mask].reshape(num_rows, width - 1)
        for left in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((left >= 0) & (left < width - 2))
            ranks[row, left[row]] = self._rank(
                parts[row, left[row]], parts[row, left[row] + 1]
            )
        return parts, ranks

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges in O(n log n) using a heap. Parts form a linked list indexed by start offset."""
        size, heap = len(piece), []
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := next_start[next_start[start]]) <= size
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(
                    heap, (self._ranks[piece[start:end]], start, next_start[start], end)
                )

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], prev_start[end], next_start[middle] = (
                    end,
                    start,
                    None,
                )
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_start[:size])
            if end is not None
        ]


def encode(
    docs_df: DataFrame, ranks_path: str, offsets: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids``, the token IDs of each document's full text. Special tokens are encoded as ordinary text.

    With ``offsets``, also add ``token_offsets``, the starting byte offset of each token, so that any token span
    can be mapped back to the source text. With ``round_trip``, also add ``decoded``, the bytes the IDs decode to.
    Null or empty text produces no tokens. Invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Vocabulary(read_ranks(ranks_path))
    pretokenizer = Pretokenizer()

    def create_kernel() -> Kernel:
        cache = vocabulary.new_cache()

        def encode_batch(strings: pa.Array) -> list[pa.Array]:
            texts = TextBuffer.of(strings)
            starts = [
                pretokenizer.piece_starts(TextBuffer.of(strings[chunk]))
                + texts.offsets[chunk.start]
                for chunk in slice_by_weight(texts.lengths, CHUNK_BYTES)
            ]
            pieces = TextBuffer(
                texts.data, np.concatenate([*starts, texts.offsets[-1:]])
            )
            ids_by_piece = cache.look_up(pieces.to_arrow())
            ids = ids_by_piece.values
            doc_bounds = ids_by_piece.offsets.to_numpy()[
                np.searchsorted(pieces.offsets, texts.offsets)
            ]
            counts = np.diff(doc_bounds)
            tokens = vocabulary.spell(ids)
            columns = [to_list_array(counts, ids)]
            if offsets:
                columns.append(
                    to_list_array(
                        counts,
                        tokens.offsets[:-1] - np.repeat(texts.offsets[:-1], counts),
                    )
                )
            if round_trip:
                columns.append(
                    TextBuffer(tokens.data, tokens.offsets[doc_bounds]).to_arrow()
                )
            return columns

        return encode_batch

    schema = (
        "token_ids array<int>"
        + ", token_offsets array<int>" * offsets
        + ", decoded binary" * round_trip
    )
    return annotate(
        docs_df, create_kernel, schema, valid_utf8_text(), chunk_bytes=BATCH_BYTES
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` decode to. A partial token sequence may not be valid UTF-8.

    A null list decodes to empty bytes. A null or out-of-vocabulary token ID fails the job.
    """
    vocabulary = Vocabulary(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode_batch(token_id_lists: pa.Array) -> pa.Array:
        tokens = vocabulary.spell(token_id_lists.flatten())
        counts = token_id_lists.value_lengths().fill_null(0).to_numpy()
        return (
            TextBuffer(tokens.data, tokens.offsets[counts_to_offsets(counts)])
            .to_arrow()
            .cast(pa.binary())
        )

    return with_struct_fields(df, F.struct(decode_batch("token_ids").alias("decoded")))
