"""Shuffle many small records as one compressed packet per text block and bucket.

One Spark row per shingle or window would cost several times the size of the record. The bucket count scales with
the corpus, so each bucket stays small enough for a task to sort in memory. Fan-out per block is capped at a few
thousand so packets do not shrink to single records; higher bucket counts take multiple hops, as in a radix sort.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import (
    mark_run_starts,
    mix64,
    counts_to_offsets,
    slice_by_weight,
    find_runs,
    sort_with_indices,
)
from aidmatch.llm.texts import (
    CHUNK_BYTES,
    TextBuffer,
    limit_arrow_batch_size,
    text_or_empty,
)
from aidmatch.operators.skew import get_shuffle_partitions
from aidmatch.sources.scratch import materialize

PACKET_SCHEMA = "bucket int, records binary, strings binary, onward binary"
# Per-record routing metadata that a relay needs to forward the record.
_ROUTING_DTYPE = np.dtype([("bucket", "i4"), ("size", "i4")])
_FAN_OUT = 4096
_BLOCK_BYTES = 8 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Hash id and text to distinguish rows that share an id. Rows with the same id and text get the same results."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Project documents to ``(doc_id, row_key, text)``, the input schema of the Python stages."""
    limit_arrow_batch_size(docs)
    return docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        text_or_empty().alias("text"),
    )


def materialize_and_clean_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` and delete the upstream shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for chunk in slice_by_weight(TextBuffer.of(batch["text"]).lengths, chunk_bytes)
    )


def to_record_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def _build_relay_packets(
    records: np.ndarray, buckets: np.ndarray, strings: pa.Array | None, span: int
) -> pa.Table:
    """Build one packet per range of ``span`` buckets, addressed to a relay in that range chosen by content hash."""
    relay_offset = int(mix64(buckets.astype(np.uint64)).sum()) % span
    next_hops, order = sort_with_indices(buckets - buckets % span + relay_offset)
    starts, _ = find_runs(next_hops)
    bounds = np.append(starts, len(records))
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_slices(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, offsets = items.view(np.uint8), (offsets * items.itemsize).tolist()
        return pa.array(
            [compressor.compress(data[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )

    nulls = pa.nulls(len(starts), pa.binary())
    texts = None if strings is None else TextBuffer.of(strings.take(order))
    routing = (
        to_record_array(
            _ROUTING_DTYPE, bucket=buckets[order], size=texts.lengths if texts else 0
        )
        if span > 1
        else None
    )
    return pa.table(
        {
            "bucket": next_hops[starts].astype(np.int32),
            "records": compress_slices(records.take(order), bounds),
            "strings": (
                compress_slices(texts.data, texts.offsets[bounds]) if texts else nulls
            ),
            "onward": compress_slices(routing, bounds) if span > 1 else nulls,
        }
    )


def _forward_packets(span: int, packets: pa.Table) -> pa.Table:
    routing = unpack_packets(packets["onward"], _ROUTING_DTYPE)
    record_bytes = unpack_packets(packets["records"], np.uint8)
    strings = None
    if not packets["strings"].null_count:
        strings = TextBuffer(
            unpack_packets(packets["strings"], np.uint8),
            counts_to_offsets(routing["size"]),
        ).to_arrow()
    return _build_relay_packets(
        record_bytes.view(f"V{len(record_bytes) // len(routing)}"),
        routing["bucket"],
        strings,
        span,
    )


def unpack_packets(packets: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decompress one packet column and concatenate its contents into a single array."""
    decompressor = zstandard.ZstdDecompressor()
    return np.frombuffer(
        b"".join(decompressor.decompress(packet.as_buffer()) for packet in packets),
        dtype,
    )


def pack_partitions(
    rows: DataFrame, pack_block: Callable[[pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Build packets by applying ``pack_block`` to each deduplicated block of ``to_keyed_docs`` rows.

    Partitions are sorted first so that a retried task produces the same blocks and packets.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_chunks(batch, _BLOCK_BYTES):
                yield from pack_block(
                    block.filter(mark_run_starts(block["row_key"].to_numpy()))
                ).to_batches()

    return rows.sortWithinPartitions("row_key").mapInArrow(pack_batches, PACKET_SCHEMA)


def apply_per_bucket(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``bucket``. Buckets are partitioned round-robin, since hashing few keys causes skew."""
    return (
        rows.repartitionById(get_shuffle_partitions(rows), "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )


class BucketShuffle(NamedTuple):
    """The map and reduce sides of a shuffle into ``count`` buckets."""

    count: int
    fan_out: int

    @classmethod
    def for_texts(cls, rows: DataFrame, text_bytes_per_bucket: int) -> Self:
        """Derive the bucket count from the total text size, rounded up to a multiple of the shuffle partitions."""
        num_partitions = get_shuffle_partitions(rows)
        total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls(
            num_partitions
            * max(1, ceil(total_bytes / text_bytes_per_bucket / num_partitions)),
            _FAN_OUT,
        )

    def _spans(self) -> list[int]:
        """Return the number of destination buckets that one packet covers at each hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def pack(
        self, records: np.ndarray, hashes: np.ndarray, strings: pa.Array | None = None
    ) -> pa.Table:
        """Build packets that route each record, with its optional string, to a bucket by hash."""
        buckets = (hashes.astype(np.uint64) % np.uint64(self.count)).astype(np.int32)
        return _build_relay_packets(records, buckets, strings, self._spans()[0])

    def gather(
        self, packets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the packets to their destination buckets and apply ``func`` to each bucket."""

        def forward_one_hop(packets: DataFrame, span: int) -> DataFrame:
            return apply_per_bucket(
                packets,
                lambda incoming: _forward_packets(span, incoming),
                PACKET_SCHEMA,
            )

        return apply_per_bucket(
            reduce(forward_one_hop, self._spans()[1:], packets), func, schema
        )
