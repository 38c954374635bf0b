"""Flat byte buffers for text batches, word tokenisation and hashing, and helpers to apply them as Arrow UDFs."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aidmatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    slice_by_weight,
    concat_ranges,
)

# Texts are processed in chunks of this size so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 256 * 2**10
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Unicode blocks of scripts written without spaces, as half-open [start, end) code point ranges.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1AB0),  # Tai scripts, Buginese
    (0x1B00, 0x1B80),  # Balinese
    (0x2E80, 0x3130),  # radicals, ideographic punctuation, kana, Bopomofo
    (0x3190, 0xA4D0),  # Han, Yi
    (0xA980, 0xAA00),  # Javanese, Myanmar extensions
    (0xAA60, 0xAAE0),  # Myanmar extensions, Tai Viet
    (0xF900, 0xFB00),  # compatibility Han
    (0xFE10, 0xFE70),  # vertical and small punctuation
    (0xFF00, 0xFFA0),  # full-width forms, half-width kana
    (0x1AFF0, 0x1B170),  # kana extensions
    (0x20000, 0x40000),  # Han extensions
)

Kernel = Callable[..., Sequence[pa.Array | np.ndarray]]


class TextBuffer(NamedTuple):
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        strings = strings.cast(pa.large_binary())
        if len(strings) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Return copies of the given byte ranges of ``data``. The ranges may overlap."""
        bounds = np.zeros(2 * len(starts) + 1, np.int64)
        bounds[:-1:2], bounds[1::2], bounds[-1] = starts, ends, len(self.data)
        return (
            TextBuffer(self.data, bounds)
            .to_arrow()
            .take(np.arange(0, 2 * len(starts), 2))
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Return the strings with the given ranges of ``data`` removed. Ranges must be sorted and not span strings."""
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        removed_before = counts_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBuffer(
            self.data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)],
            self.offsets - removed_before,
        )

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their UTF-8 strings."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuation_bytes, positions)
                - np.searchsorted(continuation_bytes, starts)
            )
        )

    def eights(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte position, zero-padded past the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)


class WordSpans(NamedTuple):
    """Byte spans of words in ``texts.data``; text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def marked(
        cls, texts: TextBuffer, mask: np.ndarray, split_mask: np.ndarray | None = None
    ) -> Self:
        """Find the maximal runs of bytes set in ``mask`` within each text, splitting before bytes set in ``split_mask``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[texts.offsets] = False
        if split_mask is not None:
            continues_run[split_mask] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @classmethod
    def spaced(cls, texts: TextBuffer) -> Self:
        """Split texts on ASCII whitespace."""
        return cls.marked(texts, ~is_space(texts.data))

    @classmethod
    def normalized(cls, strings: pa.Array, split_unspaced: bool = False) -> Self:
        """Tokenise into lowercase words without punctuation, so passages match regardless of formatting.

        Delimiters are non-alphanumeric ASCII characters, U+0080-00BF and U+2000-203F. With ``split_unspaced``,
        the punctuation of scripts written without spaces (such as Chinese, Japanese and Thai) is also a delimiter,
        and each letter of those scripts, together with its combining marks, is a separate word.
        """
        texts = TextBuffer.of(pc.utf8_lower(strings))
        data = texts.data
        word_mask = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        latin1_punct = np.flatnonzero(data == 0xC2)
        general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
        word_mask[
            np.concatenate(
                [
                    latin1_punct,
                    latin1_punct + 1,
                    general_punct,
                    general_punct + 1,
                    general_punct + 2,
                ]
            )
        ] = False
        if not split_unspaced:
            return cls.marked(texts, word_mask)
        starts, sizes, categories = _find_unspaced_characters(data)
        is_delimiter = np.isin(categories, ["P", "S", "Z"])
        word_mask[concat_ranges(starts[is_delimiter], sizes[is_delimiter])] = False
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[starts + sizes] = True
        split_mask[starts] = categories != "M"
        return cls.marked(texts, word_mask, split_mask)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = self.texts.eights()
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = concat_ranges(1, tail_counts) << 3
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64)),
            counts_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)


def _find_unspaced_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, size and major Unicode category of each unspaced-script character. Requires valid UTF-8."""
    starts = np.flatnonzero(data >= 0xE0)
    first, second, third, fourth = (
        data.take(starts + offset, mode="clip").astype(np.int64) for offset in range(4)
    )
    sizes = 3 + (first >= 0xF0)
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    code_points = np.where(sizes == 4, code_points << 6 | fourth & 0x3F, code_points)
    is_unspaced = (
        np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), code_points, "right") % 2
        == 1
    )
    unique_code_points, inverse = np.unique(
        code_points[is_unspaced], return_inverse=True
    )
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in unique_code_points.tolist()
        ],
        "U1",
    )
    return starts[is_unspaced], sizes[is_unspaced], categories[inverse]


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def hash_grams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram formed by the values at ``offsets`` from each position. Offsets must ascend from 0.

    The result is ``offsets[-1]`` shorter than the input. The caller must ignore n-grams that span two texts.
    """
    count = max(len(hashes) - offsets[-1], 0)
    gram_hashes = hashes[:count].copy()
    for offset in offsets[1:]:
        gram_hashes *= GOLDEN_RATIO_64
        gram_hashes += hashes[offset : offset + count]
    return mix64(gram_hashes)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same names.

    The struct is wrapped in ``explode`` because Catalyst would inline a plain expression into every downstream filter.
    """
    temp_name = unique_column_name(df, "result")
    df = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    return (
        df.drop(*df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default suits short rows. With documents, the JVM and each worker would hold several times 64 MB.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def annotate(
    docs: DataFrame,
    kernel_factory: Callable[[], Kernel],
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``inputs`` by an Arrow UDF. The first input must be the text.

    Each task calls ``kernel_factory`` once. The kernel receives one Arrow array per input, covering whole
    texts that total about ``chunk_bytes``, and returns one array per output column.
    """
    limit_arrow_batch_size(docs)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in slice_by_weight(
                TextBuffer.of(batch.field(0)).lengths, chunk_bytes
            ):
                columns = zip(kernel(*batch[chunk].flatten()), fields, strict=True)
                arrays = [
                    pa.array(column).cast(field.type) for column, field in columns
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(
        docs, F.arrow_udf(apply_kernel, return_type)(input_struct)
    )
