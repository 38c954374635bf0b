"""A bounded cache of tokenizer results for short byte strings, with batched lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from aidmatch.llm.texts import TextBuffer

# Large enough to amortize rehashing the cached pieces on every batch.
BATCH_BYTES = 2_500_000
_CAPACITY_BYTES = 2_500_000


class PieceCache:
    """Computes a value once per distinct piece in a batch and caches new pieces until it reaches capacity.

    The cache is seeded with ``pieces``, which must be distinct, and their ``values``. Entries are never evicted:
    frequent pieces tend to appear early, so this works nearly as well as tracking frequencies.
    """

    def __init__(
        self,
        compute_fn: Callable[[pa.Array], pa.Array],
        pieces: pa.LargeBinaryArray,
        values: pa.Array,
    ):
        self._compute = compute_fn
        self._pieces = pieces
        self._values = values

    def look_up(self, pieces: pa.LargeBinaryArray) -> pa.Array:
        num_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[num_cached:])]
        )
        new_size = max(
            num_cached,
            np.searchsorted(TextBuffer.of(encoded.dictionary).offsets, _CAPACITY_BYTES)
            - 1,
        )
        self._pieces, self._values = encoded.dictionary[:new_size], values[:new_size]
        return values.take(encoded.indices[num_cached:])
