"""Detect license notices anywhere in a text using MinHash LSH candidates verified by containment.

Texts and templates are split into two-word shingles, ignoring case and punctuation. Templates are grouped by
length. For each group, a window slides over the text with a stride of a quarter of its width, and is wide
enough that any occurrence fits entirely in some window. The containment threshold gives a lower bound on the
Jaccard similarity between a matching window and its template. The number of LSH bands is chosen so that even
a window at that bound collides with the template with high probability.

Templates are shipped in the task closure, so documents are not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    to_list_array,
    to_struct_array,
    mix64,
    counts_to_group_ids,
    slice_by_weight,
    concat_ranges,
    find_runs,
)
from aidmatch.llm.license_templates import (
    LICENSE_CATEGORIES,
    LicenseTemplate,
    build_default_templates,
)
from aidmatch.llm.texts import WordSpans, annotate, hash_grams, valid_utf8_text

SHINGLE_OFFSETS = (0, 1)
ROWS_PER_BAND = 2
MAX_TEMPLATE_BYTES = 16 * 2**20
_STEPS_PER_WINDOW = 4
_HASHES_PER_BATCH = 2**20


def min_window_width(num_shingles: int) -> int:
    """Return the smallest power-of-two width at which any span of ``num_shingles`` fits in some window."""
    width = _STEPS_PER_WINDOW
    while width - width // _STEPS_PER_WINDOW + 1 < num_shingles:
        width *= 2
    return width


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that keep the false negative rate at ``similarity`` within ``miss_probability``."""
    return (
        1
        if similarity >= 1
        else ceil(log(miss_probability) / log(1 - similarity**ROWS_PER_BAND))
    )


class _BandIndex:
    """LSH index for the templates of one window width: their band keys and sorted shingle sets by template ID."""

    def __init__(
        self,
        width: int,
        shingle_sets: dict[int, np.ndarray],
        containment: float,
        miss_probability: float,
    ):
        self._width, self._sets = width, shingle_sets
        self._required = {
            template_id: ceil(containment * len(shingles) - 1e-9)
            for template_id, shingles in shingle_sets.items()
        }
        min_similarity = min(
            overlap / (width + len(shingle_sets[template_id]) - overlap)
            for template_id, overlap in self._required.items()
        )
        num_bands = required_band_count(min_similarity, miss_probability)
        self._multipliers = mix64(
            np.arange(1, num_bands * ROWS_PER_BAND + 1, dtype=np.uint64)
        ) | np.uint64(1)
        keys = np.concatenate(
            [self._band_keys(shingles[None])[0] for shingles in shingle_sets.values()]
        )
        order = np.argsort(keys)
        self._keys = HashSet(keys)
        self._holders = np.repeat(list(shingle_sets), num_bands)[order]
        self._firsts, self._counts = find_runs(keys[order])

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        signatures = (
            (windows[:, :, None] * self._multipliers)
            .min(axis=1)
            .reshape(len(windows), -1, ROWS_PER_BAND)
        )
        return mix64(
            (
                signatures
                * GOLDEN_RATIO_64 ** np.arange(ROWS_PER_BAND, dtype=np.uint64)
            ).sum(axis=2)
        )

    def _windows(self, words: WordSpans, vocab_hits: np.ndarray) -> np.ndarray:
        """Return a row of shingle positions for each window with enough ``vocab_hits`` to match a template."""
        stride = self._width // _STEPS_PER_WINDOW
        text_ids = words.owners(vocab_hits)
        window_indices = ((vocab_hits - words.offsets[text_ids]) // stride)[
            :, None
        ] - np.arange(_STEPS_PER_WINDOW)
        starts = np.unique(
            words.offsets[text_ids, None] + stride * np.maximum(window_indices, 0)
        )
        ends = np.minimum(
            starts + self._width,
            words.offsets[words.owners(starts) + 1] - SHINGLE_OFFSETS[-1],
        )
        has_enough_hits = np.searchsorted(vocab_hits, ends) - np.searchsorted(
            vocab_hits, starts
        ) >= min(self._required.values())
        return np.minimum(
            starts[has_enough_hits, None] + np.arange(self._width),
            ends[has_enough_hits, None] - 1,
        )

    def matches(
        self, words: WordSpans, shingles: np.ndarray, vocab_hits: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(template ID, shared shingle count, first position, last position)`` for each verified window."""
        windows = self._windows(words, vocab_hits)
        for batch_slice in slice_by_weight(
            np.full(len(windows), self._width * len(self._multipliers)),
            _HASHES_PER_BATCH,
        ):
            keys = self._band_keys(shingles[windows[batch_slice]])
            hits, key_indices = self._keys.find(keys.ravel())
            rows = np.repeat(hits // keys.shape[1], self._counts[key_indices])
            candidate_ids = self._holders[
                concat_ranges(self._firsts[key_indices], self._counts[key_indices])
            ]
            for template_id in np.unique(candidate_ids).tolist():
                yield from self._verify(
                    template_id,
                    windows[batch_slice][np.unique(rows[candidate_ids == template_id])],
                    shingles,
                )

    def _verify(
        self, template_id: int, windows: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        template_shingles = self._sets[template_id]
        window_shingles = shingles[windows]
        indices = np.searchsorted(template_shingles, window_shingles).clip(
            max=len(template_shingles) - 1
        )
        row, column = np.nonzero(template_shingles[indices] == window_shingles)
        first_seen = np.full((len(windows), len(template_shingles)), len(shingles))
        np.minimum.at(first_seen, (row, indices[row, column]), windows[row, column])
        seen = first_seen < len(shingles)
        candidates = np.column_stack(
            [seen.sum(1), first_seen.min(1), (first_seen * seen).max(1)]
        )
        return (
            (template_id, *match)
            for match in candidates[
                candidates[:, 0] >= self._required[template_id]
            ].tolist()
        )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        containment: float,
        miss_probability: float,
    ):
        if (
            sum(len(template.text.encode()) for template in templates)
            > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"every task gets the templates, so scan for at most {MAX_TEMPLATE_BYTES} bytes at a time"
            )
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        self._terms = pa.array([template.terms for template in templates], pa.string())
        sets_by_width = defaultdict(dict)
        shingle_sets = []
        for template_id, template in enumerate(templates):
            shingles = hash_grams(
                WordSpans.normalized(pa.array([template.text])).hashes(),
                SHINGLE_OFFSETS,
            )
            if not len(shingles):
                raise ValueError(
                    f"a template of {template.license} has fewer than {len(SHINGLE_OFFSETS)} words"
                )
            shingle_sets.append(np.unique(shingles))
            sets_by_width[min_window_width(len(shingles))][template_id] = shingle_sets[
                -1
            ]
        self._sizes = np.array([len(shingles) for shingles in shingle_sets], int)
        self._vocabulary = HashSet(
            np.concatenate([np.zeros(0, np.uint64), *shingle_sets])
        )
        self._indexes = [
            _BandIndex(*group, containment, miss_probability)
            for group in sets_by_width.items()
        ]

    def _best(
        self, matches: set[tuple[int, int, int, int]], num_shingles: int
    ) -> np.ndarray:
        """Resolve overlapping matches by keeping the highest score (matched shingles minus missing shingles)."""

        def sort_key(match: tuple[int, int, int, int]) -> tuple[int, ...]:
            template_id, overlap, first, last = match
            return (
                self._sizes[template_id] - 2 * overlap,
                last - first,
                first,
                template_id,
            )

        is_covered = np.zeros(num_shingles, bool)
        selected = []
        for match in sorted(matches, key=sort_key):
            span = slice(match[2], match[3] + 1)
            if not is_covered[span].any():
                is_covered[span] = True
                selected.append(match)
        return np.array(sorted(selected, key=lambda match: match[2]), int).reshape(
            -1, 4
        )

    def __call__(self, strings: pa.Array) -> list[pa.Array]:
        words = WordSpans.normalized(strings)
        shingles = hash_grams(words.hashes(), SHINGLE_OFFSETS)
        text_ids = counts_to_group_ids(words.counts)
        vocab_hits, _ = self._vocabulary.find(shingles)
        vocab_hits = vocab_hits[
            text_ids[vocab_hits] == text_ids[vocab_hits + SHINGLE_OFFSETS[-1]]
        ]
        matches = {
            match
            for index in self._indexes
            for match in index.matches(words, shingles, vocab_hits)
        }
        template_ids, overlaps, first, last = self._best(matches, len(shingles)).T
        notices = to_struct_array(
            license=self._licenses.take(template_ids),
            terms=self._terms.take(template_ids),
            containment=overlaps / self._sizes[template_ids],
            start=words.texts.code_points(text_ids[first], words.starts[first]),
            end=words.texts.code_points(
                text_ids[first], words.ends[last + SHINGLE_OFFSETS[-1]]
            ),
        )
        return [
            to_list_array(np.bincount(text_ids[first], minlength=len(strings)), notices)
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_containment: float = 0.85,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add a ``notices`` column of ``(license, terms, containment, start, end)`` matches, ordered by position.

    A notice is a window that contains at least ``min_containment`` of a template's distinct shingles. LSH
    misses a notice with probability at most ``miss_probability``, and every reported match is verified. Offsets
    are in code points, with an exclusive end. When matches overlap, the best-covered template is kept, with
    ties going to the one listed first. Null and empty texts have no notices.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    scanner = _LicenseScanner(
        build_default_templates() if templates is None else templates,
        min_containment,
        miss_probability,
    )
    schema = "notices array<struct<license: string, terms: string, containment: double, start: int, end: int>>"
    return annotate(docs, lambda: scanner, schema, valid_utf8_text())


def most_restrictive_category(notices: Column) -> Column:
    """Return the most restrictive of ``LICENSE_CATEGORIES`` in a document's notices, or null if there are none."""
    return F.get(
        F.array_intersect(F.lit(list(reversed(LICENSE_CATEGORIES))), notices["terms"]),
        0,
    )
