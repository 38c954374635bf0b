"""Count tokens under a unigram vocabulary without materialising them.

An Aho-Corasick automaton finds the vocabulary pieces in a word. The Viterbi pass stores only the best score
and its token count at each position, so no lattice or backtracking is needed. There is no shuffle, and each
task counts each distinct word once.
"""

from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from aidmatch.llm.arrays import counts_to_offsets
from aidmatch.llm.piece_cache import BATCH_BYTES, PieceCache
from aidmatch.llm.texts import Kernel, TextBuffer, annotate, valid_utf8_text

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the tokens in a string's Viterbi segmentation, following SentencePiece's rules.

    Ties are broken in favour of the longest final piece. A character that is not itself in the vocabulary may be
    treated as unknown: this counts as one token per byte with ``byte_fallback``, otherwise one per run of unknowns.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (0, min(scores.values()) - UNKNOWN_PENALTY)
        self._byte_fallback = byte_fallback
        # If no token crosses a word boundary, every segmentation splits there and words can be counted independently.
        self.splits_at_spaces = SPACE_MARK in scores and not any(
            SPACE_MARK in p.lstrip(SPACE_MARK) for p in scores
        )

    def count(self, word: str) -> int:
        # Matches are ordered by end position, longest first, so a strict comparison preserves the tie-breaking rule.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = [
                (i, self._unknown)
                for i, character in enumerate(word)
                if character not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-np.inf] * len(word)
        token_counts = [0] * (len(word) + 1)
        unknown_run_end = None
        for last_index, (length, score) in matches:
            end = last_index + 1
            if length:
                score += best_scores[end - length]
                if score > best_scores[end]:
                    best_scores[end], token_counts[end] = (
                        score,
                        token_counts[end - length] + 1,
                    )
            elif best_scores[last_index] + score > best_scores[end]:
                added_tokens = (
                    len(word[last_index].encode())
                    if self._byte_fallback
                    else unknown_run_end != last_index
                )
                best_scores[end], token_counts[end], unknown_run_end = (
                    best_scores[last_index] + score,
                    token_counts[last_index] + added_tokens,
                    end,
                )
        return token_counts[-1]


def _build_counter(model: SentencePieceProcessor) -> UnigramCounter:
    ids = list(range(model.vocab_size()))
    special_flags = zip(
        model.is_control(ids),
        model.is_unknown(ids),
        model.is_unused(ids),
        model.is_byte(ids),
        strict=True,
    )
    entries = zip(
        model.id_to_piece(ids), model.get_score(ids), special_flags, strict=True
    )
    return UnigramCounter(
        {piece: score for piece, score, flags in entries if not any(flags)},
        any(model.is_byte(ids)),
    )


def _word_offsets(texts: TextBuffer) -> np.ndarray:
    """Return the byte offsets of word boundaries: every text boundary and the start of each run of whitespace markers."""
    data, marker = texts.data, SPACE_MARK.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 2, 0)] = (
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``: the number of tokens in the best segmentation of each full text under a SentencePiece model.

    The model supplies the normalisation, pieces and scores, which are treated as a unigram vocabulary regardless
    of the model type. BOS and EOS tokens are not counted, and null or empty text has zero tokens.
    Scores are summed in double precision, so a word's count does not depend on its position in the text.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def create_kernel() -> Kernel:
        model = SentencePieceProcessor(model_proto=model_broadcast.value)
        counter = _build_counter(model)

        def count_word_tokens(words: pa.Array) -> pa.Array:
            return pa.array(
                [
                    counter.count(word)
                    for word in words.cast(pa.large_string()).to_numpy(False)
                ],
                pa.int64(),
            )

        cache = PieceCache(
            count_word_tokens, pa.array([], pa.large_binary()), pa.array([], pa.int64())
        )

        def count_batch_tokens(strings: pa.Array) -> list[np.ndarray]:
            texts = TextBuffer.of(
                pa.array(
                    [model.normalize(text) for text in strings.to_pylist()],
                    pa.large_string(),
                )
            )
            words = (
                TextBuffer(texts.data, _word_offsets(texts))
                if counter.splits_at_spaces
                else texts
            )
            cumulative_counts = counts_to_offsets(
                cache.look_up(words.to_arrow()).to_numpy()
            )
            return [
                np.diff(
                    cumulative_counts[np.searchsorted(words.offsets, texts.offsets)]
                )
            ]

        return count_batch_tokens

    return annotate(
        docs, create_kernel, "n_tokens long", valid_utf8_text(), chunk_bytes=BATCH_BYTES
    )
