"""How many tokens a unigram vocabulary cuts texts into.

The best segmentation of a word is found by the Viterbi algorithm. As only the
number of pieces is wanted, each position carries its best score and piece
count, and no path is kept. An Aho-Corasick automaton lists all vocabulary
entries that end at a position.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spendflow.llm.textarrays import SPACES, spans, text_chunks
from spendflow.llm.wordcache import PieceCache

#: Stands for a space in vocabularies.
WORD_MARK = "▁"

#: How much less than the least likely entry an unknown character scores.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """(piece, log probability) of the ordinary entries of a sentencepiece model.

    A model that only ranks its entries gets the probabilities of Zipf's law,
    by which an entry's frequency falls with its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = [i for i in range(len(model)) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    return [(model.id_to_piece(i), -math.log(rank + 2)) for rank, i in enumerate(ordinary)]


def has_byte_pieces(model_file: str) -> bool:
    """Whether a sentencepiece model writes unknown characters as bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return any(map(model.is_byte, range(len(model))))


def breaks(vocabulary: Sequence[tuple[str, float]]) -> np.ndarray:
    """For each byte, whether it is white space that no entry has after another character.

    A text can be cut before a run of such bytes, and its parts segmented each for itself.
    """
    found = np.zeros(256, bool)
    for byte in np.flatnonzero(SPACES).tolist():
        space = chr(byte).replace(" ", WORD_MARK)
        found[byte] = all(set(piece[: piece.rfind(space)]) <= {space} for piece, _ in vocabulary if space in piece)
    return found


class UnigramCounter:
    """Piece counts under one vocabulary.

    Of segmentations with equal scores, each position keeps the one whose last
    piece is longest. Characters that are no entry are unknown; with
    ``byte_pieces`` each of their UTF-8 bytes is a piece, else a run of them is one.
    """

    def __init__(self, vocabulary: Sequence[tuple[str, float]], byte_pieces: bool = False):
        self._byte_pieces = byte_pieces
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def count(self, text: str) -> int:
        """Pieces of the best segmentation of ``text``, white space marks included."""
        scores, counts = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        unknown, done = [False] * (len(text) + 1), 0

        def close(end: int) -> None:
            # The last character alone is unknown unless an entry said otherwise.
            if not single and scores[end - 1] + self._unknown > scores[end]:
                scores[end] = scores[end - 1] + self._unknown
                counts[end] = counts[end - 1] + (len(text[end - 1].encode()) if self._byte_pieces else not unknown[end - 1])
                unknown[end] = True

        single = False
        for last, (length, score) in self._automaton.iter(text) if len(self._automaton) else ():
            while done < last:
                done += 1
                close(done)
                single = False
            start = last + 1 - length
            single = single or length == 1
            if scores[start] + score > scores[last + 1]:
                scores[last + 1], counts[last + 1], unknown[last + 1] = scores[start] + score, counts[start] + 1, False
        while done < len(text):
            done += 1
            close(done)
            single = False
        return counts[-1]

    def count_parts(self, parts: list[bytes]) -> list[list[int]]:
        return [[self.count(p.decode("utf-8", "replace").replace(" ", WORD_MARK))] for p in parts]


@functools.cache
def _cache(model_file: str) -> tuple[PieceCache, np.ndarray]:
    vocabulary = read_vocabulary(model_file)
    return PieceCache(UnigramCounter(vocabulary, has_byte_pieces(model_file)).count_parts), breaks(vocabulary)


def _parts(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, ...]:
    """``data`` with a space before each text, and starts, ends and per-text offsets of its parts.

    A part is a run of separators with what follows up to the next one. An
    empty text gets no space and has no parts.
    """
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], ord(" "))
    bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
    cut = np.zeros(len(data) + 1, bool)
    ends = spans(data, bounds, separators)[1]
    # A word mark in the text itself counts as a space, so entries may go on from it.
    marked = np.all([data[ends - k] == byte for k, byte in enumerate(reversed(WORD_MARK.encode()), 1)], axis=0)
    cut[ends[~marked]] = True
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    return data, cuts[:-1], cuts[1:], np.searchsorted(cuts, bounds)


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of every whole text under the vocabulary in ``model_file``.

    Words stand between white space. Tokens cover every character, white
    space included, and the space that the vocabulary puts before a text. A
    null or empty text has 0 of both. Columns of these names are replaced;
    other columns and repeated rows pass.
    """
    rows = documents.drop("n_words", "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, separators = _cache(model_file)
        for batch in batches:
            words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, _, data, bounds in text_chunks(batch.column("text")):
                words.append(np.diff(spans(data, bounds)[2]))
                data, starts, ends, offsets = _parts(data, bounds, separators)
                counts = cache.take(*cache.lookup(data, starts, ends))
                tokens.append(np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[offsets]))
            made = [pa.array(np.concatenate(words)), pa.array(np.concatenate(tokens))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, "n_words", "n_tokens"])

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())]))
