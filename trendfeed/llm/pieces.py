"""SentencePiece encoding and decoding with N-best segmentations.

The vocabulary comes from a SentencePiece model file; text is cut into its pieces here. All
ways to cut a text form a lattice, and a segmentation's score is the sum of its pieces'. A
forward Viterbi pass gives the best score up to every position. Read backwards, those are
exact estimates of what is still to come, so an A-star search from the end finds the second,
third and further segmentations in order, without visiting anything else.

No piece reaches from a word into the blank before the next one, so words are independent
parts of the lattice. Each distinct word is cut once, and a text's N best segmentations
differ from its best one only in the N - 1 words that have the closest runner-up.

One blank is put before the text, and pieces with the model's blank sign ``▁`` stand for
blanks. Characters without a piece are spelt as byte pieces, a ``▁`` of the text itself among
them. Decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trendfeed.llm.words import sliced

_BLANK_SIGN = "▁"
_BYTE = re.compile("<0x([0-9A-F]{2})>")
_STEPS = 1 << 20
# Distinct words that a task remembers; then it starts afresh.
CACHED_WORDS = 300_000
# Every word of a slice is a Python string for a while, so slices are small here.
SLICE_BYTES = 1_500_000


class Vocabulary(NamedTuple):
    """Pieces by id, with plain blanks, and the log-probability of each piece that text may
    be cut into."""

    pieces: list[str]
    scores: dict[str, float]
    bytes_at: list[int]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model with byte pieces.

        A unigram model scores pieces by log-probability. A merge-based one numbers them by
        rank; Zipf's law then gives the probability as 1 / (rank + 1), normalised.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i).replace(_BLANK_SIGN, " ") for i in ids]
        usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        score = {pieces[i]: model.get_score(i) for i in usable}
        if all(s <= 0 and s == int(s) for s in score.values()):
            total = math.log(sum(1 / (1 - s) for s in score.values()))
            score = {piece: -math.log(1 - s) - total for piece, s in score.items()}
        bytes_at = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(model.is_byte(i) for i in bytes_at):
            raise ValueError("the model has no byte pieces")
        if any(" " in piece.lstrip(" ") or "\n" in piece for piece in score):
            raise ValueError("the model has pieces that reach into the next word")
        return cls(pieces, score, bytes_at)


class Segmenter:
    """Cuts words, each with the blanks before it, into pieces."""

    # A word with its blanks, blanks alone, or a line feed.
    words = re.compile(" *[^ \n]+| +|\n")

    def __init__(self, vocabulary: Vocabulary):
        self.ids = {piece: i for i, piece in enumerate(vocabulary.pieces) if piece in vocabulary.scores}
        self.bytes_at = vocabulary.bytes_at
        # In steps of 2**-20, so that sums are exact and equally good cuts have equal scores.
        scores = {piece: round(score * _STEPS) / _STEPS for piece, score in vocabulary.scores.items()}
        self.byte_score = min(scores.values()) - 10
        characters = "".join(re.escape(piece) for piece in self.ids if len(piece) == 1)
        self.without_piece = re.compile(f"[^{characters}]")
        self.found = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()

    def edges(self, word: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """(last, (size, score)) of every piece in the word: its last character, its number
        of characters and its score, in order. A character without a piece counts as one."""
        found = self.found.iter(word)
        if not self.without_piece.search(word):
            return found
        spelt = ((m.start(), (1, self.byte_score * len(m[0].encode()))) for m in self.without_piece.finditer(word))
        return heapq.merge(found, spelt, key=lambda edge: edge[0])

    def spelt(self, piece: str) -> list[int]:
        """The id of a piece, or those of its bytes."""
        found = self.ids.get(piece)
        return [found] if found is not None else [self.bytes_at[b] for b in piece.encode()]

    def best(self, word: str) -> tuple[list[int], float, float]:
        """Ids and score of the best segmentation, and how far behind the next one is."""
        size = len(word)
        first, second, origin = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [0] * (size + 1)
        first[0] = 0.0
        for last, (length, score) in self.edges(word):
            end = last + 1
            start = end - length
            total = first[start] + score
            if total > first[end]:
                second[end] = max(first[end], second[start] + score)
                first[end], origin[end] = total, start
            elif total > second[end]:
                second[end] = total
        cuts, end = [size], size
        while end:
            end = origin[end]
            cuts.append(end)
        return self._ids(word, reversed(cuts)), first[size], first[size] - second[size]

    def _ids(self, word: str, cuts: Iterable[int]) -> list[int]:
        return [i for a, b in itertools.pairwise(cuts) for i in self.spelt(word[a:b])]

    def n_best(self, word: str, count: int) -> list[tuple[float, list[int]]]:
        """(score, ids) of the ``count`` best segmentations, best first."""
        # The pieces that end at position p are those from before[p] to before[p + 1].
        starts, scores, before = array("i"), array("d"), array("i", [0])
        forward = array("d", [-math.inf]) * (len(word) + 1)
        forward[0] = 0.0
        for last, (size, score) in self.edges(word):
            while len(before) < last + 2:
                before.append(len(starts))
            starts.append(last + 1 - size)
            scores.append(score)
            forward[last + 1] = max(forward[last + 1], forward[last + 1 - size] + score)
        before.append(len(starts))
        # (minus the score of the best completion, position, order of entry, score so far, cuts so
        # far). Among equal ones the search goes on where the word is nearly cut. Cuts are linked,
        # (position, later cuts), so that long words share them.
        entry = itertools.count()
        queue = [(-forward[-1], len(word), next(entry), 0.0, (len(word), None))]
        found = []
        while queue and len(found) < count:
            _, position, _, behind, cuts = heapq.heappop(queue)
            if not position:
                places = []
                while cuts:
                    places.append(cuts[0])
                    cuts = cuts[1]
                found.append((behind, self._ids(word, places)))
                continue
            for i in range(before[position], before[position + 1]):
                start, total = starts[i], scores[i] + behind
                heapq.heappush(queue, (-forward[start] - total, start, next(entry), total, (start, cuts)))
        return found


class _Words(dict[str, int]):
    """Numbers distinct words as they come, and keeps how each is cut."""

    def __init__(self, segmenter: Segmenter):
        super().__init__()
        self.segmenter = segmenter
        self.ids, self.sizes = array("i"), array("i")
        self.scores, self.gaps = array("d"), array("d")
        self.n_best: dict[str, list[tuple[float, list[int]]]] = {}

    def __missing__(self, word: str) -> int:
        ids, score, gap = self.segmenter.best(word)
        self.ids.extend(ids)
        self.sizes.append(len(ids))
        self.scores.append(score)
        self.gaps.append(gap)
        number = len(self)
        self[word] = number
        return number

    def alternatives(self, words: list[str], gaps: np.ndarray, places: np.ndarray, count: int) -> list[dict]:
        """The second to ``count``-th best segmentations of a text, as changes to the best.

        ``gaps[i]`` says how far the runner-up of word i is behind, and ``places[i]`` where
        the word's pieces begin.
        """
        closest = _closest(gaps, count - 1)
        options = []
        for i in closest.tolist():
            if words[i] not in self.n_best:
                self.n_best[words[i]] = self.segmenter.n_best(words[i], count)
            options.append(self.n_best[words[i]])
        choices = []
        for picks in itertools.product(*[range(len(o)) for o in options]):
            # Pick k of one word has at least k better ones, so a product over the count can't be among the best.
            if math.prod(p + 1 for p in picks) <= count:
                choices.append((-sum(o[p][0] - o[0][0] for o, p in zip(options, picks, strict=True)), picks))
        found = []
        for loss, picks in sorted(choices)[1:count]:
            changes = [
                {"at": int(places[i]), "length": len(o[0][1]), "pieces": o[p][1]}
                for i, o, p in sorted(zip(closest.tolist(), options, picks, strict=True), key=lambda x: x[0])
                if p
            ]
            found.append({"behind": float(loss), "changes": changes})
        return found


def _closest(gaps: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` least gaps, least first."""
    if len(gaps) <= count:
        return np.argsort(gaps, kind="stable")
    limit = np.partition(gaps, count - 1)[count - 1]
    near = np.flatnonzero(gaps <= limit)
    return near[np.argsort(gaps[near], kind="stable")][:count]


_CHANGE = T.StructType(
    [T.StructField("at", T.IntegerType()), T.StructField("length", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.IntegerType()))]
)
_ALTERNATIVE = T.StructType([T.StructField("behind", T.DoubleType()), T.StructField("changes", T.ArrayType(_CHANGE))])
_ARROW_ALTERNATIVES = pa.list_(
    pa.struct(
        [
            ("behind", pa.float64()),
            ("changes", pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("pieces", pa.list_(pa.int32()))]))),
        ]
    )
)


def piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """What each piece stands for in UTF-8."""
    found = []
    for piece in vocabulary.pieces:
        byte = _BYTE.fullmatch(piece)
        found.append(bytes([int(byte[1], 16)]) if byte else piece.encode())
    return found


def encode(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 3) -> DataFrame:
    """``documents`` with ``pieces`` (the ids of the best segmentation), its ``score``,
    ``alternatives`` (the next best ones, each with how far its score is ``behind`` and its
    changes: ``length`` ids from position ``at`` on become ``pieces``) and ``restored``, whether
    decoding gives the text back.

    With a merge-based model the ids are not those of its own encoder, which merges pairs by
    rank and does not look for the best segmentation. Most words come out alike, but few whole
    texts do. Train on these ids, or use the original encoder for a model trained with it.

    An empty text has no pieces; a null text gives nulls. Repeated rows are encoded alike, and an
    empty table gives no rows. A text may be one very long word: time and memory grow in
    proportion to it. The new columns replace others of their names. Other columns pass through.
    """
    kept = documents.drop("pieces", "score", "alternatives", "restored")
    added = [
        T.StructField("pieces", T.ArrayType(T.IntegerType())),
        T.StructField("score", T.DoubleType()),
        T.StructField("alternatives", T.ArrayType(_ALTERNATIVE)),
        T.StructField("restored", T.BooleanType()),
    ]
    schema = T.StructType([*kept.schema.fields, *added])
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, table = Segmenter(shared.value), piece_bytes(shared.value)
        known = _Words(segmenter)
        for batch in sliced(batches, limit=SLICE_BYTES):
            if len(known) > CACHED_WORDS:
                known = _Words(segmenter)
            texts = batch.column("text").to_pylist()
            split = [segmenter.words.findall(" " + text) if text else [] for text in texts]
            bounds = np.cumsum([0, *map(len, split)])
            used = np.fromiter(map(known.__getitem__, itertools.chain.from_iterable(split)), np.int64, bounds[-1])
            # The ids of all distinct words lie in one array and are gathered in the order of use.
            ids, sizes = np.array(known.ids, np.int32), np.array(known.sizes, np.int64)
            counts = sizes[used]
            places = np.cumsum(counts) - counts
            pieces = ids[np.repeat((np.cumsum(sizes) - sizes)[used] - places, counts) + np.arange(counts.sum())]
            offsets = np.append(places, len(pieces))[bounds].astype(np.int32)
            scores = np.append(0, np.cumsum(np.array(known.scores)[used]))[bounds]
            gaps = np.array(known.gaps)[used]
            others = [
                known.alternatives(words, gaps[a:b], places[a:b] - offsets[d], n_best) if words and n_best > 1 else []
                for d, (words, a, b) in enumerate(zip(split, bounds[:-1], bounds[1:], strict=True))
            ]
            missing = np.array([t is None for t in texts])
            back = [t is not None and decoded(table, pieces[a:b]) == t for t, a, b in zip(texts, offsets, offsets[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(pieces), mask=pa.array(missing)),
                    pa.array(np.diff(scores), mask=missing),
                    pa.array([None if m else o for o, m in zip(others, missing, strict=True)], _ARROW_ALTERNATIVES),
                    pa.array(back, mask=missing),
                ],
                names=schema.names,
            )

    return kept.mapInArrow(cut, schema)


def decoded(pieces: list[bytes], ids: np.ndarray) -> str:
    """The text of a sequence of ids; ``pieces`` has the bytes of each id."""
    return b"".join([pieces[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def decode(encoded: DataFrame, vocabulary: Vocabulary, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``pieces``; null pieces give null."""
    kept = encoded.drop(column)
    schema = T.StructType([*kept.schema.fields, T.StructField(column, T.StringType())])
    shared = encoded.sparkSession.sparkContext.broadcast(piece_bytes(vocabulary))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=SLICE_BYTES):
            texts = [None if not ids.is_valid else decoded(shared.value, ids.values.to_numpy()) for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(join, schema)
