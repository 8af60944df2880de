"""Fill-in-the-middle examples: cut each text in three and move the middle to the end.

Both cuts fall between units of the text (words, sentences or lines). Where a unit ends is
learnt from the class of each character, and a wavelet matrix holds the classes of a whole
run of texts. Its rank queries count the characters of one class before a position, the ranks
of the classes that end a unit add up to the number of units there, and a bisection on that
number finds the position of a cut, for all texts of the run at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendfeed.llm.words import NOT_BLANK, sliced

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of characters, by what ends with them.
NOTHING, WORD, SENTENCE, LINE = range(4)
CLASS_BITS = 2
UNITS = {"word": (WORD, SENTENCE), "sentence": (SENTENCE,), "line": (LINE,)}
_SENTENCE_MARKS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


class BitRanks:
    """A bit sequence that tells how many ones stand before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(-(-(len(bits) + 1) // 64) * 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.blocks = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        block, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[block] + np.bitwise_count(below)


class WaveletMatrix:
    """Ranks of small symbols: one bit sequence per bit of the symbol, highest first, each in
    the order that the sorting by the bits before gives."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels: list[tuple[int, BitRanks, int]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each position of ``at``."""
        start = np.zeros_like(at)
        for bit, ranks, zeros in self.levels:
            if symbol >> bit & 1:
                start, at = zeros + ranks.ones(start), zeros + ranks.ones(at)
            else:
                start, at = start - ranks.ones(start), at - ranks.ones(at)
        return at - start


class Boundaries:
    """Where the units of each of some texts end, counted in characters.

    ``first`` holds the character at which each text starts in the run, and the total at the
    end; ``byte`` the byte at which each character starts, and likewise the total.
    """

    def __init__(self, texts: pa.Array, unit: str) -> None:
        values = texts.cast(pa.large_binary()).fill_null(b"")
        buffers = values.buffers()
        bounds = np.frombuffer(buffers[1], np.int64)[values.offset : values.offset + len(values) + 1]
        data = np.frombuffer(buffers[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        # A UTF-8 character starts at every byte that does not continue one.
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        self.data, self.byte = data, np.append(starts, len(data))
        self.first = np.searchsorted(self.byte, bounds - bounds[0])
        lead = data[starts]
        filled = NOT_BLANK[lead]
        follows = np.append(filled[1:], False)
        follows[self.first[1:][self.first[1:] > 0] - 1] = False
        classes = np.zeros(len(lead), np.uint8)
        classes[filled & ~follows] = WORD
        classes[filled & ~follows & _SENTENCE_MARKS[lead]] = SENTENCE
        classes[lead == 0x0A] = LINE
        self.symbols, self.matrix = UNITS[unit], WaveletMatrix(classes, CLASS_BITS)
        start, stop = self.first[:-1], self.first[1:]
        self.ended = self._ends(start)
        # What follows the last end of a unit is one more unit.
        last = classes[np.maximum(stop, 1) - 1] if len(classes) else np.zeros(len(stop), np.uint8)
        self.counts = self._ends(stop) - self.ended + ((stop > start) & ~np.isin(last, self.symbols))

    def _ends(self, at: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(symbol, at) for symbol in self.symbols)

    def after(self, units: np.ndarray) -> np.ndarray:
        """For each text, the position in the run at which its first ``units`` units end."""
        low, high = self.first[:-1].copy(), self.first[1:].copy()
        # The least position with so many ends before it, or the end of the text.
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            enough = self._ends(middle) - self.ended >= units
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low


def _draws(key: object, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "word",
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """``documents`` with ``example`` (the training text), ``form``, ``units``,
    ``prefix_chars`` and ``middle_chars``.

    A ``unit`` of "word" is a word with the blanks before it (blanks at the end of a text
    are one more), "sentence" and "line" reach to a sentence mark at a word's end or to a line
    feed. Cuts and forms follow from ``seed`` and the ``key`` alone, so a rerun gives the same
    examples: equal keys draw alike, and a null key draws as an empty one.

    About ``percent`` of the texts are cut; ``suffix_first_percent`` of those have the form
    ``spm`` (suffix, prefix, middle), the others ``psm``. The rest stay as they are (``plain``),
    as do empty texts and texts that hold one of the three markers. A null text counts as
    empty. The new columns replace columns of those names; others pass through.
    """
    added = [
        T.StructField("example", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
    ]
    inputs = documents.select("*", F.col(key).cast("string"), F.col(text).cast("string"))
    kept = [i for i, name in enumerate(documents.columns) if name not in {f.name for f in added}]
    schema = T.StructType([*[documents.schema.fields[i] for i in kept], *added])
    # Names may clash, so columns are told apart by their place.
    inputs = inputs.toDF(*[f"c{i}" for i in range(len(inputs.columns))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, inputs_text):
            texts = batch.column(batch.num_columns - 1)
            draws = np.array([_draws(k, seed) for k in batch.column(batch.num_columns - 2).to_pylist()]).reshape(-1, 4)
            bounds = Boundaries(texts, unit)
            picks = np.sort(draws[:, :2] % (bounds.counts + 1)[:, None], axis=1)
            first, second = bounds.after(picks[:, 0]), bounds.after(picks[:, 1])
            places = bounds.byte[np.stack([bounds.first[:-1], first, second, bounds.first[1:]])].T.tolist()
            forms = np.where(draws[:, 2] % 100 >= percent, "plain", np.where(draws[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
            examples, forms = [], forms.tolist()
            for row, (a, b, c, d) in enumerate(places):
                whole = bounds.data[a:d].tobytes().decode()
                if not whole or PREFIX in whole or SUFFIX in whole or MIDDLE in whole:
                    forms[row] = "plain"
                if forms[row] == "plain":
                    examples.append(whole)
                    continue
                prefix, middle, suffix = (bounds.data[i:j].tobytes().decode() for i, j in ((a, b), (b, c), (c, d)))
                front = PREFIX + prefix + SUFFIX + suffix if forms[row] == "psm" else SUFFIX + suffix + PREFIX + prefix
                examples.append(front + MIDDLE + middle)
            plain = np.array(forms, object) == "plain"
            new = [
                pa.array(examples, pa.string()),
                pa.array(forms, pa.string()),
                pa.array(bounds.counts, pa.int64()),
                pa.array(first - bounds.first[:-1], pa.int64(), mask=plain),
                pa.array(second - first, pa.int64(), mask=plain),
            ]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *new], names=schema.names)

    inputs_text = inputs.columns[-1]
    return inputs.mapInArrow(cut, schema)


def restored_text(example: Column, form: Column) -> Column:
    """The text that an example was made from. A cut text holds no marker of its own, so the
    markers split an example into its three parts."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(example)
    )
