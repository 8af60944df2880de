"""Collocations: phrases whose words stand together far more often than apart.

Candidates come from dynamic itemset counting. The documents are dealt into shards that are
scanned in a cycle, and every scan counts phrases of all lengths at once. A phrase joins the
count as soon as both its subphrases (without its last and without its first word) have been
seen often enough, wherever in the cycle that is. It leaves when it has been seen often enough
itself, or when it has been counted over every shard once. So a long phrase need not wait for
the shorter ones to be counted to the end, and phrases of rare words are never counted.

During the cycle a phrase is a 64-bit hash. Which phrases have been seen often enough, and since
when, is a table of fixed size that every task receives; where two phrases share a slot of it,
one may be counted for nothing, which changes no result. A last scan takes the text and the full
number of the phrases found, and these numbers decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendfeed.llm.words import Words, chained, mix, sliced, split
from trendfeed.session import new_run_dir

MIN_COUNT = 30
LONGEST = 4
SHARDS = 4
TOP = 2000
UNKNOWN = "und"
# A candidate gives way to a longer phrase that makes up at least this share of it.
ABSORBED_PERCENT = 80
SCALE = 2_000_000

SLOT_BITS = 25
NEVER = 255
# The two highest bits of a phrase's hash hold its length less one, so no slot has two lengths.
_LENGTH_AT = 62
# Texts are worked on in small slices, as each takes up to about twenty times its size in memory.
SLICE_BYTES = 1_000_000
# In the last scan a task adds up the counts of its slices over about this many phrases.
HELD_PHRASES = 1_000_000

_BYTES = np.arange(256)
PIECE_END = np.isin(_BYTES, [ord(c) for c in ".,;:!?\n\v\f\r"])
WORD_BYTES = ~(PIECE_END | np.isin(_BYTES, [0x20, 0x09]))


def words_of_pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of every piece between punctuation marks, and the row of each piece."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = values.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    edges = np.unique(np.concatenate([bounds, np.flatnonzero(PIECE_END[data])]))
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return split(pieces, WORD_BYTES, lower=True), np.searchsorted(bounds, edges[:-1], side="right") - 1


def _language_words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The batch's words, the row of each piece and a hash of each word with its language. The
    first columns are the text and a hash of its language."""
    words, row = words_of_pieces(batch.column(0))
    language = batch.column(1).to_numpy().view(np.uint64)
    return words, row, mix(words.hashes() ^ np.repeat(language[row], np.diff(words.first))) | np.uint64(1)


def _phrases(hashes: np.ndarray, left: np.ndarray, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length: a hash of the phrase from each word on, and whether its piece has enough words
    left for it."""
    for length in lengths:
        yield length, chained(hashes, length) >> np.uint64(2) | np.uint64((length - 1) << _LENGTH_AT), left >= length


def _hashed(documents: DataFrame) -> DataFrame:
    """``words``: each document as the hashes of its words, with a 0 after every piece; so texts
    are split only once for the whole cycle. ``documents`` has text, lang_hash and shard."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=SLICE_BYTES):
            words, row, hashes = _language_words(batch)
            marked = np.insert(hashes, words.first[1:], 0)
            pieces = np.searchsorted(row, np.arange(len(batch) + 1))  # those before each document
            offsets = pa.py_buffer((words.first[pieces] + pieces) * marked.itemsize)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, offsets, pa.py_buffer(marked)])
            yield pa.RecordBatch.from_arrays([packed.cast(pa.binary()), batch.column(2)], names=["words", "shard"])

    return documents.select("text", "lang_hash", "shard").mapInArrow(hash_words, "words binary, shard int")


def _looked_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """What a table of 2**b slots holds for each hash, whose first b bits name its slot."""
    return table[(hashes >> np.uint64(65 - len(table).bit_length())).astype(np.int64)]


def _counted(hashed: DataFrame, since: Broadcast, step: int, shards: int, due_lengths: list[int]) -> DataFrame:
    """How often each phrase that is due in this step occurs: ``phrase`` (its hash), ``joined``
    (the step it joined in) and ``n``. Phrases of other lengths than ``due_lengths`` are not due."""
    # What joined is told by the phrases that are one word shorter.
    lengths = range(max(1, min(due_lengths) - 1), max(due_lengths) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = since.value
        for batch in sliced(batches, "words", SLICE_BYTES):
            words = batch.column("words").cast(pa.large_binary())
            bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
            hashes = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(np.uint64)
            ends = np.flatnonzero(hashes == 0)
            left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(hashes))
            shorter = None
            for length, phrase, whole in _phrases(hashes, left, lengths):
                own = _looked_up(seen, phrase)
                if length not in due_lengths:
                    shorter = own
                    continue
                if length == 1:
                    joined = np.zeros(len(own), np.uint8)
                else:
                    joined = np.maximum(shorter, np.append(shorter[1:], NEVER).astype(np.uint8))
                due = whole & (own == NEVER)
                for start in range(max(0, step - shards + 1), step + 1):
                    found, n = np.unique(phrase[due & (joined == start)], return_counts=True)
                    columns = [found.view(np.int64), np.full(len(n), start, np.int32), n]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["phrase", "joined", "n"])
                shorter = own

    return hashed.mapInArrow(count, "phrase long, joined int, n long")


def frequent_slots(
    documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, shards: int = SHARDS
) -> np.ndarray:
    """Where the phrases with at least ``min_count`` occurrences lie among the slots: the step
    after which each was known, or NEVER. ``documents`` has text, lang_hash and shard."""
    spark = documents.sparkSession
    path = new_run_dir(spark, "phrase_shards")
    _hashed(documents).write.partitionBy("shard").parquet(path)
    hashed = spark.read.schema("words binary, shard int").parquet(path)
    since = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    pending, step = None, 0
    # The latest step in which phrases of each length joined: words at once, others when found.
    joined = {length: 0 if length == 1 else -shards for length in range(1, longest + 1)}
    while due_lengths := [length for length, latest in joined.items() if latest + shards > step]:
        scanned = hashed.where(F.col("shard") == step % shards).select("words")
        known = spark.sparkContext.broadcast(since)
        counts = _counted(scanned, known, step, shards, due_lengths)
        if pending is not None:
            counts = counts.union(pending)
        total = counts.groupBy("phrase").agg(F.min("joined").alias("joined"), F.sum("n").alias("n"))
        path = new_run_dir(spark, "phrase_counts")
        still_due = F.col("joined") + shards > step + 1
        total.where((F.col("n") >= min_count) | still_due).write.parquet(path)
        known.destroy()
        total = spark.read.schema(total.schema).parquet(path)
        pending = total.where(F.col("n") < min_count)
        # One bit per slot: the size is bounded, however many phrases there are.
        slot = F.shiftrightunsigned("phrase", 64 - SLOT_BITS) + 1
        length = F.expr(f"shiftleft(1, cast(shiftrightunsigned(phrase, {_LENGTH_AT}) as int))")
        bitmaps = (
            total.where(F.col("n") >= min_count)
            .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"), F.bit_or(length).alias("lengths"))
        )
        step += 1
        for found in bitmaps.collect():
            at = np.flatnonzero(np.unpackbits(np.frombuffer(found.bits, np.uint8), bitorder="little"))
            at += (found.bucket - 1) * 8 * len(found.bits)
            since[at[since[at] == NEVER]] = step
            joined.update({n + 1: step for n in range(1, longest) if found.lengths >> (n - 1) & 1})
    return since


def _strings(words: Words, at: np.ndarray, length: int) -> pa.Array:
    """The ``length`` words from each word of ``at`` on, joined by a space."""
    starts, ends = words.starts[at], words.ends[at + length - 1]
    offsets = np.append(0, np.cumsum(ends - starts))
    picked = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data[picked])]
    return pa.LargeStringArray.from_buffers(len(at), *buffers[1:]).cast(pa.string())


class _Tally:
    """Counts of phrases of one length over many slices; the text of each is taken only once."""

    def __init__(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # by hash
        self.n, self.described = np.zeros(0, np.int64), []  # by first sight

    def add(self, hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Add the counts of distinct, sorted phrases. Tells which are new; the caller then
        appends their other columns to ``described``."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        self.n[self.place[at[~new]]] += n[~new]
        self.place = np.insert(self.place, at[new], len(self.n) + np.arange(np.count_nonzero(new)))
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.n = np.append(self.n, n[new])
        return new

    def batches(self, names: list[str]) -> Iterator[pa.RecordBatch]:
        start = 0
        for columns in self.described:
            stop = start + len(columns[0])
            yield pa.RecordBatch.from_arrays([*columns, pa.array(self.n[start:stop])], names)
            start = stop


def _partial_counts(dealt: DataFrame, known: Broadcast, longest: int) -> DataFrame:
    """Numbers to be added up, with the columns of :func:`phrase_counts`, for all phrases whose slots
    are ``known``. ``dealt`` has text, lang_hash and lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "words", "n"]
        tallies = [_Tally() for _ in range(longest)]
        for batch in sliced(batches, limit=SLICE_BYTES):
            langs = batch.column(2)
            words, row, hashes = _language_words(batch)
            sizes = np.bincount(row, np.diff(words.first), len(batch)).astype(np.int64)
            nothing = [pa.array([""] * len(batch)), pa.array(np.zeros(len(batch), np.int32))]
            yield pa.RecordBatch.from_arrays([langs, *nothing, pa.array(sizes)], names)
            row_of_word = np.repeat(row, np.diff(words.first))
            frequent = np.ones(len(hashes) + 1, bool)
            for length, phrase, whole in _phrases(hashes, words.left_in_document(), range(1, longest + 1)):
                # Both subphrases of a frequent phrase are frequent; this drops most that only share a slot.
                frequent[:-1] &= frequent[1:] & whole & _looked_up(known.value, phrase)
                places = np.flatnonzero(frequent[:-1])
                places = places[np.argsort(phrase[places])]
                first = np.flatnonzero(np.diff(phrase[places], prepend=np.uint64(0)))
                at, n = places[first], np.diff(first, append=len(places))
                at = at[tallies[length - 1].add(phrase[at], n)]
                lengths = pa.array(np.full(len(at), length, np.int32))
                described = [langs.take(pa.array(row_of_word[at])), _strings(words, at, length), lengths]
                tallies[length - 1].described.append(described)
            if sum(len(tally.n) for tally in tallies) >= HELD_PHRASES:
                for tally in tallies:
                    yield from tally.batches(names)
                tallies = [_Tally() for _ in range(longest)]
        for tally in tallies:
            yield from tally.batches(names)

    # Every task hands on most phrases once, so their rows would grow with the square of the input
    # if the tasks grew in number with it. One task per core keeps them in proportion as long as a
    # task can hold all phrases; beyond HELD_PHRASES it hands on the same phrases several times.
    scanned = dealt.select("text", "lang_hash", "lang").coalesce(dealt.sparkSession.sparkContext.defaultParallelism)
    return scanned.mapInArrow(count, "lang string, phrase string, words int, n long")


def phrase_counts(
    documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, shards: int = SHARDS
) -> DataFrame:
    """All phrases of up to ``longest`` words (at most 4) that occur at least ``min_count`` times
    in their language: ``lang``, ``phrase`` (words joined by a space), ``words`` and ``n``. Each
    language has one more row with ``words`` 0, an empty phrase and the number of all its words.

    Words are runs of characters other than spaces and tabs, with A-Z in lower case; no phrase
    reaches over a punctuation mark (``.,;:!?``) or a line's end. Repeated documents count as
    often as they occur, a null text as empty, and a null language as ``und``.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col("lang"), F.lit(UNKNOWN))
    dealt = documents.where(F.col("text").isNotNull()).select(
        "text",
        F.xxhash64(lang).alias("lang_hash"),
        lang.alias("lang"),
        F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard"),
    )
    known = spark.sparkContext.broadcast(frequent_slots(dealt, min_count, longest, shards) != NEVER)
    total = _partial_counts(dealt, known, longest).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= min_count) | (F.col("words") == 0))


def _wide(count: Column) -> Column:
    """A count whose products can't overflow."""
    return count.cast("decimal(19,0)")


def collocations(
    documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, shards: int = SHARDS
) -> DataFrame:
    """Each language's ``top`` phrases of two or more words by how closely they hold together.

    A phrase (``a`` occurrences) is cut in two where its parts (``l`` and ``r`` occurrences)
    explain it best, that is where ``score``, 2,000,000 a / (l + r) rounded down, is least; of
    equal cuts the first counts. A phrase that stands inside a longer one in at least
    ABSORBED_PERCENT of its places is left out. ``n`` is the number of all the language's words,
    ``rank`` starts at 1, and ties go to the more frequent phrase, then to the first by bytes.
    An empty table gives no rows. See :func:`phrase_counts` for words and odd rows.
    """
    path = new_run_dir(documents.sparkSession, "phrases")
    phrase_counts(documents, min_count, longest, shards).write.parquet(path)
    counts = documents.sparkSession.read.parquet(path)
    totals = counts.where(F.col("words") == 0).select("lang", F.col("n"))
    phrases = counts.where(F.col("words") > 0).select("lang", "phrase", "words", F.col("n").alias("a"))
    split_up = phrases.where(F.col("words") > 1).withColumn("word", F.split("phrase", " "))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("word", start, length), " ")

    cuts = split_up.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang",
        "phrase",
        "a",
        "k",
        part(F.lit(1), F.col("k")).alias("head"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"),
    )
    # Every part of a frequent phrase is frequent, so both joins find it.
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    cuts = cuts.withColumn("both", _wide(F.col("l")) + _wide(F.col("r"))).withColumn("scaled", _wide(F.col("a")) * SCALE)
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("scaled div both").alias("score"), "k", "l", "r")).alias("cut"))

    # All parts of two or more words of each longer phrase.
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: part(start, length)),
        )
    )
    longer = split_up.where(F.col("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    absorbed = _wide(F.col("within")) * 100 >= _wide(F.col("a")) * ABSORBED_PERCENT
    kept = best.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
