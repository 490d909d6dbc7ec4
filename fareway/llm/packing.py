"""Packing tokenised documents into sequences of a fixed length.

Only the count of pieces of each length decides how they are combined, and
there are as many lengths as a sequence has tokens.  The plan is made from that
small histogram; the pieces themselves stay distributed and look up their place
by their length and their rank among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareway.llm.frames import numbered, settled, text_slices

TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 4096
END_ID = 1
RANKED_AT_ONCE = 250_000
CACHED_WORDS = 500_000
LATIN = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªºµ")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Token ids of texts, remembered for each run of characters between blanks.

    For tokenizers that never join characters across white space, which holds
    for those that drop it.  Unseen runs go through the library: those of Latin
    letters straight to its merge model if the steps before that would only
    lower their case, all others through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {"": b""}
        self.letters = set(LATIN) if self._only_lowers() else set()

    @staticmethod
    def _as_bytes(word: str) -> str:
        """The word's UTF-8 bytes in the printable alphabet of byte-level models."""
        word = word.lower()
        if word.isascii():
            return word
        return "".join(chr(b if b > 0xA0 and b != 0xAD else b + 0xA2 if b < 0xA1 else 0x143) if b > 0x7F else chr(b) for b in word.encode())

    def _only_lowers(self) -> bool:
        steps, before = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not steps or not before:
            return False
        pieces = before.pre_tokenize_str(steps.normalize_str(LATIN))
        return [p for p, _ in pieces] == [self._as_bytes(LATIN)]

    def _encode(self, run: str) -> bytes:
        if self.letters.issuperset(run):
            ids = [t.id for t in self.tokenizer.model.tokenize(self._as_bytes(run))]
        elif run[-1] in ".,;:?" and self.letters and len(run) > 1 and self.letters.issuperset(run[:-1]):
            return self.ids(run[:-1]) + self.ids(run[-1])
        else:
            ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def ids(self, run: str) -> bytes:
        found = self.known.get(run)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
                self.known[""] = b""
            found = self._encode(run)
            if len(run) < 64:
                self.known[run] = found
        return found

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        runs = text.replace("\n", " ").split(" ")
        found = list(map(self.known.get, runs))
        if None in found:
            found = [self.ids(run) if ids is None else ids for run, ids in zip(runs, found)]
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a worker process, with what it has seen so far."""
    return WordEncoder(path)


def cut_pieces(rows: DataFrame, path: str, max_tokens: int, end_id: int) -> DataFrame:
    """One row per piece: `row`, `doc_id`, `piece`, `start`, `length`, `ids_crc32`."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in text_slices(batches):
            at, piece, length, crc = [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                ids = memoryview(encode(text) + end)
                for p, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[start : start + 4 * max_tokens]
                    at.append(k)
                    piece.append(p)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            of = pa.array(at, pa.int64())
            number = np.array(piece, dtype=np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch.column("row").take(of),
                    "doc_id": batch.column("doc_id").take(of),
                    "piece": pa.array(number),
                    "start": pa.array(number.astype(np.int64) * max_tokens),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                }
            )

    return rows.mapInArrow(cut, "row long, doc_id long, piece int, start long, length long, ids_crc32 long")


@dataclass(frozen=True)
class Slot:
    """Pieces `first` to `first + each * sequences` of one length: `each` of them
    side by side from `offset` in every sequence from `sequence` on."""

    length: int
    first: int
    each: int
    sequences: int
    sequence: int
    offset: int


class Stock:
    """How many pieces of each length are left, with bit sets for sum look-ups."""

    def __init__(self, histogram: np.ndarray):
        self.size = len(histogram) - 1
        self.counts = [int(n) for n in histogram]
        self.there = sum(1 << n for n, count in enumerate(self.counts) if count)
        self.mirror = sum(1 << (self.size - n) for n, count in enumerate(self.counts) if count)

    def take(self, length: int, count: int) -> None:
        """Removes pieces; a negative count puts them back."""
        had, self.counts[length] = self.counts[length], self.counts[length] - count
        if bool(had) != bool(self.counts[length]):
            self.there ^= 1 << length
            self.mirror ^= 1 << (self.size - length)

    def longest(self, most: int) -> int:
        """The longest length up to `most` that is left, or 0."""
        return max((self.there & ((2 << most) - 1)).bit_length() - 1, 0)

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths left that add up to `total`, or nothing."""
        both = self.there & (self.mirror >> (self.size - total))
        if total % 2 == 0 and self.counts[total // 2] == 1:
            both &= ~(1 << (total // 2))
        low = both.bit_length() - 1
        return (low, total - low) if both else ()

    def fill(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths left that add up to `gap`, or nothing."""
        if self.counts[gap]:
            return (gap,)
        if two := self.pair(gap):
            return two
        third = self.longest(gap - 2) if gap > 2 else 0
        while third:
            self.take(third, 1)
            two = self.pair(gap - third)
            self.take(third, -1)
            if two:
                return (third, *two)
            third = self.longest(third - 1)
        return ()


def plan_sequences(histogram: np.ndarray) -> list[Slot]:
    """Where the pieces of each length go; `histogram[n]` counts those of n tokens.

    From the longest length down, gaps are filled exactly by one, two or three
    further pieces while their counts last, as many sequences at a time as the
    scarcest length allows.  What is left is packed best fit: always the longest
    piece that still fits.
    """
    stock, size = Stock(histogram), len(histogram) - 1
    used = [0] * (size + 1)
    slots: list[Slot] = []
    sequence = 0

    def place(uses: Counter[int]) -> None:
        nonlocal sequence
        times, offset = min(stock.counts[n] // k for n, k in uses.items()), 0
        for n, k in uses.items():
            slots.append(Slot(n, used[n], k, times, sequence, offset))
            used[n] += k * times
            stock.take(n, k * times)
            offset += k * n
        sequence += times

    if stock.counts[size]:
        place(Counter([size]))
    for longest in range(size - 1, 0, -1):
        while stock.counts[longest]:
            stock.take(longest, 1)
            rest = stock.fill(size - longest)
            stock.take(longest, -1)
            if not rest:
                break
            place(Counter([longest, *rest]))
    while stock.there:
        gap, uses, next_length = size, Counter(), size
        while n := stock.longest(min(gap, next_length)):
            uses[n] = min(gap // n, stock.counts[n])
            gap, next_length = gap - uses[n] * n, n - 1
        place(uses)
    return slots


def rank_pieces(pieces: DataFrame) -> DataFrame:
    """`pieces` with `rank`, from 0 and gapless among the pieces of a length.

    Each length is dealt into shares that are ranked by themselves and then
    follow one another, so that a very common length isn't sorted in one task.
    """
    shares = max(1, -(-pieces.count() // RANKED_AT_ONCE)) * 4
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("row", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("length", "share", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead"))
    own = Window.partitionBy("length", "share").orderBy("row", "piece")
    ranked = dealt.withColumn("own_rank", F.row_number().over(own) - 1).join(starts, ["length", "share"])
    return ranked.withColumn("rank", F.col("ahead") + F.col("own_rank")).drop("share", "ahead", "own_rank")


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """The place of each piece of each document in gapless token sequences.

    A document is its token ids and `end_id`; only longer ones are cut.  Returns
    `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset`.  A
    null or empty text is a piece of one token; repeated rows are packed as often
    as they occur; an empty table gives no rows.
    """
    path = tokenizer or tokenizer_path(TOKENIZER)
    pieces = settled(cut_pieces(numbered(docs), path, max_tokens, end_id))
    histogram = np.zeros(max_tokens + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most max_tokens rows
        histogram[length] = count
    slots = sorted(plan_sequences(histogram), key=lambda s: (s.length, s.first))
    table = np.array([(s.length, s.first, s.each, s.sequence, s.offset) for s in slots], dtype=np.int64).reshape(-1, 5)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = {n: np.searchsorted(table[:, 0], [n, n + 1]) for n in np.unique(table[:, 0]).tolist()}
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length).tolist():
                low, high = begins[n]
                at = length == n
                slot[at] = low + np.searchsorted(table[low:high, 1], rank[at], side="right") - 1
            _, first, each, sequence, offset = table[slot].T
            place = {
                "sequence_id": pa.array(sequence + (rank - first) // each),
                "offset": pa.array(offset + (rank - first) % each * length),
            }
            kept = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | place)

    return rank_pieces(pieces).mapInArrow(
        locate, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
