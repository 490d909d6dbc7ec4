"""Aligning the tokens that two tokenizers make of the same texts.

Each side's tokens are placed by the byte at which they end, in a dictionary from
ends to token counts.  Where both sides have an end, the text is cut: the common
keys, in order, slice both lists of ids into groups.  Within a group every end of
either side closes one link, a pair of tokens that overlap.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from fareway.llm.byte_bpe import SPLIT, VOCABULARY, Codec
from fareway.llm.frames import highest, numbered, often, settled, text_slices, with_columns
from fareway.llm.packing import tokenizer_path

PIECES = "piece_bpe_32k.model"
SLICE_BYTES = 4 << 20
#: Pairs of ids that tasks look up in memory; all others are joined.
LOOKED_UP = 1_000_000
REMEMBERED_WORDS = 300_000
#: A blank between two words, and the end of a word inside a token.
BLANK = re.compile(r"(?<=\S) (?=\S)")
WORD_END = re.compile(r"\S ")
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class ByteTokens:
    """Ids of a byte-level vocabulary, with special tokens read as plain text."""

    def __init__(self, path: str):
        self.exact = Codec(path)
        self.exact.special, self.exact.marks = None, {}
        merges = self.exact.merges
        self.bytes_of = [merges.bytes_of.get(i, b"") for i in range(max(merges.bytes_of) + 1)]
        ranks = {token: i for i, token in merges.bytes_of.items() if i not in merges.special.values()}
        self.fast = Encoding("bytes", pat_str=SPLIT.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text)
        except ValueError:  # its expression gives up on millions of blanks in a row
            return np.frombuffer(next(self.exact.encode_batch([text])), "<u4")


class Pieces:
    """Ids of a SentencePiece model, which puts a blank before each text itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.bytes_of = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(token) else piece.replace("▁", " ").encode()

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), dtype=np.uint32)


class Aligned(NamedTuple):
    """Tokens of either side, groups, the pair number of each link, and the ids group by group."""

    n_a: int
    n_b: int
    n_groups: int
    pairs: bytes
    written: str


class Aligner:
    """Groups and links between two encoders' tokens.

    No token holds a blank behind other characters, so texts are aligned word by word
    with the blank in front, and words are remembered.
    """

    def __init__(self, a: ByteTokens, b: Pieces):
        self.a, self.b = a, b
        self.size_b = len(b.bytes_of)
        self.lengths = [np.array([len(t) for t in side.bytes_of], dtype=np.int64) for side in (a, b)]
        #: Ids as they stand in a written group: inside it, and at the end of their side.
        self.written = [f"{i}{mark}" for side, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in range(len(side.bytes_of))]
        joined = any(WORD_END.search(token.decode(errors="ignore")) for side in (a, b) for token in side.bytes_of)
        self.words = (lambda text: [text]) if joined else BLANK.split
        self.known: dict[str, Aligned | None] = {}

    def _write(self, ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> list[str]:
        """The ids with the marks behind them, in the order `a1,a2|b1;a3|b2,b3`."""
        before_a, before_b = np.r_[0, cut_a[:-1]], np.r_[0, cut_b[:-1]]
        at_a = np.arange(len(ids_a)) + np.repeat(before_b, cut_a - before_a)
        at_b = np.arange(len(ids_b)) + np.repeat(cut_a, cut_b - before_b)
        size_a, size_b = map(len, self.lengths)
        code_a, code_b = ids_a.astype(np.int64), ids_b.astype(np.int64) + 2 * size_a
        code_a[cut_a - 1] += size_a
        code_b[cut_b - 1] += size_b
        codes = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        codes[at_a], codes[at_b] = code_a, code_b
        return list(map(self.written.__getitem__, codes.tolist()))

    def align(self, words: list[str]) -> list[Aligned | None]:
        """Each word's alignment, None if either side's tokens don't spell it.

        All are encoded as one text, with a blank before each.
        """
        text = " ".join(words)
        plain = f" {text}".encode()
        ids_a, ids_b = self.a(f" {text}"), self.b(text)
        if any(b"".join(map(side.bytes_of.__getitem__, ids.tolist())) != plain for side, ids in ((self.a, ids_a), (self.b, ids_b))):
            half = len(words) // 2
            return [*self.align(words[:half]), *self.align(words[half:])] if half else [None]
        ends_a, ends_b = np.cumsum(self.lengths[0][ids_a]), np.cumsum(self.lengths[1][ids_b])
        index_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
        index_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
        common = sorted(index_a.keys() & index_b.keys())
        cut_a = np.array(list(map(index_a.__getitem__, common)))
        cut_b = np.array(list(map(index_b.__getitem__, common)))
        written = self._write(ids_a, ids_b, cut_a, cut_b)
        links = np.union1d(ends_a, ends_b)  # inside a group, each end of either side closes a link
        pairs = ids_a[np.searchsorted(ends_a, links)].astype(np.int64) * self.size_b + ids_b[np.searchsorted(ends_b, links)]
        pairs = pairs.astype(np.uint32).tobytes()
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        groups, last_link = np.searchsorted(common, word_ends) + 1, np.searchsorted(links, word_ends) + 1
        ends = np.c_[cut_a[groups - 1], cut_b[groups - 1], groups, cut_a[groups - 1] + cut_b[groups - 1], 4 * last_link]
        starts = np.r_[np.zeros((1, 5), dtype=np.int64), ends[:-1]]
        counts = (ends - starts)[:, :3].tolist()
        return [
            Aligned(*n, pairs[link:last], "".join(written[mark:end])[:-1])
            for n, (mark, link), (end, last) in zip(counts, starts[:, 3:].tolist(), ends[:, 3:].tolist())
        ]

    def _learn(self, words: list[str]) -> None:
        """Remembers the alignment of `words`; one with blanks at its end isn't joined with others."""
        inner = [word for word in words if not word[-1].isspace()]
        if inner:
            self.known.update(zip(inner, self.align(inner)))
        self.known.update((word, self.align([word])[0]) for word in words if word[-1].isspace())

    def __call__(self, texts: list[str]) -> Iterator[Aligned]:
        """Each text's alignment: nothing for an empty one or one that either side can't spell."""
        split = [self.words(text) if text else [] for text in texts]
        unseen = {word for words in split for word in words}.difference(self.known)
        if len(self.known) + len(unseen) > REMEMBERED_WORDS:
            self.known.clear()
            unseen = {word for words in split for word in words}
        self._learn(list(unseen))
        for words in split:
            parts = list(map(self.known.__getitem__, words))
            if not parts or None in parts:
                yield NOTHING
                continue
            *counts, pairs, written = zip(*parts)
            yield Aligned(*map(sum, counts), b"".join(pairs), ";".join(written))


NOTHING = Aligned(0, 0, 0, b"", "")


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of a worker process."""
    return Aligner(ByteTokens(path_a), Pieces(path_b))


def align_texts(rows: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """`row`, `doc_id`, counts, digest, and each text's different `pairs` with their `uses`."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(path_a, path_b)
        for batch in text_slices(batches, SLICE_BYTES):
            columns: dict[str, list] = {c: [] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "uses")}
            for found in both(batch.column("text").to_pylist()):
                pairs, uses = np.unique(np.frombuffer(found.pairs, np.uint32), return_counts=True)
                digest = hashlib.sha256(found.written.encode()).hexdigest() if found.written else ""
                row = (found.n_a, found.n_b, found.n_groups, uses.sum(), digest, pairs.tobytes(), uses.astype(np.uint32).tobytes())
                for column, value in zip(columns.values(), row):
                    column.append(value)
            yield with_columns(batch, {name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()})

    kinds = {"groups_sha256": pa.string(), "pairs": pa.binary(), "uses": pa.binary()}
    return rows.mapInArrow(align, f"row long, doc_id long, {COUNTS}, pairs binary, uses binary")


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit numbers of a binary column, and to which of its rows each belongs."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), np.uint32).astype(np.int64), np.repeat(np.arange(len(parts)), [len(p) // 4 for p in parts])


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """`pair`, its `total` of links in the corpus, and whether no other pair of its second id has more (`best`)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, at = np.unique(flat(batch.column("pairs"))[0], return_inverse=True)
            uses = np.bincount(at, flat(batch.column("uses"))[0], len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "uses": pa.array(uses)})

    counts = aligned.select("pairs", "uses").mapInArrow(count, "pair long, uses long")
    totals = settled(counts.groupBy("pair").agg(F.sum("uses").alias("total")).withColumn("id_b", F.col("pair") % size_b))
    most = totals.groupBy("id_b").agg(F.max("total").alias("most"))
    return totals.join(most, "id_b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))


def align_tokenizers(
    docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None, looked_up: int = LOOKED_UP
) -> DataFrame:
    """How the tokens of a byte-level vocabulary (a) and a piece model (b) align in each whole text.

    Returns `row`, `doc_id`; `n_a`, `n_b`, `n_groups`, `n_links`; `groups_sha256` of the
    written groups; `n_best`, the links to whichever a-token the b-token is most often
    linked to in the corpus (ties included); and `count_sum`, over all links, of the corpus's
    links of the same two ids.  Both sides see the text behind a blank.  Null and empty
    texts, and those that either side can't spell, have zeros and an empty digest; repeated
    rows are aligned and counted each; an empty table gives no rows.

    Counts of the most frequent pairs are looked up inside the tasks, `looked_up` at
    most; links of any other pairs are joined with their counts.
    """
    path_a, path_b = vocabulary or tokenizer_path(VOCABULARY), pieces or tokenizer_path(PIECES)
    size_b = SentencePieceProcessor(model_file=path_b).get_piece_size()
    aligned = settled(align_texts(numbered(docs), path_a, path_b))
    totals = settled(count_pairs(aligned, size_b))
    table = highest(totals, often("total"), looked_up).toArrow().sort_by("pair")
    known, total, best = (table[c].to_numpy() for c in ("pair", "total", "best"))

    def places(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
        return at, known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (pairs, row), uses = flat(batch.column("pairs")), flat(batch.column("uses"))[0]
            at, there = places(pairs)
            at, row, uses = at[there], row[there], uses[there]
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(sums[0], row, uses * best[at])
            np.add.at(sums[1], row, uses * total[at])
            kept = {c: batch.column(c) for c in batch.schema.names if c not in ("pairs", "uses")}
            yield pa.RecordBatch.from_pydict(kept | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (pairs, row), uses = flat(batch.column("pairs")), flat(batch.column("uses"))[0]
            rare = ~places(pairs)[1]
            columns = {"row": batch.column("row").take(pa.array(row[rare])), "pair": pa.array(pairs[rare]), "uses": pa.array(uses[rare])}
            yield pa.RecordBatch.from_pydict(columns)

    found = aligned.mapInArrow(look_up, f"row long, doc_id long, {COUNTS}, n_best long, count_sum long")
    if totals.count() == len(known):
        return found
    rare = aligned.select("row", "pairs", "uses").mapInArrow(others, "row long, pair long, uses long").join(totals, "pair")
    sums = rare.groupBy("row").agg(F.sum(F.col("uses") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("uses") * F.col("total")).alias("more"))
    n_best, count_sum = (F.col(c) + F.coalesce(F.col(more), F.lit(0)) for c, more in (("n_best", "more_best"), ("count_sum", "more")))
    return found.join(sums, "row", "left").withColumns({"n_best": n_best, "count_sum": count_sum}).drop("more_best", "more")
