"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

Words that recur in the corpus are compiled with their token ids into a
minimal transducer; all others are merged exactly, by the vocabulary's ranks.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.frames import highest, numbered, often, settled, text_slices, with_columns
from fareway.llm.lexicon import Lexicon, compile_lexicon
from fareway.llm.packing import tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
LEXICON_WORDS = 50_000
OFTEN_IN_SLICE = 16
CACHED_WORDS = 500_000
#: How the vocabulary's model splits a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Merges:
    """A byte-level vocabulary: tokens, merge ranks and special texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        stands_for = byte_alphabet()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(map(stands_for.__getitem__, token)) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.first = [vocab[c] for c, _ in sorted(stands_for.items(), key=lambda x: x[1])]
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))

    def merge(self, word: bytes) -> bytes:
        """The word's ids: always the pair of lowest rank merges, the first of equals."""
        ids: list[int | None] = [self.first[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = self.ranks.get
        heap = [(found, at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if (found := rank(pair))]
        heapq.heapify(heap)
        while heap:
            (_, merged), at, pair = heapq.heappop(heap)
            right = after[at]
            if right >= len(ids) or (ids[at], ids[right]) != pair:
                continue  # one of the two has merged since
            ids[at], ids[right] = merged, None
            after[at] = end = after[right]
            if end < len(ids):
                before[end] = at
                if found := rank((merged, ids[end])):
                    heapq.heappush(heap, (found, at, (merged, ids[end])))
            if (start := before[at]) >= 0 and (found := rank((ids[start], merged))):
                heapq.heappush(heap, (found, start, (ids[start], merged)))
        return np.array([i for i in ids if i is not None], dtype="<u4").tobytes()


class Codec:
    """Encodes texts to ids and back; unseen words are remembered up to a limit."""

    def __init__(self, path: str, table: np.ndarray | None = None):
        self.merges = Merges(path)
        self.lexicon = Lexicon(table) if table is not None else None
        self.known: dict[str, bytes] = {}
        self.marks = {content: np.array([i], dtype="<u4").tobytes() for content, i in self.merges.special.items()}
        either = "|".join(map(regex.escape, sorted(self.marks, key=len, reverse=True)))
        self.special = regex.compile(f"({either})") if either else None

    def _words(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return SPLIT.findall(text)
        parts = self.special.split(text)  # each part by itself, as its end counts as the text's
        return [w for p in parts for w in ([p] if p in self.marks else SPLIT.findall(p))]

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = dict(self.marks)
        raw = [w.encode() for w in words]
        stored = self.lexicon.find(raw) if self.lexicon else [None] * len(raw)
        merge = self.merges.merge
        self.known.update(zip(words, (merge(w) if ids is None else ids for w, ids in zip(raw, stored))))

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        self.known.update(self.marks)
        split = [self._words(t) for t in texts]
        unseen = {w for words in split for w in words if w not in self.known}
        if len(self.known) + len(unseen) > CACHED_WORDS:
            unseen = {w for words in split for w in words} - self.marks.keys()
        self._learn(list(unseen))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        pieces = map(self.merges.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(pieces).decode("utf-8", "replace")


def frequent_words(rows: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The words that recur most within slices of the corpus, over all texts.

    Only which words the lexicon holds depends on this, never a text's ids.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen = Counter(" ".join(batch.column("text").to_pylist()).split(" "))
            often = {w: n for w, n in seen.items() if n >= OFTEN_IN_SLICE and len(w) < 64}
            yield pa.RecordBatch.from_pydict({"word": pa.array(often.keys(), pa.string()), "uses": pa.array(often.values(), pa.int64())})

    counts = settled(rows.select("text").mapInArrow(count, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses")))
    return sorted(r.word for r in highest(counts, often("uses"), most).collect())


def build_lexicon(words: list[str], path: str) -> np.ndarray:
    """Compiles the pieces of `words`, as they follow a blank, with their ids."""
    merges = Merges(path)
    pieces = sorted({p.encode() for w in words for p in SPLIT.findall(f" {w}")})
    return compile_lexicon(pieces, [merges.merge(p) for p in pieces])


@lru_cache(maxsize=2)
def shared_codec(path: str, lexicon: str) -> Codec:
    """The codec of a worker process, over the machine's copy of the lexicon."""
    return Codec(path, np.load(SparkFiles.get(lexicon), mmap_mode="r"))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Every whole text encoded and decoded again.

    Returns `row`, `doc_id`, `n_tokens`, `ids` (little-endian unsigned 32-bit
    integers) and `decoded`.  A null text counts as empty and has no tokens;
    special tokens written out in a text become their ids, and an empty table
    gives no rows.
    """
    path = vocabulary or tokenizer_path(VOCABULARY)
    rows = numbered(docs)
    name = add_lexicon(rows, path, lexicon_words)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(path, name)
        for batch in text_slices(batches, 4 << 20):
            ids = list(codec.encode_batch(batch.column("text").to_pylist()))
            yield with_columns(
                batch,
                {
                    "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array([codec.decode(i) for i in ids], pa.string()),
                },
            )

    return rows.mapInArrow(code, "row long, doc_id long, n_tokens long, ids binary, decoded string")


def add_lexicon(rows: DataFrame, path: str, lexicon_words: int) -> str:
    """Compiles the corpus's lexicon and has Spark copy it to every machine."""
    table = build_lexicon(frequent_words(rows, lexicon_words), path)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    local = os.path.join(tempfile.mkdtemp(prefix="fareway-lexicon-"), name)
    np.save(local, table)
    rows.sparkSession.sparkContext.addFile(local)
    return name
