"""Ranked search for the documents that share the most telling words with a query.

Documents are searched in blocks.  A block has a posting list for each query term,
in document order, with the score that the term adds to each document and a sparse
table over it.  A table names the highest score in any range of its list at once,
so the sum over a query's terms bounds the score of every interval of documents.
The search takes the intervals of the highest bounds, scores in each the document
that a single term values most, and splits the interval there.  It ends when no
interval can hold a better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.frames import numbered, settled, text_slices
from fareway.llm.words import split_words, word_numbers

RESULTS = 10
#: Text of the queries that are searched for at once.
QUERY_BYTES = 16 << 20
#: Bytes of term numbers in a block, four for each posting.
BLOCK_BYTES = 4 << 20
SPLITS_AT_ONCE = 64
NOWHERE = np.iinfo(np.int64).max


def term_weight(documents: int, holding: int) -> int:
    """A term's weight in thousandths, by how many of the documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def added_scores(uses: np.ndarray, weights: np.ndarray, sizes: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What a term used so often adds to documents of `sizes` words, in whole numbers."""
    damping = 100 - 75 + 75 * sizes * documents // words
    return weights * (1_000_000_000 * uses // (1000 * uses + 8 * damping))


class PostingLists:
    """The posting lists of a block, one behind the other, and their sparse tables.

    `highest[k, i]` is where the highest of the 2**k scores from `i` on lies, the
    first of equals.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray, n_terms: int, n_docs: int):
        keys = terms.astype(np.int64) * n_docs + docs
        order = np.argsort(keys)
        self.keys, self.docs, self.scores, self.n_docs = keys[order], docs[order], scores[order], n_docs
        self.starts = np.searchsorted(self.keys, np.arange(n_terms + 1) * n_docs)
        levels = int(np.diff(self.starts).max(initial=1)).bit_length()
        self.highest = np.zeros((levels, len(keys)), dtype=np.int32)
        self.highest[0] = np.arange(len(keys))
        for k in range(1, levels):
            half, last = 1 << (k - 1), len(keys) - (1 << k) + 1
            a, b = self.highest[k - 1, :last], self.highest[k - 1, half : half + last]
            self.highest[k, :last] = np.where(self.scores[b] > self.scores[a], b, a)

    def best_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the highest score of each non-empty range `low` to `high` lies."""
        k = np.frexp((high - low).astype(np.float64))[1] - 1
        a, b = self.highest[k, low], self.highest[k, high - (1 << k)]
        return np.where(self.scores[b] > self.scores[a], b, a)

    def search(self, terms: np.ndarray, repeats: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents with a score above 0 and their scores; the first of equals wins."""
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        low, high, first = self.starts[terms][None], self.starts[terms + 1][None], np.zeros(1, np.int64)
        bound, split = self._bounds(low, high, repeats)
        while True:
            # An interval is worth splitting if its best document would be among the results.
            worst, last = (scores[-1], docs[-1]) if len(docs) == most else (0, -1)
            open_ = np.flatnonzero((bound > worst) | ((bound == worst) & (first < last)))
            if not len(open_):
                return docs, scores
            if len(open_) > SPLITS_AT_ONCE:
                open_ = open_[np.argsort(-bound[open_], kind="stable")]
            now, later = open_[:SPLITS_AT_ONCE], open_[SPLITS_AT_ONCE:]
            at = split[now]
            place = np.searchsorted(self.keys, terms * self.n_docs + at[:, None])
            there = (place < high[now]) & (self.docs[np.minimum(place, len(self.docs) - 1)] == at[:, None])
            score = (self.scores[np.where(there, place, 0)] * repeats * there).sum(axis=1)
            docs, scores = np.r_[docs, at], np.r_[scores, score]
            order = np.lexsort((docs, -scores))[:most]
            docs, scores = docs[order], scores[order]
            new_low, new_high = np.r_[low[now], place + there], np.r_[place, high[now]]
            new_bound, new_split = self._bounds(new_low, new_high, repeats)
            low, high = np.r_[low[later], new_low], np.r_[high[later], new_high]
            first = np.r_[first[later], first[now], at + 1]
            bound, split = np.r_[bound[later], new_bound], np.r_[split[later], new_split]

    def _bounds(self, low: np.ndarray, high: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval a score that none of its documents exceeds, and where to split it."""
        some = high > low
        at = self.best_in(np.where(some, low, 0), np.where(some, high, 1))
        added = self.scores[at] * repeats * some
        return added.sum(axis=1), self.docs[at[np.arange(len(at)), added.argmax(axis=1)]]


def count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """`row`, `doc_id`, `size` in words, and the known `terms` of each text with their `uses`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, terms, uses = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = word_numbers(text, known)
                term, times = np.unique(words[words >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(term.astype(np.int32).tobytes())
                uses.append(times.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch.column("row"),
                    "doc_id": batch.column("doc_id"),
                    "size": pa.array(sizes, pa.int64()),
                    "terms": pa.array(terms, pa.binary()),
                    "uses": pa.array(uses, pa.binary()),
                }
            )

    return numbered(docs).mapInArrow(count, "row long, doc_id long, size long, terms binary, uses binary")


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit numbers of a binary column, and to which of its rows each belongs."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), np.int32), np.repeat(np.arange(len(parts)), [len(p) // 4 for p in parts])


def documents_holding(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(joined(batch.column("terms"))[0], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(held), "docs": pa.array(total[held])})

    sums = counted.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    holding = np.zeros(n_terms, dtype=np.int64)
    holding[sums["term"].to_numpy()] = sums["docs"].to_numpy()
    return holding


def posting_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut where their posting lists pass a multiple of `BLOCK_BYTES`."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("terms")).to_numpy())
        cuts = np.searchsorted(ends, np.arange(BLOCK_BYTES, ends[-1:].sum(), BLOCK_BYTES), side="right")
        for start, end in pairwise(np.unique([0, *cuts, batch.num_rows]).tolist()):
            yield batch.slice(start, end - start)


def search_block(counted: DataFrame, queries: list[tuple[int, int, np.ndarray]], n_terms: int, most: int) -> DataFrame:
    """The best documents of each part of the corpus: `query`, `item_id`, `row`, `doc_id`, `score`."""
    documents, words = counted.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = documents_holding(counted, n_terms)
    weights = np.array([term_weight(documents, n) for n in holding.tolist()], dtype=np.int64)
    asked = [(query, item_id, *np.unique(terms, return_counts=True)) for query, item_id, terms in queries if len(terms)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in posting_blocks(batches):
            ids = block.column("doc_id").fill_null(NOWHERE).to_numpy()
            block = block.take(pa.array(np.lexsort((block.column("row").to_numpy(), ids))))
            terms, docs = joined(block.column("terms"))
            if not len(terms):
                continue
            uses = joined(block.column("uses"))[0].astype(np.int64)
            scores = added_scores(uses, weights[terms], block.column("size").to_numpy()[docs], documents, words)
            lists = PostingLists(terms, docs, scores, n_terms, block.num_rows)
            for query, item_id, wanted, repeats in asked:
                found, score = lists.search(wanted, repeats, most)
                of = pa.array(found)
                yield pa.RecordBatch.from_pydict(
                    {
                        "query": pa.array([query] * len(found), pa.int64()),
                        "item_id": pa.array([item_id] * len(found), pa.int64()),
                        "row": block.column("row").take(of),
                        "doc_id": block.column("doc_id").take(of),
                        "score": pa.array(score),
                    }
                )

    return counted.mapInArrow(search, "query long, item_id long, row long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, most: int = RESULTS) -> DataFrame:
    """The `most` best documents for the text of each item: `item_id`, `rank`, `doc_id`, `score`.

    Equal scores rank by `doc_id`, nulls last.  A null or empty text has no terms:
    as an item it finds nothing, as a document it is never found.  Repeated rows of
    either table are searched and found each; an empty table gives no rows.  Items are
    taken in blocks of bounded size, each searched for in all documents.
    """
    queries = settled(numbered(items.select(F.col("item_id").alias("doc_id"), "text")))
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, found = size // QUERY_BYTES + 1, []
    for block in range(blocks):
        known: dict[bytes, int] = {}
        asked = [
            (r.row, r.doc_id, np.array([known.setdefault(w, len(known)) for w in split_words(r.text.encode())], dtype=np.int64))
            for r in queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toLocalIterator()
        ]
        found.append(search_block(settled(count_terms(docs, known)), asked, len(known), most))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
