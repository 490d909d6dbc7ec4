"""Near-duplicate detection by SimHash fingerprints at a small bit distance.

The search is exact.  Codes of 64 bits that differ in at most `max_bits` places
agree in at least one of `max_bits + 1` slices of their bits, so each distinct
code goes to one cell for each of its slices, and every cell is searched with a
hierarchical index in Gray order.  A cell that many codes share is dealt into
tiles, and each pair of tiles is searched by itself.  A cell reports a link from
each code to the first code connected with it rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.frames import keep_rows, numbered, settled, text_slices, with_columns
from fareway.llm.gray_index import gray_rank, link_near

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TILE_CODES = 16_384
BATCH_CODES = 200_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    A-Z count as a-z, and words are runs without ASCII white space.  A bit is
    set if over half of the shingles' hashes have it; no words give 0.
    """
    words = text.encode().lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
    count = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`row`, `doc_id` and `code`, the fingerprint's bits as a signed long."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield with_columns(batch, {"code": pa.array(codes.view(np.int64))})

    return rows.mapInArrow(add, "row long, doc_id long, code long")


def _search(max_bits: int):
    """Links inside each cell, for rows sorted by cell."""

    def links(cell: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(codes), cell))
        cell, codes = cell[order], codes[order]
        first = link_near(codes, cell, max_bits)
        linked = first != np.arange(len(codes))
        return pa.RecordBatch.from_pydict(
            {"u": pa.array(codes[linked].view(np.int64)), "v": pa.array(codes[first[linked]].view(np.int64))}
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, codes = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cells = np.r_[cells, batch.column("cell").to_numpy()]
            codes = np.r_[codes, batch.column("code").to_numpy().view(np.uint64)]
            if len(cells) >= BATCH_CODES:
                done = np.searchsorted(cells, cells[-1])  # the last cell may go on
                if done:
                    yield links(cells[:done], codes[:done])
                    cells, codes = cells[done:], codes[done:]
        yield links(cells, codes)

    return search


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, tile_codes: int = TILE_CODES) -> DataFrame:
    """Links `u`, `v` that connect the distinct `code`s as all near pairs would."""
    slices = max_bits + 1
    edges = [64 * k // slices for k in range(slices + 1)]
    keys = [
        F.shiftrightunsigned("code", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * slices + k
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    dealt = codes.select("code", F.explode(F.array(*keys)).alias("slice"))
    # One row for each slice and value, so at most (max_bits + 1) * 2^ceil(64 / (max_bits + 1)).
    tiles = dealt.groupBy("slice").agg(F.ceil(F.count(F.lit(1)) / tile_codes).cast("int").alias("tiles"))
    crowded = tiles.where("tiles > 1")
    own = F.pmod(F.xxhash64("code"), F.col("tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("own"))
    placed = (
        dealt.join(F.broadcast(crowded), "slice", "left")
        .withColumn("own", own)
        .select("code", "slice", "own", F.explode(F.when(F.col("tiles") > 1, others).otherwise(F.array(F.lit(0)))).alias("other"))
    )
    pair = [F.least("own", "other"), F.greatest("own", "other")]
    cell = F.when(F.col("own").isNull(), F.col("slice")).otherwise(-F.abs(F.xxhash64("slice", *pair)) - 1)
    # Should two cells ever share a number, they are searched as one, which adds no wrong link.
    cells = placed.select(cell.alias("cell"), "code").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(_search(max_bits), "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates.

    Returns `row`, `doc_id`, `fingerprint` (16 lowercase hex digits),
    `component_id` (the smallest `doc_id` reachable over links, null only if the
    group has none) and `kept`, true for one row of each group: that of the
    smallest `doc_id`, then of the first row.  Null and blank texts have
    fingerprint 0 and are linked like any other; an empty table gives no rows.
    """
    marked = settled(fingerprints(numbered(docs), shingle_words))
    best = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row").alias("at"))).alias("best")
    codes = settled(marked.groupBy("code").agg(best))
    roots = connected_components(near_links(codes.select("code"), max_bits))
    labelled = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").select(
        "code", F.coalesce("root", "code").alias("root"), "best"
    )
    groups = labelled.groupBy("root").agg(F.min("best").alias("group_best"))
    decided = labelled.join(groups, "root").select("code", "group_best")
    return marked.join(decided, "code").select(
        "row",
        "doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("group_best.id").alias("component_id"),
        (F.col("row") == F.col("group_best.at")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns."""
    return keep_rows(docs, near_duplicates(docs, shingle_words, max_bits).where("kept"))
