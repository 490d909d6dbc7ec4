"""A word language model for corpora, scored over whole documents.

Every word is a context with a restaurant of its own in a hierarchical Pitman-Yor
model: its customers are the words seen after it.  All of them share a parent, the
word restaurant, whose base is uniform over the words seen and one unknown word.
The seating is sampled, and each restaurant's probabilities are averaged over samples.

Pairs of words are counted, seated and looked up in parts whose number grows with the
corpus, and move between tasks in packed blocks.  The driver holds a fixed number of
frequent words and pairs, which tasks look up on the spot.  A pair with one rare word is
in the part of that word; the few others with rare words are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.blocks import BLOCK, BLOCK_FIELDS, dealt, one_by_one, pack, taken
from fareway.llm.frames import highest, numbered, often, text_slices
from fareway.llm.pitman_yor import DISCOUNT, STRENGTH, seat, uniform
from fareway.session import fresh_dir

SHARED_WORDS = 200_000
SHARED_PAIRS = 200_000
SLICE_BYTES = 4 << 20
#: Independent samples of the seating, whose probabilities are averaged, and how often each is drawn anew.
CHAINS = 4
SWEEPS = 2
END = b""
#: Stands for the second word where a record is about one word alone.
ALONE = -1
#: Stands for all words that the next sweep doesn't need one by one.
OTHERS = -2
#: Tokens for each part in which pairs are counted, seated and looked up.
PART_TOKENS = 1_000_000
#: Kinds of blocks: pairs, those that are rows of their own, rare words, what texts ask for, and sums by text.
PAIRS, APART, WORDS, ASKED, SUMS = range(5)


def tokens(text: str) -> list[bytes]:
    """Words without ASCII white space, A-Z as a-z, and the end of the text."""
    return [*text.encode().lower().split(), END]


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and kept compressed in the shared work folder."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_words(rows: DataFrame) -> DataFrame:
    """`word` and `uses` in the rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                seen.update(tokens(text))
            yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()), "uses": pa.array(seen.values(), pa.int64())})

    return rows.select("text").mapInArrow(count, "word binary, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


def word_ids(texts: list[str], index: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts as numbers, the word before each, and each text's length.

    Words outside `index` have 62-bit hashes above all numbers in it.  Before a
    text's first word comes an end.
    """
    found, rare = [], []
    for text in texts:
        words = tokens(text)
        ids = np.fromiter(map(index.get, words, repeat(-1)), np.int64, len(words))
        rare += [words[k] for k in np.flatnonzero(ids < 0).tolist()]
        found.append(ids)
    sizes, ids = np.fromiter(map(len, found), np.int64, len(found)), np.concatenate(found)
    if rare:
        named = np.empty(len(rare), dtype=object)
        named[:] = rare
        ids[ids < 0] = (hash_array(named, categorize=False) >> np.uint64(2)).astype(np.int64) | 1 << 62
    return ids, np.r_[index[END], ids[:-1]], sizes


def apart(context: np.ndarray, word: np.ndarray, uses: np.ndarray, shared: int) -> np.ndarray:
    """Which pairs are seated as rows of their own: repeated ones with a rare word.

    The tables of all others follow from what tasks know of frequent words.
    """
    return (np.maximum(context, word) >= shared) & (uses > 1)


def both_rare(context: np.ndarray, word: np.ndarray, uses: np.ndarray, shared: int) -> np.ndarray:
    """Which other pairs are valued as rows of their own, since their words are in different parts."""
    return (np.minimum(context, word) >= shared) & (uses == 1)


def home(context: np.ndarray, word: np.ndarray, shared: int) -> np.ndarray:
    """What decides a pair's part: its rare word (the context, if both are rare), or else the pair."""
    return np.where(context >= shared, context, np.where(word >= shared, word, context << 20 | word))


def summed(context: np.ndarray, word: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs in order, with the sums of their uses."""
    rare = np.maximum(context, word) >= 1 << 20
    near, far = np.flatnonzero(~rare), np.flatnonzero(rare)
    order = np.r_[near[np.argsort(context[near] << 20 | word[near])], far[np.lexsort((word[far], context[far]))]]
    context, word = context[order], word[order]
    first = np.flatnonzero(np.r_[True, (context[1:] != context[:-1]) | (word[1:] != word[:-1])][: len(order)])
    return context[first], word[first], np.add.reduceat(uses[order], first) if len(first) else uses


def count_pairs(rows: DataFrame, index: dict[bytes, int], parts: int) -> DataFrame:
    """Blocks of `context`, `word` and how often the word follows the context, each pair once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            ids, before, _ = word_ids(batch.column("text").to_pylist(), index)
            context, word, uses = summed(before, ids, np.ones(len(ids), np.int64))
            yield from dealt(parts, home(context, word, len(index)), PAIRS, context, word, uses)

    def merge(blocks: pa.Table) -> pa.Table:
        found = np.stack(summed(*taken(blocks, PAIRS, 3)))
        return pa.table({"part": blocks["part"][:1], "kind": [PAIRS], "length": [found.shape[1]], "packed": [pack(found)]})

    return rows.select("text").mapInArrow(count, BLOCK).groupBy("part").applyInArrow(merge, BLOCK)


def pair_rows(pairs: DataFrame, chosen: Callable[..., np.ndarray]) -> DataFrame:
    """The chosen pairs of the blocks as rows of `context`, `word` and `uses`."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in one_by_one(batches):
            found = taken(block, PAIRS, 3)
            found = found[:, chosen(*found)]
            yield from pa.table(dict(zip(("context", "word", "uses"), found))).to_batches(max_chunksize=1 << 16)

    return pairs.mapInArrow(unfold, "context long, word long, uses long")


def drawn(sweep: int, spare: np.ndarray, parent: np.ndarray) -> Callable[..., np.ndarray]:
    """The tables of pairs at a sweep, a row for each chain; before the first sweep, each pair has one.

    `spare` and `parent` hold the frequent words' values for each chain, so
    repeated pairs must be of frequent words.
    """

    def tables(context: np.ndarray, word: np.ndarray, uses: np.ndarray) -> np.ndarray:
        found = np.ones((CHAINS, len(uses)), np.int64)
        several = np.flatnonzero(uses > 1)
        context, word, uses = context[several], word[several], uses[several]
        if sweep >= 0:
            draws = [uniform(sweep, k, context, word) for k in range(CHAINS)]
            found[:, several] = seat(np.tile(uses, CHAINS), (spare[:, context] * parent[:, word]).ravel(), np.concatenate(draws)).reshape(CHAINS, -1)
        return found

    return tables


def each(name: str) -> list[str]:
    """The columns that hold a value for each chain of samples."""
    return [f"{name}{k}" for k in range(CHAINS)]


def mean(name: str) -> Column:
    return sum(map(F.col, each(name)), F.lit(0.0)) / CHAINS


def roles(parts: int, shared: int, kind: int, context: np.ndarray, word: np.ndarray, uses: np.ndarray, tables: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of what pairs add to each word: its uses, its customers in the word restaurant and its tables as a context."""
    both = np.r_[context, word]
    rare = both >= shared
    names, places = np.unique(both[rare], return_inverse=True)
    both[rare] = shared + places
    ids = np.r_[np.arange(shared), names]
    context, word = np.split(both, 2)
    sums = [np.bincount(word, uses, len(ids)), *(np.bincount(side, t, len(ids)) for side in (word, context) for t in tables)]
    met = np.flatnonzero(np.bincount(both, minlength=len(ids)))
    yield from dealt(parts, ids[met], kind, ids[met], *(x[met].astype(np.int64) for x in sums))


def word_level(pairs: DataFrame, several: DataFrame, tables_of: Callable[..., np.ndarray], sweep: int, types: int, parts: int, shared: int) -> tuple[DataFrame, float]:
    """Each known word in the word restaurant and as a context, and an unknown word's probability.

    `several` has the tables of the pairs that are rows of their own; those of all
    other `pairs` are given by `tables_of`.  The word restaurant is seated anew.  Before
    the last sweep, rare words that no row of its own needs are left out.  The
    result has `id`, `uses`, `asked` (whether rows of their own need the word) and for each
    chain `parent` (the word's probability in the word restaurant) and `spare` (the
    weight its own restaurant gives to the parent).
    """
    tables, customers, opened = each("tables"), each("customers"), each("opened")
    opening, width = (STRENGTH + DISCOUNT * types) / (types + 1), 2 + 2 * CHAINS

    def add_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in one_by_one(batches):
            found = taken(block, PAIRS, 3)
            here = ~apart(*found, shared)
            seated = np.zeros((CHAINS, len(here)), np.int64)
            seated[:, here] = tables_of(*found[:, here])
            yield from roles(parts, shared, PAIRS, *found, seated)
            if sweep == SWEEPS:
                names = np.unique(found[:2, both_rare(*found, shared)])
                yield from dealt(parts, names, APART, names, *np.zeros((width - 1, len(names)), np.int64))

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, *seated = (batch.column(c).to_numpy() for c in ("context", "word", *tables))
            yield from roles(parts, shared, APART, context, word, np.zeros(len(word), np.int64), np.stack(seated))

    def merge(blocks: pa.Table) -> pa.Table:
        rows = taken(blocks, APART, width)
        found = np.concatenate([taken(blocks, PAIRS, width), rows], axis=1)
        ids, places = np.unique(found[0], return_inverse=True)
        sums = {c: np.bincount(places, x).astype(np.int64) for c, x in zip(("uses", *customers, *opened), found[1:])}
        draws = np.concatenate([uniform(sweep, k, ids) for k in range(CHAINS)])
        seated = seat(np.concatenate([sums[c] for c in customers]), np.array(opening), draws).reshape(CHAINS, -1)
        found = pa.table({"id": ids, "asked": np.isin(ids, rows[0])} | sums | dict(zip(tables, seated)))
        if sweep == SWEEPS:
            return found
        needed = pc.or_(found["asked"], pc.less(found["id"], shared))
        others = found.filter(pc.invert(needed))
        rest = {c: [pc.sum(others[c]).as_py() or 0] for c in found.column_names[2:]}
        return pa.concat_tables([found.filter(needed), pa.table({"id": [OTHERS], "asked": [False]} | rest)])

    blocks = pairs.mapInArrow(add_pairs, BLOCK).unionByName(several.mapInArrow(add_rows, BLOCK))
    kinds = ", ".join(f"{c} long" for c in ("uses", *customers, *opened, *tables))
    found = stored(blocks.groupBy("part").applyInArrow(merge, f"id long, asked boolean, {kinds}"), "words")
    sums = found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in customers + tables)).first()
    seated, unknown = sums[:CHAINS], [(STRENGTH + DISCOUNT * t) / (types + 1) for t in sums[CHAINS:]]
    parents = [
        ((F.col(c) - DISCOUNT * F.col(t) + u) / (STRENGTH + n)).alias(p)
        for c, t, u, n, p in zip(customers, tables, unknown, seated, each("parent"))
    ]
    spares = [(STRENGTH + DISCOUNT * F.col(o)).alias(s) for o, s in zip(opened, each("spare"))]
    return found.where(F.col("id") != OTHERS).select("id", "uses", "asked", *parents, *spares), sum(u / (STRENGTH + n) for u, n in zip(unknown, seated)) / CHAINS


def by_word(level: DataFrame, shared: int, names: list[str]) -> np.ndarray:
    """The values of the frequent words, a row for each name."""
    found = level.where(F.col("id") < shared).select("id", *names).toPandas()
    values = np.zeros((len(names), shared))
    values[:, found["id"].to_numpy(np.int64)] = found[names].to_numpy(float).T
    return values


def with_values(pairs: DataFrame, level: DataFrame, spare: list[str], parent: list[str]) -> DataFrame:
    """Adds the `spare` values of each pair's context and the `parent` values of its word.

    The values of frequent words are broadcast, so only rare ones are shuffled.
    """
    for side, names in (("context", spare), ("word", parent)):
        values = level.select(F.col("id").alias(side), *names)
        shared = F.col(side) < SHARED_WORDS + 1
        pairs = pairs.where(shared).join(F.broadcast(values.where(shared)), side).unionByName(pairs.where(~shared).join(values.where(~shared), side))
    return pairs


def with_backing(pairs: DataFrame, level: DataFrame) -> DataFrame:
    """Adds `backing`, the weight of a new table for each pair's word in its context."""
    return with_values(pairs, level, ["spare"], ["parent"]).withColumn("backing", F.col("spare") * F.col("parent")).drop("spare", "parent")


def seat_pairs(pairs: DataFrame, level: DataFrame, sweep: int) -> DataFrame:
    """Pairs with the `tables` of their word in the restaurant of their context, drawn anew for each chain."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, uses = (batch.column(c).to_numpy() for c in ("context", "word", "uses"))
            found = {"context": context, "word": word, "uses": uses}
            for k, name in enumerate(each("tables")):
                backing = batch.column(f"spare{k}").to_numpy() * batch.column(f"parent{k}").to_numpy()
                found[name] = seat(uses, backing, uniform(sweep, k, context, word))
            yield pa.RecordBatch.from_pydict({c: pa.array(v) for c, v in found.items()})

    valued = with_values(pairs.select("context", "word", "uses"), level, each("spare"), each("parent"))
    return valued.mapInArrow(add, ", ".join(f"{c} long" for c in ("context", "word", "uses", *each("tables"))))


def score_texts(docs: DataFrame, training: Column | None = None) -> DataFrame:
    """log10 probabilities of every whole text under two models of the corpus.

    Learns from the rows for which `training` holds (all by default).  Returns
    `row`, `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (word frequencies with 0.1 added) and `score` (the
    hierarchical model).  Perplexity is `pow(10, -score / n_tokens)`.  A null or
    empty text is its end alone; an empty table gives no rows.
    """
    taught = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    rows = numbered(docs)
    lessons = rows.withColumn("taught", taught).where("taught")
    words = stored(count_words(lessons).withColumn("place", F.monotonically_increasing_id()), "counts")
    total, types = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    frequent = highest(words, often("uses"), SHARED_WORDS).select("place", "word").toPandas().sort_values("place")["word"]
    index = {END: 0}
    for word in frequent:
        index.setdefault(bytes(word), len(index))

    # Every pair starts with one table.  They are then drawn anew in turn with the word restaurants;
    # a word seen once after another keeps its one table.
    size = len(index)
    parts = total // PART_TOKENS + 1
    pairs = stored(count_pairs(lessons, index, parts), "pairs")
    alone = stored(pair_rows(pairs, lambda *pair: apart(*pair, size)), "apart")
    several = alone.select("*", *(F.lit(1).cast("long").alias(t) for t in each("tables")))
    tables_of = drawn(-1, np.empty(0), np.empty(0))
    for sweep in range(SWEEPS):
        level, _ = word_level(pairs, several, tables_of, sweep, types, parts, size)
        several = stored(seat_pairs(alone, level.where("asked"), sweep), "seated")
        tables_of = drawn(sweep, *np.split(by_word(level, size, each("spare") + each("parent")), 2))
    level, unknown = word_level(pairs, several, tables_of, SWEEPS, types, parts, size)
    level = level.select("id", "uses", "asked", mean("parent").alias("parent"), mean("spare").alias("spare"))

    # A text's score is what each word has as a context and in the word restaurant, and what each pair seen adds.
    uses, parent, spare = by_word(level, size, ["uses", "parent", "spare"])
    smooth = total + 0.1 * (types + 1)
    unknown_base, unknown_score = float(np.log10(0.1 / smooth)), float(np.log10(unknown))

    def word_scores(uses: np.ndarray, parent: np.ndarray, spare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.log10((uses + 0.1) / smooth), np.log10(spare / (STRENGTH + uses) * parent)

    def gain(context: np.ndarray, word: np.ndarray, uses: np.ndarray, backing: np.ndarray) -> np.ndarray:
        return np.log10(1 + (uses - DISCOUNT * tables_of(context, word, uses).mean(axis=0)) / backing)

    seen, bases, scores = np.zeros(size + 1, np.int64), np.zeros(size + 1), np.zeros(size + 1)
    if total:
        seen[:size] = 1
        bases[:size], scores[:size] = word_scores(uses, parent, spare)
    else:  # without training rows, not even the end is known
        bases[0], scores[0] = unknown_base, unknown_score

    def add_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, uses = (c.to_numpy() for c in batch.columns)
            yield pa.RecordBatch.from_pydict({"pair": context << 20 | word, "gain": gain(context, word, uses, spare[context] * parent[word])})

    repeated = pair_rows(pairs, lambda context, word, uses: (np.maximum(context, word) < size) & (uses > 1))
    gains = highest(repeated, often("uses"), SHARED_PAIRS).mapInArrow(add_gain, "pair long, gain double").toPandas().sort_values("pair")
    keys, added = np.r_[gains["pair"].to_numpy(np.int64), np.int64(1 << 62)], np.r_[gains["gain"].to_numpy(float), 0.0]

    def looked_up(ids: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair is among the frequent ones, and whether it is one."""
        both = np.maximum(ids, before) < size
        pair = np.where(both, before << 20 | ids, -1)
        place = np.searchsorted(keys, pair)
        return place, keys[place] == pair

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is known of each text on the spot, and the pairs that must be looked up elsewhere."""
        for batch in text_slices(batches, SLICE_BYTES):
            ids, before, sizes = word_ids(batch.column("text").to_pylist(), index)
            rows = batch.column("row").to_numpy()
            place, found = looked_up(ids, before)
            starts, own = np.cumsum(sizes) - sizes, np.minimum(ids, size)
            sums = (np.add.reduceat(x, starts).astype(float) for x in (seen[own], bases[own], scores[own] + np.where(found, added[place], 0.0)))
            yield from dealt(parts, rows, SUMS, rows, sizes.astype(float), *sums)
            # A rare word after a frequent one is in the part of their pair, which looks it up as well.
            row, pair, alone = np.repeat(rows, sizes), ~found, np.minimum(ids, before) >= size
            context, word = np.r_[before[pair], ids[alone]], np.r_[ids[pair], np.full(alone.sum(), ALONE)]
            yield from dealt(parts, home(context, word, size), ASKED, np.r_[row[pair], row[alone]], context, word)

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *values = (batch.column(c).to_numpy() for c in ("id", "uses", "parent", "spare"))
            yield from dealt(parts, ids, WORDS, ids, *values)

    def send_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, gained = (batch.column(c).to_numpy() for c in ("context", "word", "gain"))
            yield from dealt(parts, home(context, word, size), APART, context, word, gained)

    def answer(blocks: pa.Table) -> pa.Table:
        """Sums by row of what the pairs and rare words of a part add."""
        ids, rare_uses, *rare_values = taken(blocks, WORDS, 4)
        rare_parent, rare_spare = (x.view(float) for x in rare_values)
        order = np.argsort(ids)

        def value(of: np.ndarray, frequent: np.ndarray, rare: np.ndarray) -> np.ndarray:
            found, far = frequent[np.minimum(of, size - 1)], of >= size
            found[far] = rare[order[np.searchsorted(ids, of[far], sorter=order)]]
            return found

        pair = taken(blocks, PAIRS, 3)
        context, word, uses = pair[:, ~apart(*pair, size) & ~both_rare(*pair, size)]
        gained = gain(context, word, uses, value(context, spare, rare_spare) * value(word, parent, rare_parent))
        far_context, far_word, far_gain = taken(blocks, APART, 3)
        base, score = word_scores(rare_uses, rare_parent, rare_spare)
        others = np.zeros(len(context) + len(far_context))
        values = pa.table({
            "context": np.r_[context, far_context, ids],
            "word": np.r_[word, far_word, np.full(len(ids), ALONE)],
            "known": np.r_[others, np.ones(len(ids))],
            "base": np.r_[others, base],
            "score": np.r_[gained, far_gain.view(float), score],
        })
        row, context, word = taken(blocks, ASKED, 3)
        new = (context < size) & (word >= size)
        asked = pa.table({"row": np.r_[row, row[new]], "context": np.r_[context, word[new]], "word": np.r_[word, np.full(new.sum(), ALONE)]})
        found = asked.join(values, ["context", "word"], join_type="left outer", use_threads=False)
        new = pc.equal(found["word"], ALONE)
        missing = {"known": 0.0, "base": pc.if_else(new, unknown_base, 0.0), "score": pc.if_else(new, unknown_score, 0.0)}
        known, sums = [pc.coalesce(found[c], x).to_numpy() for c, x in missing.items()], taken(blocks, SUMS, 5)
        rows, places = np.unique(np.r_[found["row"].to_numpy(), sums[0]], return_inverse=True)
        columns = zip([np.zeros(len(found)), *known], sums[1:].view(float))
        return pa.Table.from_batches(dealt(parts, rows, SUMS, rows, *(np.bincount(places, np.concatenate(c)) for c in columns)), pa.schema(BLOCK_FIELDS))

    def add_answers(blocks: pa.Table) -> pa.Table:
        found = taken(blocks, SUMS, 5)
        rows, places = np.unique(found[0], return_inverse=True)
        return pa.table({"row": rows} | {c: np.bincount(places, x) for c, x in zip(("n_tokens", "known", "base", "score"), found[1:].view(float))})

    once = pair_rows(pairs, lambda *pair: both_rare(*pair, size)).withColumn("tables", F.lit(1.0))
    valued = with_backing(several.select("context", "word", "uses", mean("tables").alias("tables")).unionByName(once), level.where("asked"))
    far_gains = valued.select("context", "word", F.log10(1 + (F.col("uses") - DISCOUNT * F.col("tables")) / F.col("backing")).alias("gain"))
    blocks = (
        rows.select("row", "text").mapInArrow(ask, BLOCK)
        .unionByName(pairs)
        .unionByName(level.where(F.col("id") >= size).select("id", "uses", "parent", "spare").mapInArrow(send_words, BLOCK))
        .unionByName(far_gains.mapInArrow(send_gains, BLOCK))
    )
    answers = blocks.groupBy("part").applyInArrow(answer, BLOCK)
    sums = answers.groupBy("part").applyInArrow(add_answers, "row long, n_tokens double, known double, base double, score double")
    return rows.select("row", "doc_id").join(sums, "row").select(
        "row",
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
