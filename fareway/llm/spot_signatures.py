"""Document fingerprints from spot signatures, in Spark's own expressions.

Anchors are very common words.  Each one, with the next content words behind it
(other common words are passed over), forms a signature; the start of a text is
an anchor too.  In long stretches without anchors, such as tables, lists or other
languages, every two neighbouring words form one.  A fingerprint is the set of a
text's signatures.

Two sets can only be as alike as their sizes are, and alike sets share one of the
rarest signatures of either.  A search for similar documents therefore joins on
rare signatures within neighbouring partitions by size, and compares only what
these leave.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.frames import numbered, settled

#: Words that begin a signature: English, German, French and Spanish.
ANCHORS = "the of and is der die und ist de la le et que el".split()
#: Further common words, passed over between content words.
COMMON = (
    "a an in to it for on was as with be by are this that at or not from "
    "das von mit ein eine nicht auch sich zu den dem für im "
    "les des en un une du est dans pour sur pas par au "
    "los las del y es por con no para su se una lo"
).split()
CHAIN_WORDS = 2
#: So many words without an anchor are a stretch of their own.
STRETCH_WORDS = 30
LEAST_LIKENESS = 0.8
START = "^"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, chain_words: int = CHAIN_WORDS) -> Column:
    """The sorted set of a text's signatures as 32-bit hashes.

    A text with no anchor but its start is one stretch, however short.  A text too
    short for any has one signature, of all its words, so that equal texts are
    always alike and empty texts are alike among themselves.
    """
    anchor = "|".join([r"\^", *ANCHORS])
    common = rf"(?: (?:{'|'.join(ANCHORS + COMMON)})(?= ))*+"
    # A run of common words from its first anchor on, with the chain behind it.  The run is passed
    # over as a whole, also where no chain follows, so that its length doesn't count twice.
    run = rf"(?:{anchor})(?= ){common}"
    chained = rf" (?=({run}(?: [^ ]++(?:{common} [^ ]++){{{chain_words - 1}}})?)){run}"
    words = F.concat(F.lit(f" {START} "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    skipped = rf" (?:{'|'.join(ANCHORS + COMMON)})(?= )"
    anchors = F.array(*map(F.lit, [START, *ANCHORS]))

    def named(found: Column) -> Column:
        """A signature for each anchor of a run: the anchor and the content words behind the run."""
        begins = F.regexp_extract(F.concat(found, F.lit(" ")), rf"^{run}", 0)
        chain = F.regexp_replace(F.substr(found, F.length(begins) + 1), skipped, "")
        several = F.array_intersect(F.split(begins, " "), anchors)
        hashes = F.transform(several, lambda a: F.hash(F.concat(a, chain)))
        return F.when(F.length(begins) < F.length(found), hashes).otherwise(F.array().cast("array<int>"))

    def spots(line: Column) -> Column:
        return F.flatten(F.transform(F.regexp_extract_all(line, F.lit(chained), F.lit(1)), named))

    def pairs(line: Column, found: Column) -> Column:
        between = F.split(line, rf" (?:{'|'.join(ANCHORS)})(?= )")
        long = F.filter(between, lambda s: (F.length(s) >= 2 * STRETCH_WORDS) & s.rlike(rf"^(?: [^ ]++){{{STRETCH_WORDS}}}"))
        stretches = F.when(F.size(found) > 1, long).otherwise(F.array(line))
        return F.flatten(F.transform(stretches, lambda s: F.transform(F.regexp_extract_all(s, F.lit(" (?=([^ ]++ [^ ]++))"), F.lit(1)), lambda p: F.hash(p))))

    def whole(line: Column) -> Column:
        found = _once(spots(line), lambda s: F.concat(s, pairs(line, s)))
        return _once(found, lambda f: F.when(F.size(f) > 0, F.array_sort(F.array_distinct(f))).otherwise(F.array(F.hash(line))))

    return _once(F.regexp_replace(words, "  +", " "), whole)


def fingerprint(found: Column) -> Column:
    """A signature set as text: eight hex digits for each signature."""
    return F.array_join(F.transform(found, lambda s: F.right(F.lpad(F.hex(s.cast("long")), 16, "0"), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _block(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted `bounds` are below a value, looked up in two steps."""
    step = max(int(len(bounds) ** 0.5), 1)
    below = F.size(F.filter(F.lit(bounds[step - 1 :: step] or [bounds[-1]]), lambda b: b < value))
    rest = F.slice(F.lit(bounds), below * step + 1, F.lit(step))
    return below * step + F.size(F.filter(rest, lambda b: b < value))


def with_next(docs: DataFrame, order: str, carried: list[str]) -> DataFrame:
    """Adds `next`, the `carried` columns of the row that follows in descending `order`.

    After the last row comes the first.  Rows are dealt into ranges of `order`
    (a long, not null) with about as many rows each, and the first row of the
    range below goes to both, so no range has to hold the whole table.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [k / ranges for k in range(1, ranges)] or [0.5]
    found = docs.agg(F.percentile_approx(order, quantiles, 10 * ranges).alias("q"), F.max(order).alias("top")).first()
    if found.top is None:
        return docs.withColumn("next", F.struct(*carried))
    bounds = sorted({*found.q, found.top})
    own = _block(F.col(order), bounds)
    last = F.col(order) == bounds[-1]
    ends = F.array_contains(F.lit(bounds), F.col(order))
    home = F.struct(own.alias("range"), F.lit(False).alias("extra"))
    above = F.struct(F.when(last, 0).otherwise(own + 1).alias("range"), F.lit(True).alias("extra"))
    dealt = docs.select("*", F.explode(F.when(ends, F.array(home, above)).otherwise(F.array(home))).alias("place"))
    down = Window.partitionBy("place.range").orderBy("place.extra", F.desc(order), "row")
    return dealt.withColumn("next", F.lead(F.struct(*carried)).over(down)).where("NOT place.extra").drop("place")


def edit_texts(docs: DataFrame) -> DataFrame:
    """Each document, its edited text and the fingerprints of both.

    The edited text ends in the beginning of the next document (by descending
    `doc_id`, null last) instead of its own last third.  Returns `row`, `doc_id`,
    `n_chars`, `edited`, `found`, `edited_found` and `next_found`, the last three
    as signature sets.  Null texts count as empty; a table of one row is its own
    next document; an empty table gives no rows.
    """
    smallest = -(1 << 63)
    texts = numbered(docs).select(
        "*", F.coalesce("doc_id", F.lit(smallest)).alias("at"), signatures(F.col("text")).alias("found")
    )
    paired = with_next(texts, "at", ["text", "found"])
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next.text", F.lit(1), cut))
    texts = paired.select("row", "doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "found", F.col("next.found").alias("next_found"))
    return texts.withColumn("edited_found", signatures(F.col("edited")))


def find_similar(docs: DataFrame, asked: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """All documents whose signature sets are at least `least` (above 0) like those of `asked`.

    Both tables have `doc_id` and `text`.  Returns `asked_row`, `asked_id`, `row`,
    `doc_id` and `likeness`, one row per pair; `row` and `asked_row` tell repeated
    and null ids apart.  Null texts count as empty and are alike among themselves;
    an empty table on either side gives no rows.

    A set that is like another holds at least the share `least` of it, so of the
    other's signatures, rarest first, one of the leading `1 - least` must be in it.
    Equal sets are searched for once.  Sizes fall into partitions a factor `1 / least`
    wide, and only neighbouring ones are joined.
    """

    def sets(df: DataFrame) -> DataFrame:
        return numbered(df).select("row", "doc_id", signatures(F.col("text")).alias("found")).withColumn("set", F.xxhash64("found"))

    def distinct(members: DataFrame) -> DataFrame:
        """One row per set with the partition of its size."""
        width = F.floor(F.log(F.size("found")) / -math.log(least)) if least < 1 else F.size("found")
        return members.groupBy("set").agg(F.first("found").alias("found")).withColumn("part", width.cast("long"))

    corpus, queries = settled(sets(docs)), settled(sets(asked))
    known, wanted = distinct(corpus), distinct(queries)
    spread = known.select("set", "part", F.explode("found").alias("signature"))
    sought = wanted.select("set", "part", F.size("found").alias("n"), F.explode("found").alias("signature"))
    uses = spread.join(sought.select("signature").distinct(), "signature", "left_semi").groupBy("signature").count()
    rarest = Window.partitionBy("set").orderBy(F.coalesce("count", F.lit(0)), "signature")
    # The small amount keeps a product such as 0.8 * 10 from being rounded up past a whole number.
    leading = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
    keys = sought.join(uses, "signature", "left").withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= leading)
    keys = keys.select(F.col("set").alias("asked_set"), "signature", F.explode(F.array(*(F.col("part") + k for k in (-1, 0, 1)))).alias("part"))
    pairs = spread.join(keys, ["signature", "part"]).select("asked_set", "set").distinct()

    compared = pairs.join(known.select("set", "found"), "set").join(wanted.select(F.col("set").alias("asked_set"), F.col("found").alias("asked_found")), "asked_set")
    smaller, larger = F.least(F.size("found"), F.size("asked_found")), F.greatest(F.size("found"), F.size("asked_found"))
    alike = compared.where(smaller >= larger * least - 1e-9).select("asked_set", "set", likeness(F.col("found"), F.col("asked_found")).alias("likeness")).where(F.col("likeness") >= least)
    named = queries.select(F.col("row").alias("asked_row"), F.col("doc_id").alias("asked_id"), F.col("set").alias("asked_set"))
    return alike.join(named, "asked_set").join(corpus.select("row", "doc_id", "set"), "set").select("asked_row", "asked_id", "row", "doc_id", "likeness")
