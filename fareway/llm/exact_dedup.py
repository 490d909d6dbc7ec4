"""Exact deduplication by naming blocks of text.

Texts are compared without their white space.  Each is cut into blocks of a
fixed number of code points.  Sorting the blocks gives every distinct block an
integer name: the smallest place at which it occurs.  Adjacent names are then
paired and the pairs named in the same way, until each text has one name.  Two
texts of as many blocks have the same name exactly if they are equal, because
names come from comparing content and never from a digest alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.frames import keep_rows, numbered, settled

BLOCK_CHARS = 8192
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def name_content(places: DataFrame, content: list[str]) -> DataFrame:
    """`places` with `name`, the smallest `place` with the same (non-null) content.

    Content that occurs once is its own name, so only repeated content is
    joined back; the aggregate combines copies before the shuffle, and the join
    can split a content that a large part of all rows share.
    """
    repeated = (
        places.groupBy(*content)
        .agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("uses"))
        .where("uses > 1")
        .drop("uses")
    )
    keys = [f"same_{c}" for c in content]
    for c, key in zip(content, keys, strict=True):
        repeated = repeated.withColumnRenamed(c, key)
    same = [F.col(c) == F.col(key) for c, key in zip(content, keys, strict=True)]
    return (
        places.join(repeated, same, "left")
        .withColumn("name", F.coalesce("first_place", "place"))
        .drop("first_place", *keys, *content)
    )


def name_blocks(rows: DataFrame, block_chars: int) -> DataFrame:
    """One row per block: `row`, `at` (from 0), `name`, and the document's facts."""
    bare = F.regexp_replace("text", WHITE_SPACE, "")
    texts = rows.select("row", "doc_id", F.length("text").cast("long").alias("n_chars"), bare.alias("bare"))
    blocks = F.greatest(F.ceil(F.length("bare") / block_chars), F.lit(1)).cast("int")
    cut = texts.withColumn("blocks", blocks).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("at")
    )
    block = F.when(F.col("blocks") == 1, F.col("bare")).otherwise(
        F.substring("bare", F.col("at") * block_chars + 1, F.lit(block_chars))
    )
    first = F.col("at") == 0
    places = cut.select(
        "row",
        "at",
        "blocks",
        F.when(first, F.col("doc_id")).alias("doc_id"),
        F.when(first, F.col("n_chars")).alias("n_chars"),
        F.when(first, F.unhex(F.sha2("bare", 256))).alias("digest"),
        F.monotonically_increasing_id().alias("place"),
        block.alias("block"),
    ).withColumn("mark", F.xxhash64("block"))
    return name_content(places, ["mark", "block"])


def name_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: `row`, `doc_id`, `n_chars`, `digest`, `blocks`, `name`.

    Documents are equal but for white space exactly if `blocks` and `name` are.
    """
    named = settled(name_blocks(numbered(docs), block_chars))
    facts = named.where("at = 0").select("row", "doc_id", "n_chars", "digest", "blocks", "name")
    most = named.agg(F.max("blocks")).first()[0] or 1
    if most == 1:
        return facts
    level = named.where("blocks > 1").select("row", "at", "place", "name")
    while most > 1:
        half = F.floor(F.col("at") / 2).cast("int")
        left = F.col("at") % 2 == 0
        pairs = level.groupBy("row", half.alias("at")).agg(
            F.max(F.when(left, F.col("place"))).alias("place"),
            F.max(F.when(left, F.col("name"))).alias("left_name"),
            F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(-1)).alias("right_name"),
        )
        level = settled(name_content(pairs, ["left_name", "right_name"]))
        most = (most + 1) // 2
    joined = level.select("row", F.col("name").alias("last_name"))
    return facts.join(joined, "row", "left").select(
        "row", "doc_id", "n_chars", "digest", "blocks", F.coalesce("last_name", "name").alias("name")
    )


def find_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For each document the copy that stays.

    Of equal texts (white space aside) the one with the most code points stays,
    then the smallest `doc_id` (null last), then the first row.  Returns `row`,
    `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`; exactly one row
    of a group is kept, also where whole rows repeat.  A null text counts as
    empty, empty and blank texts are equal, and an empty table gives no rows.
    """
    named = settled(name_texts(docs, block_chars))
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row").alias("at"))
    groups = named.groupBy("blocks", "name").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select(
        "row",
        "doc_id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.at")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that stay, with all their columns."""
    return keep_rows(docs, find_copies(docs, block_chars).where("kept"))
