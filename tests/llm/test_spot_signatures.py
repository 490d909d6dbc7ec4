"""Signatures, likeness and the search for similar documents against plain Python.

All texts are made up for the tests.
"""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from fareway.llm.spot_signatures import ANCHORS, COMMON, STRETCH_WORDS, find_similar, likeness, signatures

NOUNS = [f"{a}{b}" for a in ("stone", "river", "wool", "salt", "lamp") for b in ("", "mill", "yard", "path")]


def plain_signatures(text: str | None) -> frozenset[str]:
    """Each anchor with the next two words that aren't common, and pairs of words in long stretches."""
    line = ["^", *re.sub(r"[\W_]+", " ", (text or "").lower()).split()]
    common, anchors = {*ANCHORS, *COMMON}, set(ANCHORS)
    content = [k for k, w in enumerate(line) if k and w not in common]
    spots, runs = set(), set()
    for k, word in enumerate(line):
        behind = [c for c in content if c > k][:2]
        if (word in anchors or k == 0) and len(behind) == 2:
            spots.add(" ".join([word, *(line[c] for c in behind)]))
            runs.add((word, behind[0]))
    stretches, start = [], 0
    for k, word in enumerate([*line, ANCHORS[0]]):
        if word in anchors:
            stretches.append(line[start:k])
            start = k + 1
    if len(runs) > 1:
        stretches = [s for s in stretches if len(s) >= STRETCH_WORDS]
    else:
        stretches = [line]
    spots |= {f"{a} {b}" for s in stretches for a, b in zip(s, s[1:])}
    return frozenset(spots or {" ".join(line)})


def made_up_texts(seed: int, many: int) -> list[str | None]:
    """Random texts with common words, each third one a light edit of an earlier one."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " . ", "Stone", "the", "the of and", "the stone", "of the river, and the WOOL"]
    while len(texts) < many:
        if len(texts) % 3 == 0:
            words = (texts[draw.randrange(8, len(texts))] if len(texts) > 8 else "salt").split()
            words[draw.randrange(len(words))] = draw.choice(NOUNS)
        else:
            often = draw.choice([0.0, 0.02, 0.4, 0.7])
            words = [draw.choice([*ANCHORS, *COMMON]) if draw.random() < often else draw.choice(NOUNS) for _ in range(draw.randrange(1, 150))]
        texts.append(" ".join(words))
    return texts


def alike(a: frozenset[str], b: frozenset[str]) -> float:
    return len(a & b) / len(a | b)


def as_table(spark, texts, first=0):
    return spark.createDataFrame([(first + k, t) for k, t in enumerate(texts)], "doc_id long, text string")


def test_signatures_and_likeness_match_plain_python(spark):
    texts = made_up_texts(1, 240)
    pairs = spark.createDataFrame([(k, t, texts[k - 3]) for k, t in enumerate(texts)], "k long, a string, b string").fillna("", ["a", "b"])
    found = pairs.select("k", signatures(F.col("a")).alias("a"), signatures(F.col("b")).alias("b")).select("k", F.size("a").alias("n"), likeness(F.col("a"), F.col("b")).alias("alike"))
    for row in found.collect():
        own, other = plain_signatures(texts[row.k]), plain_signatures(texts[row.k - 3])
        assert row.n == len(own), texts[row.k]
        assert row.alike == pytest.approx(alike(own, other)), texts[row.k]


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_search_finds_what_all_pairs_find(spark, least):
    texts = made_up_texts(2, 300)
    texts += texts[:40]  # exact copies, null and empty texts among them
    asked = list(range(0, len(texts), 4))
    sets = [plain_signatures(t) for t in texts]
    wanted = {(a, b): alike(sets[a], sets[b]) for a in asked for b in range(len(texts)) if alike(sets[a], sets[b]) >= least}
    docs = as_table(spark, texts)
    rows = find_similar(docs, docs.where("doc_id % 4 = 0"), least).collect()
    assert len(rows) == len(wanted)
    assert {(r.asked_id, r.doc_id): r.likeness for r in rows} == pytest.approx(wanted)


def test_search_in_empty_tables(spark):
    docs = as_table(spark, ["the stone mill"])
    assert find_similar(docs.limit(0), docs).count() == find_similar(docs, docs.limit(0)).count() == 0


def test_long_runs_of_common_words_take_time_in_proportion(spark):
    docs = as_table(spark, ["the " * 1_000_000, "the " * 500_000 + "stone mill"])
    began = time.time()
    assert {r.n for r in docs.select(F.size(signatures(F.col("text"))).alias("n")).collect()} <= {1, 2, 3}
    assert time.time() - began < 60
