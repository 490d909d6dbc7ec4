"""Ranked search against scores worked out document by document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fareway.llm import lexical_search
from fareway.llm.lexical_search import PostingLists, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
TEXTS = [
    None,
    "",
    "-- !",
    "The stone bridge",
    "the stone bridge",
    "the STONE bridge",
    "stone stone stone ÉTÉ",
    "wool " * 500 + "stone",
    *(f"the town {n} sells wool" for n in range(40)),
    "Éa naïve stone_bridge 12",
]
ITEMS = ["Stone bridge, stone", "wool the town 7", "Éa ÉTÉ", None, "", "nowhere", "wool the town 7"]


def plain_search(docs, items, most):
    terms = [Counter(TERM.findall((text or "").translate(LOWER))) for _, text in docs]
    sizes = [sum(t.values()) for t in terms]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for found in terms for t in found)
    rows = []
    for item, text in items:
        scored = []
        for (doc, _), found, size in zip(docs, terms, sizes):
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if found[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    damping = 100 - 75 + 75 * size * n_docs // n_terms
                    score += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * damping))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 40])
def test_search_matches_plain_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    docs = [(None if n == 3 else n, text) for n, text in enumerate([*TEXTS, *TEXTS[:12]])]
    items = list(enumerate(ITEMS[:-1])) + [(None, ITEMS[-1])]
    frames = (spark.createDataFrame(rows, schema) for rows, schema in ((docs, "doc_id long, text string"), (items, "item_id long, text string")))
    found = search_documents(*frames, most=5).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(docs, items, 5)


def test_many_queries_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 20)
    docs, items = list(enumerate(TEXTS)), list(enumerate(ITEMS))
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, 10)


def test_no_rows_from_empty_tables(spark):
    docs = spark.createDataFrame([(1, "stone")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "stone")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).collect() == search_documents(docs, items.limit(0)).collect() == []


def test_first_of_equal_documents_win_without_scoring_all():
    n = 2000
    lists = PostingLists(np.zeros(n, np.int64), np.arange(n), np.full(n, 7), 1, n)
    docs, scores = lists.search(np.array([0]), np.array([1]), 3)
    assert docs.tolist() == [0, 1, 2] and set(scores.tolist()) == {7}


def test_ranges_name_their_first_highest_score():
    scores = np.random.default_rng(1).integers(0, 5, 60)
    lists = PostingLists(np.zeros(60, np.int64), np.arange(60), scores, 1, 60)
    low, high = np.triu_indices(61, 1)
    assert lists.best_in(low, high).tolist() == [a + int(scores[a:b].argmax()) for a, b in zip(low, high)]
