"""Packed blocks of numbers, and the language model over several parts.  All texts are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareway.llm import language_model
from fareway.llm.blocks import dealt, taken

RNG = np.random.default_rng(1)


def test_blocks_give_back_hashes_and_doubles():
    small, hashes, doubles = np.arange(5000), RNG.integers(1 << 62, (1 << 63) - 1, 5000), RNG.normal(size=5000)
    blocks = pa.Table.from_batches(dealt(7, hashes, 3, small, hashes, doubles))
    found = taken(blocks, 3, 3)
    order = np.argsort(found[0])
    assert sorted(blocks["part"].to_pylist()) == list(range(7))
    assert (found[0][order] == small).all() and (found[1][order] == hashes).all() and (found[2][order].view(float) == doubles).all()
    assert taken(blocks, 2, 3).shape == (3, 0)


def test_a_counted_pair_takes_few_bytes():
    """As a row of a shuffle, a pair took 13."""
    context, word = np.sort(RNG.zipf(1.3, 100_000) % 200_000), RNG.integers(0, 200_000, 100_000)
    blocks = pa.Table.from_batches(dealt(4, word, 0, context, word, np.ones(100_000, np.int64)))
    assert sum(map(len, blocks["packed"].to_pylist())) < 5 * 100_000


def test_scores_are_the_same_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 3)
    texts = ["the river near the old town", "old wool and old wool", "wool and salt and wool and salt", "never seen salt", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for tokens in (1000, 4):
        monkeypatch.setattr(language_model, "PART_TOKENS", tokens)
        rows = language_model.score_texts(docs, training=F.col("doc_id") < 3).orderBy("doc_id").collect()
        found.append([(r.n_tokens, r.n_known, r.base_score, r.score) for r in rows])
    assert len(found[0]) == len(texts)
    for one, many in zip(*found):
        assert many == pytest.approx(one)
