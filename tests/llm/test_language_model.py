"""The word language model against a plain one in dictionaries.  All texts are made up for the test."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm import language_model
from fareway.llm.language_model import score_texts
from fareway.llm.pitman_yor import DISCOUNT, EXACT, STRENGTH, many_tables, seat, uniform

END = "."
TAUGHT = ["the river near the old town", "the river near the mill", "old wool and old salt", "THE river near the town", "a", ""]
ASKED = ["the river", "old town and the mill", "never seen", "seen the wool wool", ""]


def ways(customers: int) -> list[float]:
    """The weight of all seatings of one dish's customers, by number of tables."""
    found = [0.0, 1.0]
    for n in range(1, customers):
        found = [0.0, *(found[t - 1] + (n - DISCOUNT * t) * (found[t] if t <= n else 0) for t in range(1, n + 2))]
    return found


def tables(customers: int, opening: float, draw: float) -> int:
    """The number of tables at which its cumulative probability passes `draw`."""
    weights = [w * opening**t for t, w in enumerate(ways(customers))]
    return next(t for t in range(1, customers + 1) if sum(weights[: t + 1]) > draw * sum(weights))


class PlainModel:
    def __init__(self, texts: list[str], draw: float):
        self.draw = draw
        self.pairs = Counter(p for t in texts for p in zip([END, *t.lower().split()], [*t.lower().split(), END]))
        self.uses = Counter(context for context, _ in self.pairs.elements())
        self.seated = dict.fromkeys(self.pairs, 1)
        self.word_level()
        for _ in range(language_model.SWEEPS):
            self.seated = {p: tables(n, self.spare(p[0]) * self.parent(p[1]), draw) for p, n in self.pairs.items()}
            self.word_level()

    def word_level(self) -> None:
        self.sent, self.opened = Counter(), Counter()
        for (context, word), count in self.seated.items():
            self.sent[word] += count
            self.opened[context] += count
        kinds = len(self.sent)
        self.open_ = {w: tables(n, (STRENGTH + DISCOUNT * kinds) / (kinds + 1), self.draw) for w, n in self.sent.items()}
        self.base = (STRENGTH + DISCOUNT * sum(self.open_.values())) / (kinds + 1)

    def spare(self, context: str) -> float:
        return STRENGTH + DISCOUNT * self.opened[context]

    def parent(self, word: str) -> float:
        return (self.sent[word] - DISCOUNT * self.open_.get(word, 0) + self.base) / (STRENGTH + sum(self.sent.values()))

    def probability(self, context: str, word: str) -> float:
        known = self.pairs[context, word] - DISCOUNT * self.seated.get((context, word), 0)
        return (known + self.spare(context) * self.parent(word)) / (STRENGTH + self.uses[context])

    def score(self, text: str) -> float:
        words = [END, *text.lower().split(), END]
        return sum(math.log10(self.probability(*p)) for p in zip(words, words[1:]))


@pytest.mark.parametrize(("shared", "draw"), [(200_000, 0.4), (200_000, 0.8), (3, 0.8)])
def test_scores_match_a_plain_model(spark, monkeypatch, shared, draw):
    """Whether words are looked up in the tasks or joined, scores are the same.

    Every draw is the same number here, so that the plain model can follow.
    """
    monkeypatch.setattr(language_model, "uniform", lambda sweep, chain, *keys: np.full(len(keys[0]), draw))
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    monkeypatch.setattr(language_model, "SHARED_PAIRS", shared)
    texts = TAUGHT + ASKED
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = PlainModel(TAUGHT, draw)
    vocabulary = [*plain.sent]
    assert sum(plain.probability("the", w) for w in vocabulary) + plain.spare("the") * plain.parent("?") / (STRENGTH + plain.uses["the"]) == pytest.approx(1)
    for row in score_texts(docs, training=F.col("doc_id") < len(TAUGHT)).collect():
        assert row.score == pytest.approx(plain.score(texts[row.doc_id])), texts[row.doc_id]


def partitions(customers: int) -> list[list[int]]:
    """The table sizes of every way to seat the customers."""
    found = [[]]
    for _ in range(customers):
        found = [[*f[:k], f[k] + 1, *f[k + 1 :]] for f in found for k in range(len(f))] + [[*f, 1] for f in found]
    return found


@pytest.mark.parametrize("opening", [0.1, 1.0, 6.0])
def test_tables_are_sampled_as_often_as_they_are_likely(opening):
    likely = Counter()
    for sizes in partitions(6):
        likely[len(sizes)] += opening ** len(sizes) * math.prod(math.prod(k - DISCOUNT for k in range(1, size)) for size in sizes)
    drawn = seat(np.full(200_000, 6), np.array(opening), uniform(1, 0, np.arange(200_000)))
    for t in range(1, 7):
        assert (drawn == t).mean() == pytest.approx(likely[t] / likely.total(), abs=0.005)


@pytest.mark.parametrize("opening", [0.5, 50.0, 2000.0])
def test_very_many_customers_are_seated_like_many(opening):
    draws = uniform(1, 0, np.arange(4000))
    exact = seat(np.full(4000, EXACT), np.array(opening), draws).mean()
    assert np.mean([many_tables(EXACT, opening, u) for u in draws.tolist()]) == pytest.approx(exact, rel=0.05)
