"""Toxicity scores from the maximum-scoring segments of a text.

Words and their beginnings score by how many more toxic documents use them than
others: the log-odds under an informative Dirichlet prior, moved towards zero by
their uncertainty and lowered by a small cost, so that ordinary text scores below
zero.  A word counts by what says most, itself or a beginning, which catches
inflected and compound forms that no document has shown yet.  One linear pass finds every maximal passage that scores above zero.
How high such passages reach by chance follows an extreme-value distribution,
whose parameters come from clean documents; a document's evidence is how
unlikely its best passages are together, turned into a probability on documents that
did not teach the words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.frames import highest, numbered, settled, text_slices, with_columns

LABELLED_DOCS = 40_000
VOCABULARY = 50_000
STEPS = 4096
WORD_COST = 0.1
ERRORS = 3.5
BEGINNINGS = (4, 5, 6, 7)
CACHED_WORDS = 200_000
WORDS = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The word and, marked by a dash, its beginnings."""
    return [word, *(f"{word[:k]}-" for k in BEGINNINGS if len(word) >= k)]


class WordScores(dict[str, float]):
    """Scores by word, worked out from the learned features as words appear."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = max(self.learned.get(f, 0.0) for f in features(word)) - WORD_COST
        return found

    def __reduce__(self):
        return WordScores, (self.learned,)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum: start, end (exclusive), sum.

    One pass after Ruzzo and Tompa; only words that score above zero are
    visited, with running sums for what lies between them.
    """
    up = np.flatnonzero(scores > 0)
    total = np.r_[0.0, np.cumsum(scores)]
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    lower: list[int] = []  # for each found one the nearest before it that starts from a lower sum, or -1
    for at, low, high in zip(up.tolist(), total[up].tolist(), total[up + 1].tolist()):
        start, k, kept = at, len(found) - 1, len(found)
        while True:
            while k >= 0 and found[k][2] >= low:
                k = lower[k]
            if k < 0 or found[k][3] >= high:
                break
            start, low, k, kept = found[k][0], found[k][2], lower[k], k
        del found[kept:], lower[kept:]
        found.append((start, at + 1, low, high))
        lower.append(k)
    return [(a, b, high - low) for a, b, low, high in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the chance distribution of segments, and the calibration."""

    words: WordScores
    decay: float = 1.0
    density: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words and the scored passages, by word position."""
        words = WORDS.findall(text.lower())
        scores = np.fromiter(map(self.words.__getitem__, words), np.float64, len(words))
        return len(words), segments(scores)

    def evidence(self, text: str) -> float:
        """How unlikely the best passages are by chance, as a negative logarithm.

        The sum of the r best normalised scores has a known tail (Karlin and
        Altschul's sum statistics); the r that says most counts.
        """
        size, found = self.passages(text)
        if not found:
            return 0.0
        best = np.sort([s for _, _, s in found])[::-1]
        total = np.cumsum(self.decay * best - np.log(max(self.density * size, 1.0)))
        ways = np.cumsum(np.log(np.arange(1, len(best) + 1)))  # log r!
        tail = total - np.arange(len(best)) * np.log(np.maximum(total, 1.0)) + ways + np.r_[0.0, ways[:-1]]
        return float(max(0.0, np.where(total > 0, tail, 0.0).max()))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -50, 50))))


def without_leading_word(rows: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The counts, with those of beginnings less those of their most toxic word.

    A beginning says something of its own only if several words share it.
    """
    leading: dict[str, tuple[int, int]] = {}
    for word, toxic, clean in rows:
        if word[-1] != "-":
            for beginning in features(word)[1:]:
                leading[beginning] = max(leading.get(beginning, (0, 0)), (toxic, clean))
    less = ((w, t - leading.get(w, (0, 0))[0], c - leading.get(w, (0, 0))[1]) for w, t, c in rows)
    return [(w, t, max(c, 0)) for w, t, c in less if t > 0]


def learned_scores(counts: list[tuple[str, int, int]], toxic: int, clean: int, vocabulary: int) -> dict[str, float]:
    """The gains of the features that more toxic documents have than expected.

    `counts` has the number of toxic and of clean documents with each feature,
    out of `toxic` and `clean` ones.
    """
    if not counts or not toxic or not clean:
        return {}
    in_toxic, in_clean = np.array([c[1:] for c in counts], dtype=float).T
    strength = min(toxic, clean)
    prior = (in_toxic + in_clean) * strength / (toxic + clean)

    def odds(x: np.ndarray, n: int) -> np.ndarray:
        return np.log((x + prior) / (n + strength - x - prior + 0.5))

    error = np.sqrt(1 / (in_toxic + prior) + 1 / (in_clean + prior))
    sure = odds(in_toxic, toxic) - odds(in_clean, clean) - ERRORS * error
    best = np.argsort(-sure, kind="stable")[:vocabulary]
    return {counts[k][0]: float(sure[k]) for k in best.tolist() if sure[k] > 0}


def chance_decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of sum(share * exp(decay * score)) = 1 for clean text.

    `shares` are those of the words that may score above zero; all others cost
    `WORD_COST`.
    """
    scores, shares = np.r_[scores, -WORD_COST], np.r_[shares, max(0.0, 1 - shares.sum())]

    def total(decay: float) -> float:
        return float((shares * np.exp(decay * scores)).sum())

    low, high = 1e-3, 1e-3
    while total(high) < 1 and high < 32:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if total(middle) < 1 else (low, middle)
    return high


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton steps."""
    beta, design = np.zeros(2), np.c_[x, np.ones(len(x))]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-2 * beta
        curve = design.T @ (design * (weight * p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS, vocabulary: int = VOCABULARY) -> ToxicityModel:
    """A model from at most `labelled_docs` labelled documents, chosen by hash.

    Half of them teach the words, the others the calibration.  Labels are 0 or
    1; a document with both counts as toxic, and null ones are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    mixed = F.xxhash64(F.col("doc_id").cast("long"))
    teaches = F.pmod(mixed, F.lit(2)) == 0
    # However many labels there are, a step holds a small part of the sample, and twice the sample is looked at.
    steps = STEPS * max(1, -(-known.count() // labelled_docs))
    step = F.pmod(F.shiftright(mixed, 1), F.lit(steps).cast("long"))
    sample = highest(known.where(step >= steps - 2 * STEPS), step, labelled_docs).withColumn("teaches", teaches)
    texts = settled(docs.join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"), "teaches"))
    teachers = texts.where("teaches").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(WORDS.findall((text or "").lower()))
                seen[toxic > 0].update({f for w in words for f in features(w)} | {"", *[" "] * len(words)})
                seen[toxic > 0][" "] += max(len(words) - 1, 0)
            words = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict(
                {"word": words, "clean": pa.array([seen[0][w] for w in words], pa.int64()), "toxic": pa.array([seen[1][w] for w in words], pa.int64())}
            )

    counted = teachers.mapInArrow(count, "word string, clean long, toxic long").groupBy("word")
    # The sample is bounded, and so are its features; one without toxic documents can't score.
    rows = counted.agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t > 1 OR word IN ('', ' ')").collect()
    (toxic, clean), (_, uses) = (next(((r.t, r.c) for r in rows if r.word == mark), (0, 0)) for mark in ("", " "))
    words = WordScores(learned_scores(without_leading_word(sorted((r.word, r.t, r.c) for r in rows if r.word.strip())), toxic, clean, vocabulary))
    whole = [(words[r.word], r.c / max(uses, 1)) for r in rows if r.word.strip() and r.word[-1] != "-"]
    plain = ToxicityModel(words, decay=chance_decay(*np.array(whole, dtype=float).reshape(-1, 2).T))

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [plain.passages(t or "") for t in batch.column("text").to_pylist()]
            chance = [n * np.exp(-plain.decay * max((s for *_, s in p), default=0.0)) for n, p in found]
            yield pa.RecordBatch.from_pydict({"chance": pa.array(chance, pa.float64())})

    others = texts.where("NOT teaches").select("text", "toxic")
    means = others.where("toxic = 0").mapInArrow(top, "chance double").agg(F.avg("chance")).first()[0]
    model = ToxicityModel(words, plain.decay, 1 / max(means or 1.0, 1e-9))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [round(model.evidence(t or ""), 1) for t in batch.column("text").to_pylist()]
            yield with_columns(batch, {"evidence": pa.array(found, pa.float64())})

    bins = others.mapInArrow(weigh, "toxic int, evidence double").groupBy("toxic", "evidence").count().collect()
    if len({r.toxic > 0 for r in bins}) < 2:
        share = toxic / max(toxic + clean, 1)
        return ToxicityModel(words, model.decay, model.density, 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    x, y, weight = (np.array(v, dtype=float) for v in zip(*[(r.evidence, r.toxic > 0, r["count"]) for r in bins]))
    return ToxicityModel(words, model.decay, model.density, *fit_logistic(x, y, weight))


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column | None = None, labelled_docs: int = LABELLED_DOCS) -> DataFrame:
    """`row`, `doc_id` and `score` (0 to 1) for every document.

    Learns from the rows for which `training` holds (all by default); a score
    sees the text alone.  A null or
    empty text has no evidence; without labels of both kinds all scores are the
    same; an empty table gives no rows.
    """
    taught = docs if training is None else docs.where(training)
    model = learn_toxicity(taught.select("doc_id", "text"), labels, labelled_docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            evidence = [model.evidence(t) for t in batch.column("text").to_pylist()]
            yield with_columns(batch, {"score": pa.array([model.probability(e) for e in evidence], pa.float64())})

    return numbered(docs).mapInArrow(score, "row long, doc_id long, score double")
