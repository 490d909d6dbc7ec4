"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams.  A document's own
list is compared with each profile by the out-of-place distance: how far each
n-gram's rank is from its rank in the profile, or a maximum where it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.frames import numbered, text_slices, with_columns

PROFILE_SIZE = 400
UNKNOWN = "und"
COUNTED_CHARS = 8 << 20
#: Longer texts are counted in parts of this length, so that memory doesn't grow with them.
PART_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.int64)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of one to three letters in lower case as numbers, a part of a long text at a time.

    Anything but letters separates words; an n-gram may begin or end with one
    separator, so that the beginnings and ends of words count too.
    """
    text = f" {text.lower()} "
    last = np.empty(0, dtype=np.int64)  # the end of the part before, for n-grams across the cut
    for start in range(0, len(text), PART_CHARS):
        raw = np.frombuffer(text[start : start + PART_CHARS].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        one = np.r_[last, _letters()[raw]]
        one = one[np.r_[True, (one[1:] | one[:-1]) > 0]]  # a run of separators counts once
        two = one[:-1] << 21 | one[1:]
        three = (two[:-1] << 21 | one[2:])[one[1:-1] > 0]
        new = one[len(last) :]
        yield np.concatenate([new[new > 0], two[max(len(last) - 1, 0) :], three])
        last = one[-2:]


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in order, and how often each occurs."""
    grams = np.sort(grams)
    begins = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
    return grams[begins], np.diff(np.r_[begins, len(grams)])


def tally(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct n-grams in order, and how often each occurs."""
    found = [counted(part) for part in ngrams(text)]
    if len(found) == 1:
        return found[0]
    grams, uses = map(np.concatenate, zip(*found))
    distinct, place = np.unique(grams, return_inverse=True)
    total = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(total, place, uses)
    return distinct, total


def ranked(text: str, size: int) -> np.ndarray:
    """A text's most frequent n-grams first; equally frequent ones by number."""
    grams, counts = tally(text)
    if len(counts) > size:
        often = counts >= np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[often], counts[often]
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams over all rows of `text` and `lang`.

    Counts are combined in the tasks and summed by Spark; what comes to the
    driver is `size` n-grams for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COUNTED_CHARS):
            by_lang: dict[str, list[np.ndarray]] = {}
            found = []
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if len(text) > PART_CHARS:
                    found.append((lang, *tally(text)))
                else:
                    by_lang.setdefault(lang, []).extend(ngrams(text))
            found += [(lang, *counted(np.concatenate(parts))) for lang, parts in by_lang.items()]
            for lang, grams, uses in found:
                columns = {"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams), "uses": pa.array(uses)}
                yield pa.RecordBatch.from_pydict(columns)

    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = usable.mapInArrow(count, "lang string, gram long, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    order = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for lang, gram, _ in sorted(best.select("lang", "gram", "rank").collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


class Classifier:
    """The nearest profile of a text, and how near it is."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, dtype=np.int64)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """The language (ties: first by name), 1 for an equal list down to 0, and whether there are letters.

        `und` and 0 for a null text, one without letters, or no profiles.
        """
        grams = ranked(text or "", self.size)
        letters = bool((grams > 0).any())
        if not self.langs or not letters:
            return UNKNOWN, 0.0, letters
        at = np.searchsorted(self.grams, grams)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == grams
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        off = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams))[:, None]))
        distance = off.sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(grams))), letters


def identify_languages(docs: DataFrame, training: Column | None = None, size: int = PROFILE_SIZE) -> DataFrame:
    """`row`, `doc_id`, `lang_pred`, `score` and `has_letters` for every document.

    Profiles are learned from `text` and `lang` of the rows for which `training`
    holds (all by default); a prediction sees the text alone.  Repeated rows are
    each predicted; an empty table gives no rows.
    """
    classify = Classifier(learn_profiles(docs if training is None else docs.where(training), size), size)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [classify(t) for t in batch.column("text").to_pylist()]
            yield with_columns(
                batch,
                {
                    "lang_pred": pa.array([f[0] for f in found], pa.string()),
                    "score": pa.array([f[1] for f in found], pa.float64()),
                    "has_letters": pa.array([f[2] for f in found], pa.bool_()),
                },
            )

    return numbered(docs).mapInArrow(predict, "row long, doc_id long, lang_pred string, score double, has_letters boolean")


def with_languages(docs: DataFrame) -> DataFrame:
    """The whole documents that have letters; where `lang` is null, it becomes the predicted language.

    Profiles are learned from the documents that name theirs.  Where none does,
    `lang` stays null and the documents stay too.
    """
    found = identify_languages(docs).where("has_letters").select("row", F.nullif("lang_pred", F.lit(UNKNOWN)).alias("named"))
    whole = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    lang = F.coalesce("document.lang", "named")
    return whole.join(found, "row").select(F.col("document").withField("lang", lang).alias("document")).select("document.*")
