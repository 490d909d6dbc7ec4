"""Language identification against a plain count of n-grams.  All texts are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from fareway.llm import language_id
from fareway.llm.language_id import Classifier, ranked, tally

TEXTS = ["", "  \n", "12 - 3", "a", "Ein Haus, zwei Häuser!", "l'été  était -- là 12 fois", "中文 test", "aaa aaa b", "x" * 30 + " " * 30 + "y"]


def plain_ngrams(text: str) -> Counter[str]:
    """Letters, and pairs and triples of letters with at most one separator at either end."""
    line = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    line = " ".join(["", *line.split(), ""]) if line.strip() else " "
    found = Counter(c for c in line if c != " ")
    found.update(line[k : k + 2] for k in range(len(line) - 1))
    found.update(line[k : k + 3] for k in range(len(line) - 2) if line[k + 1] != " ")
    return found


def number(gram: str) -> int:
    value = 0
    for c in gram:
        value = value << 21 | (0 if c == " " else ord(c))
    return value


@pytest.mark.parametrize("part_chars", [1, 2, 3, 7, 1 << 20])
def test_ngrams_match_plain_count_however_texts_are_cut(monkeypatch, part_chars):
    monkeypatch.setattr(language_id, "PART_CHARS", part_chars)
    for text in TEXTS:
        wanted = Counter()
        for gram, uses in plain_ngrams(text).items():
            wanted[number(gram)] += uses
        grams, uses = tally(text)
        assert dict(zip(grams.tolist(), uses.tolist())) == wanted, text


def test_distance_matches_plain_ranks():
    size = 12
    profiles = {lang: ranked(text, size) for lang, text in {"de": "ein haus und noch ein haus", "en": "the house and the other house", "fr": "la maison et la rue"}.items()}
    classify = Classifier(profiles, size)
    for text in ["the house", "ein haus", "la rue et la maison", "zzz", "house haus maison"]:
        own = ranked(text, size).tolist()
        off = {lang: sum(abs(p.tolist().index(g) - k) if g in p else size for k, g in enumerate(own)) for lang, p in profiles.items()}
        best = min(sorted(off), key=off.get)
        assert classify(text) == (best, pytest.approx(1 - off[best] / (size * len(own))), True)
    assert classify("12") == ("und", 0.0, False)
    assert np.all(ranked("", size) == 0)
