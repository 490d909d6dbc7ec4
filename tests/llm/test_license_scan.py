"""Licence scanning against plain searches, and on wordings with changes.

The documents are made up for the tests.
"""

import time

import numpy as np

from fareway.llm.license_scan import LicenseScanner, SuffixAutomaton, default_scanner, scan_licenses
from fareway.llm.license_texts import PHRASES, TEMPLATES
from fareway.llm.words import split_words


def test_longest_runs_match_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(30):
        templates = [rng.integers(0, 3, rng.integers(1, 9)).tolist() for _ in range(4)]
        scanner = LicenseScanner({}, {})
        scanner.known, scanner.automaton = {b"%d" % k: k for k in range(3)}, SuffixAutomaton()
        for number, template in enumerate([[0, 1, 2], *templates]):
            scanner.automaton.add(number, template)
        scanner.automaton.gather_ends()
        runs = {tuple(t[a:b]) for t in [[0, 1, 2], *templates] for a in range(len(t)) for b in range(a, len(t) + 1)}
        words = rng.integers(-1, 3, 40)
        found = {at: (state, length) for at, state, length in scanner.statistics(words)}
        for at in range(40):
            longest = max((n for n in range(at + 2) if tuple(words[at + 1 - n : at + 1]) in runs), default=0)
            state, length = found.get(at, (0, 0))
            assert length == longest
            run = words[at + 1 - length : at + 1].tolist()
            ends = {(k, e) for k, t in enumerate([[0, 1, 2], *templates]) for e in range(length, len(t) + 1) if t[e - length : e] == run}
            assert not length or set(scanner.automaton.ends[state]) == ends


def test_phrases_match_a_plain_search(spark):
    texts = ["The MIT License; mit license", "mit-license general PUBLIC license apache", "Apache License general public", None, "", "mit licenses", "général public license"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = split_words((text or "").encode())
        starts = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.encode().split()]
        places = sorted(k for k, _ in starts)
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(starts), ",".join(sorted({label for _, label in starts})))
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))


def test_every_template_is_found_whole_and_changed():
    scan = default_scanner().scan
    for label, texts in TEMPLATES.items():
        for text in texts:
            words = text.split()
            _, _, spans, share = scan(f"before {text} after".encode())
            assert [s[0] for s in spans] == [label] and share == 1
            if len(words) > 40:
                changed = [*words[:15], "changed", *words[16:30], "two", "more", *words[30:]]
                _, _, spans, share = scan(" ".join(changed).encode())
                assert [s[0] for s in spans] == [label] and (share < 1 or "license" in text.lower())


def test_common_words_are_no_licence():
    text = b"The above notice is subject to change and you may use the file for any purpose, in whole or in part, as is."
    _, phrases, spans, share = default_scanner().scan(text)
    assert not phrases and not spans and share < 0.5


def test_long_texts_take_time_in_proportion():
    text = " ".join(TEMPLATES["mit"] * 3000).encode()
    began = time.monotonic()
    n_words, _, spans, _ = default_scanner().scan(text)
    assert n_words > 500_000 and len(spans) >= 6000 and time.monotonic() - began < 30
