"""Finding licence texts with a suffix automaton of their wordings.

The automaton accepts every run of words that occurs in some template.  A document's
words are fed to it one by one; at each word it knows the longest run ending there
that a template holds too.  Long runs become matches with a place in the document and
one in the template.  Matches that follow each other in both are chained, so a text
with words changed, left out or put in is still found, by the share of the template
that its chain covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareway.llm.frames import numbered, text_slices, with_columns
from fareway.llm.license_texts import PHRASES, TEMPLATES
from fareway.llm.words import split_words, word_numbers

#: Shortest run of words that counts as part of a template.
SHORTEST_MATCH = 4
#: Most words between two matches of a chain, in the document or the template.
WIDEST_GAP = 12
#: Share of a template that must be covered.
LEAST_COVERED = 0.8


class SuffixAutomaton:
    """All runs of numbers that occur in some of the sequences added.

    A state stands for runs with the same ends; `longest` is the length of its longest
    run and `parent` the state of the longest suffix with further ends.
    """

    def __init__(self):
        self.after: list[dict[int, int]] = [{}]
        self.parent, self.longest = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]

    def _state(self, after: dict[int, int], parent: int, longest: int) -> int:
        self.after.append(after)
        self.parent.append(parent)
        self.longest.append(longest)
        self.ends.append([])
        return len(self.after) - 1

    def _split(self, state: int, number: int, target: int) -> int:
        """The state for just the runs of `target` that continue those of `state`."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._state(dict(self.after[target]), self.parent[target], self.longest[state] + 1)
        self.parent[target] = part
        while state >= 0 and self.after[state].get(number) == target:
            self.after[state][number] = part
            state = self.parent[state]
        return part

    def add(self, sequence: int, numbers: list[int]) -> None:
        """Adds all runs of `numbers`, with the place in `sequence` behind each."""
        last = 0
        for end, number in enumerate(numbers, 1):
            if number in self.after[last]:
                last = self._split(last, number, self.after[last][number])
            else:
                new, state = self._state({}, 0, self.longest[last] + 1), last
                while state >= 0 and number not in self.after[state]:
                    self.after[state][number] = new
                    state = self.parent[state]
                if state >= 0:
                    self.parent[new] = self._split(state, number, self.after[state][number])
                last = new
            self.ends[last].append((sequence, end))

    def gather_ends(self) -> None:
        """Passes the ends of every state on to those of its suffixes."""
        for state in sorted(range(1, len(self.after)), key=self.longest.__getitem__, reverse=True):
            if self.parent[state] > 0:
                self.ends[self.parent[state]] += self.ends[state]


@dataclass(frozen=True)
class Chain:
    """Matches in the same order in document and template, by their outer ends.

    `covered` counts the words of the template that lie in matches.
    """

    start: int
    end: int
    template_end: int
    covered: int


class LicenseScanner:
    """Finds phrases and templates in texts.  `Span`s are label, start, end and covered share."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.known: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        wordings = [(label, text) for text, label in phrases.items()] + [(label, t) for label, texts in templates.items() for t in texts]
        self.labels, self.sizes, self.n_phrases = [label for label, _ in wordings], [], len(phrases)
        for sequence, (_, text) in enumerate(wordings):
            words = [self.known.setdefault(w, len(self.known)) for w in split_words(text.encode())]
            self.sizes.append(len(words))
            self.automaton.add(sequence, words)
        self.automaton.gather_ends()
        self.phrase_ends = [self._phrases_at(state) for state in range(len(self.automaton.after))]
        self.places = lru_cache(maxsize=None)(self._places)

    def _suffixes(self, state: int) -> Iterator[int]:
        while state > 0:
            yield state
            state = self.automaton.parent[state]

    def _phrases_at(self, state: int) -> list[tuple[int, int]]:
        """The phrases that end a state's runs, as their length and number."""
        return [
            (self.sizes[sequence], sequence)
            for s in self._suffixes(state)
            for sequence, end in self.automaton.ends[s]
            if sequence < self.n_phrases and end == self.sizes[sequence] == self.automaton.longest[s]
        ]

    def _places(self, state: int) -> list[tuple[int, int, int]]:
        """Where templates hold a run of `state` or, if they lack it, its longest suffix:
        template, end in it and the most words that it shares."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        for s in self._suffixes(state):
            if self.automaton.longest[s] >= SHORTEST_MATCH:
                here: dict[int, list[tuple[int, int, int]]] = {}
                for sequence, end in self.automaton.ends[s]:
                    if sequence >= self.n_phrases and sequence not in found:
                        here.setdefault(sequence, []).append((sequence, end, self.automaton.longest[s]))
                found |= here
        return [place for places in found.values() for place in places]

    def statistics(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """For each known word its place, the state and the length of the longest run that ends there."""
        after, parent, longest = self.automaton.after, self.automaton.parent, self.automaton.longest
        places = np.flatnonzero(words >= 0)
        state = length = 0
        before = -2
        for at, word in zip(places.tolist(), words[places].tolist()):
            if at != before + 1:
                state = length = 0
            while word not in after[state]:  # the root knows every word
                state = parent[state]
                length = longest[state]
            state, length, before = after[state][word], length + 1, at
            yield at, state, length

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[tuple[str, int, int, float]], float]:
        """The number of words, phrases (start, number), spans and the largest share covered."""
        words = word_numbers(text, self.known)
        phrases: list[tuple[int, int]] = []
        matches: list[tuple[int, int, int]] = []
        last = (-1, 0, 0)
        for at, state, length in self.statistics(words):
            if length > 1:
                phrases += [(at + 1 - size, number) for size, number in self.phrase_ends[state] if size <= length]
            if last[2] >= SHORTEST_MATCH and length != last[2] + 1:
                matches.append(last)
            last = (at, state, length)
        if last[2] >= SHORTEST_MATCH:
            matches.append(last)
        spans, share = self._spans(matches)
        return len(words), sorted(phrases), spans, 1.0 if phrases else share

    def _spans(self, matches: list[tuple[int, int, int]]) -> tuple[list[tuple[str, int, int, float]], float]:
        """Chains the matches of each template; of spans within others only the outer ones stay."""
        recent: dict[int, list[Chain]] = {}
        found, share = [], 0.0
        for at, state, length in matches:
            for sequence, template_end, most in self.places(state):
                size = min(length, most)
                chain = self._extended(recent.get(sequence, []), at + 1, template_end, size)
                near = [c for c in recent.get(sequence, []) if c.end >= at + 1 - length - WIDEST_GAP]
                recent[sequence] = [*near, chain]
                covered = chain.covered / self.sizes[sequence]
                share = max(share, covered)
                if covered >= LEAST_COVERED:
                    found.append((chain.start, -chain.end, -covered, self.labels[sequence]))
        spans, reach = [], 0
        for start, end, covered, label in sorted(found):
            if -end > reach:
                spans.append((label, start, -end, -covered))
                reach = -end
        return spans, share

    @staticmethod
    def _extended(chains: list[Chain], end: int, template_end: int, size: int) -> Chain:
        """The best chain that ends with a match of `size` words, cut where it overlaps the chain before."""
        best = Chain(end - size, end, template_end, size)
        for c in chains:
            new = min(size, end - c.end, template_end - c.template_end)
            near = end - new - c.end <= WIDEST_GAP and template_end - new - c.template_end <= WIDEST_GAP
            if new > 0 and near and c.covered + new > best.covered:
                best = Chain(c.start, end, template_end, c.covered + new)
        return best


@lru_cache(maxsize=1)
def default_scanner() -> LicenseScanner:
    """The scanner of a worker process for the library's own wordings."""
    return LicenseScanner(PHRASES, TEMPLATES)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """The licences that each whole text names or quotes.

    Returns `row`, `doc_id`, `n_words`; `n_base`, `first_word` and `last_word`, the number
    of places of phrases and the first and last of their starts in words from 0 (null if
    none); `base_labels` of the phrases and `labels` of phrases and templates, each
    sorted and joined by commas; `score`, the largest share of a wording that was found;
    and `spans` of templates as `label:start:end`, end exclusive.  A null or empty text
    has no words and score 0; repeated rows are reported each, and an empty table gives
    no rows.  Time and memory grow in proportion to a text's length.
    """
    own = phrases is not None or templates is not None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases or {}, templates or {}) if own else default_scanner()
        for batch in text_slices(batches):
            found = [scanner.scan(text) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            base = [{scanner.labels[number] for _, number in p} for _, p, _, _ in found]
            labels = [b | {label for label, *_ in spans} for b, (_, _, spans, _) in zip(base, found)]
            yield with_columns(
                batch,
                {
                    "n_words": pa.array([n for n, *_ in found], pa.int64()),
                    "n_base": pa.array([len(p) for _, p, _, _ in found], pa.int64()),
                    "first_word": pa.array([p[0][0] if p else None for _, p, _, _ in found], pa.int64()),
                    "last_word": pa.array([p[-1][0] if p else None for _, p, _, _ in found], pa.int64()),
                    "base_labels": pa.array([",".join(sorted(b)) for b in base], pa.string()),
                    "labels": pa.array([",".join(sorted(b)) for b in labels], pa.string()),
                    "score": pa.array([share for *_, share in found], pa.float64()),
                    "spans": pa.array([",".join(f"{label}:{a}:{b}" for label, a, b, _ in spans) for _, _, spans, _ in found], pa.string()),
                },
            )

    return numbered(docs).mapInArrow(
        scan,
        "row long, doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, spans string",
    )
