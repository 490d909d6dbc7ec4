"""Which trigrams a text must hold for a regular expression to match.

A query is a conjunction of clauses; a clause is a set of alternatives, each a
set of trigrams that occur together.  Letters count in lower case, so a query
holds for either case.  No clause means that nothing is mandatory.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as parser

Clause = frozenset[frozenset[str]]
MOST_STRINGS = 64


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _strings(kind, value) -> list[str] | None:
    """All strings a part of an expression matches, if these are few."""
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is op.BRANCH:
        parts = [_sequence_strings(branch) for branch in value[1]]
        return None if None in parts else sorted({s for part in parts for s in part})
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 4:
        part = _sequence_strings(value[2])
        counts = range(value[0], value[1] + 1)
        if part is not None and sum(len(part) ** n for n in counts) <= MOST_STRINGS:
            return sorted({"".join(s) for n in counts for s in product(part, repeat=n)})
    return None


def _sequence_strings(items) -> list[str] | None:
    found = [""]
    for kind, value in items:
        part = _strings(kind, value)
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = [a + b for a in found for b in part]
    return found


def _clauses(items) -> set[Clause]:
    """Clauses from each run of parts whose strings are known."""
    found: set[Clause] = set()
    run = [""]

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            found.add(frozenset(map(trigrams, run)))

    for kind, value in items:
        part = _strings(kind, value)
        if part is not None and len(run) * len(part) <= MOST_STRINGS:
            joined = [a + b for a in run for b in part]
            if min(map(len, part)) == 0 and all(len(s) >= 3 for s in run):
                close()
            run = joined
            continue
        close()
        run = part or [""]
        if part is None and kind is op.SUBPATTERN:
            found |= _clauses(value[3])
        elif part is None and kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            found |= _clauses(value[2])
    close()
    return found


def trigram_query(pattern: str) -> frozenset[Clause]:
    """The clauses that every text with a match of `pattern` fulfils."""
    return frozenset(_clauses(parser.parse(pattern)))
