"""Finding secrets with an inverted index of trigrams.

Each block of documents gets an index from the trigrams that the rules need to
the documents that hold them.  A rule's query intersects and unites these
postings, and only the documents left are searched with its expression.  Rules
without mandatory trigrams search every document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareway.llm.frames import numbered, text_slices, with_columns
from fareway.llm.trigram_query import Clause, trigram_query

BLOCK_BYTES = 4 << 20
REDACTED = "[redacted]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose `group` has at least `shortest` characters.

    A match goes on over what `rest` finds right behind it.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    flags: int = re.ASCII
    rest: str = ""
    query: frozenset[Clause] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "query", trigram_query(self.pattern))

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, self.flags):
            if match.end(self.group) - match.start(self.group) >= self.shortest:
                yield match.start(), re.compile(self.rest, self.flags).match(text, match.end()).end() if self.rest else match.end()


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: From a key's heading to its last line; without one, over its headers and lines of base64.
KEY_BODY = r"""(?x)
    (?:[^-]++|-(?!----BEGIN[ ]|----END[ ][A-Z ]{0,30}PRIVATE[ ]KEY-----))*+-----END[ ][A-Z ]{0,30}PRIVATE[ ]KEY-----
    |(?:\s*\n(?:Proc-Type|DEK-Info):[^\n]*)*
     (?:(?:(?:\s|\\[nr]|["',>])*+[A-Za-z0-9+/=]{20,}+)+
        (?:(?:\s|\\[nr]|["',>])++[A-Za-z0-9+/=]++(?=["'\\]|[^\S\n]*(?:\n|\Z)))?
     |(?:\s|\\[nr]|["',>])++[A-Za-z0-9+/=]++\s*\Z)?
"""
#: Keys and tokens with a fixed beginning.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", rest=KEY_BODY),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MARKED_RULES


class TrigramIndex:
    """Postings of a fixed set of trigrams over the texts of a block."""

    def __init__(self, rules: tuple[Rule, ...]):
        needed = sorted({t for r in rules for clause in r.query for part in clause for t in part if t.isascii()})
        self.number = {t: n for n, t in enumerate(needed, 1)}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        for t, n in self.number.items():
            a, b, c = t.encode()
            self.table[a << 16 | b << 8 | c] = n
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[ord("A") : ord("Z") + 1] += 32

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """For each trigram which texts hold it, as rows of booleans."""
        held = np.zeros((len(self.number) + 1, len(texts)), dtype=bool)
        ends = np.cumsum([len(t) for t in texts])
        data = self.lower[np.frombuffer(b"".join(texts), dtype=np.uint8)]
        if len(data) >= 3:
            found = self.table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
            at = np.flatnonzero(found)
            held[found[at], np.searchsorted(ends, at, side="right")] = True
        return held

    def candidates(self, rule: Rule, held: np.ndarray) -> np.ndarray:
        """Positions of the texts that may match the rule."""
        left = np.ones(held.shape[1], dtype=bool)
        for clause in rule.query:
            some = np.zeros_like(left)
            for part in clause:
                # A trigram outside ASCII isn't indexed and so rules nothing out.
                some |= held[[self.number[t] for t in part if t in self.number]].all(axis=0)
            left &= some
        return np.flatnonzero(left)


def block_scanner(rules: tuple[Rule, ...]) -> Callable[[list[str]], list[list[tuple[int, int, int]]]]:
    """A function from texts to each one's spans: start, number of the rule, end."""
    index = TrigramIndex(rules)

    def scan(texts: list[str]) -> list[list[tuple[int, int, int]]]:
        held = index.postings([t.encode() for t in texts])
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, rule in enumerate(rules):
            for at in index.candidates(rule, held).tolist():
                found[at] += [(start, number, end) for start, end in rule.spans(texts[at])]
        for spans in found:
            spans.sort()
        return found

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, digest_rules: int = len(BASE_RULES)) -> DataFrame:
    """Every secret's place in each whole text.

    Returns `row`, `doc_id`, `n_<kind>` for the first `digest_rules` rules,
    `base_sha256` over those rules' spans and `spans` with all: `kind:start:end`
    in code points, end exclusive, by start and then rule, joined by commas.  A
    null or empty text has no spans; repeated rows are reported each.
    """
    first = rules[:digest_rules]
    counts = ", ".join(f"n_{r.kind} long" for r in first)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = block_scanner(rules)
        for batch in text_slices(batches, BLOCK_BYTES):
            found = scanner(batch.column("text").to_pylist())

            def line(spans: list[tuple[int, int, int]], kinds: int) -> str:
                return ",".join(f"{rules[n].kind}:{a}:{b}" for a, n, b in spans if n < kinds)

            columns = {f"n_{r.kind}": pa.array([sum(n == k for _, n, _ in s) for s in found], pa.int64()) for k, r in enumerate(first)}
            columns["base_sha256"] = pa.array([hashlib.sha256(line(s, len(first)).encode()).hexdigest() for s in found], pa.string())
            columns["spans"] = pa.array([line(s, len(rules)) for s in found], pa.string())
            yield with_columns(batch, columns)

    return numbered(docs).mapInArrow(scan, f"row long, doc_id long, {counts}, base_sha256 string, spans string")


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every found span, or run of overlapping ones, replaced."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All documents with all columns; secrets in `text` are replaced.

    `n_chars`, where there is such a column, follows the new text.  Null texts
    stay null.
    """

    schema = docs.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = block_scanner(rules)
        for batch in text_slices(batches, BLOCK_BYTES):
            texts = batch.column("text").to_pylist()
            found = scanner([t or "" for t in texts])
            at = batch.schema.get_field_index("text")
            cleaned = [redact(t, s) if s else t for t, s in zip(texts, found)]
            columns = batch.columns
            columns[at] = pa.array(cleaned, batch.schema.field(at).type)
            size = batch.schema.get_field_index("n_chars")
            if size >= 0:
                sizes = [len(t) if s else n for t, s, n in zip(cleaned, found, columns[size].to_pylist())]
                columns[size] = pa.array(sizes, batch.schema.field(size).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(clean, schema)
