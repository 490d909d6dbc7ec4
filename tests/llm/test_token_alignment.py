"""Token alignment against overlaps worked out pair by pair, with the libraries' own ids."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fareway.llm.byte_bpe import byte_alphabet
from fareway.llm.token_alignment import align_tokenizers

TEXTS = [
    None,
    "",
    " ",
    "don't café",
    "the river  of stone ",
    " the river\n\n of\tstone\n",
    "the river of stone",
    "the river of stone",
    "<|endoftext|> <s> <unk> ▁ tail",
    "中文 🎉 é́ ß \x00 \xa0 x",
    "antidisestablishmentarianism 1234567 " * 30,
]


def spans(tokens):
    end = 0
    for token in tokens:
        yield end, end + len(token)
        end += len(token)


def plain_alignment(texts):
    """Rows as the operator returns them, by comparing all tokens of a text with each other."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    stands_for = byte_alphabet()
    found = []
    for text in texts:
        ids_a, ids_b = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(map(stands_for.__getitem__, a.id_to_token(i))) for i in ids_a]
        pieces = [(i, b.id_to_piece(i)) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {f" {text}".encode()}:
            found.append(([], [], [], ""))
            continue
        links = [(i, j) for i, (s, e) in zip(ids_a, spans(bytes_a)) for j, (t, f) in zip(ids_b, spans(bytes_b)) if max(s, t) < min(e, f)]
        cuts = sorted({e for _, e in spans(bytes_a)} & {e for _, e in spans(bytes_b)})
        groups = [
            "|".join(",".join(str(i) for i, (s, e) in zip(ids, spans(tokens)) if low <= s and e <= high) for ids, tokens in ((ids_a, bytes_a), (ids_b, bytes_b)))
            for low, high in zip([0, *cuts], cuts)
        ]
        found.append((ids_a, ids_b, links, ";".join(groups)))
    counts = Counter(link for _, _, links, _ in found for link in links)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for ids_a, ids_b, links, groups in found:
        best = sum(counts[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield len(ids_a), len(ids_b), groups.count(";") + 1 if groups else 0, len(links), digest, best, sum(counts[link] for link in links)


@pytest.mark.parametrize("looked_up", [1_000_000, 8, 0])
def test_alignment_matches_plain_overlaps(spark, looked_up):
    texts = [*TEXTS, TEXTS[-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = align_tokenizers(docs, looked_up=looked_up).orderBy("doc_id").drop("row", "doc_id").collect()
    assert list(map(tuple, rows)) == list(plain_alignment(texts))


def test_millions_of_blanks_are_aligned(spark):
    docs = spark.createDataFrame([(1, " " * 2_000_000 + "x")], "doc_id long, text string")
    row = align_tokenizers(docs).first()
    assert row.n_a == 2_000_001 and row.n_links == row.n_a + row.n_b - row.n_groups
