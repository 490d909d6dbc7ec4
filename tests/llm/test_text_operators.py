"""Each text operator against a brute-force version, a round trip or held-out labels.

All texts, credentials and pages here are made up for the tests.
"""

import hashlib
import io
import math
import os
import re
import time
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from fareway.llm import warc
from fareway.llm.byte_bpe import Codec, build_lexicon, encode_documents
from fareway.llm.exact_dedup import drop_copies, find_copies
from fareway.llm.exact_dedup_sql import EXACT_COPIES_SQL
from fareway.llm.gray_index import Forest, gray_rank, link_near
from fareway.llm.language_id import identify_languages
from fareway.llm.language_model import score_texts
from fareway.llm.license_scan import scan_licenses
from fareway.llm.packing import pack_documents, plan_sequences
from fareway.llm.queries import exact_copies
from fareway.llm.secret_scan import BASE_RULES, REDACTED, find_secrets, redact_secrets
from fareway.llm.simhash import fingerprint, near_duplicates
from fareway.llm.spot_signatures import edit_texts, likeness, signatures
from fareway.llm.token_alignment import align_tokenizers
from fareway.llm.toxicity import learn_toxicity, score_toxicity, segments

SCHEMA = "doc_id long, text string, lang string, row long, score double"  # the last two clash with results
WORDS = "the river of stone and old bridges is near a quiet town where people trade wool for salt".split()
LONG = " ".join(f"{w}{n}" for n in range(3000) for w in WORDS[:3])
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "The river  of stone",
    "The river of stone",
    "The river of stone",
    "theriverofstone",
    LONG,
    LONG + " end",
    LONG,
    "é́ ß 中文 don't 12 <|endoftext|> x",
    " ".join(WORDS * 3),
    " ".join([*WORDS * 3, "wool"]),
]


def table(spark, texts, lang="en"):
    rows = [(None if k == 4 else k, t, lang, 1, 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]] if rows else [], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    table(spark, ODD_TEXTS).write.parquet(path)
    return spark.read.parquet(path)


OPERATORS = [
    find_copies,
    near_duplicates,
    find_secrets,
    identify_languages,
    pack_documents,
    encode_documents,
    score_texts,
    edit_texts,
    scan_licenses,
    align_tokenizers,
    lambda d: score_toxicity(d, d.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS toxic")),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table_gives_no_rows(spark, operator):
    assert operator(table(spark, [])).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_rows_are_all_reported(odd_docs, operator):
    found = operator(odd_docs).select("doc_id").collect()
    assert {r.doc_id for r in found} == {r.doc_id for r in odd_docs.select("doc_id").collect()}
    assert len(found) >= len(ODD_TEXTS) + 1


def test_copies_match_plain_comparison(odd_docs):
    for block_chars in (7, 8192):  # many blocks for each text, and one for most
        rows = find_copies(odd_docs, block_chars).collect()
        texts = [*ODD_TEXTS, ODD_TEXTS[-1]]
        bare = Counter(re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts)
        assert sorted(r.group_size for r in rows) == sorted(n for n in bare.values() for _ in range(n))
        assert sum(r.kept for r in rows) == len(bare)
    assert drop_copies(odd_docs).columns == odd_docs.columns


def test_copies_match_reference_sql(spark, sf0001):
    found = exact_copies(spark, sf0001).toPandas()
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
        wanted = db.execute(EXACT_COPIES_SQL).df()
    columns = list(wanted.columns)
    assert sorted(map(tuple, found[columns].values.tolist())) == sorted(map(tuple, wanted.values.tolist()))


def test_index_links_what_all_pairs_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 9), dtype=np.uint64)
    codes = np.unique(np.r_[centres, np.bitwise_xor.accumulate(np.c_[centres, flips], axis=1).ravel()])
    cells = rng.integers(0, 2, len(codes))
    order = np.lexsort((gray_rank(codes), cells))
    codes, cells = codes[order], cells[order]
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 4) & (cells[:, None] == cells)
    wanted = Forest(len(codes))
    wanted.link(*np.nonzero(near))
    assert np.array_equal(link_near(codes, cells, 4), wanted.label)


def test_near_duplicates_match_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    codes = np.array([fingerprint(r.text or "") for r in rows], dtype=np.uint64)
    wanted = Forest(len(codes))
    wanted.link(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 4))
    groups = {}
    for r, label in zip(rows, wanted.label.tolist()):
        groups.setdefault(label, []).append(r.doc_id)
    smallest = {i: min(ids) for ids in groups.values() for i in ids}
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == {r.doc_id: c for r, c in zip(rows, codes.tolist())}


def test_secrets_match_plain_search(spark):
    texts = ["Password = 'abcdefgh12' and api_key:short", "x AKIAABCDEFGHIJKL0 " + "0f" * 20, "secret=token:abcdefghij", "tokenization"]
    found = {r.doc_id: r for r in find_secrets(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        spans = sorted((m.start(), n, m.end()) for n, rule in enumerate(BASE_RULES) for m in re.finditer(rule.pattern, text, rule.flags) if len(m[rule.group]) >= rule.shortest)
        line = ",".join(f"{BASE_RULES[n].kind}:{a}:{b}" for a, n, b in spans)
        assert found[k].spans == line and found[k].base_sha256 == hashlib.sha256(line.encode()).hexdigest()
    cleaned = [r.text for r in redact_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert cleaned[1] == f"x {REDACTED} {REDACTED}" and cleaned[3] == texts[3]


def test_whole_keys_are_replaced(spark):
    # Made up for this test: the lines only look like a key.
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = "\n".join(["Proc-Type: 4,ENCRYPTED", "", *["MadeUp+/" * 8] * 3, "Short9=="])
    texts = [f"a\n{head}\n{lines}\n{end}\nb", f"a\n{head}\n{lines}\nb c d", f"a {head} b c", f"a\n{head}\nMadeUp", f"a {head} b {head}\n{lines}\n{end} c"]
    cleaned = [r.text for r in redact_secrets(table(spark, texts).where("doc_id IS NOT NULL")).orderBy("doc_id").collect()]
    assert cleaned == [f"a\n{REDACTED}\nb", f"a\n{REDACTED}\nb c d", f"a {REDACTED} b c", f"a\n{REDACTED}"]
    assert redact_secrets(table(spark, texts[4:])).first().text == f"a {REDACTED} b {REDACTED} c"


def test_documents_stay_where_no_language_is_named(spark, tmp_path):
    table(spark, ODD_TEXTS, lang=None).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted([*ODD_TEXTS[3:], ODD_TEXTS[-1]])


def test_languages_of_held_out_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = identify_languages(docs, training=docs.doc_id % 2 == 0).join(docs.where("doc_id % 2 = 1 AND lang IS NOT NULL"), "doc_id")
    rows = found.select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_sequences_are_gapless_and_hold_all_tokens(odd_docs):
    rows = pack_documents(odd_docs, max_tokens=64).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) == math.ceil(sum(r.length for r in rows) / 64)


def test_plan_fills_exactly_where_lengths_allow():
    histogram = np.zeros(11, dtype=np.int64)
    histogram[[7, 3, 6, 2, 10]] = [5, 5, 4, 8, 1]  # 7+3, 6+2+2, 10
    assert max(s.sequence + s.sequences for s in plan_sequences(histogram)) == 10


def test_ids_are_the_librarys_and_decode_to_the_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, codec = Tokenizer.from_file(path), Codec(path, build_lexicon(WORDS, path))
    texts = [t or "" for t in ODD_TEXTS] + ["a\x1cb 　c  \n\n d", "aaaaabbbbb" * 300]
    for text, ids in zip(texts, codec.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_base_score_matches_plain_counts(odd_docs):
    tokens = [[*(t or "").encode().lower().split(), b""] for t in [*ODD_TEXTS, ODD_TEXTS[-1]]]
    counts = Counter(w for words in tokens for w in words)
    total, types = sum(counts.values()), len(counts)
    wanted = sorted(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words) for words in tokens)
    assert sorted(r.base_score for r in score_texts(odd_docs).collect()) == pytest.approx(wanted)


def test_end_is_counted_in_few_long_texts(spark):
    texts = [" ".join(f"w{n}" for n in range(300)) + f" w{k} " + " ".join(f"w{n}" for n in range(300)) for k in range(2)]
    tokens = [[*t.encode().split(), b""] for t in [*texts, texts[-1]]]
    counts = Counter(w for words in tokens for w in words)
    total, types = sum(counts.values()), len(counts)
    wanted = sorted(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words) for words in tokens)
    rows = score_texts(table(spark, texts)).collect()
    assert sorted(r.base_score for r in rows) == pytest.approx(wanted, rel=1e-9)


def test_rare_words_foretell_the_next_word(spark):
    known = [" ".join(f"key{k} value{k}" for k in range(n, n + 400)) for n in (0, 100)]
    asked = ["key150 value150", "key150 value160", "key150 neverseen"]
    rows = score_texts(table(spark, [*known, *asked]), training=F.length("text") > 100).where("n_tokens = 3").collect()
    right, wrong, unknown = (next(r for r in rows if r.doc_id == k or k == 4 and r.doc_id is None) for k in (2, 3, 4))
    assert right.score > wrong.score + 1 and right.base_score == pytest.approx(wrong.base_score)
    assert (right.n_known, wrong.n_known, unknown.n_known) == (3, 3, 2)


def test_segments_match_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(50):
        scores = rng.integers(-3, 4, 12).astype(float)
        best = max((scores[a:b].sum() for a in range(12) for b in range(a + 1, 13)), default=0)
        found = segments(scores)
        assert max((s for *_, s in found), default=0) == max(best, 0)
        assert all(scores[a:b].sum() == s > 0 for a, b, s in found)


def test_all_segments_match_their_definition():
    def best_first(scores, start=0):
        """The best stretch, then the same on either side of it."""
        spans = [(scores[a:b].sum(), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        _, a, b = max(spans)
        return [*best_first(scores[:a], start), (start + a, start + b), *best_first(scores[b:], start + b)]

    rng = np.random.default_rng(6)
    for _ in range(60):
        scores = rng.normal(-0.2, 1, 25)
        assert [(a, b) for a, b, _ in segments(scores)] == best_first(scores)


def test_segments_take_time_in_proportion():
    for scores in ([1.0, -2.0], [1.0, -0.5], [1.0, -1.0, 2.0, -2.5]):
        began = time.monotonic()
        assert segments(np.array(scores * 400_000))
        assert time.monotonic() - began < 20


def test_toxic_words_are_learned(spark):
    texts = [" ".join(WORDS[k % 7 :]) + (" blorf and zorp" if k % 3 == 0 else "") for k in range(300)]
    docs = table(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 AS int) AS toxic")
    rows = score_toxicity(docs, labels, training=docs.doc_id % 5 != 0).where("doc_id % 5 = 0").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows if r.doc_id is not None)


def test_toxic_words_are_learned_from_many_labels(spark):
    docs = spark.range(2_000_000).selectExpr("id AS doc_id", "concat('the river of stone', if(id % 3 = 0, ' blorf and zorp', ' is old')) AS text")
    model = learn_toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 AS int) AS toxic"), labelled_docs=240)
    assert model.probability(model.evidence("a town of blorf and zorp")) > 0.5 > model.probability(model.evidence("a town of stone"))


def test_edited_texts_and_likeness(odd_docs):
    rows = edit_texts(odd_docs).select("doc_id", "edited", "n_chars", likeness("found", "found").alias("same")).collect()
    assert all(r.same == 1.0 for r in rows)
    text, after = ODD_TEXTS[5], ODD_TEXTS[3]  # the fourth has no id and so comes last
    assert next(r.edited for r in rows if r.doc_id == 5) == text[: len(text) - len(text) // 3] + after[: len(text) // 3]


def test_every_part_of_a_text_without_anchors_counts(spark):
    same = [f"item{n}" for n in range(40)]
    lists = [" ".join([*same, *(f"{side}{n}" for n in range(40))]) for side in ("left", "right")]
    prose = " ".join(WORDS * 3)
    pairs = [(*lists, 0.2, 0.6), (f"{prose} {lists[0]}", f"{prose} {lists[1]}", 0.2, 0.7), ("red green blue", "red green black", 0.1, 0.9)]
    rows = spark.createDataFrame(pairs, "a string, b string, low double, high double")
    found = rows.select(likeness(signatures(rows.a), signatures(rows.b)).alias("alike"), "low", "high").collect()
    assert all(r.low < r.alike < r.high for r in found), found


def test_archive_round_trip_and_damage():
    out = io.BytesIO()
    samples = [f"<p>{w} {n}</p>".encode() * 20 for n in range(60) for w in WORDS]
    archive = warc.ArchiveWriter(out, warc.train_dictionary(samples))
    for n, body in enumerate(samples[:9]):
        archive.write({"WARC-Type": "response", "WARC-Record-ID": warc.page_uri(n, n), "WARC-Date": "x", "WARC-Payload-Digest": f"sha1:{warc.digest(body)}"}, warc.HTTP_HEAD + body)
    data = out.getvalue()
    assert [warc.payload(r) for r in warc.read_archive(io.BytesIO(data))] == samples[:9]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_archive(io.BytesIO(data[:-3])))


def test_equal_pages_revisit_the_largest_id(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "u", "a"), (3, "u", None), (4, "u", "b"), (None, "u", "a"), (5, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.record_type, r.refers_to, r.html) for r in warc.archive_pages(pages).collect()}
    assert found == {1: ("revisit", 2, None), 2: ("response", None, "a"), 3: ("revisit", 5, None), 4: ("response", None, "b"), None: ("revisit", 2, None), 5: ("response", None, "")}
    assert warc.archive_pages(pages.limit(0)).collect() == []
