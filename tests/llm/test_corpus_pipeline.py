"""All stages of the corpus pipeline on a few odd documents, made up for the test."""

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

from fareway.llm.secret_scan import REDACTED

SCHEMA = "doc_id long, text string, lang string, row long, document string, score double"  # the last three clash with inner names


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "river", "of", "stone", "and", "old", "bridges", "near", "a", "town"]) + draw.choice(["", "s", "ing"]) for _ in range(words))


def test_every_stage_takes_effect(spark, tmp_path):
    long = prose(1, 4000)
    texts = {
        1: (None, "en"),
        2: ("", None),
        3: ("12 -- 34", "en"),
        4: (prose(2, 60), "en"),
        5: (prose(2, 60).replace(" ", "  "), None),  # equal to 4 but for white space, and longer
        6: (long, "en"),
        7: (long + " end", "en"),  # a near copy
        8: (prose(3, 80), None),
        9: ("password = hunter2hunter2 " + prose(4, 70), "en"),
        10: ("x", "de"),
    }
    rows = [(k, text, lang, 1, "d", 0.5) for k, (text, lang) in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert sorted(after.columns) == sorted(docs.columns)
            left[name] = {r.doc_id: r for r in after.collect()}
            docs = after
    assert set(left["language_id"]) == set(range(4, 11))
    assert left["language_id"][8].lang == "en" and left["language_id"][10].lang == "de"
    assert set(left["exact_dedup"]) == {5, 6, 7, 8, 9, 10}
    kept = set(left["near_dedup"])
    assert {5, 8, 9, 10} < kept and len(kept & {6, 7}) == 1
    assert set(left["secret_scan"]) == kept
    assert "hunter2" not in left["secret_scan"][9].text and REDACTED in left["secret_scan"][9].text

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lengths = {k: len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for k, r in left["secret_scan"].items()}
    assert {k: sum(p.length for p in packed if p.doc_id == k) for k in {p.doc_id for p in packed}} == lengths


def test_empty_table_goes_through(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
