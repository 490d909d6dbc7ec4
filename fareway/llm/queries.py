"""The operators applied to the tables of a folder, with production parameters.

Each query takes `(spark, data_dir)`, reads a whole table from
`<data_dir>/<name>.parquet` and returns one row per document, piece or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.byte_bpe import encode_documents
from fareway.llm.exact_dedup import find_copies
from fareway.llm.language_id import identify_languages
from fareway.llm.language_model import score_texts
from fareway.llm.lexical_search import search_documents
from fareway.llm.license_scan import scan_licenses
from fareway.llm.packing import pack_documents
from fareway.llm.secret_scan import find_secrets
from fareway.llm.simhash import near_duplicates
from fareway.llm.spot_signatures import edit_texts, fingerprint, likeness
from fareway.llm.token_alignment import align_tokenizers
from fareway.llm.toxicity import score_toxicity
from fareway.llm.warc import archive_pages
from fareway.sources.tables import read_table


def fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text (null: empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the equal one that stays, white space aside."""
    copies = find_copies(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and keys in each document, by place."""
    return find_secrets(read_table(spark, data_dir, "documents")).drop("row")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; one fold of three is held out from learning."""
    found = identify_languages(read_table(spark, data_dir, "documents"), training=fold(3) != 1)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 4096."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    coded = encode_documents(read_table(spark, data_dir, "documents"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic; one fold of five is held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    found = score_toxicity(read_table(spark, data_dir, "documents"), labels, training=fold(5) != 0)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through compressed web archives."""
    return archive_pages(read_table(spark, data_dir, "pages")).drop("url", "html")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike those of its edited text and the next document are."""
    found = edit_texts(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("found")).alias("fingerprint"),
        fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under the corpus's language model; one fold of ten is held out."""
    found = score_texts(read_table(spark, data_dir, "documents"), training=fold(10) != 0)
    return found.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a piece model line up in each document."""
    return align_tokenizers(read_table(spark, data_dir, "documents")).drop("row")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("row")
