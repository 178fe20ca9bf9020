"""The corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm import (
    byte_bpe,
    chat_format,
    exact_dedup,
    filter_audit,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    quality_rules,
    token_files,
    url_filter,
    vector_codes,
    word_overlap,
)
from salesdeck.session import new_work_dir

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the attention model and a word-unigram base line."""
    return lm_scoring.score_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays, the group size and the text digest of every document."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with lines dropped that repeat within or across documents."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.measured(docs)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[F.col(f"quality.{n}").alias(n) for n in names])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page; hosts named for unwanted content are the block list."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.hosts_with_words(pages))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token files of all documents and returns each one's place, length and checksum as read back."""
    files = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, _vocabulary("word_bpe_49k.json"))
    read = token_files.read_token_files(spark, files)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's byte-level ids and of the text decoded from them."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks)
    decoded = byte_bpe.decode_documents(encoded, ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source at every step of all their orders."""
    rows, failing = filter_audit.failing_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit_filters(rows, failing)


def overlapping_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return word_overlap.overlapping_documents(_table(spark, folder, "documents"), shingle=2, percent=80)


def vector_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as eight codebook numbers each, with their errors."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations (conv_id, turn, role, text) and describes each as read back from the formatted text."""
    formatted = chat_format.format_conversations(chat_format.reply_chain(turns))
    read = chat_format.read_conversations(formatted).alias("r")
    both = formatted.alias("f").join(read, F.col("f.conv_id").eqNullSafe(F.col("r.conv_id")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return both.select(
        "r.conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
