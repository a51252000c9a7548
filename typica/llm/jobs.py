"""Apply the operators to whole tables: each job takes a session and the folder with the tables.

Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.llm import (
    htmltext, imatch, langid, packing, pieces, quality, search, simhash, tokencounts, tokenstore, toxicity, warc)
from typica.session import run_dir
from typica.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
#: Documents with more tokens than this don't fit a training context.
CONTEXT_TOKENS = 1024


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids in doc_id order, read them back and digest them."""
    path = run_dir(spark, "token-ids")
    tokenstore.write_ids(read_table(spark, tables_dir, "documents"), path, tokenizer_file(), end_id=2)
    return tokenstore.read_digests(spark, path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, with its source as the host."""
    judged = quality.apply_rules(read_table(spark, tables_dir, "documents"), host="source")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = langid.fit(docs.where(_remainder(5) != 0))
    return langid.identify(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "phrase_rate")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``SEQUENCE_TOKENS``."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_file(), end_id=1, capacity=SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edit that replaces its second half."""
    return imatch.edited_likeness(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return htmltext.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, index them and list the captures found there."""
    folder = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/archives")
    warc.build_index(spark, f"{folder}/archives", f"{folder}/index")
    return warc.captures(spark, f"{folder}/index")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled three quarters that aren't held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(_remainder(4) != 2)))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", "predicted")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with SentencePiece pieces, decode it and say whether the text came back."""
    return pieces.encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_TOKENIZER))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, among all documents."""
    return search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds the context; each call starts a cache of its own."""
    counted = tokencounts.count_tokens(read_table(spark, tables_dir, "documents"), run_dir(spark, "token-count-cache"), tokenizer_file(BYTE_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
