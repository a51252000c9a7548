"""Turn a table of crawled documents into packed training sequences.

Language identification drops documents in no known language, quality rules remove boilerplate
lines and drop poor documents, SimHash keeps one document of each near-duplicate group, and
best-fit packing lays the token ids of what is left into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.llm import jobs, langid, packing, quality, simhash
from typica.session import run_dir, write_table
from typica.sources.tables import read_table

#: A text needing more phrases per character than this is in no language of the labelled samples.  Texts in
#: those languages need up to 0.31, those in a related language that was left out of the samples mostly 0.35 to 0.48.
MAX_PHRASE_RATE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach; without any labels all stay."""
    model = langid.fit(docs)
    if not model.languages:
        return docs
    found = langid.language_of(spark, model, F.col("text"))
    return docs.where((found["lang_pred"] != langid.UNKNOWN) & (found["phrase_rate"] <= MAX_PHRASE_RATE))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats across documents and drop documents that fail the rules."""
    others = [c for c in docs.columns if c != "text"]      # packed, so that no name meets one that the rules add
    packed_rows = docs.select("text", F.col("source").alias("host"), F.struct(*others).alias("row"))
    kept = quality.apply_rules(packed_rows, host="host").where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast(dict(docs.dtypes)["n_chars"])}
    return kept.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.one_of_each(docs, shingle_words=3)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of every document in training sequences."""
    pieces = packing.token_pieces(docs, jobs.tokenizer_file(), end_id=1, capacity=jobs.SEQUENCE_TOKENS)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near-duplicate removal", one_of_each),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
