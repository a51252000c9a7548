"""Token counts of documents through a cache of digests.

The cache is a Parquet table of (tokenizer, digest of a text, number of tokens) that any number of
runs share.  A run digests its texts, looks the digests up, encodes one text of each digest that is
missing, and appends the new counts.  Texts are only moved where they have to be encoded; copies are
encoded once, and a later run over mostly known texts encodes only what is new.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.session import exists, run_dir, write_table

CACHE = "digest binary, n_tokens long, tokenizer string"
#: Texts are encoded in groups of about this many characters.
CHARS_AT_ONCE = 1 << 21
#: A digest shared by more than one in this many rows is joined by broadcast; there are at most as many.
FREQUENT = 1000


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenizer_version(path: str) -> str:
    """Digest of the vocabulary file and the library's version: counts are shared only where both are equal."""
    from tokenizers import __version__

    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + __version__.encode()).hexdigest()


def _count(path: str):
    """Arrow function: (digest, text) to (digest, n_tokens)."""
    def run(batches):
        tokenizer = _tokenizer(path)
        for batch in batches:
            texts, counts, first, size = batch.column(1).to_pylist(), [], 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size > CHARS_AT_ONCE or i == len(texts) - 1:
                    counts += map(len, tokenizer.encode_batch_fast(texts[first:i + 1], add_special_tokens=False))
                    first, size = i + 1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])
    return run


def read_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version, each digest once though runs at the same time may both have added it."""
    if not exists(spark, cache):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache: str, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row, with counts from and for the table at ``cache``.

    ``normalise`` is applied to texts before anything else, for vocabularies that ignore case or
    the like; more texts then share a count.  A null text counts as empty, and an empty one has no
    tokens.  Rows with null or repeated ids are kept as they are, and an empty table gives an empty result.
    """
    spark, version, folder = docs.sparkSession, tokenizer_version(tokenizer_path), run_dir(docs.sparkSession, "token-counts")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    content = normalise(content) if normalise else content
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), content.alias("text"))
    rows = rows.select("doc_id", "text", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("doc_id").alias("row"))
    digested = write_table(rows.select("doc_id", "digest", "row", F.octet_length("text").cast("long").alias("n_bytes")), f"{folder}/rows")
    # One row stands for all copies of a text.
    distinct = write_table(digested.groupBy("digest").agg(F.min("row").alias("row"), F.count("*").alias("copies")), f"{folder}/digests")
    total, different = distinct.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.count("*")).first()
    missing = write_table(distinct.join(read_counts(spark, cache, version), "digest", "left_anti").select("digest", "row"), f"{folder}/missing")
    # Where few are missing Spark may broadcast them, and no text moves; else texts go to their digests by a merge join.
    wanted = missing.hint("merge") if 10 * missing.count() > different else missing
    new = rows.join(wanted, ["digest", "row"]).select("digest", "text").mapInArrow(_count(tokenizer_path), "digest binary, n_tokens long")
    new.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    known = write_table(distinct.join(read_counts(spark, cache, version), "digest"), f"{folder}/known")
    frequent = F.broadcast(known.where(F.col("copies") * FREQUENT > total).select("digest", "n_tokens"))
    others = known.where(F.col("copies") * FREQUENT <= total).select("digest", "n_tokens")
    counted = digested.join(frequent, "digest").union(digested.join(frequent, "digest", "left_anti").join(others, "digest"))
    return counted.select("doc_id", "n_bytes", "n_tokens")
