"""SimHash near-duplicates through deletion-variant signatures.

A fingerprint of 64 bits is cut into two halves.  Two fingerprints at most two bits apart either
share a half or differ by exactly one bit in each, so it is enough to index both halves and, with
one bit at a time left out, the upper half.  Fingerprints that share an index key are joined on it
and their distance is verified.  Keys shared by very many fingerprints are not joined: there the
other half is indexed with its bits left out too, after which all that share a key are within two
bits, and each is linked to the smallest of them alone.  No link is lost and no group is paired out.

Tables joined here grow with the documents, and compressed they look small enough to broadcast long
before they fit the driver's memory.  They therefore ask for merge joins.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typica.llm.components import connected_components
from typica.session import run_dir, write_table

MAX_BITS = 2
SEED = 42
#: Keys shared by more fingerprints than this are refined instead of joined.
CROWDED = 256
LOWER_HALF = 0xFFFFFFFF
SHINGLES_AT_ONCE = 1 << 17


def simhash(text: str | None, shingle_words: int, seed: int = SEED) -> int:
    """Fingerprint of the word shingles of a text, repeats included; zero without words."""
    words = (text or "").encode().lower().split()      # bytes: only A-Z change case, only ASCII white space cuts
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0] + [e + 1 for e in ends[:-1]]
    ends = ends[shingle_words - 1:] or ends[-1:]
    digest, total, ones = xxhash.xxh64_intdigest, len(ends), np.zeros(64, dtype=np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        near = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[near], ends[near])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed long; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), _text_hash(text))
    return rows.mapInArrow(run, "doc_id long, text_hash long, bits long")


def _text_hash(text: str):
    return F.xxhash64(F.col(text).cast("string")).alias("text_hash")


def _keys(bits):
    """Index keys of a fingerprint: each whole half, then the upper half without one bit, and that bit."""
    upper, lower = F.shiftrightunsigned(bits, 32), bits.bitwiseAND(F.lit(LOWER_HALF))
    entry = lambda kind, half, left_out: F.struct((half + F.lit(kind << 32)).alias("key"), left_out.cast("long").alias("side"))
    keys = [entry(0, upper, F.lit(0)), entry(1, lower, F.lit(0))]
    for b in range(32):
        keys.append(entry(2 + b, upper.bitwiseAND(F.lit(LOWER_HALF ^ (1 << b))), F.shiftright(upper, b).bitwiseAND(F.lit(1))))
    return F.explode(F.array(*keys))


def _finer_keys(key, bits):
    """Of members of a crowded key: the other half without as many bits as may still differ."""
    upper, lower = F.shiftrightunsigned(bits, 32), bits.bitwiseAND(F.lit(LOWER_HALF))
    other = F.when(F.shiftright(key, 32) == 1, upper).otherwise(lower)
    masks = lambda gone: F.lit([LOWER_HALF ^ sum(1 << b for b in bits) for bits in combinations(range(32), gone)])
    without = F.when(F.shiftright(key, 32) < 2, masks(2)).otherwise(masks(1))
    return F.explode(F.transform(without, lambda mask: F.struct(mask.alias("mask"), other.bitwiseAND(mask).alias("half"))))


def links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``bits`` that connect all within ``MAX_BITS`` bits.

    Every pair that near is linked directly or through fingerprints that are as near to both.
    """
    indexed = prints.select("bits", _keys(F.col("bits")).alias("entry")).select("bits", "entry.*")
    # A key with a bit left out matters only where that bit differs; equal halves meet in their own key.
    shared = indexed.groupBy("key").agg(F.count("*").alias("members"), F.min("side").alias("low"), F.max("side").alias("high")) \
        .where("members > 1 and (low != high or key < (2L << 32))").select("key", "members")
    met = write_table(indexed.join(shared.hint("merge"), "key"), run_dir(prints.sparkSession, "simhash"))
    few = met.where(F.col("members") <= CROWDED)
    other = few.select("key", F.col("bits").alias("b"), F.col("side").alias("other_side"))
    near = few.join(other.hint("merge"), "key").where(
        (F.col("bits") < F.col("b")) & ((F.col("side") != F.col("other_side")) | (F.col("key") < (2 << 32)))
        & (F.bit_count(F.col("bits").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select(F.col("bits").alias("a"), "b")
    many = met.where(F.col("members") > CROWDED).select("bits", "key", _finer_keys(F.col("key"), F.col("bits")).alias("finer"))
    least = many.groupBy("key", "finer").agg(F.min("bits").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = many.join(least.hint("merge"), ["key", "finer"]).where("bits != b").select(F.col("bits").alias("a"), "b")
    return near.union(stars).distinct()


def _grouped(docs: DataFrame, shingle_words: int, key: str, text: str) -> DataFrame:
    """Fingerprints of all rows with their group's ``root`` and ``component_id``, its smallest document id."""
    prints = write_table(fingerprints(docs, shingle_words, key, text), run_dir(docs.sparkSession, "fingerprints"))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(distinct.select("bits")))
    rooted = distinct.join(roots.hint("merge"), distinct["bits"] == roots["node"], "left") \
        .select("bits", "first", F.coalesce("root", "bits").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written first: Spark splits a fingerprint that very many documents have only if both sides are plain tables.
    groups = write_table(rooted.join(lowest.hint("merge"), "root").select("bits", "root", "component_id"),
                         run_dir(docs.sparkSession, "fingerprint-groups"))
    return prints.join(groups.hint("merge"), "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in at most ``MAX_BITS`` bits are linked, and
    ``component_id`` is the smallest document id that links reach.  Equal fingerprints are compared
    once, however many documents have them.  Documents without words share fingerprint zero and are
    linked like others; rows with a null id keep it and join groups by their text.
    """
    return _grouped(docs, shingle_words, key, text).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every near-duplicate group, with all its columns: that with the smallest document id.

    Rows are told apart by id and text, so ids may be null or repeated: a row without an id stays
    only where its whole group has none, and of rows that repeat the smallest id any one stays.
    """
    grouped = _grouped(docs, shingle_words, key, text).select(
        "doc_id", "text_hash", "root", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("least"))
    grouped = write_table(grouped, run_dir(docs.sparkSession, "groups"))
    repeated = grouped.where("least").groupBy("root").agg(F.count("*").alias("n")).where("n > 1").select("root")
    repeated = grouped.where("least").join(repeated.hint("merge"), "root").select("doc_id", "text_hash", "root")
    others = grouped.where("not least").select("doc_id", "text_hash", F.lit(None).cast("long").alias("root"))
    marked = write_table(others.union(repeated).distinct(), run_dir(docs.sparkSession, "near-duplicates")) \
        .select(*[F.col(c).alias(f"_marked_{c}") for c in ("doc_id", "text_hash", "root")])
    same = F.col(key).cast("long").eqNullSafe(F.col("_marked_doc_id")) & (_text_hash(text) == F.col("_marked_text_hash"))
    single = docs.join(marked.hint("merge"), same, "left_anti")
    chosen = docs.join(marked.where("_marked_root is not null").hint("merge"), same).dropDuplicates(["_marked_root"])
    return single.union(chosen.select(*docs.columns))
