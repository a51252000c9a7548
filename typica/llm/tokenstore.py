"""Write the token ids of documents as entropy-coded sections and read them back.

``write_ids`` range-partitions documents by id, encodes their texts and writes one row per
section: consecutive whole documents of about ``SECTION_IDS`` ids, the documents' ids and lengths,
and the coded ids.  Parquet is only the container, so any file system that Spark writes to will do
and half-written files never show.  ``read_ids`` decodes the sections in parallel.

A null text counts as empty, a null id sorts first, repeated ids are kept as separate documents
and columns other than the two named are ignored.  An empty table gives a readable, empty store.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typica.llm.rans import Section, encode_section
from typica.llm.wordtokens import word_tokenizer

SECTION_IDS = 1 << 21
SECTION = "part int, before long, n_ids long, doc_ids array<long>, lengths array<int>, data binary"


def _sections(tokenizer_path: str, end_id: int):
    """Arrow function: sorted (doc_id, text) rows to coded sections."""
    def code(part, before, keys, texts):
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        lengths = [len(t) // 4 for t in texts]
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
            pa.array([keys], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int32())),
            pa.array([encode_section(ids)], pa.binary())],
            names=["part", "before", "n_ids", "doc_ids", "lengths", "data"])

    def run(batches):
        tokenizer, part = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        before, keys, texts, size = 0, [], [], 0
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1).to_pylist())):
                keys.append(key)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SECTION_IDS:
                    yield code(part, before, keys, texts)
                    before, keys, texts, size = before + size, [], [], 0
        if keys:
            yield code(part, before, keys, texts)
    return run


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
              key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each document and write the ids in ascending key order."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_sections(tokenizer_path, end_id), SECTION).write.mode("errorifexists").parquet(path)


def _documents(batches):
    """Sections with their start, decoded: document ids, places and lengths of their ids in the store, and all the ids."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = Section(row["data"]).decode()
            if len(ids) != row["n_ids"]:
                raise ValueError(f"a section of part {row['part']} holds {len(ids)} ids, not {row['n_ids']}")
            lengths = np.array(row["lengths"], dtype=np.int64)
            yield row["doc_ids"], row["start"] + np.cumsum(lengths) - lengths, lengths, ids


def _ids(batches):
    """Arrow function: sections to one row of ids per document."""
    for keys, starts, lengths, ids in _documents(batches):
        ends = np.cumsum(lengths)
        for lo in range(0, len(lengths), 1000):
            cut = slice(lo, lo + 1000)
            first, last = int(ends[lo] - lengths[lo]), int(ends[cut][-1])
            offsets = np.concatenate([[0], ends[cut] - first]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[cut], pa.int64()), pa.array(starts[cut]),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[first:last].view(np.int32)))],
                names=["doc_id", "start", "ids"])


def _digests(batches):
    """Arrow function: sections to the length and checksum of each document's ids."""
    for keys, starts, lengths, ids in _documents(batches):
        raw = memoryview(ids.astype("<u4").tobytes())
        ends = (4 * np.cumsum(lengths)).tolist()
        crcs = [zlib.crc32(raw[a:b]) for a, b in zip([0, *ends], ends)]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts), pa.array(lengths), pa.array(crcs, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def _sections_with_start(spark: SparkSession, path: str) -> DataFrame:
    """Sections and the number of ids before each.  Only part totals are broadcast, one row per written partition."""
    sections = spark.read.schema(SECTION).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sections.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return sections.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("before"))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    return _sections_with_start(spark, path).mapInArrow(_ids, "doc_id long, start long, ids array<int>")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id``, ``start``, ``n_tokens`` and the checksum of its ids as little-endian unsigned 32-bit integers.

    Every id is read and decoded, but only its document's digest leaves the task.
    """
    return _sections_with_start(spark, path).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
