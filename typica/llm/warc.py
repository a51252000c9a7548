"""Write pages as WARC archives and index them in two levels.

Archives are plain WARC/1.1 files written by Spark's text writer, so any file system will do and a
half-written file never shows.  Equal payloads are stored once; later copies are ``revisit``
records that refer to the first.  ``build_index`` reads the archives back, checks every payload
against its digest, sorts the captures by reversed-host URL key and packs them into compressed
blocks.  The blocks' first and last keys form a sparse directory: ``find`` searches it first, then
the block, and ``read_payload`` reads the bytes of one record alone.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from typica.session import run_dir, write_table

#: Payloads shorter than this are always stored.
MIN_SHARED_BYTES = 100
#: One task reads an archive as a whole, so payloads up to each number of bytes are written with others
#: of their kind, this many to a file: half a gigabyte at most.  Larger payloads have files of their own.
RECORDS_PER_FILE = {1 << 18: 2000, 1 << 23: 64, 1 << 62: 1}
BLOCK_LINES = 3000
RECORD_URI = "urn:x-page:"
CAPTURE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key with the host reversed, so that pages of a domain and its subdomains lie together."""
    url = re.sub("[\x00-\x20\x7F]", "%20", url or "").lower()      # as in the records
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    host = re.sub(r"^www\d*\.", "", host)
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _record(date: str) -> Column:
    """Header and block of one record; the text writer adds the two line ends that close it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda page: F.concat(F.lit(f"<{RECORD_URI}"), page.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    url = F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.coalesce(line("WARC-Record-ID", uri(F.col("page_id"))), F.lit("")), F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Date", F.lit(date)), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", uri(F.col("refers_to"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """One record per row of ``pages`` (``page_id``, ``url``, ``html``); a null source is an empty payload.

    Of equal payloads of ``MIN_SHARED_BYTES`` or more, the smallest ``page_id`` is the response.
    Rows that repeat that id as well are responses too, as are rows without an id.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    shared = rows.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    shared = write_table(shared, run_dir(pages.sparkSession, "shared-payloads"))
    refers = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    kind = F.expr("case " + " ".join(f"when payload_bytes <= {top} then {top}L" for top in sorted(RECORDS_PER_FILE)) + " end")
    kinds = [r[0] for r in rows.select(kind).distinct().collect()]
    for top in sorted(kinds) or [min(RECORDS_PER_FILE)]:
        rows.where(kind == top).join(shared, "digest", "left").withColumn("refers_to", refers).select(_record(date).alias("value")) \
            .write.mode("append").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE[top]).text(path)


def read_record(content: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, payload and end of the record that starts at ``at``."""
    head = content.index(b"\r\n\r\n", at)
    lines = content[at:head].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no record starts at byte {at}")
    fields = dict(x.split(": ", 1) for x in lines[1:])
    start, end = head + 4, head + 4 + int(fields["Content-Length"])
    body = content.index(b"\r\n\r\n", start, end) + 4
    fields["HTTP"] = content[start:body].decode()
    return fields, content[body:end], end


def _captures(batches):
    """Arrow function: whole archives to one row per record, each payload checked against its digest."""
    page = lambda value: int(value.strip("<>").removeprefix(RECORD_URI)) if value else None
    names = [x.split()[0] for x in CAPTURE.split(", ")] + ["key"]
    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            content, at, rows = content.as_py(), 0, []
            while at < len(content):
                fields, payload, end = read_record(content, at)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                stored = fields["WARC-Type"] == "response"
                if stored and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{file}: the payload at byte {at} doesn't match its digest")
                size = len(payload) if stored else int(re.search(r"Content-Length: (\d+)", fields["HTTP"])[1])
                url = fields.get("WARC-Target-URI")
                rows.append((page(fields.get("WARC-Record-ID")), url, size, digest, fields["WARC-Type"],
                             page(fields.get("WARC-Refers-To")), file, at, end - at, url_key(url)))
                at = end + 4
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _blocks(batches):
    """Arrow function: captures sorted by key to compressed blocks of ``BLOCK_LINES`` lines."""
    def pack(lines):
        data = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
        return pa.RecordBatch.from_arrays([pa.array([lines[0][0]]), pa.array([lines[-1][0]]), pa.array([len(lines)], pa.int32()),
                                           pa.array([data], pa.binary())], names=["first_key", "last_key", "lines", "data"])
    held = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(row)
            if len(held) == BLOCK_LINES:
                yield pack(held)
                held = []
    if held:
        yield pack(held)


BLOCK = "first_key string, last_key string, lines int, data binary"


def build_index(spark: SparkSession, archives: str, path: str) -> None:
    """Read the archives back and write their captures as sorted, compressed blocks.

    Every record is a capture, repeated ones too; archives without records give an empty index.
    """
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    captures = write_table(files.mapInArrow(_captures, CAPTURE + ", key string"), f"{path}/captures")
    names = [x.split()[0] for x in CAPTURE.split(", ")]
    ordered = captures.select("key", *names).repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(_blocks, BLOCK).write.parquet(f"{path}/blocks")


def _lines(data: bytes) -> list[list]:
    return [json.loads(x) for x in zlib.decompress(data).decode().split("\n")]


def _open(key: str | None = None):
    """Arrow function: blocks to their captures, or to those of one key, found by binary search."""
    names = [x.split()[0] for x in CAPTURE.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def run(batches):
        for batch in batches:
            for data in batch.column(0).to_pylist():
                lines = _lines(data)
                if key is not None:
                    of = lambda line: line[0]
                    lines = lines[bisect_left(lines, key, key=of):bisect_right(lines, key, key=of)]
                columns = list(zip(*lines))[1:] or [()] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    return run


def captures(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the index, from its blocks."""
    return spark.read.schema(BLOCK).parquet(f"{path}/blocks").select("data").mapInArrow(_open(), CAPTURE)


def find(spark: SparkSession, path: str, url: str) -> DataFrame:
    """Captures of one URL; only blocks whose directory entry spans its key are opened."""
    key = url_key(url)
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    return blocks.select("data").mapInArrow(_open(key), CAPTURE)


def read_payload(spark: SparkSession, capture: Row) -> bytes | None:
    """Payload of one capture, for which only its record's bytes are read; a revisit stores none."""
    if capture["record_type"] != "response":
        return None
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(capture["file"])
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        stream.seek(capture["offset"])
        record = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
    finally:
        stream.close()
    return read_record(record, 0)[1]
