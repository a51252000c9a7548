"""Pack token sequences into as few fixed-length training sequences as possible.

Bulk-synchronous best-fit, longest pieces first.  Pieces are range-sorted by length, so pieces of
one length are a run of consecutive ranks, and open sequences with equally large gaps are runs of
consecutive numbers.  Each sweep takes the next length, matches its whole run to the smallest gap
that holds it, settles which piece gets which sequence by rank, updates the gaps and carries what
is left to the next larger gap or to new sequences.  Sorting, ranking and placing rows is done by
Spark; the sweeps see only the number of pieces per length, at most ``capacity`` numbers however
large the corpus is.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typica.llm.wordtokens import word_tokenizer
from typica.session import run_dir, write_table

#: Row numbers inside a partition take the low bits of Spark's monotonically increasing id.
ROW_BITS = 33


def plan_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where runs of equally long pieces go.

    ``counts`` has the number of pieces per length.  Returns one row per run: first rank (longest
    pieces first), first sequence, pieces per sequence, their length and the first one's offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)   # gap size -> runs of (first sequence, how many)
    sizes: list[int] = []                                         # gap sizes in use, sorted
    runs, rank, opened = [], 0, 0

    def leave(size: int, first: int, many: int) -> None:
        if size and many:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            placed = min(left, many * each)
            full, rest = divmod(placed, each)
            runs.append((rank, first, each, length, capacity - gap))
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), many - full - bool(rest))
            rank += placed
            left -= placed
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row so that no sequence exceeds ``capacity``.

    Rows of one sequence lie without gaps from offset 0.  Lengths must lie between 1 and
    ``capacity``; anything else, null included, is an error.  Repeated rows are separate pieces;
    an empty table gives an empty result.
    """
    spark, names = pieces.sparkSession, pieces.columns
    size = F.col(length).cast("int")
    checked = F.when(size.between(1, capacity), size).otherwise(
        F.raise_error(F.concat(F.lit("a piece can't be packed; its length is "), F.coalesce(size.cast("string"), F.lit("null")))))
    kept = [F.col(c).alias(f"c{i}") for i, c in enumerate(names)]
    # Written before sorting, which would otherwise compute its input twice to sample it.
    folder = run_dir(spark, "packing")
    sized = write_table(pieces.select(checked.alias("size"), F.struct(*kept).alias("row")), f"{folder}/pieces")
    ordered = sized.repartitionByRange(F.desc("size"), F.xxhash64("row")).sortWithinPartitions(F.desc("size"))
    # Written once, so that ranks stay the same when tasks run again.
    ranked = write_table(ordered.select(F.monotonically_increasing_id().alias("place"), "size", "row"),
                         f"{folder}/ranked")
    part = F.shiftright("place", ROW_BITS)
    counts = {r["size"]: r["n"] for r in ranked.groupBy("size").agg(F.count("*").alias("n")).collect()}
    parts = sorted((r["part"], r["n"]) for r in ranked.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    numbers = np.array([p for p, _ in parts], dtype=np.int64)
    before = np.concatenate([[0], np.cumsum([n for _, n in parts])]).astype(np.int64)
    runs = plan_runs(counts, capacity)

    def place(batches):
        for batch in batches:
            at = batch.column("place").to_numpy()
            rank = before[np.searchsorted(numbers, at >> ROW_BITS)] + (at & ((1 << ROW_BITS) - 1))
            first, sequence, each, long, offset = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1].T
            turn, slot = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence + turn), pa.array(offset + slot * long)],
                                             names=["row", "sequence_id", "offset"])

    row = ranked.schema["row"].dataType.simpleString()
    placed = ranked.mapInArrow(place, f"row {row}, sequence_id long, offset long")
    return placed.select(*[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(names)], "sequence_id", "offset")


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each document's ids, ``end_id`` last, into pieces of at most ``capacity``.

    Only documents longer than that are cut; a null text counts as empty and still has its end id.
    ``with_ids`` adds the ids themselves.
    """
    def run(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own), own))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(x, "<i4") for x in columns[5]], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(arrays)])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECE + ", ids array<int>" * with_ids)
