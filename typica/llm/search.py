"""Rank all documents for each query by exact integer term scores, as products of dense tiles.

Documents are reduced once to the terms that some query uses.  Each task then lays its documents
out in tiles of impacts, terms by documents, and multiplies them by tiles of query weights.  Both
hold whole numbers in float64, and a tile's sums stay below 2^53, so the fast floating point
product is exact whatever order it adds in.  Of every tile only the best documents of each query
stay, equal scores by smaller id, and Spark merges those of all tasks in two steps.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typica.session import run_dir, write_table

#: Queries are taken in blocks of at most this many (query, distinct term) cells; a longer query is a block alone.
BLOCK_CELLS = 1 << 22
TILE_TERMS = 512
TILE_DOCUMENTS = 1024
#: No term counts for more than this in a document, however often it occurs there.
MAX_IMPACT = 1_000_000
EXACT = 1 << 53
NO_ID = (1 << 63) - 1
#: ASCII letters, lower-cased, and digits stay, as do all bytes of other characters; the rest parts terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
MATCHES = "doc_id long, size long, terms array<int>, times array<int>"
BEST = "query int, score long, doc_id long"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any characters beyond ASCII; only A-Z change case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _blocks(queries: DataFrame, key: str, text: str):
    """Queries as (ids, terms of each) whose matrix of queries by distinct terms has a bounded size."""
    ids, counts, known = [], [], set()
    for row in queries.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).distinct().toLocalIterator():
        own = Counter(terms(row["text"]))
        if ids and (len(ids) + 1) * len(known | own.keys()) > BLOCK_CELLS:
            yield ids, counts
            ids, counts, known = [], [], set()
        ids.append(row["id"])
        counts.append(own)
        known |= own.keys()
    if ids:
        yield ids, counts


def _matches(shared):
    """Arrow function: (doc_id, text) to the number of terms and those that queries use, with their occurrences."""
    def run(batches):
        find = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                times = Counter(map(find, words))
                times.pop(None, None)
                sizes.append(len(words))
                found.append(times)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array([list(t) for t in found], pa.list_(pa.int32())),
                pa.array([list(t.values()) for t in found], pa.list_(pa.int32()))], names=["doc_id", "size", "terms", "times"])
    return run


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_first(score: np.ndarray, doc: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, equal ones by smaller document id."""
    order = np.lexsort((doc, -score, query))
    starts = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0]) if len(order) else np.zeros(0, np.int64)
    turn = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[turn < k]


def score_tile(weights: np.ndarray, columns: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int) -> np.ndarray:
    """Scores of all queries for the documents of a tile, from the (term, document, impact) cells that are not zero."""
    scores = np.zeros((len(weights), n_docs), dtype=np.int64)
    order = np.argsort(columns, kind="stable")
    columns, docs, impacts = columns[order], docs[order], impacts[order]
    used, column = np.unique(columns, return_inverse=True)
    for first in range(0, len(used), TILE_TERMS):
        cells = slice(*np.searchsorted(column, [first, first + TILE_TERMS]))
        near, place = np.unique(docs[cells], return_inverse=True)
        own = weights[:, used[first:first + TILE_TERMS]]
        exact = int(own.sum(axis=1).max(initial=0)) * MAX_IMPACT < EXACT
        kind = np.float64 if exact else np.int64           # whole numbers multiply slowly, but a sum may need 64 bits
        tile = np.zeros((own.shape[1], len(near)), dtype=kind)
        tile[column[cells] - first, place] = impacts[cells]
        scores[:, near] += (own.astype(kind) @ tile).astype(np.int64)
    return scores


def _best(shared, documents: int, all_terms: int, k: int):
    """Arrow function: matches to the task's best documents of each query."""
    def run(batches):
        n_queries, rows, columns, values = shared.value
        weights = np.zeros((n_queries, int(columns.max(initial=0)) + 1), dtype=np.int64)
        weights[rows, columns] = values
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                tile = batch.slice(at, TILE_DOCUMENTS)
                ids = tile.column(0).fill_null(NO_ID).to_numpy()
                lengths = np.array([25 + 75 * n * documents // all_terms for n in tile.column(1).to_pylist()], dtype=np.int64)
                docs = np.repeat(np.arange(len(ids)), tile.column(2).value_lengths().to_numpy())
                times = tile.column(3).flatten().to_numpy().astype(np.int64)
                impacts = 1_000_000_000 * times // (1000 * times + 8 * lengths[docs])
                scores = score_tile(weights, tile.column(2).flatten().to_numpy(), docs, impacts, len(ids))
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.zeros(n_queries, np.int64)
                query, doc = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                found = [np.concatenate(pair) for pair in zip(held, (query, scores[query, doc], ids[doc]))]
                kept = best_first(found[1], found[2], found[0], k)
                held = [column[kept] for column in found]
        yield pa.RecordBatch.from_arrays([pa.array(held[0].astype(np.int32)), pa.array(held[1]), pa.array(held[2], mask=held[2] == NO_ID)],
                                         names=["query", "score", "doc_id"])
    return run


def _highest(rows: DataFrame, k: int, *groups) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank(docs: DataFrame, ids: list, counts: list, k: int, folder: str, id_type: str) -> DataFrame | None:
    """Best documents for one block of queries; none where no document has a term."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    matched = write_table(docs.mapInArrow(_matches(spark.sparkContext.broadcast(vocabulary)), MATCHES), folder)
    totals = matched.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    if not totals[0]:
        return None
    holding = dict(matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    cells = [(q, vocabulary[term], times * term_weight(totals[0], holding[vocabulary[term]]))
             for q, own in enumerate(counts) for term, times in own.items() if vocabulary[term] in holding]
    rows, columns, values = np.array(cells, dtype=np.int64).reshape(-1, 3).T
    shared = spark.sparkContext.broadcast((len(ids), rows, columns, values))
    best = matched.mapInArrow(_best(shared, *totals, k), BEST).withColumn("share", F.spark_partition_id() % 64)
    merged = _highest(_highest(best, k, "query", "share"), k, "query")
    names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {id_type}")
    return merged.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores rank by ascending document id, null ids last.  Null and empty texts have no terms,
    so such a query has no rows.  Repeated documents are ranked each; a query repeated with its id is
    answered once, and different texts under one id are queries of their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = queries.schema[query_key].dataType.simpleString()
    folder = run_dir(spark, "search")
    ranked = [_rank(rows, ids, counts, k, f"{folder}/{i}", kind) for i, (ids, counts) in enumerate(_blocks(queries, query_key, query_text))]
    none = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, [r for r in ranked if r is not None] or [none])
