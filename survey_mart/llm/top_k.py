"""Exact top-k search by inner product over integer vectors.

Every query is scored against every row, term by term: a term (a vector component) has
postings, the rows where it is not 0 with their weights, and each of a query's terms
scatters its weighted postings into an array with one score per row. Rows and queries are
dealt into blocks, so a task holds one block of each, and the best k of each block are
merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, query_copy long, vec_id long, score long"
ARROW_FOUND = pa.schema([(name, pa.int64()) for name in ("query_id", "query_copy", "vec_id", "score")])

# Numbers in a block of rows, at most: the block's size in memory does not depend on the vectors' length.
BLOCK_NUMBERS = 8_000_000


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``(vec_id, copy, terms)`` with ``terms`` = floor(scale * component) for each component.

    Vectors that are NULL, or hold a NULL or non-finite component, and rows without an id
    are left out. Rows that share an id all stay, numbered by ``copy`` in the order of their vectors.
    """
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(value(x)) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(value(x) * scale)).alias("terms"))
            .withColumn("copy", F.row_number().over(Window.partitionBy("vec_id").orderBy("terms")).cast("long")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one array; shorter ones are filled up with 0."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    rows = np.arange(len(scores))
    if len(scores) > k:
        rows = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def search_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best of ``rows`` for each of ``queries`` (all, if fewer), a query's own row left out."""
    width = max((n for t in (rows, queries) for n in
                 np.diff(t.column("terms").combine_chunks().offsets.to_numpy())), default=0)
    ids, copies = rows.column("vec_id").to_numpy(), rows.column("copy").to_numpy()
    weights = _matrix(rows.column("terms"), width)
    postings = [(found, weights[found, term]) for term in range(width)
                for found in [np.flatnonzero(weights[:, term])]]
    out = []
    for query_id, copy, query in zip(queries.column("vec_id").to_pylist(), queries.column("copy").to_pylist(),
                                     _matrix(queries.column("terms"), width)):
        scores = np.zeros(len(ids), dtype=np.int64)
        for term in np.flatnonzero(query):
            found, weight = postings[term]
            scores[found] += query[term] * weight
        others = np.flatnonzero((ids != query_id) | (copies != copy))
        best = others[_best(scores[others], ids[others], k)]
        out.append((np.full(len(best), query_id), np.full(len(best), copy), ids[best], scores[best]))
    columns = [np.concatenate(x) if out else np.empty(0, np.int64) for x in (zip(*out) if out else [[]] * 4)]
    return pa.table([pa.array(x, pa.int64()) for x in columns], schema=ARROW_FOUND)


def top_k(vectors: DataFrame, every: int = 100, k: int = 10, row_block: int = 32_768,
          query_block: int = 4_096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k best rows for each vector whose id ``every`` divides.

    ``vectors`` comes from ``integer_vectors``. Ranks start at 1. Every row is searched, and rows
    that share an id ask and are found each.
    """
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("terms"))).first()
    row_block = max(1, min(row_block, BLOCK_NUMBERS // max(width or 0, 1)))
    row_blocks, query_blocks = n // row_block + 1, n // every // query_block + 1
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = vectors.withColumn("row_block", deal(row_blocks)).withColumn("query_block", each(query_blocks))
    queries = (vectors.where(F.col("vec_id") % every == 0)
               .withColumn("query_block", deal(query_blocks)).withColumn("row_block", each(row_blocks)))
    keys = ("row_block", "query_block")
    found = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        lambda a, b: search_block(a, b, k), FOUND)
    order = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
