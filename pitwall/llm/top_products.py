"""Exact search for the largest inner products.

Candidates are dealt into blocks, and every block of queries meets every block
of candidates. Within a meeting, candidates come in order of decreasing length.
By Cauchy-Schwarz, a query is done with a block once its length times the next
candidate's cannot reach its k-th best score. Before that, the vectors are
rotated so that most of their length lies in the first places: the product of
these places plus the product of the remaining lengths bounds the score, and
only candidates whose bound is high enough are multiplied out.

Queries start with the k-th best score among the longest candidates of all, so
most blocks are left early.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.staging import stored

#: Rows of a block of queries and of a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 1_000, 50_000
#: So many longest candidates give the first bounds.
LONGEST = 2_000
_CHUNK = 2_048


def scaled_integers(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Vectors as packed 64-bit integers floor(scale * x), with their length: vec_id, vector, length.

    Vectors that are null or hold null or non-finite components are left out,
    as are rows without an id. A component that does not fit in 64 bits is an error.
    """

    def convert(batches):
        for batch in batches:
            ids, vectors, lengths = [], [], []
            for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if vec_id is None or values is None or None in values:
                    continue
                exact = np.floor(np.asarray(values, np.float64) * scale)
                if np.isfinite(exact).all():
                    if (np.abs(exact) >= 2**63).any():
                        raise OverflowError(f"vector {vec_id} has a component that does not fit in 64 bits")
                    ids.append(vec_id)
                    vectors.append(exact.astype("<i8").tobytes())
                    lengths.append(float(np.sqrt((exact**2).sum())))
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(vectors, pa.binary()), pa.array(lengths, pa.float64())],
                names=["vec_id", "vector", "length"],
            )

    return embeddings.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, vector binary, length double")


def _matrix(vectors, width: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for n, vector in enumerate(vectors):
        own = np.frombuffer(vector, "<i8")
        out[n, : len(own)] = own
    return out


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int):
    """The k best rows of every query, ties to smaller ids."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], vec_id[kept], score[kept]


def _products(left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Inner products of rows, none larger than `most`; an error if one does not fit in 64 bits."""
    out = np.einsum("ij,ij->i", left, right)
    # Such products can overflow, so they are computed with integers of any size.
    for row in np.flatnonzero(most >= 2.0**62):
        exact = sum(a * b for a, b in zip(left[row].tolist(), right[row].tolist(), strict=True))
        if abs(exact) >= 2**63:
            raise OverflowError("an inner product does not fit in 64 bits")
        out[row] = exact
    return out


def block_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    floors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    rotation: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of every query within one block that reach the query's floor: (query row, id, score)."""
    size = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.argsort(-size, kind="stable")
    ids, vectors, size = ids[order], vectors[order], size[order]
    query_size = np.sqrt((queries.astype(float) ** 2).sum(1))
    head = max(1, queries.shape[1] // 4)
    turned, turned_queries = vectors @ rotation[:, :head], queries @ rotation[:, :head]
    rest = np.sqrt(np.maximum(size**2 - (turned**2).sum(1), 0))
    query_rest = np.sqrt(np.maximum(query_size**2 - (turned_queries**2).sum(1), 0))
    floors = floors.copy()
    found = (np.zeros(0, np.int64),) * 3
    for start in range(0, len(ids), _CHUNK):
        part = slice(start, start + _CHUNK)
        slack = 1e-6 * (1 + query_size * size[start])  # for rounding
        going = np.flatnonzero(query_size * size[start] + slack >= floors)
        if not len(going):
            break
        bound = turned_queries[going] @ turned[part].T + np.outer(query_rest[going], rest[part])
        row, column = np.nonzero(bound + slack[going, None] >= floors[going, None])
        row, column = going[row], column + start
        other = query_ids[row] != ids[column]
        row, column = row[other], column[other]
        score = np.empty(len(row), np.int64)
        for at in range(0, len(row), 100_000):
            some = slice(at, at + 100_000)
            score[some] = _products(queries[row[some]], vectors[column[some]], query_size[row[some]] * size[column[some]])
        merged = [np.concatenate(pair) for pair in zip(found, (row, ids[column], score), strict=True)]
        found = _best(*merged, k)
        query, _, best = found
        full = np.flatnonzero(np.bincount(query, minlength=len(query_ids)) >= k)
        last = np.searchsorted(query, full, side="right") - 1
        floors[full] = np.maximum(floors[full], best[last])
    return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k largest inner products with all other vectors: query_id, rank, vec_id, score.

    Both tables are as `scaled_integers` returns them. Ties go to smaller ids; a
    query with fewer than k candidates gets them all. Vectors of different
    dimensions are compared as if filled with zeros.
    """
    spark = vectors.sparkSession
    total, width = vectors.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    asked = queries.count()
    width = max((width or 0) // 8, 1)
    longest = vectors.orderBy(F.desc("length"), "vec_id").limit(LONGEST).toPandas()
    first = _matrix(longest["vector"], width)
    _, _, axes = np.linalg.svd(first.astype(float) if len(first) else np.zeros((1, width)), full_matrices=True)
    rotation = np.ascontiguousarray(axes.T)
    shared = spark.sparkContext.broadcast((longest["vec_id"].to_numpy(np.int64), first, rotation))

    def with_floor(batches):
        ids, seeds, turn = shared.value
        for batch in batches:
            own = np.asarray(batch.column(0))
            rows = _matrix(batch.column(1).to_pylist(), width)
            row, _, score = block_products(own, rows, np.full(len(own), -np.inf), ids, seeds, turn, k)
            floors = np.full(len(own), -np.inf)
            full = np.flatnonzero(np.bincount(row, minlength=len(own)) >= k)
            floors[full] = score[np.searchsorted(row, full, side="right") - 1]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(floors)], names=["q", "vector", "floor"])

    query_blocks, blocks = -(-asked // QUERY_BLOCK) or 1, -(-total // CANDIDATE_BLOCK) or 1
    floored = queries.select("vec_id", "vector").mapInArrow(with_floor, "q long, vector binary, floor double")

    def dealt(rows: DataFrame, key: str, own: str, number: int, other: str, others: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(number)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(floored, "q", "query_block", query_blocks, "block", blocks)
    right = dealt(vectors.select("vec_id", "vector"), "vec_id", "block", blocks, "query_block", query_blocks)

    def meet(asking: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        query_ids, ids = asking["q"].to_numpy(np.int64), candidates["vec_id"].to_numpy(np.int64)
        row, vec_id, score = block_products(
            query_ids,
            _matrix(asking["vector"], width),
            asking["floor"].to_numpy(float),
            ids,
            _matrix(candidates["vector"], width),
            shared.value[2],
            k,
        )
        return pd.DataFrame({"query_id": query_ids[row], "vec_id": vec_id, "score": score})

    key = ["query_block", "block"]
    met = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products_of_every(embeddings: DataFrame, step: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """`top_products` for the vectors whose id is divisible by `step` among all vectors of a table."""
    vectors = stored(scaled_integers(embeddings, scale), "vectors")
    return top_products(vectors, vectors.where(F.col("vec_id") % step == 0), k)
