"""Approximate nearest neighbours with few random projections and a kd-tree.

Vectors are projected to ``PROJECTED`` dimensions with normally distributed factors. That
distribution is stable: a squared distance after projection is the true one times a
chi-square variable. Each shard of the vectors gets a kd-tree over its projections. A query
takes the tree's leaves in the order of their projected distance, and its candidates are
verified on the original vectors. It stops when the chi-square test says that a vector closer
than the worst of its best ``k`` would have been met before with chance ``CERTAINTY``.

The largest inner product is a nearest-neighbour search as well: one more dimension brings all
vectors to the same length, after which the closest vector has the largest product.

Shards and blocks of queries have a fixed size, and every block meets every shard in a group
of its own, so no task grows with the table. Equal vectors share one place in the tree.

Defined results for odd input: vectors that are null, zero, or hold null or non-finite numbers
take no part, nor do rows without an id or with another length than most; ties go to the
smaller id; rows that repeat a query's id aren't its neighbours; with fewer candidates than
``k`` all are returned; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
CERTAINTY = 0.99
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
LEAF_ROWS = 256


def chi_square(x: np.ndarray, freedom: int = PROJECTED) -> np.ndarray:
    """The chi-square distribution function, for an even number of degrees of freedom."""
    half, term, total = x / 2, np.ones_like(x), np.ones_like(x)
    for i in range(1, freedom // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def stopping_ratio(certainty: float) -> float:
    """Where the distribution function reaches ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(np.array(middle)) < certainty else (low, middle)
    return high


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of a kd-tree's leaves: halves along the widest dimension, down to ``LEAF_ROWS``."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        todo += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return done


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           certainty: float = CERTAINTY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``vectors`` for each query: query id, vector id and inner product."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(ids))
    distinct = vectors[begins]

    squares = (distinct ** 2).sum(axis=1)
    longest = squares.max()
    factors = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTED))
    lifted = np.column_stack([distinct, np.sqrt(np.maximum(longest - squares, 0))]) @ factors
    # a query's length changes none of its products' order, so it may have the common length
    scaled = queries * np.sqrt(longest / (queries ** 2).sum(axis=1))[:, None]
    sought = scaled @ factors[:-1]
    parts = leaves(lifted)
    gaps = np.stack([(np.maximum(np.maximum(lifted[p].min(axis=0) - sought, sought - lifted[p].max(axis=0)), 0) ** 2)
                     .sum(axis=1) for p in parts], axis=1)
    visits = gaps.argsort(axis=1, kind="stable")
    stop = stopping_ratio(certainty)

    n_best = min(k + 1, len(distinct))  # one more, as a query may meet itself
    best = np.full((len(queries), n_best), -np.inf)
    row = np.zeros((len(queries), n_best), dtype=np.int64)
    going = np.arange(len(queries))
    for turn in range(len(parts)):
        leaf = visits[going, turn]
        # squared distance of the worst of the best, from its inner product
        worst = 2 * (longest - best[going, -1])
        keep = gaps[going, leaf] <= stop * worst
        going, leaf = going[keep], leaf[keep]
        if not len(going):
            break
        for part in np.unique(leaf):
            who = going[leaf == part]
            scores = np.concatenate([best[who], scaled[who] @ distinct[parts[part]].T], axis=1)
            rows = np.concatenate([row[who], np.broadcast_to(parts[part], (len(who), len(parts[part])))], axis=1)
            top = np.argpartition(-scores, n_best - 1, axis=1)[:, :n_best]
            scores, rows = np.take_along_axis(scores, top, 1), np.take_along_axis(rows, top, 1)
            by = np.argsort(-scores, axis=1)
            best[who], row[who] = np.take_along_axis(scores, by, 1), np.take_along_axis(rows, by, 1)

    query, nth = np.nonzero(np.isfinite(best))
    found = row[query, nth]
    exact = (queries[query] * distinct[found]).sum(axis=1)
    # every distinct vector stands for the rows that hold it; the smallest ids are enough
    copies = np.minimum(ends[found] - begins[found], k + 1)
    pick = np.repeat(np.arange(len(found)), copies)
    member = ids[begins[found][pick] + np.arange(len(pick)) - np.repeat(np.cumsum(copies) - copies, copies)]
    query, exact = query[pick], exact[pick]
    other = member != query_ids[query]
    query, exact, member = query[other], exact[other], member[other]
    by = np.lexsort((member, -exact, query))
    query, exact, member = query[by], exact[by], member[by]
    first = np.searchsorted(query, query)
    best_k = np.arange(len(query)) - first < k
    return query_ids[query[best_k]], member[best_k], exact[best_k]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int, *, id_col: str = "vec_id", vector_col: str = "embedding",
            certainty: float = CERTAINTY) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products per query row.

    ``is_query`` is a condition on the column ``vec_id``.
    """
    value = F.col("vector")
    usable = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists(value, lambda x: x != 0))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & usable))
    lengths = (rows.groupBy(F.size("vector").alias("length"))
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).orderBy(F.desc("rows"), "length").first())
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["length"])
    n_shards, n_blocks = (-(-lengths[c] // size) or 1 for c, size in (("rows", SHARD_ROWS), ("queries", BLOCK_ROWS)))
    part = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = rows.withColumn("shard", part(n_shards)).withColumn("block", every(n_blocks))
    blocks = rows.where(is_query).distinct().withColumn("block", part(n_blocks)).withColumn("shard", every(n_shards))

    def meet(held: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not held.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        found = search(held["vec_id"].to_numpy(), _matrix(held["vector"]), asked["vec_id"].to_numpy(),
                       _matrix(asked["vector"]), k, certainty)
        return pa.table([pa.array(f) for f in found], names=names)

    found = (shards.groupBy("shard", "block").cogroup(blocks.groupBy("shard", "block"))
             .applyInArrow(meet, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
