"""Exact top-k search by inner product: columnar branch and bound.

Vectors are packed in blocks stored dimension by dimension. For a block of queries
and a block of candidates, scores grow a few dimensions at a time. What the remaining
dimensions can still add is bounded by the lengths of the remaining parts, so
candidates that cannot reach a query's best k are dropped and the survivors compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import stored

SCALE = 64
TOP = 20
QUERY_EVERY = 20
DIMENSIONS_AT_ONCE = 16
CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 4_096, 256
#: Blocks of candidates that one task compares with a block of queries, about.
BLOCKS_PER_TASK = 32


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``vector``, each component x as floor(scale * x).

    Vectors that are null, or hold a null, NaN or infinite component, are left out.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    usable = vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def one_row_each(vectors: DataFrame) -> DataFrame:
    """``vectors`` with one row for each vec_id: the smallest vector, if rows repeat. A null vec_id takes no part.

    Only the ids are shuffled to find those that repeat, which are few, if any.
    """
    vectors = vectors.filter("vec_id is not null")
    repeated = stored(vectors.groupBy("vec_id").count().filter("count > 1").select("vec_id"), "repeated-vectors")
    chosen = vectors.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return vectors.join(repeated, "vec_id", "left_anti").unionByName(chosen)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors packed by columns: dims, ids, matrix (dims x vectors, 64-bit). A block holds one vector length."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, same in batch.groupby(batch["vector"].str.len()):
                for at in range(0, len(same), rows):
                    part = same.iloc[at:at + rows]
                    matrix = np.stack(part["vector"].to_list()).astype("<i8").reshape(len(part), dims).T
                    yield pd.DataFrame({"dims": [dims], "ids": [part["vec_id"].to_numpy("<i8").tobytes()],
                                        "matrix": [np.ascontiguousarray(matrix).tobytes()]})

    return vectors.mapInPandas(build, "dims int, ids binary, matrix binary")


def best_of_block(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """For each query, the places and scores of its ``k`` best candidates of a block, ties to smaller ids.

    Both matrices have a row for each dimension. Candidates with the query's own id don't count.
    """
    dims = len(queries)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, dims)
    if largest >= 2**53:  # floating point would round: whole numbers of any size, without bounds
        scores = queries.T.astype(object) @ candidates.astype(object)
        for q in range(len(query_ids)):
            alive = np.flatnonzero(ids != query_ids[q])
            order = sorted(alive, key=lambda c: (-scores[q, c], ids[c]))[:k]
            yield q, np.asarray(order, np.int64), scores[q, order]
        return
    queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    edges = [*range(0, dims, DIMENSIONS_AT_ONCE), dims]

    def rest(m: np.ndarray) -> np.ndarray:
        """Length of each vector's part from each edge on."""
        squares = np.vstack([np.cumsum((m**2)[::-1], axis=0)[::-1], np.zeros(m.shape[1])])
        return np.sqrt(squares[edges])

    rest_q, rest_c = rest(queries), rest(candidates)
    begun = queries[:edges[1]].T @ candidates[:edges[1]] if dims else np.zeros((len(query_ids), len(ids)))
    for q in range(len(query_ids)):
        alive = np.flatnonzero(ids != query_ids[q])
        partial = begun[q, alive]
        for step in range(1, len(edges)):
            if step > 1:
                a, b = edges[step - 1], edges[step]
                partial = partial + queries[a:b, q] @ candidates[a:b, alive]
            if step + 1 < len(edges) and len(alive) > k:
                # The k most promising so far, scored in full, set the mark that the others must be able to reach.
                lead = alive[np.argpartition(-partial, k - 1)[:k]]
                mark = (queries[:, q] @ candidates[:, lead]).min()
                able = partial + rest_q[step, q] * rest_c[step, alive] * (1 + 1e-9) + 1e-6 >= mark
                alive, partial = alive[able], partial[able]
        best = np.lexsort((ids[alive], -partial))[:k]
        yield q, alive[best], partial[best]


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has vec_id and ``vector`` (whole numbers); ``is_query`` picks the queries.
    Columns: query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and
    scores must fit 64 bits. Vectors of different lengths are never compared. Of rows with
    the same vec_id one takes part (see ``one_row_each``).
    """
    vectors = one_row_each(vectors.select("vec_id", "vector"))
    queries = stored(_blocks(vectors.filter(is_query), QUERIES_PER_BLOCK).select(
        F.monotonically_increasing_id().alias("block"), "dims", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries")),
        "query-blocks")
    # Every block of queries meets every block of candidates of its vector length. Candidates are dealt out by the
    # query block they are to meet and by parts of bounded size, so no task reads the whole table.
    parts = 1 + vectors.count() // (CANDIDATES_PER_BLOCK * BLOCKS_PER_TASK)
    candidates = _blocks(vectors, CANDIDATES_PER_BLOCK).withColumn("part", F.crc32("ids") % parts)
    meetings = candidates.join(queries.select("dims", "block"), "dims")
    pairs = meetings.join(queries.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))), ["dims", "block", "part"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, ids = np.frombuffer(row.query_ids, "<i8"), np.frombuffer(row.ids, "<i8")
                q_matrix, c_matrix = (np.frombuffer(m, "<i8").reshape(row.dims, -1 if row.dims else 0)
                                      for m in (row.queries, row.matrix))
                found = [(query_ids[q], ids[c], score) for q, places, scores in
                         best_of_block(q_matrix, c_matrix, query_ids, ids, k) for c, score in zip(places, scores)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(embeddings: DataFrame) -> DataFrame:
    """The nearest vectors of every twentieth embedding (vec_id divisible by 20), by inner product."""
    return top_neighbours(quantised(embeddings), F.col("vec_id") % QUERY_EVERY == 0)
