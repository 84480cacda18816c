"""Exact search for the largest inner products.

Vectors are compared in integer form.  Blocks of vectors are processed from
the longest vector to the shortest, after a rotation that puts most of the
length into the first components.  The sum over these components plus the
product of the remaining lengths bounds a score from above (Cauchy-Schwarz),
so most vectors are dropped before their full product is formed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.llm.common import stored

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
FIT_VECTORS = 4096
CHUNK = 512
# Scores of vectors with larger components might not fit a long.
LARGEST = 1 << 28


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), float)


def rotation(sample: np.ndarray) -> np.ndarray:
    """Orthogonal matrix that sorts directions by their share of the length."""
    return np.linalg.svd(sample, full_matrices=True)[2].T


def block_top(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray,
              ids: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector index, score) of all that can be in the top ``k``.

    ``floors`` has a score per query that ``k`` vectors are known to reach.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    head = max(1, vectors.shape[1] // 4)
    q, floors = queries @ turn, floors.astype(float).copy()
    q_length, q_rest = np.linalg.norm(q, axis=1), np.linalg.norm(q[:, head:], axis=1)
    found = [[np.zeros(0, int)] * 3]
    # Bounds are doubles; scores are summed as integers and so are exact.
    whole_queries, whole_vectors = queries.astype(np.int64), vectors.astype(np.int64)
    best = np.full((len(q), k), -np.inf)
    for start in range(0, len(order), CHUNK):
        at = order[start:start + CHUNK]
        slack = 1e-9 * (1 + q_length * lengths[at[0]])
        live = np.flatnonzero(q_length * lengths[at[0]] + slack >= floors)
        if not len(live):
            break
        v = vectors[at] @ turn
        bound = q[live, :head] @ v[:, :head].T + np.outer(q_rest[live], np.linalg.norm(v[:, head:], axis=1))
        i, j = np.nonzero(bound + slack[live, None] >= floors[live, None])
        i = live[i]
        score = np.einsum("ij,ij->i", whole_queries[i], whole_vectors[at[j]])
        ok = (score + slack[i] >= floors[i]) & (query_ids[i] != ids[at[j]])
        i, j, score = i[ok], j[ok], score[ok]
        found.append([i, at[j], score])
        # The k best so far raise the floor for the shorter vectors.
        more = np.full((len(q), len(at)), -np.inf)
        more[i, j] = score
        best = -np.sort(-np.concatenate([best, more], axis=1), axis=1)[:, :k]
        floors = np.maximum(floors, best[:, -1])
    i, j, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    return i[rank < k], j[rank < k], score[rank < k]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors of each query.

    Every component x counts as floor(``scale`` * x); the score is the exact
    inner product.  A vector is compared with all others of its dimension
    but the rows of its own id; ties go to the smaller id.

    * Vectors that are null, empty or without an id, or hold null, NaN,
      infinite or extremely large components (2^28 after scaling), take no
      part.
    * A query with fewer than ``k`` others returns them all.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    ok = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = stored(vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ok)
                  .select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"), whole.alias("v"))
                  .withColumns({"dim": F.size("v"), "length": F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)}),
                  "search-vectors")
    counts = {r["dim"]: (r["n"], r["q"]) for r in rows.groupBy("dim").agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("q")).collect()}
    parts = [_search(rows.where(F.col("dim") == dim), n, q, k) for dim, (n, q) in counts.items() if q]
    found = parts[0] if parts else rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for part in parts[1:]:
        found = found.union(part)
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(rows: DataFrame, n: int, n_queries: int, k: int) -> DataFrame:
    """Candidates of all queries among the vectors of one dimension."""
    # The longest vectors fit the rotation and give every query a first floor.
    longest = rows.orderBy(F.desc("length"), "id").limit(FIT_VECTORS).select("id", "v").toPandas()
    seeds, seed_ids = _matrix(longest["v"]), longest["id"].to_numpy()
    turn = rotation(seeds)
    n_blocks, q_blocks = -(-n // BLOCK_VECTORS), -(-n_queries // BLOCK_QUERIES)

    @F.pandas_udf("double")
    def floor_score(ids: pd.Series, vs: pd.Series) -> pd.Series:
        out = []
        for a in range(0, len(ids), 256):
            scores = _matrix(vs[a:a + 256]) @ seeds.T
            scores[ids[a:a + 256].to_numpy()[:, None] == seed_ids[None]] = -np.inf
            out += np.sort(scores, axis=1)[:, -k].tolist() if scores.shape[1] >= k else [-np.inf] * len(scores)
        return pd.Series(out, dtype=float)

    hashed = F.xxhash64("id")
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = (rows.where("is_query").select("id", "v", floor_score("id", "v").alias("floor"),
                                             F.pmod(hashed, F.lit(q_blocks)).cast("int").alias("qb"))
               .withColumn("vb", spread(n_blocks)))
    blocks = (rows.select("id", "v", F.pmod(hashed, F.lit(n_blocks)).cast("int").alias("vb"))
              .withColumn("qb", spread(q_blocks)))

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, query_ids = v["id"].to_numpy(), q["id"].to_numpy()
        i, j, score = block_top(_matrix(q["v"]), query_ids, q["floor"].to_numpy(), _matrix(v["v"]), ids, turn, k)
        return pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[j], "score": score})

    return (queries.groupBy("qb", "vb").cogroup(blocks.groupBy("qb", "vb"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
