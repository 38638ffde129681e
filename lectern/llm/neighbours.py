"""Nearest neighbours with shifted space-filling curves and an exact check.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each
with its own projection and shift. In every order, range-partitioned by Spark, a query is
compared with the vectors next to it; the windows of all curves are merged and reranked by
true distance. This gives close neighbours quickly, but in high dimensions not all of them.

The exact check then scans the vectors in curve order, chunk by chunk. A chunk is skipped for
a query if its ball lies farther away than the neighbours already found. So the result has
full recall; well-clustered vectors make the check cheap, unstructured ones make it a scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.store import keep

CURVES = 4
PROJECTED = 8
BITS = 7  # per projected dimension: keys have 56 bits
REACH = 200  # neighbours on either side of a query in one order
QUERY_BLOCK = 4096  # queries per scan of the exact check; bounds what is sent to the tasks
CHUNK = 2048
_FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells (rows of unsigned coordinates)."""
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):  # undo the reflections and exchanges of each level
        high, low = one << np.uint64(bit), (one << np.uint64(bit)) - one
        for axis in range(len(x)):
            upper = (x[axis] & high) > 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):  # Gray code
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> np.uint64(bit) & one, (one << np.uint64(bit)) - one, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << one | (x[axis] >> np.uint64(bit) & one)
    return key


def _curve_keys(vectors: np.ndarray) -> np.ndarray:
    """One key per vector and curve. Directions are compared, whatever the lengths."""
    rng = np.random.default_rng(23)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for _ in range(CURVES):
        directions = rng.standard_normal((vectors.shape[1], PROJECTED))
        directions /= np.linalg.norm(directions, axis=0)
        spread = 4 / np.sqrt(vectors.shape[1])  # nearly all projections lie within
        place = (units @ directions / spread + 1) / 3 + rng.random(PROJECTED) / 3
        keys.append(hilbert_keys(np.clip(place * 2**BITS, 0, 2**BITS - 1), BITS).view(np.int64))
    return np.stack(keys, axis=1)


def _closest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
             k: int, limits: np.ndarray) -> pd.DataFrame:
    """The ``k`` vectors nearest to each query within its limit, ties by id."""
    squares = (queries**2).sum(1)[:, None] - 2 * queries @ vectors.T + (vectors**2).sum(1)
    slack = 1e-9 * (1 + squares.max(initial=0))
    squares[query_ids[:, None] == ids] = np.inf
    most = np.minimum(limits**2, np.partition(squares, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.inf)
    rows = []
    for i in np.flatnonzero((squares <= (most + slack)[:, None]).any(axis=1)):
        near = np.flatnonzero((squares[i] <= most[i] + slack) & np.isfinite(squares[i]))
        exact = np.sqrt(((vectors[near] - queries[i])**2).sum(axis=1))
        order = np.lexsort((ids[near], exact))[:k]
        rows.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near[order]], "score": exact[order]}))
    return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _windows(k: int):
    """Compare the queries of a sorted partition with the rows around them."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            before = rows.iloc[-2 * REACH:]
            at = np.flatnonzero(rows["is_query"])
            if len(at):
                vectors, ids, curves = _matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["curve"].to_numpy()
                for i in at:
                    near = slice(max(i - REACH, 0), i + REACH + 1)
                    same = curves[near] == curves[i]
                    yield _closest(vectors[i:i + 1], ids[i:i + 1], vectors[near][same], ids[near][same], k,
                                   np.full(1, np.inf))
    return found


def _scan(query_ids: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int):
    """Compare a block of queries with every chunk of vectors that can hold nearer ones."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                chunk = batch.iloc[start:start + CHUNK]
                vectors = _matrix(chunk["vector"])
                centre = vectors.mean(axis=0)
                radius = np.linalg.norm(vectors - centre, axis=1).max()
                near = np.linalg.norm(queries - centre, axis=1) - radius <= limits * (1 + 1e-9)
                if near.any():
                    yield _closest(queries[near], query_ids[near], vectors, chunk["vec_id"].to_numpy(), k, limits[near])
    return found


def usable(vector: str) -> Column:
    """False for null and zero vectors and for those with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows per query with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query.

    ``score`` is the Euclidean distance. A query is not its own neighbour; ties go to the
    smaller id; with fewer candidates all are returned. Unusable vectors take no part, and
    vectors are only compared with those that have as many components. Repeated rows count once.
    """
    rows = vectors.filter(usable(vector)).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")).distinct()
    lengths = [r[0] for r in rows.groupBy(F.size("vector").alias("length")).agg(F.max("is_query").alias("asked"))
               .filter("asked").select("length").orderBy("length").collect()]
    found = [_nearest_of_length(rows.filter(F.size("vector") == length), k) for length in lengths or [0]]
    return reduce(DataFrame.union, found)


def _nearest_of_length(rows: DataFrame, k: int) -> DataFrame:
    """The result of ``nearest`` for usable vectors of one length."""
    keys = F.pandas_udf(lambda v: pd.Series(list(_curve_keys(_matrix(v)))), "array<bigint>")
    placed = keep(rows.withColumn("keys", keys("vector")), "vectors")

    orders = placed.select("*", F.posexplode("keys").alias("curve", "key")).drop("keys")
    parts = max(placed.rdd.getNumPartitions(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sorted_rows = orders.repartitionByRange(parts, "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    first = keep(_best(sorted_rows.drop("key").mapInPandas(_windows(k), _FOUND), k), "near")

    limits = first.groupBy("query_id").agg(F.max(F.when(F.col("rank") == k, F.col("score"))).alias("limit"))
    queries = keep(placed.filter("is_query").join(limits, F.col("vec_id") == F.col("query_id"), "left")
                   .select("vec_id", "vector", F.coalesce("limit", F.lit(float("inf"))).alias("limit"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(2**31)).alias("place")), "queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    in_order = placed.select("vec_id", "vector", placed["keys"][0].alias("key")).repartitionByRange(
        parts, "key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")
    in_order = keep(in_order, "ordered") if blocks > 1 else in_order
    found = first.select("query_id", "vec_id", "score")
    for block in range(blocks):
        part = queries.filter(F.floor(F.col("place") * blocks / 2**31) == block).toPandas()
        if len(part):
            near = in_order.mapInPandas(_scan(
                part["vec_id"].to_numpy(), _matrix(part["vector"]), part["limit"].to_numpy(), k), _FOUND)
            # Stored, so that the queries of one block only are held at a time.
            found = found.union(keep(_best(near, k).drop("rank"), "block") if blocks > 1 else near)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 100 == 0)
