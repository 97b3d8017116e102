"""Nearest vectors by inner product through randomly rotated one-bit codes.

Each vector keeps the signs of its randomly rotated coordinates, packed into bits, and two scalars: its length, and how
well the signs stand for it. A query's coordinates are rounded to a few bits, so counting the bits that it shares with a
code gives an estimate of the inner product with a known error bound. Only vectors whose upper bound reaches the worst
score found so far are measured on the original vectors.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits to which a query's coordinates are rounded.
QUERY_BITS = 4


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of whole 64-bit numbers."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the cosine of each vector with its signs."""
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn
    cosine = np.abs(turned).sum(axis=1) / (length * np.sqrt(vectors.shape[1]))
    return pack_bits(turned > 0), length, cosine


def estimate(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, cosine: np.ndarray, turn: np.ndarray,
             certainty: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all codes, and their error bounds.

    An error is normally distributed around zero to good approximation; ``certainty`` is the bound in
    standard deviations.
    """
    size, turned = queries.shape[1], queries @ turn
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-300) / ((1 << QUERY_BITS) - 1)
    rounded = np.rint((turned - low) / step).astype(np.uint8)
    shared = np.zeros((len(queries), len(codes)), np.uint32 if size > 4096 else np.uint16)
    for bit in reversed(range(QUERY_BITS)):
        shared <<= 1
        for asked, held in zip(pack_bits(rounded >> bit & 1).T, codes.T, strict=True):
            shared += np.bitwise_count(asked[:, None] & held)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    scale = length / cosine / np.sqrt(size)
    spread = length * np.sqrt(np.maximum(1 - cosine**2, 0) / max(size - 1, 1)) / cosine

    def products(by_query: list[np.ndarray], by_code: list[np.ndarray]) -> np.ndarray:
        return np.column_stack(by_query).astype(np.float32) @ np.stack(by_code).astype(np.float32)

    # twice the sum over the set signs, less the sum over all
    estimates = shared * products([2 * step], [scale]) + products([2 * low, -turned.sum(axis=1)], [ones * scale, scale])
    bounds = products([np.linalg.norm(queries, axis=1), step * np.sqrt(size / 12)], [certainty * spread, certainty * scale])
    return estimates, bounds


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, code: tuple,
           turn: np.ndarray, best: np.ndarray, certainty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that are among the best for each query: positions of query and row, and exact scores.

    ``best`` holds each query's best scores so far, in descending order, and is brought up to date.
    """
    estimates, bound = estimate(queries, *code, turn, certainty)
    estimates[query_ids[:, None] == ids] = -np.inf
    k = best.shape[1]

    def measured(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        # few at a time, so that the copies stay in the processor's cache
        return np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 1024]], vectors[v[i:i + 1024]])
                               for i in range(0, max(len(q), 1), 1024)])

    worst = best[:, -1]
    if len(ids) > k and not np.isfinite(worst).all():  # nothing known yet: measure the best estimates first
        likely = np.argpartition(-estimates, k - 1, axis=1)[:, :k]
        q = np.repeat(np.arange(len(queries)), k)
        first = np.where(np.isfinite(estimates[q, likely.ravel()]), measured(q, likely.ravel()), -np.inf).reshape(likely.shape)
        worst = np.maximum(worst, first.min(axis=1))
    q, v = np.nonzero(estimates + bound >= np.maximum(worst, -1e30).astype(np.float32)[:, None])
    scores = measured(q, v)
    good = scores >= worst[q] - 1e-9
    q, v, scores = q[good], v[good], scores[good]
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    q, v, scores, rank = (x[rank < k] for x in (q, v, scores, rank))
    new = np.full_like(best, -np.inf)
    new[q, rank] = scores
    best[:] = -np.sort(-np.concatenate([best, new], axis=1), axis=1)[:, :k]
    return q, v, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = 1.75,
                    rows_per_block: int = 8192, queries_per_block: int = 1024, blocks_per_task: int = 4) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner product: ``query_id``, ``rank``,
    ``vec_id``, ``score`` (double precision, on the original vectors), ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``. Rows and queries are packed into blocks of bounded size
    that meet pairwise, so no task holds more than two blocks at a time or works on more than ``blocks_per_task``
    pairs. Vectors that are null, zero, of another length than most, or hold a null or non-finite component take
    no part. A query never finds its own id. Of rows that share an id one takes part, the least by its components.
    """
    def sound(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        return (df.select("vec_id", v.alias("embedding")).where(
            "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) "
            "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))

    rows, asked = sound(vectors), sound(queries)
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n_rows = (common["size"], common["count"]) if common else (1, 0)
    turn = rotation(size)

    def packed(df: DataFrame, per_block: int, n: int) -> DataFrame:
        def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            if block["vec_id"].duplicated().any():
                block = block.assign(order=block["embedding"].map(tuple)).sort_values(["vec_id", "order"]).drop_duplicates("vec_id")
            data = np.stack(block["embedding"].to_numpy())
            code = encode(data, turn)
            return pd.DataFrame({"block": [key[0]], "ids": [block["vec_id"].to_numpy().tobytes()], "data": [data.tobytes()], "codes": [code[0].tobytes()],
                                 "length": [code[1].tobytes()], "cosine": [code[2].tobytes()]})

        return (df.where(F.size("embedding") == size).groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(-(-n // per_block) or 1)).alias("block"))
                .applyInPandas(pack, "block long, ids binary, data binary, codes binary, length binary, cosine binary"))

    n_asked = asked.where(F.size("embedding") == size).count()
    left = packed(asked, queries_per_block, n_asked).select(F.col("block").alias("meet"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    right = packed(rows, rows_per_block, n_rows).withColumn("meet", F.explode(F.sequence(F.lit(0), F.lit(-(-n_asked // queries_per_block) or 1) - 1)))
    tasks = (-(-n_asked // queries_per_block) or 1) * (-(-n_rows // (rows_per_block * blocks_per_task)) or 1)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        meet = best = None
        for pair in (p for b in batches for p in b.itertuples()):
            q_ids, ids = np.frombuffer(pair.q_ids, np.int64), np.frombuffer(pair.ids, np.int64)
            asked, data = (np.frombuffer(x).reshape(-1, size) for x in (pair.q_data, pair.data))
            code = (np.frombuffer(pair.codes, np.uint64).reshape(len(ids), -1), np.frombuffer(pair.length), np.frombuffer(pair.cosine))
            if pair.meet != meet:
                meet, best = pair.meet, np.full((len(q_ids), k), -np.inf)
            for at in range(0, len(q_ids), 16):
                some = slice(at, at + 16)
                q, v, scores = search(q_ids[some], asked[some], ids, data, code, turn, best[some], certainty)
                yield pd.DataFrame({"query_id": q_ids[some][q], "vec_id": ids[v], "score": scores})

    pairs = left.join(right, "meet").repartition(tasks, "meet", F.floor(F.col("block") / blocks_per_task)).sortWithinPartitions("meet", "block")
    found = pairs.mapInPandas(find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, to judge how varied a corpus is."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
