"""Nearest neighbours by inner product, as a join of blocks of a matrix.

Queries and candidates are cut into blocks, and every pair of blocks is a tile. Vectors are
rounded to 8-bit integers, whose products are exact and come with a bound on the rounding
error. Only pairs that the bound cannot rule out are computed again from the original
vectors. Each tile keeps the best of every query; heaps merge them over the tiles.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import keep
from tessera.sources.tables import read_dataset_table

_PART = 1024  # sums of so many products of 8-bit integers are exact in single precision


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, the lengths of the rounding errors and of the vectors."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(vectors - small * scale[:, None], axis=1)
    return small, scale, error, np.linalg.norm(vectors, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = [a[:, i : i + _PART].astype(np.float32) @ b[:, i : i + _PART].astype(np.float32).T for i in range(0, a.shape[1], _PART)]
    return parts[0] if len(parts) == 1 else np.sum(parts, axis=0, dtype=np.float64)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, step: int = 64
) -> list[tuple[int, int, float]]:
    """(query, candidate, score) of the ``k`` nearest candidates of each query, exactly.

    Candidates with equal vectors are compared once; of their ids the ``k`` smallest can
    matter, besides the query's own. A query is never its own neighbour, however many rows
    have its id. Ties go to smaller ids.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    keys = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    begin = np.searchsorted(group[by_group], np.arange(len(first) + 1))
    distinct = vectors[first].astype(np.float64)
    small, scale, error, length = _rounded(distinct)
    out = []
    for at in range(0, len(queries), step):
        part = queries[at : at + step].astype(np.float64)
        own_small, own_scale, own_error, own_length = _rounded(part)
        near = _products(own_small, small) * own_scale[:, None] * scale
        slack = np.outer(own_error, length) + np.outer(own_length + own_error, error)
        slack += 1e-6 * np.outer(own_length, length)
        low = near - slack
        asked = query_ids[at : at + step]
        own = np.searchsorted(ids, asked, "right") - np.searchsorted(ids, asked)
        room = k + int(own.max())
        if low.shape[1] > room:
            floor = np.partition(low, -room, axis=1)[:, -room]
        else:
            floor = np.full(len(part), -np.inf)
        row, column = np.nonzero(near + slack >= floor[:, None])
        score = np.concatenate(
            [(part[row[i : i + 65536]] * distinct[column[i : i + 65536]]).sum(axis=1) for i in range(0, len(row), 65536)]
        )
        border = np.searchsorted(row, np.arange(len(part) + 1))
        for i, query in enumerate(asked.tolist()):
            found = slice(border[i], border[i + 1])
            best = heapq.nsmallest(
                k,
                (
                    (-s, other)
                    for s, g in zip(score[found].tolist(), column[found].tolist())
                    for other in ids[by_group[begin[g] : min(begin[g + 1], begin[g] + k + own[i])]].tolist()
                    if other != query
                ),
            )
            out += [(query, other, -s) for s, other in best]
    return out


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, query_rows: int = 8192, candidate_rows: int = 32_768
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest.

    Both tables have ``vec_id`` and ``embedding``. Nearness is the inner product in double
    precision, ties go to smaller ids, and a query's own id is left out. Vectors that are
    null, empty, zero or hold a null or non-finite value take no part, nor do rows without
    id; vectors are compared with those of the same length. An id asked twice is answered
    once. Blocks have about ``query_rows`` and ``candidate_rows`` rows whatever the size of the
    tables, so memory stays bounded and tiles spread over the cluster.
    """

    def usable(rows: DataFrame) -> DataFrame:
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        good = ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0)
        return rows.where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False))).select(
            "vec_id", "embedding", F.size("embedding").alias("width")
        )

    asked, given = usable(queries).dropDuplicates(["vec_id"]), usable(vectors)
    across, down = asked.count() // query_rows + 1, given.count() // candidate_rows + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("q", block(across)).withColumn("c", each(down))
    right = given.withColumn("c", block(down)).withColumn("q", each(across))

    def tile(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(a) and len(b):
            found = nearest_in_tile(
                a["vec_id"].to_numpy(), np.stack(a["embedding"]), b["vec_id"].to_numpy(), np.stack(b["embedding"]), k
            )
        out = pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
        return out.assign(q=a["q"].iloc[0] if len(a) else 0, c=a["c"].iloc[0] if len(a) else 0)

    tiles = keep(
        left.groupBy("q", "c", "width").cogroup(right.groupBy("q", "c", "width")).applyInPandas(
            tile, "query_id long, vec_id long, score double, q int, c int"
        ),
        "nearest-by-tile",
    )

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        pdf = pdf.sort_values(["query_id", "c", "score", "vec_id"], ascending=[True, True, False, True])
        for query, own in pdf.groupby("query_id", sort=False):
            runs = [zip(-t["score"], t["vec_id"]) for _, t in own.groupby("c", sort=False)]
            rows += [(query, rank, other, -s) for rank, (s, other) in enumerate(islice(heapq.merge(*runs), k), 1)]
        return pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])

    slots = tiles.withColumn("slot", F.pmod(F.xxhash64("query_id"), F.lit(64)))
    return slots.groupBy("q", "slot").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, sf_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by ``every``."""
    vectors = read_dataset_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
