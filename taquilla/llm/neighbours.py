"""Approximate nearest neighbours by multiprobe hashing.

Vectors are dealt into blocks at random, so that no block grows with a popular
region. Each block keeps several hash tables of its vectors: a hash cuts random
projections into steps, and near vectors mostly fall on the same or the next
step. A query looks into its own bucket and those a step away, the most
promising first, in every table, and measures the exact distance to all it
finds there. Queries that find too few vectors so, as isolated ones do, are
compared with all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taquilla.session import saved

TABLES = 4
PROJECTIONS = 7
#: Vectors and queries on which the hashes are tuned.
SAMPLE_ROWS, SAMPLE_QUERIES = 4_000, 200
#: Share of true neighbours that the tuned hashes must find in the sample.
SAMPLE_RECALL = 0.97
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000
#: Bucket steps in each projection: all combinations of one down, none and one up.
STEPS = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)), dtype=np.int64)


class Hashes(NamedTuple):
    """Random projections, in order of tables, and how many buckets a query visits in each table."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    probes: int

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies on each projection, in steps: table, vector, projection."""
        flat = vectors @ self.directions / self.width + self.shifts
        return flat.reshape(len(vectors), TABLES, PROJECTIONS).swapaxes(0, 1)


def probe_order(place: np.ndarray) -> np.ndarray:
    """The rows of ``STEPS`` for a query at ``place`` in one table, most promising first.

    Stepping over a boundary succeeds the less, the farther it is: sums of
    squared distances to the boundaries crossed estimate the order.
    """
    inside = place - np.floor(place)
    cost = np.stack([inside, np.zeros_like(inside), 1 - inside]) ** 2
    return np.argsort(cost[STEPS + 1, np.arange(PROJECTIONS)].sum(axis=1), kind="stable")


def keys(cells: np.ndarray) -> np.ndarray:
    """One number for each bucket, given by its steps on all projections."""
    return ((cells + 512) << (np.arange(PROJECTIONS) * 9)).sum(axis=-1)


def tune_hashes(sample: np.ndarray, k: int, seed: int = 7) -> Hashes:
    """Hashes that find ``SAMPLE_RECALL`` of the sample's true neighbours with the fewest visits."""
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((sample.shape[1], TABLES * PROJECTIONS))
    shifts = rng.random(TABLES * PROJECTIONS)
    if len(sample) < 2:
        return Hashes(directions, shifts, 1.0, len(STEPS))
    queries = np.arange(len(sample))[:SAMPLE_QUERIES]
    near, typical = [], []
    for q in queries:
        far = ((sample - sample[q]) ** 2).sum(axis=1)
        far[q] = np.inf
        near.append(np.argsort(far, kind="stable")[: min(k, len(sample) - 1)])
        typical.append(np.sqrt(far[near[-1][-1]]))
    width = 1.5 * max(float(np.median(typical)), 1e-9)
    while True:
        hashes = Hashes(directions, shifts, width, len(STEPS))
        places = hashes.places(sample)
        cells = np.floor(places).astype(np.int64)
        visits = []
        for q, found in zip(queries, near):
            best = np.full(len(found), len(STEPS))
            for table in range(TABLES):
                rank = np.empty(len(STEPS), dtype=np.int64)
                rank[probe_order(places[table, q])] = np.arange(len(STEPS))
                step = cells[table, found] - cells[table, q]
                reached = (np.abs(step) <= 1).all(axis=1)
                number = ((step + 1) * 3 ** np.arange(PROJECTIONS)[::-1]).sum(axis=1)
                best[reached] = np.minimum(best[reached], rank[number[reached]])
            visits.append(best)
        needed = int(np.quantile(np.concatenate(visits), SAMPLE_RECALL, method="higher")) + 1
        if needed <= len(STEPS):
            return hashes._replace(probes=needed)
        width *= 1.25


def search_block(vectors: np.ndarray, first_ids: np.ndarray, queries: np.ndarray, k: int, hashes: Hashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows of its ``k`` nearest vectors found, and their distances."""
    cells = keys(np.floor(hashes.places(vectors)).astype(np.int64))
    order = np.argsort(cells, axis=1)
    lists = np.take_along_axis(cells, order, axis=1)
    places = hashes.places(queries)
    for q, query in enumerate(queries):
        seen = np.zeros(len(vectors), dtype=bool)
        for table in range(TABLES):
            place = places[table, q]
            visited = keys(np.floor(place).astype(np.int64) + STEPS[probe_order(place)[: hashes.probes]])
            starts, stops = (np.searchsorted(lists[table], visited, side=s) for s in ("left", "right"))
            for a, b in zip(starts[starts < stops], stops[starts < stops]):
                seen[order[table, a:b]] = True
        rows = np.flatnonzero(seen)
        yield closest(vectors, first_ids, rows, query, k)


def search_all(vectors: np.ndarray, first_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``search_block``, but each query is compared with every vector."""
    rows = np.arange(len(vectors))
    for query in queries:
        yield closest(vectors, first_ids, rows, query, k)


def closest(vectors: np.ndarray, first_ids: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of ``rows``, the ``k`` whose vectors are nearest to ``query``, and their distances."""
    far = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
    if len(rows) > k:
        close = far <= np.partition(far, k - 1)[k - 1]
        rows, far = rows[close], far[close]
    best = np.lexsort((first_ids[rows], far))[:k]
    return rows[best], far[best]


def smallest_ids(vectors: DataFrame, k: int) -> DataFrame:
    """Each distinct ``vector`` with its ``k`` smallest ids: no more of its copies can be among the nearest ``k``.

    Copies meet within their partitions first, so a vector that a third of
    all rows share never gathers in one task.
    """
    kept = F.slice(F.array_sort(F.collect_set("id")), 1, k)
    parts = vectors.groupBy("vector", F.spark_partition_id().alias("part")).agg(kept.alias("ids"))
    return parts.groupBy("vector").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k).alias("ids"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` holds; fewer only if there are fewer others.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id. A row
    is not its own neighbour, but its copies are.

    Rows with a null id, and vectors that are null, all zero or hold a null or
    non-finite number take no part; nor do vectors whose length differs from
    the most frequent one. A repeated id with the same vector counts once.
    The hashes are tuned on ``SAMPLE_ROWS`` vectors; all rows are indexed.
    """
    x = F.col(vector_col)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).alias("id"), x.cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = length["n"] if length else 1
    usable = usable.where(F.size("vector") == size)
    distinct = saved(smallest_ids(usable, k + 1), "vectors")
    asked = saved(usable.where("asks").groupBy("vector").agg(F.min("id").alias("asked")), "queries")

    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toPandas()["vector"]
    hashes = tune_hashes(np.array(sample.tolist(), dtype=np.float64).reshape(-1, size), k)
    vector_blocks = -(-distinct.count() // BLOCK_VECTORS) or 1

    def block(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: DataFrame, find: Callable) -> DataFrame:
        """The ``k + 1`` nearest ids that ``find`` has for each query, itself included, over all blocks."""

        def search_pair(key: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(index) and len(queries):
                rows, ids = np.array(index["vector"].tolist()), index["ids"].tolist()
                first = np.array([i[0] for i in ids])
                found = find(rows, first, np.array(queries["vector"].tolist()), k + 1)
                for query, (near, far) in zip(queries["asked"], found):
                    named = sorted((d, i) for n, d in zip(near, far) for i in ids[n])
                    out.extend((query, i, d) for d, i in named[: k + 1])
            return pd.DataFrame(out, columns=["asked", "id", "score"])

        query_blocks = -(-asked.count() // BLOCK_QUERIES) or 1
        index = distinct.select("vector", "ids", block("vector", vector_blocks).alias("v"), every(query_blocks).alias("q"))
        queries = asked.select("vector", "asked", every(vector_blocks).alias("v"), block("vector", query_blocks).alias("q"))
        found = index.groupBy("v", "q").cogroup(queries.groupBy("v", "q")).applyInPandas(search_pair, "asked long, id long, score double")
        best = Window.partitionBy("asked").orderBy("score", "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")

    merged = saved(search(asked, partial(search_block, hashes=hashes)), "neighbours")
    enough = merged.groupBy("asked").count().where(F.col("count") > k)
    isolated = saved(asked.join(enough, "asked", "left_anti"), "isolated-queries")
    if not isolated.isEmpty():
        merged = merged.join(isolated, "asked", "left_anti").unionByName(search(isolated, search_all))
    each = usable.where("asks").select("vector", F.col("id").alias("query_id")).distinct().join(asked, "vector").drop("vector")
    ranked = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        each.join(merged, "asked").where("id != query_id")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
