"""Approximate nearest neighbours by cosine, from balanced posting lists.

Centroids are fitted on a bounded sample and searched through an in-memory graph. Every vector is put on the
list of its nearest centroid, and one near a boundary on the next lists too. A query reads the lists whose
centroids are not much farther than the nearest one. How many that takes is learned from the true neighbours
within the sample. Lists are compared block by block, so a list may hold any
share of all vectors; scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.sources.tables import read_table

SAMPLE_VECTORS = 20_000
LIST_VECTORS = 150  # wanted on a list
MOST_CENTROIDS = 4_096
ROUNDS = 8
REPLICAS, REPLICA_RATIO = 3, 1.08
NEIGHBOURS_ON_LISTS_READ = 0.98  # share of a sample's true neighbours that the lists read must hold
LINKS, BEAM = 24, 48
BLOCK_VECTORS = 8_192


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Centroids:
    """Unit vectors, each linked to its nearest others and to some drawn at random."""

    points: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, wanted: int) -> Centroids:
        """Spherical k-means; a centroid with more than its share of vectors gives way to its neighbours."""
        random = np.random.default_rng(7)
        sample = np.unique(unit(sample), axis=0)
        wanted = max(1, min(wanted, len(sample)))
        points = sample[random.choice(len(sample), wanted, replace=False)]
        handicap = np.zeros(wanted)
        for _ in range(ROUNDS):
            nearest = np.concatenate([np.argmax(part @ points.T - handicap, axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
            count = np.bincount(nearest, minlength=wanted)
            sums = np.zeros_like(points)
            np.add.at(sums, nearest, sample)
            kept = np.linalg.norm(sums, axis=1) > 1e-12
            points = np.where(kept[:, None], unit(np.where(kept[:, None], sums, 1.0)), sample[random.choice(len(sample), wanted)])
            handicap += 0.02 * (count * wanted / len(sample) - 1).clip(-1, 1)
        near = np.argsort(-(points @ points.T), axis=1, kind="stable")[:, :LINKS]
        return cls(points, np.concatenate([near, random.integers(0, wanted, (wanted, 4))], axis=1))

    def search(self, vectors: np.ndarray, count: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, centroid) for the nearest `count` centroids within `ratio` of the nearest one's distance.

        A beam of the best centroids met so far moves along their links until it stands still.
        """
        n, width = len(vectors), min(max(BEAM, count), len(self.points))
        front = max(8, width // 6)
        beam = np.broadcast_to(np.linspace(0, len(self.points) - 1, width).astype(int), (n, width))
        score = vectors @ self.points[beam[0]].T if n else np.zeros((0, width))
        moving = np.arange(n)
        beam = beam.copy()
        while len(moving):
            met = np.sort(np.concatenate([beam[moving], self.links[beam[moving][:, :front]].reshape(len(moving), -1)], axis=1), axis=1)
            value = np.einsum("nkd,nd->nk", self.points[met], vectors[moving])
            value[:, 1:][met[:, 1:] == met[:, :-1]] = -np.inf
            best = np.argsort(-value, axis=1, kind="stable")[:, :width]
            after, value = np.take_along_axis(met, best, 1), np.take_along_axis(value, best, 1)
            still = value[:, :front].sum(axis=1) <= score[moving][:, :front].sum(axis=1) + 1e-12 if score.shape[1] else np.ones(len(moving), dtype=bool)
            beam[moving], score[moving] = after, value
            moving = moving[~still]
        distance = np.sqrt(np.maximum(2 - 2 * score[:, :count], 0))
        rows, places = np.nonzero((distance <= ratio * distance[:, :1] + 1e-9) & np.isfinite(score[:, :count]))
        return rows, beam[rows, places]

    def reading(self, sample: np.ndarray, k: int) -> tuple[int, float]:
        """How many lists a query must read, and to which distance ratio, judged by neighbours within the sample.

        Neighbours in all data are nearer than those in a sample, so this errs on the safe side.
        """
        sample = unit(sample)
        queries = sample[:: max(1, len(sample) // 256)]
        near = np.argsort(-(queries @ sample.T), axis=1, kind="stable")[:, 1:k + 1]
        row, place = self.search(sample[near.ravel()], REPLICAS, REPLICA_RATIO)
        asking = row // max(near.shape[1], 1)
        distance = np.sqrt(np.maximum(2 - 2 * queries @ self.points.T, 0))
        rank = np.argsort(np.argsort(distance, axis=1, kind="stable"), axis=1)[asking, place]
        least = np.full(near.size, np.inf)
        np.minimum.at(least, row, rank)
        farthest = np.full(near.size, np.inf)
        np.minimum.at(farthest, row, distance[asking, place] / np.maximum(distance.min(axis=1)[asking], 1e-9))
        if near.size == 0:
            return 1, 1.0
        return 1 + int(np.quantile(least, NEIGHBOURS_ON_LISTS_READ)), float(np.quantile(farthest, NEIGHBOURS_ON_LISTS_READ))


def usable(vector: Column, size: int) -> Column:
    """Of the common size, without null or non-finite components, and not zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)


def _on_lists(rows: DataFrame, centroids: Centroids, size: int, count: int, ratio: float) -> DataFrame:
    """vec_id and embedding of each row, once for each of its lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                row, place = centroids.search(unit(_matrix(part.column("embedding"), size)), count, ratio)
                yield part.take(pa.array(row)).append_column("list", pa.array(place, pa.int64()))

    return rows.select("vec_id", "embedding").mapInArrow(run, "vec_id long, embedding array<double>, list long")


def _best_in_block(table: pa.Table, size: int, k: int) -> pa.Table:
    """For each query of a block, its k best vectors; of equal scores, those with smaller vec_id."""
    vectors, ids = _matrix(table.column("embedding").combine_chunks(), size), table.column("vec_id").to_numpy()
    asks = table.column("is_query").to_numpy()
    queries, query_ids, vectors, ids = vectors[asks], ids[asks], vectors[~asks], ids[~asks]
    norms, query_norms = np.sqrt((vectors * vectors).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
    out: list[tuple[int, int, float]] = []
    for query, query_id, query_norm in zip(queries, query_ids, query_norms, strict=True):
        rough = np.where(ids != query_id, vectors @ query / norms, -np.inf)
        bar = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        near = np.flatnonzero((rough >= bar - 1e-9 * query_norm) & (ids != query_id))
        score = (vectors[near] * query).sum(axis=1) / (norms[near] * query_norm)
        best = np.lexsort((ids[near], -score))[:k]
        out += [(query_id, i, s) for i, s in zip(ids[near][best], score[best], strict=True)]
    return pa.table({name: pa.array([row[at] for row in out], kind) for at, (name, kind) in enumerate((("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})


def nearest(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest found for each row of `vectors` (vec_id, embedding) where `asks` holds.

    A row is no neighbour of its own vec_id. Null, zero and non-finite vectors take no part, nor do those of
    another size than most. Fewer than k come back only where there are fewer on the lists read.
    """
    vectors = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    common = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common.n if common else 1
    vectors = vectors.where(usable(F.col("embedding"), size))
    total = vectors.count()
    sample = np.array([r.embedding for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).collect()]).reshape(-1, size)
    sample = sample if len(sample) else np.ones((1, size))
    centroids = Centroids.fit(sample, min(MOST_CENTROIDS, total // LIST_VECTORS, len(sample) // 4))
    lists_read, read_ratio = centroids.reading(sample, k)
    posted = _on_lists(vectors, centroids, size, REPLICAS, REPLICA_RATIO).withColumn("is_query", F.lit(False))
    queries = _on_lists(vectors.where(asks), centroids, size, lists_read, read_ratio).withColumn("is_query", F.lit(True))
    blocks = F.broadcast(posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")))  # a row per centroid
    dealt = posted.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).drop("blocks").unionByName(
        queries.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    found = dealt.groupBy("list", "block").applyInArrow(lambda rows: _best_in_block(rows, size, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
