"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same result.

The nearest centroid is found by Orchard's search. Every centroid lists the others from near to far. The search follows the
list of the nearest centroid found so far and goes over to the list of a nearer one as soon as it meets it. A centroid that
lies more than twice as far from the current one as the vector does can't be nearer, nor can any behind it in the list.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import map_arrow
from paysentry.session import new_run_dir

#: Vectors whose nearest centroids are sought at once.
BLOCK = 1 << 14


def grid_points(vectors: pa.ListArray, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and floor(scale * x) of their components.

    Usable are vectors of ``size`` components, none of them null, NaN or infinite, whose distances fit a 64-bit number."""
    offsets = vectors.offsets.to_numpy().astype(np.int64)
    whole = np.flatnonzero((np.diff(offsets) == size) & vectors.is_valid().to_numpy(zero_copy_only=False))
    values = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    points = np.floor(scale * values[offsets[:-1][whole, None] + np.arange(size)])
    limit = 2.0 ** ((62 - int(size).bit_length()) // 2 - 1)
    usable = (np.abs(points) < limit).all(axis=1)  # false for NaN, which also stands for null
    return whole[usable], points[usable].astype(np.int64)


class Centroids:
    """Centroids with the squared distances between them and each one's list of the others, nearest first."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.apart = ((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)
        self.near = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smallest of equally near ones, and the squared distance."""
        n, k = len(vectors), len(self.points)
        best = np.zeros(n, np.int64)
        distance = ((vectors - self.points[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        place, going = np.zeros(n, np.int64), np.arange(n)
        while len(going):
            at = best[going]
            other = self.near[at, place[going]]
            inside = self.apart[at, other] <= 4 * distance[going]
            going, other = going[inside], other[inside]
            place[going] += 1
            new = ~visited[going, other]
            rows, other = going[new], other[new]
            visited[rows, other] = True
            found = ((vectors[rows] - self.points[other]) ** 2).sum(axis=1)
            nearer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows, other = rows[nearer], other[nearer]
            best[rows], distance[rows], place[rows] = other, found[nearer], 0
            going = going[place[going] < k]
        return best, distance


def _points(size: int, scale: int):
    def run(batches):
        for batch in batches:
            rows, points = grid_points(batch.column("vector"), size, scale)
            data = pa.array([p.tobytes() for p in points], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), data], names=["vec_id", "point"])

    return run


def _assigned(batches, centroids: Centroids):
    """Ids and points of every block, with the nearest centroids and their distances."""
    size = centroids.points.shape[1]
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            points = np.frombuffer(b"".join(block.column("point").to_pylist()), np.int64).reshape(-1, size)
            yield block.column("vec_id"), points, *centroids.nearest(points)


def _sums(centroids):
    def run(batches):
        k, size = centroids.value.points.shape
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for _, points, cluster, _ in _assigned(batches, centroids.value):
            counts += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, points)
        used = np.flatnonzero(counts)
        offsets = pa.array(np.arange(len(used) + 1) * size, pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]),
                                          pa.ListArray.from_arrays(offsets, pa.array(sums[used].ravel()))],
                                         names=["cluster", "n", "sums"])

    return run


def _places(centroids):
    def run(batches):
        for ids, _, cluster, distance in _assigned(batches, centroids.value):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign every usable vector to one of ``clusters`` centroids after ``rounds`` corrections of these.

    Returns vec_id, cluster and distance (squared, on the grid of 1 / scale) per usable vector, and the final centroids.
    Vectors of another size, with null, NaN or infinite components, or so far out that a distance doesn't fit 64 bits are
    left out. The first centroids are the vectors with the least SHA-256 of seed and id, so rows without an id are never
    among them, and repeated rows may give equal centroids, of which the first gets all. A centroid without vectors stays.
    With fewer vectors than clusters each starts one; no vectors give no rows. Other columns are ignored.

    The points are written once under the checkpoint folder; each round reads them and brings one sum for each centroid to
    the driver.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "clusters")
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    map_arrow(vectors, _points(size, scale), "vec_id long, point binary").write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(draw, "point").limit(clusters).select("point").collect()
    centres = np.array([np.frombuffer(r["point"], np.int64) for r in first], np.int64).reshape(-1, size)
    if not len(centres):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centres
    for _ in range(rounds):
        found = map_arrow(points, _sums(spark.sparkContext.broadcast(Centroids(centres))),
                          "cluster long, n long, sums array<long>")
        totals = found.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(size)])
        centres = centres.copy()
        for row in totals.collect():
            centres[row["cluster"]] = [total // row["n"] for total in row[2:]]
    map_arrow(points, _places(spark.sparkContext.broadcast(Centroids(centres))), "vec_id long, cluster int, distance long"
              ).write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places"), centres


def clustered_embeddings(spark, tables_dir: str) -> DataFrame:
    """Cluster of every vector of ``embeddings``, with the inertia of the cluster and of all, and the centroid's SHA-256."""
    places, centres = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    inertia = {r["cluster"]: r["inertia"] for r in places.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    table = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
         for c in sorted(inertia)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return places.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                             "centroid_sha256")
