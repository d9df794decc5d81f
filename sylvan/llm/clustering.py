"""Lloyd's clustering with vectors and centroids cut into blocks of columns.

No task needs a whole centroid: it measures the distances of a pack of vectors to
the centroids within one block of columns.  The parts of a distance are added by
pack, which gives each vector its nearest centroid, and every block then moves
its own slice of the centroids.  Components are integers, so all sums are exact
and results don't depend on how the table is divided.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.session import run_dir

LARGEST = 1 << 26  # a component beyond this could overflow a squared distance
NEAREST = "pack long, clusters binary, distances binary"


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, cells``: the floor of ``scale`` times each component.

    Vectors of another length, or with a component that is null, not finite or,
    scaled, beyond 2**26, are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("cells"))


def _write_packs(vectors: DataFrame, folder: str, width: int, pack: int) -> tuple[DataFrame, DataFrame]:
    """Store ``vectors`` in packs: the ids of each, and its cells for every block of ``width`` columns."""
    def packs(batches):
        for batch in batches:
            for part in (batch.slice(i, pack) for i in range(0, len(batch), pack)):
                cells = part.column(1).flatten().to_numpy().reshape(len(part), -1).astype("<i4")
                cut = [cells[:, i : i + width] for i in range(0, cells.shape[1], width)]
                yield pa.RecordBatch.from_pydict({
                    "vec_ids": pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                    "blocks": pa.array([[{"block": b, "cells": c.tobytes()} for b, c in enumerate(cut)]],
                                       pa.list_(pa.struct([("block", pa.int32()), ("cells", pa.binary())]))),
                })

    rows = vectors.mapInArrow(packs, "vec_ids array<long>, blocks array<struct<block: int, cells: binary>>")
    rows.withColumn("pack", F.monotonically_increasing_id()).write.parquet(f"{folder}/packs")
    stored = vectors.sparkSession.read.parquet(f"{folder}/packs")
    # In order of blocks, so that a task reads the packs of one block, or of neighbours.
    stored.select("pack", F.inline("blocks")).repartitionByRange("block", "pack").write.parquet(f"{folder}/blocks")
    return stored.select("pack", "vec_ids"), vectors.sparkSession.read.parquet(f"{folder}/blocks")


def _slices(centroids: DataFrame) -> DataFrame:
    """(cluster, block, cells) as one row for each block: the slice of all centroids that its tasks need."""
    return centroids.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("cluster", "cells"))).alias("centroids"))


def _part_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids within one block of columns."""
    if max(abs(cells).max(initial=0), abs(centroids).max(initial=0)) ** 2 * cells.shape[1] < 1 << 50:  # doubles are exact
        a, b = cells.astype(float), centroids.astype(float)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((cells - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _measure(blocks: DataFrame, centroids: DataFrame, width: int) -> DataFrame:
    """The nearest centroid of every vector: (pack, clusters, distances), ties to the smaller number."""
    def measure(batches):
        for batch in batches:
            for pack, data, found in zip(*(batch.column(c).to_pylist() for c in ("pack", "cells", "centroids"))):
                own = np.array([c["cells"] for c in found], np.int64)
                cells = np.frombuffer(data, "<i4").reshape(-1, own.shape[1]).astype(np.int64)
                parts = _part_distances(cells, own)
                small = parts.max(initial=0) < 1 << 32
                yield pa.RecordBatch.from_pydict({"pack": [pack], "k": [len(own)], "parts": [parts.astype("<u4" if small else "<i8").tobytes()], "small": [small]})

    def nearest(key, parts: pd.DataFrame) -> pd.DataFrame:
        k = int(parts["k"].iloc[0])
        total = sum(np.frombuffer(p, "<u4" if s else "<i8").reshape(-1, k).astype(np.int64) for p, s in zip(parts["parts"], parts["small"]))
        best = total.argmin(axis=1)
        return pd.DataFrame({"pack": [key[0]], "clusters": [best.astype("<i4").tobytes()],
                             "distances": [total[np.arange(len(best)), best].astype("<i8").tobytes()]})

    parts = blocks.join(_slices(centroids), "block").mapInArrow(measure, "pack long, k long, parts binary, small boolean")
    return parts.groupBy("pack").applyInPandas(nearest, NEAREST)


def _move(blocks: DataFrame, found: DataFrame, centroids: DataFrame) -> DataFrame:
    """Centroids at the floor of their vectors' mean, each block by itself; one without vectors stays."""
    def add(batches):
        sums: dict = {}  # one row for each block and cluster, however many packs the task reads
        for batch in batches:
            for block, data, clusters in zip(*(batch.column(c).to_pylist() for c in ("block", "cells", "clusters"))):
                at = np.frombuffer(clusters, "<i4")
                cells = np.frombuffer(data, "<i4").reshape(len(at), -1).astype(np.int64)
                order = np.argsort(at, kind="stable")
                names, begins, counts = np.unique(at[order], return_index=True, return_counts=True)
                for name, n, total in zip(names.tolist(), counts.tolist(), np.add.reduceat(cells[order], begins, axis=0)):
                    old = sums.get((block, name), (0, 0))
                    sums[block, name] = old[0] + n, old[1] + total
        if sums:
            yield pa.RecordBatch.from_pylist([{"block": b, "cluster": c, "n": n, "total": t.tolist()} for (b, c), (n, t) in sums.items()])

    sums = blocks.join(found.select("pack", "clusters"), "pack").mapInArrow(add, "block long, cluster long, n long, total array<long>")
    cells = sums.select("block", "cluster", "n", F.posexplode("total").alias("at", "s")).groupBy("block", "cluster", "at").agg(
        F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    n = F.col("n").cast("decimal(20,0)")
    mean = ((F.col("s") - F.pmod("s", n)) / n).cast("long")
    moved = cells.groupBy("block", "cluster").agg(F.array_sort(F.collect_list(F.struct("at", mean.alias("cell")))).alias("moved"))
    return centroids.join(moved, ["block", "cluster"], "left").select(
        "cluster", "block", F.coalesce(F.col("moved.cell"), "cells").alias("cells"))


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, order: Column, k: int = 40, rounds: int = 5, dimensions: int = 64,
    scale: int = 256, width: int = 32, pack: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (vec_id, embedding) around ``k`` centroids, moved ``rounds`` times.

    Centroids start as the first ``k`` usable vectors in ``order``, then by
    components; fewer vectors give fewer centroids.  :func:`whole_vectors` says
    which vectors are usable and how components become integers.  ``width``
    columns make a block, ``pack`` vectors a pack.

    Returns (vec_id, cluster, distance), a row for each usable vector with its
    squared distance, and the final centroids (cluster, block, cells).  Rows that
    repeat a vec_id each count.  An empty table gives no rows.
    """
    folder = run_dir(spark, "clusters")
    usable = whole_vectors(vectors, dimensions, scale)
    packs, blocks = _write_packs(usable, folder, width, pack)

    first = usable.orderBy(order, "cells").limit(k).select(F.struct(order.alias("o"), "cells").alias("v"))
    first = first.agg(F.array_sort(F.collect_list("v")).alias("vs")).select(F.posexplode("vs").alias("cluster", "v"))  # k rows
    starts = F.array(*[F.struct(F.lit(i // width).alias("block"), F.slice("v.cells", i + 1, width).alias("cells")) for i in range(0, dimensions, width)])
    first.select("cluster", F.inline(starts)).write.parquet(f"{folder}/centroids-0")
    centroids = spark.read.parquet(f"{folder}/centroids-0")
    for i in range(1, rounds + 1):
        _move(blocks, _measure(blocks, centroids, width), centroids).write.parquet(f"{folder}/centroids-{i}")
        centroids = spark.read.parquet(f"{folder}/centroids-{i}")

    def unpack(batches):
        for batch in batches:
            for ids, clusters, distances in zip(*(batch.column(c).to_pylist() for c in ("vec_ids", "clusters", "distances"))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(np.frombuffer(clusters, "<i4")), pa.array(np.frombuffer(distances, "<i8"))],
                    ["vec_id", "cluster", "distance"])

    found = packs.join(_measure(blocks, centroids, width), "pack").mapInArrow(unpack, "vec_id long, cluster int, distance long")
    found.write.parquet(f"{folder}/vectors")
    return spark.read.parquet(f"{folder}/vectors"), centroids


def describe_clusters(found: DataFrame, centroids: DataFrame) -> DataFrame:
    """``found`` with cluster_inertia and inertia, the distances summed over its cluster and over all, and centroid_sha256,
    the digest of its centroid's components in decimal, joined by commas."""
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row for each cluster
    whole = centroids.groupBy("cluster").agg(F.flatten(F.array_sort(F.collect_list(F.struct("block", "cells")))["cells"]).alias("cells"))
    named = whole.select("cluster", F.sha2(F.array_join(F.col("cells").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(inertia.join(named, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
