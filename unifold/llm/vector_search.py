"""Nearest neighbours by inner product, from an inverted multi-index.

Vectors are halved and each half is assigned to its nearest centroid, so a pair of
centroids is a cell of the index. For a query, the pairs are visited in order of their
summed product with it, best first, from a heap, until the cells seen hold a set share of
all vectors, and never less than ``LEAST`` of them or one more than an answer holds. So
small tables are compared in full. Every vector in them is then compared with the query exactly.

The last sum visited says for any cell whether the query visits it. So the work is dealt
out as blocks of queries against blocks of the index, and no list of pairs is made.

The centroids are learned on at most ``SAMPLE`` vectors; all vectors are indexed. Equal
vectors are indexed once, with as many of their ids as an answer can hold. Vectors that
are null or zero, hold a null or a non-finite number, or have another dimension than
most, take no part. So do rows with a null id. Of rows that repeat an id, the one with the
least vector counts, so an answer lists each id once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unifold.llm.repeats import stored
from unifold.session import scratch_path

SAMPLE = 20_000
CENTROIDS = 64
#: With half of the vectors, near-copies that make up a third of a table took recall below 0.9.
SHARE = 0.65
LEAST = 1_000
#: Large groups of queries keep copies of index blocks few; they are compared in slices.
INDEX_BLOCK, QUERY_BLOCK, QUERY_SLICE = 16_384, 4_096, 256


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten()).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)


def learned_centroids(points: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """K-means centroids; empty ones stay where they are."""
    centroids = points[np.random.default_rng(seed).choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def last_visited(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> float:
    """Visit pairs by falling sum until they hold ``wanted`` vectors; return the last sum."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap, seen, total = [(-(first[a[0]] + second[b[0]]), 0, 0)], 0, 0.0
    while heap and seen < wanted:
        total, i, j = heapq.heappop(heap)
        seen += counts[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))
    return -total


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that take part."""
    rows = vectors.select(vectors[key].alias("id"), vectors[vector].alias("vector")).where("id is not null and size(vector) > 0")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (common["size"] if common else 0))
    repeated = stored(rows.groupBy("id").count().where("count > 1").select("id"), "repeated-vector-ids")
    once = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector"))
    return rows.join(repeated, "id", "left_anti").unionByName(once)


def _sampled(usable: DataFrame) -> pa.Table:
    """At most ``SAMPLE`` distinct vectors, those with the lowest hashes."""
    rows = usable.select("vector", F.xxhash64("vector").alias("order"))
    distinct = rows.agg(F.approx_count_distinct("order")).first()[0]
    # What passes this limit is a little more than the sample, however large the table is.
    low = rows.where(F.col("order") / 2.0**64 + 0.5 <= 1.3 * SAMPLE / max(1, distinct))
    return low.dropDuplicates(["order"]).orderBy("order").limit(SAMPLE).select("vector").toArrow()


def nearest_neighbours(vectors: DataFrame, every: int, key: str = "vec_id", vector: str = "embedding", count: int = 20, share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows of those whose id ``every`` divides."""
    spark = vectors.sparkSession
    usable = _usable(vectors, key, vector)
    order = Window.partitionBy("vector").orderBy("id")
    grouped = usable.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    grouped = grouped.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    sampled = _sampled(usable)
    if not sampled.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _matrix(pa.concat_arrays(sampled.column("vector").chunks))
    half = (sample.shape[1] + 1) // 2
    halves = learned_centroids(sample[:, :half], CENTROIDS), learned_centroids(sample[:, half:], CENTROIDS)
    width = len(halves[1])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"))
            cell = _nearest(points[:, :half], halves[0]) * width + _nearest(points[:, half:], halves[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], names=["vector", "ids", "cell"])

    path = scratch_path(spark, "vector-index")
    kind = usable.schema["vector"].dataType.simpleString()
    grouped.mapInArrow(assigned, f"vector {kind}, ids array<long>, cell int").write.parquet(path)
    index = spark.read.parquet(path)
    counts = np.zeros(len(halves[0]) * width, np.int64)
    for row in index.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    #: Neighbouring cells share a block, and a cell larger than a block is dealt over several.
    block = (np.cumsum(counts) - counts) // INDEX_BLOCK
    spread = -(-counts // INDEX_BLOCK)
    wanted = max(share * counts.sum(), LEAST, count + 1)
    places = spark.createDataFrame([(int(c), int(block[c]), int(spread[c])) for c in np.flatnonzero(counts)], "cell int, block long, spread long")

    def aimed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"))
            first, second = points[:, :half] @ halves[0].T, points[:, half:] @ halves[1].T
            least = [last_visited(a, b, counts.reshape(-1, width), wanted) for a, b in zip(first, second)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.float64())], names=["vector", "query", "least"])

    asked = usable.where(F.col("id") % every == 0).groupBy("vector").agg(F.min("id").alias("query"))
    asked = asked.repartition(F.col("query")).mapInArrow(aimed, f"vector {kind}, query long, least double")
    path = scratch_path(spark, "vector-queries")
    asked.write.parquet(path)
    asked = spark.read.parquet(path)
    groups = -(-asked.count() // QUERY_BLOCK)
    queries = asked.groupBy(F.pmod(F.xxhash64("query"), F.lit(max(1, groups))).alias("group")).agg(F.collect_list(F.struct("query", "vector", "least")).alias("queries"))
    part = F.col("block") + F.pmod(F.xxhash64("vector"), F.col("spread"))
    blocks = index.join(places, "cell").groupBy(part.alias("block")).agg(F.collect_list(F.struct("cell", "ids", "vector")).alias("entries"))
    blocks = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(1, groups) - 1))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column("queries"), batch.column("entries")):
                for first in range(0, len(asked.values), QUERY_SLICE):
                    yield _best(asked.values.slice(first, QUERY_SLICE), held.values, halves, half, count + 1)

    near = blocks.join(queries, "group").repartition("block", "group").select("queries", "entries").mapInArrow(compared, "query long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    lists = near.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    owners = usable.where(F.col("id") % every == 0)
    same = owners.join(owners.groupBy("vector").agg(F.min("id").alias("query")), "vector").select("id", "query")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, count)
    answers = same.join(lists, "query").select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "near"))
    return answers.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", "near.score")


def _best(asked: pa.StructArray, held: pa.StructArray, halves: tuple, half: int, count: int) -> pa.RecordBatch:
    """The best entries of one block for each query of one group."""
    queries, least = _matrix(asked.field("vector")), np.asarray(asked.field("least"))
    cells = np.asarray(held.field("cell"))
    order = np.argsort(cells, kind="stable")
    points, ids = _matrix(held.field("vector"))[order], held.field("ids").take(pa.array(order))
    first, second = queries[:, :half] @ halves[0].T, queries[:, half:] @ halves[1].T
    scores = np.full((len(queries), len(points)), -np.inf)
    found, starts = np.unique(cells[order], return_index=True)
    for cell, start, end in zip(found, starts, np.append(starts[1:], len(points))):
        a, b = divmod(int(cell), len(halves[1]))
        visiting = np.flatnonzero(first[:, a] + second[:, b] >= least - 1e-9)
        scores[visiting, start:end] = queries[visiting] @ points[start:end].T
    rows = []
    lists = ids.to_pylist()
    for row, own in enumerate(scores):
        # Entries that tie with the last one taken go along; the final order settles them.
        limit = np.partition(own, -count)[-count] if len(own) > count else -np.inf
        for at in np.flatnonzero((own >= limit) & (own > -np.inf)):
            rows += [(row, key, own[at]) for key in lists[at]]
    places = pa.array([row for row, _, _ in rows], pa.int64())
    columns = [asked.field("query").take(places), pa.array([key for _, key, _ in rows], pa.int64()), pa.array([score for _, _, score in rows], pa.float64())]
    return pa.RecordBatch.from_arrays(columns, names=["query", "vec_id", "score"])
