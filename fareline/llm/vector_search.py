"""Approximate nearest neighbours by inner product, with a small-world graph per shard.

The vectors are dealt to shards of a bounded size. Each shard's distinct vectors form a hierarchical
navigable small-world graph: the first ``n / 16 ** level`` of them lie on a level too, and a level's
links are one flat array with a row per vector. Every block of queries descends the graphs of all
shards, and the shards' results are ranked together by their exact inner products.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.staging import staged

SHARD_VECTORS = 8_192
BLOCK_QUERIES = 2_048
LINKS = 24
LEVEL_SHARE = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
STEP = 256

Levels = list[np.ndarray]


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` points that each query reaches from its ``entries``, best first.

    All queries take a step at a time: each looks at the links of its best point not yet left.
    Missing places hold -1 with a score of minus infinity.
    """
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)
    seen[:, -1] = True  # where missing links point
    ids = np.full((len(queries), width), -1)
    scores = np.full((len(queries), width), -np.inf, dtype=np.float32)
    entries = entries[:, :width]
    ids[:, : entries.shape[1]] = entries
    scores[:, : entries.shape[1]] = np.where(entries < 0, -np.inf, np.einsum("qed,qd->qe", points[entries], queries))
    seen[rows[:, None], entries] = True
    left = ids < 0
    while True:
        waiting = np.where(left, -np.inf, scores)
        best = waiting.argmax(axis=1)
        active = np.flatnonzero(waiting[rows, best] > -np.inf)
        if not len(active):
            order = np.argsort(-scores, axis=1, kind="stable")
            return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
        left[active, best[active]] = True
        near = links[ids[active, best[active]]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        found = np.einsum("qmd,qd->qm", points[near], queries[active])
        found = np.where(fresh, found, -np.inf)
        merged = np.concatenate([scores[active], found], axis=1)
        keep = np.argpartition(-merged, width - 1, axis=1)[:, :width]
        scores[active] = np.take_along_axis(merged, keep, axis=1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), keep, axis=1)
        left[active] = np.take_along_axis(np.concatenate([left[active], ~fresh], axis=1), keep, axis=1)


def choose_links(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` candidates per point, near it but nearer to it than to one another.

    Places left free go to the nearest of the others.
    """
    ordered = np.sort(candidates, axis=1)
    again = np.c_[np.zeros(len(own), dtype=bool), ordered[:, 1:] == ordered[:, :-1]]
    ordered = np.where(again | (ordered == own[:, None]), -1, ordered)
    near = np.where(ordered < 0, -np.inf, np.einsum("bcd,bd->bc", points[ordered], points[own]))
    order = np.argsort(-near, axis=1, kind="stable")[:, : 3 * LINKS]
    ordered, near = np.take_along_axis(ordered, order, axis=1), np.take_along_axis(near, order, axis=1)
    held = points[ordered]
    among = held @ held.transpose(0, 2, 1)
    chosen = np.zeros(ordered.shape, dtype=bool)
    closest = np.full(ordered.shape, -np.inf, dtype=np.float32)  # to a chosen one
    for i in range(ordered.shape[1]):
        chosen[:, i] = (near[:, i] > closest[:, i]) & (ordered[:, i] >= 0) & (chosen.sum(axis=1) < LINKS)
        closest = np.where(chosen[:, i, None], np.maximum(closest, among[:, i]), closest)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    links = np.full((len(own), LINKS), -1)
    links[:, : order.shape[1]] = np.take_along_axis(ordered, order, axis=1)
    return links


def build(points: np.ndarray) -> Levels:
    """The links of each level, the top one first; -1 where a point has fewer."""
    sizes = [len(points)]
    while sizes[-1] > 4 * LEVEL_SHARE:
        sizes.append(sizes[-1] // LEVEL_SHARE)
    levels: Levels = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1)
        done = min(size, 2 * LINKS)
        links[:done] = choose_links(points, np.arange(done), np.tile(np.arange(done), (done, 1)))
        while done < size:
            new = np.arange(done, min(size, done + min(done, STEP)))
            near, _ = walk(points[:size], links, points[new], descend(points, levels, points[new]), BUILD_WIDTH)
            others = np.argsort(-(points[new] @ points[new].T), axis=1)[:, : LINKS + 1]
            links[new] = choose_links(points, new, np.concatenate([near, new[others]], axis=1))
            source, target = np.repeat(new, LINKS), links[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            linked, first, counts = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(linked), counts.max()), -1)
            back[np.repeat(np.arange(len(linked)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
            links[linked] = choose_links(points, linked, np.concatenate([links[linked], back], axis=1))
            done += len(new)
        levels.append(links)
    return levels


def descend(points: np.ndarray, levels: Levels, queries: np.ndarray) -> np.ndarray:
    """Entry points for the level below ``levels``."""
    entries = np.zeros((len(queries), 1), dtype=np.int64)
    for links in levels:
        entries = walk(points[: len(links)], links, queries, entries, 8)[0]
    return entries


def index_shard(shard: pa.Table) -> pa.Table:
    """One row with a shard's distinct vectors, their graph, and the rows that each stands for."""
    ids = shard["vec_id"].to_numpy()
    vectors = np.stack(shard["vector"].to_pylist()).astype(np.float64)
    vectors, member = np.unique(vectors, axis=0, return_inverse=True)
    mixed = np.random.default_rng(0).permutation(len(vectors))
    place = np.argsort(mixed)
    vectors, member = vectors[mixed], place[member.ravel()]
    order = np.lexsort((ids, member))
    lengths = np.linalg.norm(vectors, axis=1)
    # One more component gives all vectors the same length, so that the nearest have the largest product.
    points = np.c_[vectors, np.sqrt(np.maximum(lengths.max() ** 2 - lengths**2, 0))] / lengths.max()
    levels = build(points.astype(np.float32))
    made = {
        "shard": shard["shard"][:1],
        "vectors": [vectors.tobytes()],
        "points": [points.astype(np.float32).tobytes()],
        "levels": [[links.astype(np.int32).tobytes() for links in levels]],
        "ids": [ids[order].tobytes()],
        "ends": [np.cumsum(np.bincount(member, minlength=len(vectors))).tobytes()],
    }
    return pa.table(made).cast(pa.schema([("shard", pa.int64()), *((c, pa.binary()) for c in ("vectors", "points")), ("levels", pa.list_(pa.binary())), ("ids", pa.binary()), ("ends", pa.binary())]))


def search_shard(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Each query's best ``k`` rows of one shard, without the query itself."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if index.num_rows and queries.num_rows:
        row = index.to_pylist()[0]
        asked = np.stack(queries["vector"].to_pylist()).astype(np.float64)
        vectors = np.frombuffer(row["vectors"]).reshape(-1, asked.shape[1])
        points = np.frombuffer(row["points"], dtype=np.float32).reshape(-1, asked.shape[1] + 1)
        levels = [np.frombuffer(b, dtype=np.int32).reshape(-1, LINKS) for b in row["levels"]]
        ids, ends = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["ends"], dtype=np.int64)
        turned = np.c_[asked / np.linalg.norm(asked, axis=1)[:, None], np.zeros(len(asked))].astype(np.float32)
        names = queries["query_id"].to_pylist()
        for start in range(0, len(asked), STEP):
            some = turned[start : start + STEP]
            near, _ = walk(points, levels[-1], some, descend(points, levels[:-1], some), max(SEARCH_WIDTH, 2 * k))
            for query, name, places in zip(asked[start:], names[start:], near):
                places = places[places >= 0]
                scores = vectors[places] @ query
                rows = []
                for place, score in zip(places.tolist(), scores.tolist()):
                    first = ends[place - 1] if place else 0
                    rows += [(-score, i) for i in ids[first : min(ends[place], first + k + 1)].tolist() if i != name]
                rows = sorted(rows)[:k]
                found["query_id"] += [name] * len(rows)
                found["vec_id"] += [i for _, i in rows]
                found["score"] += [-score for score, _ in rows]
    return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` largest inner products found.

    Both inputs have ``vec_id`` and ``embedding``. Ties go to the smaller vec_id, and a query's own
    id is no result. Null ids, and vectors that are null, zero or hold null or non-finite numbers,
    take no part; vectors of another length than the query's are not compared. Equal vectors
    share a place in the graph, and each of their rows can be a result.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter("vec_id is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(finite & F.exists("vector", lambda x: x != 0))

    candidates, asked = usable(vectors), usable(queries)
    shards = candidates.count() // SHARD_VECTORS + 1
    blocks = asked.count() // BLOCK_QUERIES + 1
    first = F.size("vector").cast("long") * shards
    dealt = candidates.withColumn("shard", first + F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    schema = "shard long, vectors binary, points binary, levels array<binary>, ids binary, ends binary"
    graphs = staged(dealt.groupBy("shard").applyInArrow(index_shard, schema))

    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumnRenamed("vec_id", "query_id").withColumn("shard", F.explode(F.sequence(first, first + shards - 1)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    pairs = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = pairs.applyInArrow(lambda g, q: search_shard(g, q, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
