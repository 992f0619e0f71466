"""Vector search against comparing every pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fareline.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def nearest(rows, query_id, vector, k):
    scores = sorted((-float(np.dot(v, vector)), i) for i, v in rows if i != query_id)
    return [i for _, i in scores[:k]]


def test_recall_and_exact_scores(spark, data_root, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 800)
    vectors = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
    rows = [(r.vec_id, np.array(r.embedding, dtype=float)) for r in vectors.collect()]
    by_id = dict(rows)
    found = {}
    for r in vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(found[r.query_id]) and abs(r.score - by_id[r.query_id] @ by_id[r.vec_id]) < 1e-12
    hits = [len(set(found[i]) & set(nearest(rows, i, v, 20))) for i, v in rows if i % 20 == 0]
    assert len(found) == len(hits) and sum(hits) >= 0.9 * 20 * len(hits)


def test_recall_on_full_shards(spark, record_property):
    count = 2 * vector_search.SHARD_VECTORS - 1  # the most that two shards are made for
    made = np.random.default_rng(3).normal(size=(count, 64))
    made = (made / np.linalg.norm(made, axis=1)[:, None]).astype(np.float32)
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(count), "embedding": list(made)}))
    queries = np.arange(0, count, 40)
    scores = made[queries].astype(float) @ made.T.astype(float)
    scores[np.arange(len(queries)), queries] = -np.inf
    best = {(q, i) for q, row in zip(queries.tolist(), np.argsort(-scores, axis=1)[:, :20].tolist()) for i in row}
    found = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 40 = 0")).collect()
    recall = len(best & {(r.query_id, r.vec_id) for r in found}) / len(best)
    record_property("recall", recall)
    assert len(found) == len(best) and recall >= 0.95


def test_copies_ties_and_odd_vectors(spark):
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [None, 1.0]), (104, [float("nan"), 1.0]), (105, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    good = [(i, [1.0, 0.0]) for i in range(40)] + [(40, [2.0, 1.0]), (41, [-1.0, 0.0]), (50, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in odd + good], SCHEMA)
    found = {}
    for r in vector_search.nearest_vectors(vectors, vectors, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    flat = [(i, v) for i, v in good if len(v) == 2]
    assert found == {i: nearest(flat, i, v, 5) for i, v in flat}


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest_vectors(nothing, nothing).collect() == []
