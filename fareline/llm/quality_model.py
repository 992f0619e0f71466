"""Score texts for quality with a logistic regression over hashed word n-grams.

Words and punctuation marks, alone and in pairs, are hashed to a fixed number of weights; a word
that repeats the one before counts as a mark of its own. The weights are trained with
follow-the-regularised-leader updates on a bounded sample of the labelled texts, and a score is
the sparse dot product of a text's scaled n-gram counts with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.batches import filter_texts, map_texts

BITS = 18
#: The model learns from at most this many labelled texts, those whose hashed doc_id is smallest.
TRAINING_TEXTS = 6_000
EPOCHS = 3
#: Texts that score lower are rejected.
THRESHOLD = 0.3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1

TOKENS = re.compile(r"\w+|[^\w\s]")
SAME = np.uint64(0x5851F42D4C957F2D)
PAIR = np.uint64(0x9E3779B97F4A7C15)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The weights that a text's n-grams fall on, and their counts scaled to length 1."""
    tokens = TOKENS.findall(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))
    hashes[1:][hashes[1:] == hashes[:-1]] = SAME
    grams = np.concatenate([hashes, (hashes[:-1] * PAIR) ^ (hashes[1:] >> np.uint64(7))]) * PAIR
    places, counts = np.unique(grams >> np.uint64(64 - BITS), return_counts=True)
    values = np.sqrt(counts)
    return places.astype(np.int64), values / max(np.sqrt((values**2).sum()), 1.0)


def train(examples: list[tuple[str, int]]) -> np.ndarray:
    """Weights learnt from texts with labels 0 or 1; the last one is the bias.

    Both labels weigh the same in total, so that a rare one is learnt as well.
    """
    size = (1 << BITS) + 1
    weights, z, n = np.zeros(size), np.zeros(size), np.zeros(size)
    rows = [(features(text), label) for text, label in examples]
    ones = sum(label for _, label in rows)
    scale = {1: len(rows) / 2 / max(ones, 1), 0: len(rows) / 2 / max(len(rows) - ones, 1)}
    for _ in range(EPOCHS):
        for (places, values), label in rows:
            at, x = np.append(places, size - 1), np.append(values, 1.0)
            w = np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * scale[label] * x
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient**2
    held = np.abs(z) > L1
    weights[held] = (np.sign(z[held]) * L1 - z[held]) / ((BETA + np.sqrt(n[held])) / ALPHA + L2)
    return weights


def fit(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> bytes:
    """Weights as packed 32-bit floats, learnt from the labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; other values and null ids are left out. The
    sample is chosen from the labels, so only its texts leave their partitions. Without any
    example every text scores 0.5.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id"), F.col("quality")
    known = labels.select("doc_id", "quality").filter("quality in (0, 1) and doc_id is not null")
    chosen = known.orderBy(*order).limit(training_texts)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = texts.join(F.broadcast(chosen), "doc_id").orderBy(*order, F.xxhash64("text")).limit(training_texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for b in batches for row in zip(b.column("text").to_pylist(), b.column("quality").to_pylist())]
        if rows:
            yield pa.RecordBatch.from_pydict({"weights": [train(rows).astype("<f4").tobytes()]})

    learnt = examples.select("text", F.col("quality").cast("int")).coalesce(1).mapInArrow(run, "weights binary").collect()
    return bytes(learnt[0].weights) if learnt else np.zeros((1 << BITS) + 1, dtype="<f4").tobytes()


@lru_cache(maxsize=2)
def _unpacked(weights: bytes) -> np.ndarray:
    return np.frombuffer(weights, dtype="<f4")


def score(text: str, weights: bytes) -> float:
    """The chance, from 0 to 1, that the text is labelled 1; an empty text has the bias alone."""
    w = _unpacked(weights)
    places, values = features(text)
    return float(1 / (1 + np.exp(-np.clip(w[places] @ values + w[-1], -30, 30))))


def score_texts(documents: DataFrame, weights: bytes) -> DataFrame:
    """``doc_id`` and ``score`` of every row. Null texts count as empty; other columns are ignored."""
    return map_texts(documents, ["doc_id"], "text", "score double", lambda ts: [[score(t, weights) for t in ts]])


def keep_good_texts(documents: DataFrame, weights: bytes, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return filter_texts(documents, "text", lambda texts: [score(t, weights) >= threshold for t in texts])


def held_out(doc_id: Column) -> Column:
    """True for a fifth of the ids, chosen by their checksum; a null id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_on_labels(spark: SparkSession, sf_dir: str) -> bytes:
    """A model of the folder's labelled documents, without those held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out of training."""
    scores = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), fit_on_labels(spark, sf_dir))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
