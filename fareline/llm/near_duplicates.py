"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with equal sets are one node, so copies cost nothing further.
2. Chosen-path join: each run splits the nodes into buckets by tokens sampled from their sets,
   and splits a large bucket again by further tokens. Pairs in small buckets are compared on
   their samples; in a large one, nodes like its first node are linked to that, and leave if they
   can't be similar to any node outside their group. The runs repeat until the target recall is reached.
3. The nodes that these rough links connect are compared exactly, each group in tiles, which
   gives the number of links of every node and the classes that true links connect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.batches import map_texts
from fareline.llm.set_links import connecting_links, grouped_sets, set_node, tile_links
from fareline.llm.shingles import shingle_set
from fareline.llm.staging import components, links_to_first, staged, whole_groups

SIMILARITY = 0.8
TARGET_RECALL = 0.9995
#: Places of a sample. Each holds the token that is smallest by a hash function of its own, so two
#: sets agree in a place with a chance of their similarity.
SAMPLE = 64
FACTORS = np.random.default_rng(8).integers(2**63, size=(SAMPLE, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Places that a bucket is split on at each level, on average: 1 / similarity, and at least one.
BRANCHES = 1 / SIMILARITY
SMALL_BUCKET = 32
MAX_LEVELS = 6
#: In a large bucket, nodes whose samples agree with the first node's in this share of places are linked to it.
LINKED = 0.4
#: The samples of similar nodes differ in this share of places at most.
REACH = 0.5


def token_sample(tokens: np.ndarray) -> np.ndarray:
    """The last 32 bits of the smallest product of a token with each factor; nothing without tokens."""
    if not len(tokens):
        return np.zeros(0, dtype=np.int32)
    least = [(tokens[i : i + 1_024] * FACTORS).min(axis=1) for i in range(0, len(tokens), 1_024)]
    return np.min(least, axis=0).astype(np.uint32).view(np.int32)


def set_rows(texts: list[str]) -> tuple[list[int], list[np.ndarray]]:
    """The node and the token sample of each text."""
    sets = [shingle_set(text) for text in texts]
    return [set_node(s) for s in sets], [token_sample(s) for s in sets]


def chosen_paths(path: Column, sample: Column) -> Column:
    """The paths that lead on from ``path`` by the tokens in the one or two places chosen there.

    The path alone decides on the places, so every node goes on, and equal samples stay together.
    """

    def draw(salt: int, size: int) -> Column:
        return F.pmod(F.xxhash64(path, F.lit(salt)), F.lit(size)).cast("int")

    first = draw(1, SAMPLE)
    second = (first + 1 + draw(2, SAMPLE - 1)) % SAMPLE
    places = F.when(draw(3, 2**20) < (BRANCHES - 1) * 2**20, F.array(first, second)).otherwise(F.array(first))
    return F.transform(places, lambda place: F.xxhash64(path, place, F.get(sample, place)))


def runs_needed(target_recall: float) -> int:
    """The number of runs that link a pair of the least similarity with the chance ``target_recall``.

    The pair counts as linked by a run only if it shares a path after all levels, as in a group
    whose buckets stay large. All runs use the same samples, so the chance that every run fails is
    averaged over the number of places in which the samples agree.
    """
    cases = []
    for agreeing in range(SAMPLE // 2, SAMPLE + 1):
        weight = math.comb(SAMPLE, agreeing) * SIMILARITY**agreeing * (1 - SIMILARITY) ** (SAMPLE - agreeing)
        parted = 0.0
        for _ in range(MAX_LEVELS):
            one = 1 - agreeing / SAMPLE * (1 - parted)
            parted = one * (1 - (BRANCHES - 1) * (1 - one))
        cases.append((weight, parted))
    return next(n for n in range(1, 1_000) if sum(w * (1 - parted**n) for w, parted in cases) >= target_recall)


def similar_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes in one bucket whose samples agree in at least half of the places."""
    for table in whole_groups(batches, "path"):
        path, node = table["path"].to_numpy(), table["node"].to_numpy()
        tokens = table["sample"].combine_chunks().flatten().to_numpy().reshape(-1, SAMPLE)
        for shift in range(1, len(path)):
            pairs = np.flatnonzero(path[shift:] == path[:-shift])
            if not len(pairs):
                break
            for some in np.array_split(pairs, len(pairs) // 10_000 + 1):
                some = some[2 * (tokens[some] == tokens[some + shift]).sum(axis=1) >= SAMPLE]
                yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[some + shift])], names=["a", "b"])


def agreeing_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs with the share of places in which the samples agree."""
    for batch in batches:
        one, other = (batch.column(c).flatten().to_numpy().reshape(-1, SAMPLE) for c in ("sample", "first_sample"))
        columns = [batch.column("node"), batch.column("first"), pa.array((one == other).mean(axis=1))]
        yield pa.RecordBatch.from_arrays(columns, names=["node", "first", "alike"])


def rough_links(nodes: DataFrame, target_recall: float = TARGET_RECALL) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes of the least similarity or more, and some others.

    ``nodes`` has one row per ``node`` with its ``sample``. A bucket that is still large at the
    last level holds sets that share all tokens sampled so far; its path becomes a node that
    links them, so nothing is dropped and no group meets in one task.
    """
    roots = F.array(*[F.lit(run).cast("long") for run in range(runs_needed(target_recall))])
    first = F.flatten(F.transform(roots, lambda run: chosen_paths(run, F.col("sample"))))
    rows = nodes.select("node", F.explode(first).alias("path"))
    links, known = [], None
    for level in range(MAX_LEVELS):
        rows = staged(rows)
        sizes = rows.groupBy("path").agg(F.count("*").alias("members"), F.min("node").alias("first"))
        sizes = staged(sizes.filter("members > 1"))
        shared = staged(rows.join(sizes, "path"))
        small = shared.filter(F.col("members") <= SMALL_BUCKET).join(nodes, "node").select("path", "node", "sample")
        small = small.repartition("path").sortWithinPartitions("path")
        links.append(staged(small.mapInArrow(similar_samples, "a long, b long").distinct()))
        large = shared.filter(F.col("members") > SMALL_BUCKET)
        if large.isEmpty():
            break
        if level == MAX_LEVELS - 1:
            links.append(large.select(F.col("node").alias("a"), F.col("path").alias("b")))
            break
        firsts = nodes.select(F.col("node").alias("first"), F.col("sample").alias("first_sample"))
        pairs = large.select("node", "first").distinct().join(nodes, "node").join(firsts, "first")
        pairs = pairs.select("node", "first", "sample", "first_sample")
        pairs = staged(pairs.mapInArrow(agreeing_places, "node long, first long, alike double"))
        found, further = links_to_first(pairs, known, LINKED, REACH)
        links.append(found)
        known = found if known is None else known.union(found)
        onward = large.join(further, ["node", "first"]).join(nodes, "node")
        rows = onward.select("node", F.explode(chosen_paths(F.col("path"), F.col("sample"))).alias("path")).distinct()
    linked = links[0]
    for more in links[1:]:
        linked = linked.union(more)
    return linked


def near_duplicate_classes(documents: DataFrame, count_links: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``node``, ``class_id``, ``n_links``.

    ``class_id`` is the smallest doc_id that links connect the document to. ``n_links`` counts the
    different shingle sets linked to its own; for this, all sets of a group are compared with each
    other. Without ``count_links`` it is null and large groups take much less work. Texts without
    words, null ones included, share no class: each such document is its own. Repeated rows are
    copies and get equal results; other columns are ignored.
    """
    sets = staged(map_texts(documents, ["doc_id"], "text", "node long, sample array<int>", set_rows))
    worded = sets.filter(F.size("sample") > 0)
    nodes = staged(worded.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("sample").alias("sample")))
    groups = components(rough_links(nodes.select("node", "sample"))).join(nodes.select("node", "first_id"), "node")
    members = grouped_sets(documents, staged(groups.withColumn("weight", F.lit(0).cast("long"))), shingle_set)

    percent, none = round(100 * SIMILARITY), F.lit(0 if count_links else None).cast("long")
    if count_links:
        links = staged(tile_links(members, percent))
        counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    else:
        links = staged(connecting_links(staged(members), percent))
        counts = nodes.select("node", none.alias("n_links"))
    classes = components(links.select("a", "b"))
    known = nodes.select("node", "first_id").join(classes, "node", "left").join(counts, "node", "left")
    known = staged(known.select("node", "first_id", F.coalesce("component", "node").alias("component"), "n_links"))
    first = staged(known.groupBy("component").agg(F.min("first_id").alias("class_id")))
    known = staged(known.join(first, "component").select("node", "class_id", F.coalesce("n_links", none).alias("n_links")))
    alone = sets.filter(F.size("sample") == 0)
    return (
        worded.join(known, "node")
        .select("doc_id", "node", "class_id", "n_links")
        .union(alone.select("doc_id", "node", F.col("doc_id").alias("class_id"), none))
    )


def keep_first_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents with the smallest doc_id of their class, with all their columns.

    Of repeated rows one stays. Documents without words all stay, as they share no class.
    """
    classes = near_duplicate_classes(documents, count_links=False)
    first = classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    first = staged(first.groupBy("doc_id", "node").agg(F.count("*").alias("copies")))
    names = [f"c{i}" for i in range(len(documents.columns))]
    rows = documents.toDF(*names)
    doc_id, text = names[documents.columns.index("doc_id")], names[documents.columns.index("text")]
    kept = rows.join(first.hint("merge"), rows[doc_id].eqNullSafe(first["doc_id"]))
    if first.groupBy("doc_id").agg(F.sum("copies").alias("n")).filter("n > 1").isEmpty():
        return kept.select(*names).toDF(*documents.columns)
    # Repeated ids: tell the texts of one id apart by their node, and keep one row of each.
    kept = map_texts(kept.select(*names, "node"), [*names, "node"], text, "own long, sample array<int>", set_rows)
    kept = kept.filter("own = node").dropDuplicates([doc_id, "node"])
    return kept.select(*names).toDF(*documents.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_classes(documents).select("doc_id", "class_id", "n_links")
