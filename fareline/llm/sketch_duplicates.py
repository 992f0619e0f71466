"""Groups of near-duplicate documents, found by small sketches of their five-word shingles.

1. A document's sketch holds the 64 smallest hashes of its shingles, all by one hash function.
2. An inverted list names the documents that retain a value. Two similar documents share most
   values, so one of the rarest values of each is shared; only those lists are read, and a text
   whose values nobody else retains is in none.
3. For two documents of a list, the smallest values of both sketches together are a sketch of their
   union, which tells how similar they are. Those too far apart are passed over.
4. The documents that are left connected are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.batches import map_texts
from fareline.llm.set_links import connecting_links, grouped_sets, set_node
from fareline.llm.shingles import shingle_set
from fareline.llm.staging import components, links_to_first, staged, whole_groups

PERCENT = 85
RETAINED = 64
#: The least share of their retained values that two similar documents have in common: four standard
#: deviations below the mean.
LEAST_SHARED = 0.66
#: Up to this size, every two documents of a list are compared by their sketches.
SMALL_LIST = 8
#: In a larger list each is compared with one, and linked to it if estimated this similar.
LINKED = 0.5
#: The estimated distance, 1 - similarity, of similar documents is at most this.
REACH = 0.4
LIST_ROUNDS = 4
PAD = np.iinfo(np.int64).max


def lower_shingles(text: str) -> np.ndarray:
    """The shingle set of a text with A-Z in small letters."""
    return shingle_set(text.encode().lower())


def sketch_rows(texts: list[str]) -> tuple[list[int], list[int], list[np.ndarray]]:
    """Node, size and retained values of each text's set."""
    sets = [lower_shingles(text) for text in texts]
    kept = []
    for tokens in sets:
        values = tokens.view(np.int64)
        kept.append(np.sort(np.partition(values, RETAINED)[:RETAINED] if len(values) > RETAINED else values))
    return [set_node(s) for s in sets], [len(s) for s in sets], kept


def similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The estimated Jaccard similarity of sets by rows of their sketches, padded with ``PAD``."""
    both = np.sort(np.concatenate([one, other], axis=1), axis=1)
    again = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != PAD)
    distinct = 1 + np.cumsum((both[:, 1:] != both[:, :-1]) & (both[:, 1:] != PAD), axis=1)
    return (again & (distinct <= RETAINED)).sum(axis=1) / np.minimum(distinct[:, -1], RETAINED)


def padded(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Sketches as rows of one array."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.full((len(sizes), RETAINED), PAD)
    rows[np.arange(RETAINED) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def similar_in_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes that share a short list and are similar by their sketches."""
    for table in whole_groups(batches, "value"):
        value, node, sketch = table["value"].to_numpy(), table["node"].to_numpy(), padded(table["retained"])
        for shift in range(1, SMALL_LIST):
            pairs = np.flatnonzero(value[shift:] == value[:-shift])
            for some in np.array_split(pairs, len(pairs) // 10_000 + 1):
                some = some[similarity(sketch[some], sketch[some + shift]) >= LINKED]
                yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[some + shift])], names=["a", "b"])


def similar_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs with their estimated similarity."""
    for batch in batches:
        alike = similarity(padded(batch.column("retained")), padded(batch.column("first_retained")))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "first")), pa.array(alike)], names=["node", "first", "alike"])


def rarest_lists(nodes: DataFrame) -> DataFrame:
    """``node``, its ``weight`` and the ``values`` whose lists it must be sought in, if any.

    Of ``n`` retained values, so many of the rarest count that a similar document shares one of them.
    ``weight`` adds up how often its values are retained at all, so it is greatest amid many copies.
    """
    retained = nodes.select("node", F.size("retained").alias("n"), F.explode("retained").alias("value"))
    common = staged(retained.groupBy("value").agg(F.count("*").alias("holders")).filter("holders > 1"))
    found = retained.join(common.hint("merge"), "value").groupBy("node", "n")
    found = found.agg(F.sum("holders").alias("weight"), F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held"))
    alone = F.col("n") - F.size("held")
    wanted = F.greatest(F.floor((1 - LEAST_SHARED) * F.col("n")).cast("int") + 1 - alone, F.lit(0))
    return found.select("node", "weight", F.slice("held.value", F.lit(1), wanted).alias("values"))


def rough_links(nodes: DataFrame, lists: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar nodes, and some others.

    ``lists`` has the columns ``value`` and ``node``. In a long list the nodes are compared with the
    first one only; those that may be similar to one outside their group go on. If a list is still
    long in the end, its value is made a node that links the rest, so nothing is dropped and no list
    meets in one task.
    """
    sketches = nodes.select("node", "retained")
    links, known = [], None
    for step in range(LIST_ROUNDS + 1):
        lists = staged(lists)
        sizes = lists.groupBy("value").agg(F.count("*").alias("members"), F.min("node").alias("first")).filter("members > 1")
        sized = staged(lists.join(staged(sizes).hint("merge"), "value"))
        small = sized.filter(F.col("members") <= SMALL_LIST).join(sketches, "node").select("value", "node", "retained")
        small = small.repartition("value").sortWithinPartitions("value")
        links.append(staged(small.mapInArrow(similar_in_list, "a long, b long").distinct()))
        large = sized.filter(F.col("members") > SMALL_LIST)
        if large.isEmpty():
            break
        if step == LIST_ROUNDS:
            links.append(large.select(F.col("node").alias("a"), F.col("value").alias("b")))
            break
        pairs = large.select("node", "first").distinct().join(sketches, "node")
        firsts = sketches.select(F.col("node").alias("first"), F.col("retained").alias("first_retained"))
        pairs = pairs.join(firsts, "first").select("node", "first", "retained", "first_retained")
        pairs = staged(pairs.mapInArrow(similar_to_first, "node long, first long, alike double"))
        found, further = links_to_first(pairs, known, LINKED, REACH)
        links.append(found)
        known = found if known is None else known.union(found)
        lists = large.join(further, ["node", "first"]).select("value", "node")
    linked = links[0]
    for more in links[1:]:
        linked = linked.union(more)
    return linked


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if they share ``percent`` (85 or more) of the union of their sets of
    five-word shingles; a shorter text is one shingle. ``component_id`` is the smallest doc_id that
    links lead to. A null or empty text, or one of blanks, has no shingles and is linked with
    nothing. Repeated rows are copies and get equal results; other columns are ignored.
    """
    sets = staged(map_texts(documents, ["doc_id"], "text", "node long, n_shingles long, retained array<long>", sketch_rows))
    worded = sets.filter("n_shingles > 0")
    nodes = staged(worded.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("retained").alias("retained")))
    sought = staged(rarest_lists(nodes))
    rough = components(rough_links(nodes, sought.select(F.explode("values").alias("value"), "node")))
    groups = rough.join(nodes.select("node", "first_id"), "node").join(sought.select("node", "weight"), "node")
    members = staged(grouped_sets(documents, staged(groups), lower_shingles))
    classes = components(connecting_links(members, percent)).join(nodes.select("node", "first_id"), "node")
    classes = staged(classes)
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = nodes.select("node", "first_id").join(classes.join(first, "component").select("node", "component_id"), "node", "left")
    known = staged(known.select("node", F.coalesce("component_id", "first_id").alias("component_id")))
    alone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return worded.join(known.hint("merge"), "node").select("doc_id", "n_shingles", "component_id").union(alone)


def document_near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
