"""Exact Jaccard links between the token sets of documents that a rough search has grouped."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.batches import map_texts, small_slices
from fareline.llm.staging import staged, whole_groups

#: Sets of a group that are compared all with all in one task.
TILE = 256
#: Times that a larger group is first compared with one set at its centre.
CENTRE_ROUNDS = 4
#: Members of a group that one row of its centre serves.
SHARE = 1_000


def set_node(tokens: np.ndarray) -> int:
    """The id of a set, equal for equal sets."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


def grouped_sets(documents: DataFrame, groups: DataFrame, tokens_of: Callable[[str], np.ndarray]) -> DataFrame:
    """``component``, ``node`` and ``tokens`` of the groups with more than one member.

    ``groups`` has a row per ``node`` with its ``component``, its ``first_id`` (a document with that
    set) and a ``weight``, which is kept. The groups grow with the corpus, so they are merged with
    the texts and never broadcast. Where rows share a doc_id, a node may come more than once.
    """
    several = staged(groups.groupBy("component").agg(F.count("*").alias("members")).filter("members > 1"))
    chosen = staged(groups.join(several.hint("merge"), "component"))
    texts = documents.select(F.col("doc_id").alias("_id"), "text")
    texts = texts.join(chosen.hint("merge"), texts["_id"].eqNullSafe(chosen["first_id"]))

    def sets(found: list[str]) -> tuple[list[int], list[bytes]]:
        made = [tokens_of(text) for text in found]
        return [set_node(s) for s in made], [s.tobytes() for s in made]

    known = texts.select("component", "members", "weight", F.col("node").alias("expected"), "text")
    known = map_texts(known, ["component", "members", "weight", "expected"], "text", "node long, tokens binary", sets)
    return known.filter("node = expected").drop("expected")


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A square matrix that is true where two different sets share ``percent`` of their union or more."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(values), 8_192):
        low, high = np.searchsorted(column, [start, start + 8_192])
        held = np.zeros((len(sets), min(8_192, len(values) - start)), dtype=np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += held @ held.T
    shared = common.astype(np.int64)
    near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    near &= ~np.eye(len(sets), dtype=bool)
    return near


def tile_links(members: DataFrame, percent: int) -> DataFrame:
    """For each node, ``a``, one that it is linked to, ``b``, and the number of its ``links``.

    Every two sets of a group are compared, a group of more than ``TILE`` in pairs of tiles. Two
    nodes of one tile are compared in that tile's pair with itself only, so ``links`` adds up.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(small_slices(batches, "tokens"), "pair"):
            table = table.sort_by([("pair", "ascending"), ("node", "ascending")])
            pair, node, tile = (table[c].to_numpy() for c in ("pair", "node", "tile"))
            kept = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (node[1:] != node[:-1])])  # each node once
            sets = table["tokens"].to_pylist()
            out: list[tuple] = []
            for group in np.split(kept, np.flatnonzero(np.diff(pair[kept])) + 1):
                near = similar_pairs([np.frombuffer(sets[i], dtype=np.uint64) for i in group], percent)
                if len(set(tile[group].tolist())) > 1:
                    near &= tile[group][:, None] != tile[group][None, :]
                label = np.arange(len(group))
                while True:  # the smallest position that links connect to each
                    lower = np.minimum(label, np.where(near, label[None, :], len(group)).min(axis=1))
                    if (lower == label).all():
                        break
                    label = lower
                out += zip(node[group].tolist(), node[group][label].tolist(), near.sum(axis=1).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*out)], names=["a", "b", "links"])

    tiles = F.ceil(F.col("members") / TILE).cast("int")
    tiled = members.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("node", F.lit(2)), "tiles").cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, "tile"), F.greatest(t, "tile")))
    paired = tiled.select("component", "tile", "node", "tokens", F.explode(others).alias("tiles"))
    paired = paired.select(F.xxhash64("component", "tiles").alias("pair"), "tile", "node", "tokens")
    return paired.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long, links long")


def shared_with_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the sizes of the intersection and the union of each set with its group's centre."""
    for batch in batches:
        sets, centres = batch.column("tokens").to_pylist(), batch.column("centre").to_pylist()
        shared, union = [], []
        for own, centre in zip(sets, centres):
            one, other = np.frombuffer(own, dtype=np.uint64), np.frombuffer(centre, dtype=np.uint64)
            common = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
            shared.append(common)
            union.append(len(one) + len(other) - common)
        columns = [batch.column(c) for c in ("component", "node", "weight", "tokens", "centre_node")]
        names = ["component", "node", "weight", "tokens", "centre_node", "shared", "union"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(shared, pa.int64()), pa.array(union, pa.int64())], names=names)


def connecting_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same nodes as all links between sets of one group would.

    A large group is first compared with the set of the greatest ``weight``. Most near copies are
    linked to it and need no further comparison: as 1 - Jaccard is a metric, a set closer to the
    centre than the nearest unlinked one, less the largest distance of a link, is linked to none
    of the unlinked. What remains goes on with another centre, and in the end all with all.
    """
    found = []
    reach = 1 - percent / 100
    for _ in range(CENTRE_ROUNDS):
        large = members.filter(F.col("members") > TILE)
        if large.isEmpty():
            break
        chosen = large.groupBy("component", "members").agg(F.max(F.struct("weight", "node")).alias("top"))
        chosen = chosen.select("component", "members", F.col("top.node").alias("centre_node"))
        centres = large.select("component", "node", F.col("tokens").alias("centre")).join(
            chosen.withColumnRenamed("centre_node", "node"), ["component", "node"]
        )
        parts = F.ceil(F.col("members") / SHARE).cast("int")
        centres = centres.dropDuplicates(["component"]).select(
            "component", F.col("node").alias("centre_node"), "centre", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
        )
        dealt = large.withColumn("part", F.pmod(F.xxhash64("node", F.lit(3)), parts).cast("int"))
        compared = dealt.join(centres.hint("merge"), ["component", "part"])
        schema = "component long, node long, weight long, tokens binary, centre_node long, shared long, union long"
        compared = compared.select("component", "node", "weight", "tokens", "centre_node", "centre")
        compared = staged(compared.mapInArrow(shared_with_centre, schema))
        linked, distance = 100 * F.col("shared") >= percent * F.col("union"), 1 - F.col("shared") / F.col("union")
        found.append(compared.filter(linked).select(F.col("node").alias("a"), F.col("centre_node").alias("b")))
        nearest = compared.filter(~linked).groupBy("component").agg(F.min(distance).alias("nearest"))
        left = compared.join(nearest, "component").filter(~linked | (distance >= F.col("nearest") - reach - 1e-9))
        # A linked set is no centre again: its weight falls below all others.
        left = staged(left.select("component", "node", F.when(linked, -1).otherwise(F.col("weight")).alias("weight"), "tokens"))
        sizes = left.groupBy("component").agg(F.count("*").alias("members"))
        small = members.filter(F.col("members") <= TILE)
        members = small.unionByName(left.join(sizes, "component"))
    links = tile_links(members, percent).select("a", "b")
    for more in found:
        links = links.union(more)
    return links
