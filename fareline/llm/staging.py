"""Written intermediate tables, whole groups from sorted batches, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import shared_dir

#: A group takes in nodes that are linked to nobody if they are at most one in so many.
FEW = 10


def staged(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder of the cluster's shared one and read back.

    This cuts the lineage, so that a lost executor costs no recomputation, and gives the rows a
    known size. The files stay until the shared folder is cleaned, as the result reads them.
    """
    folder = f"{shared_dir(rows.sparkSession)}/fareline/staged/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join batches sorted by a non-null numeric ``key`` so that no group is cut in two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        first, last = np.searchsorted(keys, keys[0], "right"), np.searchsorted(keys, keys[-1], "left")
        if rest and rest[0].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        if keys[0] != keys[-1]:
            yield pa.Table.from_batches([*rest, batch.slice(0, last)] if rest else [batch.slice(0, last)])
            rest = [batch.slice(last)]
        else:
            rest.append(batch.slice(0, first))
    if rest:
        yield pa.Table.from_batches(rest)


def fewer_links(pairs: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the same as those of each ``node`` with several ``first`` nodes.

    A node keeps the link to its smallest first one; its other first nodes are linked to that.
    """
    least = F.min("first").over(Window.partitionBy("node"))
    near = pairs.select("node", "first", least.alias("least"))
    own = near.groupBy(F.col("node").alias("a")).agg(F.min("least").alias("b"))
    return own.union(near.select(F.col("first").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct())


def links_to_first(pairs: DataFrame, earlier: DataFrame | None, linked: float, reach: float) -> tuple[DataFrame, DataFrame]:
    """Links ``a``, ``b`` of nodes with their ``first`` nodes, and the pairs whose node must be compared further.

    ``alike`` is 1 less a distance; from ``linked`` on, a pair is linked. ``earlier`` links count too.
    Where nodes linked to nobody are at most one in ``FEW`` of a first node's pairs, they join its
    group, as more comparisons there cost less than to go on with everybody. Similar nodes are at most
    ``reach`` apart. So who is closer to the first node than the nearest one outside its group, less
    ``reach``, has nothing left to find, and nobody has if all are in one group.
    """
    links = staged(fewer_links(pairs.filter(F.col("alike") >= linked)))
    least = (links if earlier is None else links.union(earlier)).groupBy("a").agg(F.min("b").alias("b"))
    # Two links on, nearly all nodes of a group meet; one that doesn't is compared again.
    groups = least.join(least.select(F.col("a").alias("b"), F.col("b").alias("group")), "b").select("a", "group")
    own = groups.select(F.col("a").alias("node"), F.col("group").alias("own"))
    shared = groups.select(F.col("a").alias("first"), "group")
    outside = pairs.filter(F.col("alike") < linked).join(own, "node", "left").join(shared, "first")
    outside = staged(outside.filter("own is null or own <> group").select("node", "first", "alike", F.isnull("own").alias("alone")))
    alone = outside.groupBy("first").agg(F.count_if("alone").alias("n_alone"))
    few = F.col("n_alone") * FEW <= F.col("n")
    firsts = pairs.groupBy("first").agg(F.count("*").alias("n")).join(alone, "first").select("first", few.alias("few"))
    outside = outside.join(firsts, "first")
    joining = outside.filter("alone and few").select(F.col("node").alias("a"), F.col("first").alias("b"))
    nearest = outside.filter("not (alone and few)").groupBy("first").agg(F.max("alike").alias("nearest"))
    further = pairs.join(nearest, "first").filter(F.col("alike") <= F.col("nearest") + reach).select("node", "first")
    return links.union(joining), further


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of the edges (``a``, ``b``), both of type long.

    Each round maps every node to its smallest neighbour and draws the edges between the images,
    until none is left. Ids should be hashes: the nodes then shrink by a constant factor a round.
    The number of edges may grow with the data; none of them passes through the driver.
    """
    edges = staged(edges.filter("a <> b").distinct())
    found = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        images = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("image")))
        if found is None:
            found = images.select(F.col("a").alias("node"), F.col("image").alias("component"))
        else:
            moved = found.join(images, found["component"] == images["a"], "left")
            found = staged(moved.select("node", F.coalesce("image", "component").alias("component")))
        left = edges.join(images, "a").select(F.col("image").alias("x"), "b")
        ends = left.join(images, left["b"] == images["a"]).select(F.col("x").alias("a"), F.col("image").alias("b"))
        ends = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = staged(ends.filter("a <> b").distinct())
        if edges.isEmpty():
            return found
