"""A hash tree over a data set's rows, with a proof for every row that it belongs to the set.

Rows are leaves. Every tree (one per source, say) joins runs of three neighbouring nodes into one,
level by level, until a single node is left; the trees' last nodes are the leaves of one further
tree, whose last node stands for the whole data set. Only every fourth level is written. A proof
needs the levels between too, so each block of up to 81 stored nodes makes them again from its own
nodes, takes the siblings of each and drops them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.staging import staged

#: Neighbouring nodes that are hashed into one.
RUN = 3
#: Levels from one written level to the next.
STORED_EVERY = 4
BLOCK = RUN**STORED_EVERY


def row_hash(columns: Sequence[Column]) -> Column:
    """The SHA-256 of a row: per column its length in bytes, a colon and its text, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def next_level(nodes: Column) -> Column:
    """One node for each run of three."""
    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(starts, lambda i: joined(F.slice(nodes, i * RUN + 1, F.lit(RUN))))


def block_levels(nodes: Column, steps: Column) -> Column:
    """The block's own nodes and the ``steps`` levels above them."""
    rounds = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(rounds, F.array(nodes), lambda levels, _: F.concat(levels, F.array(next_level(F.element_at(levels, -1)))))


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """The rows with their ``position`` from 0 in their ``tree``, and the tree's ``width``.

    Spark sorts all rows by range; a row's position is its place in its range and the number of
    rows of its tree in the ranges before. So a tree of any size is spread over many tasks.
    """
    # Written first, as Spark reads the rows once for the ranges and once to sort them.
    placed = staged(rows).repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = staged(placed.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    ranges = placed.groupBy(F.col(tree).alias("_tree"), part.alias("_part"))
    ranges = ranges.agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_tree")
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    ranges = ranges.select("*", before.alias("_before"), F.sum("_rows").over(whole).alias("width"))
    found = placed.join(ranges, (placed[tree] == ranges["_tree"]) & (part == ranges["_part"]))
    position = F.col("_place") - F.col("_first") + F.col("_before")
    return found.select(*rows.columns, position.alias("position"), "width")


def blocks_of(level: DataFrame) -> DataFrame:
    """One row per block of a stored level: its ``nodes`` in order and the ``steps`` to the next one.

    ``level`` has ``tree``, ``position``, ``width`` and ``item``, a struct that begins with the node.
    """
    block = F.floor(F.col("position") / BLOCK).cast("long").alias("block")
    rows = level.groupBy("tree", block, "width").agg(F.sort_array(F.collect_list(F.struct("position", "item"))).alias("items"))
    # The last levels of a tree end where one node is left; all others have the same height.
    heights = [F.when(F.col("width") > RUN**i, 1).otherwise(0) for i in range(STORED_EVERY)]
    return rows.withColumn("steps", sum(heights[1:], heights[0]).cast("int"))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of every stored level from the leaves on, each written; the last has one a tree.

    Trees that are complete take no part in further levels.
    """
    levels = []
    level = leaves
    while True:
        rows = blocks_of(level)
        nodes = F.transform("items", lambda i: i["item"]["node"])
        top = F.element_at(F.element_at(block_levels(nodes, F.col("steps")), -1), 1)
        levels.append(staged(rows.withColumn("top", top)))
        unfinished = levels[-1].filter(F.col("width") > BLOCK)
        if unfinished.isEmpty():
            return levels
        above = F.ceil(F.col("width") / BLOCK).cast("long")
        level = unfinished.select(
            "tree", F.col("block").alias("position"), above.alias("width"), F.struct(F.col("top").alias("node")).alias("item")
        )


def with_siblings(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per node of the blocks with its ``path``: the siblings left and right of it, by level.

    ``above`` holds the path of the block's own top node, which every path ends with.
    """
    levels = block_levels(F.transform("items", lambda i: i["item"]["node"]), F.col("steps"))
    rows = blocks.withColumn("_levels", F.slice(levels, F.lit(1), F.col("steps")))
    rows = rows.select("tree", "_levels", "above", *keep, F.posexplode("items").alias("_at", "_item"))

    def siblings(nodes: Column, height: Column) -> Column:
        at = F.floor(F.col("_at") / F.pow(F.lit(RUN), height)).cast("int")
        first = at - at % RUN
        return F.struct(
            F.array_join(F.slice(nodes, first + 1, at - first), "").alias("left"),
            F.array_join(F.slice(nodes, at + 2, first + RUN - 1 - at), "").alias("right"),
        )

    path = F.concat(F.transform("_levels", siblings), "above")
    return rows.select("tree", F.col("_item.position").alias("position"), F.col("_item.item").alias("item"), path.alias("path"), *keep)


def paths_down(levels: list[DataFrame], tops: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The path of every leaf, from the last stored level down to the first.

    ``tops`` has a row per tree with the path ``above`` it and the columns ``keep``.
    """
    above = None
    for height in reversed(range(len(levels))):
        blocks = levels[height]
        finished = blocks.filter(F.col("width") <= BLOCK).join(tops, "tree")
        if above is not None:
            parents = above.select("tree", F.col("position").alias("block"), F.col("path").alias("above"), *keep)
            finished = finished.unionByName(blocks.filter(F.col("width") > BLOCK).join(parents, ["tree", "block"]))
        above = with_siblings(finished, keep)
        if height:
            above = staged(above)
    return above


def folded(node: Column, path: Column) -> Column:
    """The hash that a leaf and its path lead to; the data set's root if both are as they were."""
    return F.aggregate(path, node, lambda done, step: F.sha2(F.concat(step["left"], done, step["right"]), 256))


def row_proofs(rows: DataFrame, source: str, order: Sequence[str], leaf: str) -> DataFrame:
    """Every row with its ``subroot``, the ``root`` and its ``path`` of siblings from leaf to root.

    Leaves ascend by ``order`` within each ``source``; sources ascend bytewise, null first, and
    nulls come first in ``order`` too. Rows that are alike in ``order`` are put in order of their
    leaf, so repeated rows are further leaves. A tree of one leaf is that leaf. An empty table has
    no root and no proofs. The columns of ``rows`` must not be called ``subroot``, ``root`` or
    ``path``.
    """
    names = [f"c{i}" for i in range(len(rows.columns))]
    at = dict(zip(rows.columns, names))
    plain = rows.toDF(*names)
    tree = F.coalesce(F.concat(F.lit(":"), F.col(at[source]).cast("string")), F.lit(""))
    leaves = numbered(plain.withColumn("tree", tree), "tree", [*(at[o] for o in order), at[leaf]])
    item = F.struct(F.col(at[leaf]).alias("node"), F.struct(*names).alias("row"))
    levels = stored_levels(leaves.select("tree", "position", "width", item.alias("item")))

    subroots = levels[0].filter(F.col("width") <= BLOCK).select("tree", "top")
    for level in levels[1:]:
        subroots = subroots.union(level.filter(F.col("width") <= BLOCK).select("tree", "top"))
    subroots = numbered(subroots.withColumn("all", F.lit("")), "all", ["tree"])
    item = F.struct(F.col("top").alias("node"), F.col("tree").alias("source"))
    upper = stored_levels(subroots.select(F.col("all").alias("tree"), "position", "width", item.alias("item")))
    none = F.array().cast("array<struct<left:string,right:string>>")
    root = upper[-1].select("tree", none.alias("above"), F.col("top").alias("root"))
    tops = paths_down(upper, root, ["root"])
    tops = tops.select(F.col("item.source").alias("tree"), F.col("path").alias("above"), F.col("item.node").alias("subroot"), "root")

    found = paths_down(levels, staged(tops), ["subroot", "root"])
    columns = [F.col(f"item.row.{n}").alias(c) for n, c in zip(names, rows.columns)]
    return found.select(*columns, "subroot", "root", "path")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's proof, checked against a copy in which every second text lost its line breaks."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select(
        "doc_id", "source", row_hash([*others, F.col("text")]).alias("leaf"), row_hash([*others, received]).alias("received")
    )
    proofs = row_proofs(leaves, "source", ["doc_id"], "leaf")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    proofs = proofs.select("*", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
