"""The data set manifest against a tree that is hashed node by node in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fareline.llm import manifest

SCHEMA = "source string, doc_id long, leaf string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The last node and, for each leaf, the siblings left and right of it by level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 3, len(nodes))) for s in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    left, right = (nodes[i] for i in run if i < node), (nodes[i] for i in run if i > node)
                    paths[leaf].append(("".join(left), "".join(right)))
        nodes, under = [digest(*(nodes[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [3], [81], [1, 2, 82, 250], [4] * 90])
def test_proofs_of_trees_of_many_sizes(spark, sizes):
    sources = [None, *(f"s{i:03}" for i in range(1, len(sizes)))]
    rows = [(s, i, digest(str(s), str(i)), "kept") for s, size in zip(sources, sizes) for i in range(size)]
    frame = spark.createDataFrame(rows[::-1], SCHEMA).withColumnRenamed("root", "root_name")
    found = {(r.source, r.doc_id): r for r in manifest.row_proofs(frame, "source", ["doc_id"], "leaf").collect()}
    trees = [plain_tree([r[2] for r in rows if r[0] == s]) for s in sources]
    root, upper = plain_tree([t[0] for t in trees])
    assert len(found) == len(rows)
    for source, (subroot, paths), above in zip(sources, trees, upper):
        for number, path in enumerate(paths):
            row = found[source, number]
            assert (row.subroot, row.root, row.root_name) == (subroot, root, "kept")
            assert [tuple(step) for step in row.path] == path + above


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, None if i == 3 else f"text {i}\n") for i in range(10)], "doc_id long, text string")
    leaves = rows.select("doc_id", F.lit("a").alias("source"), manifest.row_hash([F.col("doc_id"), F.col("text")]).alias("leaf"))
    proofs = manifest.row_proofs(leaves, "source", ["doc_id"], "leaf")
    changed = F.when(F.col("doc_id") == 5, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    good = proofs.filter(manifest.folded(changed, F.col("path")) == F.col("root"))
    assert {r.doc_id for r in good.collect()} == set(range(10)) - {5}
    assert leaves.filter("doc_id = 3").first().leaf == digest("1:3-")


def test_repeated_rows_are_leaves_and_an_empty_table_has_no_proofs(spark):
    rows = spark.createDataFrame([("a", 1, "x", ""), ("a", 1, "x", ""), ("a", None, "y", "")], SCHEMA).drop("root")
    found = manifest.row_proofs(rows, "source", ["doc_id"], "leaf").collect()
    assert {r.root for r in found} == {digest("y", "x", "x")} and len(found) == 3
    assert manifest.row_proofs(rows.limit(0), "source", ["doc_id"], "leaf").collect() == []


def test_registered_query_on_built_documents(spark, tmp_path):
    rows = [(i, f"line {i}\nnext", "en", "web" if i % 2 else None, i) for i in range(7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest.document_proofs(spark, str(tmp_path)).collect()
    leaves = {}
    for i, text, lang, source, n in rows:
        values = (i, source, lang, n, text)
        leaves[i] = digest(*("-" if v is None else f"{len(str(v))}:{v}" for v in values))
    trees = [plain_tree([leaves[i] for i in range(start, 7, 2)])[0] for start in (0, 1)]
    assert {r.doc_id: r.leaf for r in found} == leaves
    assert {r.root for r in found} == {digest(*trees)}
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert 0 < sum(r.verified for r in found) < 7
