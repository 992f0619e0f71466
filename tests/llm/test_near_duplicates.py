"""The near-duplicate join against comparing every pair, on delivered texts and on odd ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from fareline.llm import near_duplicates
from fareline.llm.staging import links_to_first


def windows(text):
    words = (text or "").encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows):
    """class_id and n_links of each row, by comparing every pair of different sets."""
    sets = list({windows(t) for _, t in rows if windows(t)})
    root = list(range(len(sets)))
    links = [0] * len(sets)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common >= 0.8 * (len(a) + len(sets[j]) - common):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    place = {s: i for i, s in enumerate(sets)}
    first = {}
    for doc_id, text in rows:
        if windows(text):
            r = find(place[windows(text)])
            first[r] = min(first.get(r, doc_id), doc_id)
    return sorted(
        (doc_id, first[find(place[windows(t)])], links[place[windows(t)]]) if windows(t) else (doc_id, doc_id, 0)
        for doc_id, t in rows
    )


def found(documents):
    return sorted(tuple(r) for r in near_duplicates.near_duplicate_classes(documents).drop("node").collect())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_matches_comparing_every_pair(spark, data_root, name):
    documents = spark.read.parquet(str(data_root / name / "documents.parquet"))
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert found(documents) == expected(rows)


def test_large_groups_short_texts_nulls_and_repeated_rows(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    base = rng.choices(words, k=300)
    rows = []
    for i in range(400):  # near copies of one text, more than a bucket or a tile holds
        text = list(base)
        text[rng.randrange(300)] = f"own{i}"
        rows.append((i, " ".join(text)))
    shared = rng.choices(words, k=40)
    rows += [(1000 + i, " ".join(shared + rng.choices(words, k=120))) for i in range(200)]  # one passage in many texts
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one two"), (2004, "one two"), (2005, "one two three")]
    rows += [(2004, "one two"), (0, rows[0][1])]
    documents = spark.createDataFrame([Row(doc_id=i, text=t, node="x", path=1) for i, t in rows])
    assert found(documents) == expected(rows)
    kept = near_duplicates.keep_first_of_each_class(documents)
    assert kept.columns == documents.columns
    classes = {c for _, c, _ in expected(rows)}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(classes)


def test_large_groups_keep_their_least_similar_texts(spark):
    rows, groups = [], 200
    for group in range(groups):
        rng = random.Random(group)
        base = [f"w{rng.randrange(10**6)}" for _ in range(104)]
        first = 100 * group
        rows += [(first + i, " ".join([*base[:-1], f"own{i}"])) for i in range(80)]  # more than any small bucket holds
        rows.append((first + 80, " ".join(base[:84])))  # 80 of the 100 shingles of each other text
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(documents).collect()}
    missed = [i for i, _ in rows if classes[i] != (i // 100 * 100, 80)]
    assert missed == []


def test_settled_groups_are_not_compared_further(spark):
    group = [(i, 1, 1.0 if i == 1 else 0.6) for i in range(1, 40)]
    other = [(i, 100, 1.0 if i == 100 else 0.6) for i in range(100, 140)]
    pairs = [*group, (50, 1, 0.3), *other, (2, 100, 0.2), (200, 100, 0.35), (101, 1, 0.05)]
    table = spark.createDataFrame(pairs, "node long, first long, alike double")
    links, further = links_to_first(table.filter("node <> 101 or first <> 1").filter("node <> 2 or first <> 100"), None, 0.4, 0.5)
    assert {(50, 1), (200, 100)} <= {tuple(r) for r in links.collect()}  # single ones join the group
    assert further.isEmpty()
    _, further = links_to_first(table, None, 0.4, 0.5)
    # Two groups meet: whoever may be similar to the other group's node goes on.
    assert {tuple(r) for r in further.collect()} == {(50, 1), (101, 1), (2, 100), (200, 100), *((i, 100) for i in range(101, 140))}


def test_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert found(documents) == []
