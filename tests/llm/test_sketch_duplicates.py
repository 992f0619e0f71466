"""Near-duplicate groups by sketches against comparing the full sets of every two documents."""

import random

import pytest

from fareline.llm.sketch_duplicates import document_near_duplicate_groups, near_duplicate_groups

SCHEMA = "doc_id long, text string, value int, node string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_groups(rows):
    """doc_id, set size and smallest linked doc_id of each row."""
    sets = {s: s for s in (shingles(t) for _, t, *_ in rows) if s}

    def root(one):
        while sets[one] != one:
            one = sets[one]
        return one

    unique = list(sets)
    for i, one in enumerate(unique):
        for other in unique[:i]:
            common = len(one & other)
            if 100 * common >= 85 * (len(one) + len(other) - common):
                sets[root(one)] = root(other)
    first = {}
    for doc_id, text, *_ in rows:
        if shingles(text):
            at = root(shingles(text))
            first[at] = min(first.get(at, doc_id), doc_id)
    return sorted((i, len(shingles(t)), first[root(shingles(t))] if shingles(t) else i) for i, t, *_ in rows)


def found(documents):
    return sorted(tuple(r) for r in near_duplicate_groups(documents).collect())


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: chains of edits, a large group around no common text, shared passages, odd values."""
    draw = random.Random(3)
    words = [f"W{i}" for i in range(5_000)]
    base = draw.choices(words, k=200)
    rows = []
    for i in range(300):  # edits of one text that is not there itself; some are not alike enough
        text = list(base)
        for _ in range(draw.randrange(1, 6)):
            text[draw.randrange(200)] = f"own{draw.random()}"
        rows.append((i, " ".join(text)))
    text = draw.choices(words, k=100)
    for i in range(40):  # each is linked to the one before only
        text = [*text[3:], *draw.choices(words, k=3)]
        rows.append((1_000 + i, " ".join(text)))
    passage = draw.choices(words, k=60)
    rows += [(2_000 + i, " ".join(passage + draw.choices(words, k=30))) for i in range(100)]
    rows += [(3_000, None), (3_001, ""), (3_002, " \n"), (3_003, "one Two"), (3_004, "ONE two"), (3_005, "É two"), (3_006, "é two")]
    rows += [(3_004, "ONE two"), (0, rows[0][1]), (4_000, " ".join(draw.choices(words, k=60_000)))]
    return [(i, t, 1, "x") for i, t in rows]


def test_same_groups_as_comparing_all(spark, odd_rows):
    assert found(spark.createDataFrame(odd_rows, SCHEMA)) == plain_groups(odd_rows)


def test_large_groups_reach_the_centre_and_the_rest(spark, odd_rows, monkeypatch):
    monkeypatch.setattr("fareline.llm.set_links.TILE", 20)
    assert found(spark.createDataFrame(odd_rows, SCHEMA)) == plain_groups(odd_rows)


def test_registered_query_and_an_empty_table(spark, tmp_path):
    rows = [(2, "a b c d e f", 1, ""), (1, "A b c d e f", 1, ""), (3, None, 1, "")]
    for name, some in (("few", rows), ("none", [])):
        spark.createDataFrame(some, SCHEMA).write.parquet(str(tmp_path / name / "documents.parquet"))
    result = document_near_duplicate_groups(spark, str(tmp_path / "few"))
    assert sorted(tuple(r) for r in result.collect()) == [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert document_near_duplicate_groups(spark, str(tmp_path / "none")).collect() == []
