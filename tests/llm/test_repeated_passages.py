"""Repeated passages against a search for every 400-byte string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fareline.llm import repeated_passages


def expected(rows):
    raws = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    count = Counter(hash(raw[i : i + 400]) for _, raw in raws for i in range(len(raw) - 399))
    out = []
    for doc_id, raw in raws:
        keep = bytearray(b"\1" * len(raw))
        for i in range(len(raw) - 399):
            if count[hash(raw[i : i + 400])] > 1:
                keep[i : i + 400] = bytes(400)
        runs = len([run for run in bytes(keep).split(b"\1") if run])
        out.append((doc_id, bytes(b for b, k in zip(raw, keep) if k), runs))
    return sorted(out)


def found(documents):
    rows = repeated_passages.remove_repeated_passages(documents).select("doc_id", "remaining.*").collect()
    return sorted((r.doc_id, bytes(r.kept), r.n_spans) for r in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_a_search_for_every_string(spark, data_root, name):
    folder = data_root / name
    if not folder.exists():
        pytest.skip("no such data set")
    documents = spark.read.parquet(str(folder / "documents.parquet"))
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert found(documents) == expected(rows)


@pytest.mark.parametrize("part_places", [8_000, 7])
def test_edges_periods_and_common_passages(spark, monkeypatch, part_places):
    monkeypatch.setattr(repeated_passages, "PART_PLACES", part_places)
    rng = random.Random(3)

    def prose(size):
        return "".join(rng.choices("abcdefghij é", k=size))

    passage, exact, short = prose(900), "x" + "y" * 399, "z" * 399
    rows = [(i, prose(rng.randrange(300)) + passage[i : 900 - i] + prose(rng.randrange(300))) for i in range(40)]
    rows += [(100, prose(50) + exact), (101, exact + prose(50)), (102, prose(50) + short), (103, short + prose(50))]
    rows += [(104, "ab" * 1000), (105, "q" * 401), (106, "q" * 400), (107, "for " * 300 + prose(500))]
    rows += [(108, None), (109, ""), (110, passage), (111, passage), (111, passage), (112, prose(400)), (113, "ba" * 250)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(documents) == expected(rows)


def test_no_rows(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_training_texts_lose_shorter_passages_and_whole_characters_only(spark):
    rng = random.Random(4)

    def prose(size):
        return "".join(rng.choices("abcdefghij", k=size))

    passage = "©" + prose(199)  # 201 bytes; "é" ends in the byte that "©" ends in
    rows = [(1, "�" + prose(40) + passage + "end"), (2, "one" + passage + "�"), (3, prose(30) + "é" + passage[1:] + prose(9))]
    rows += [(4, None), (5, passage[1:150])]
    kept = repeated_passages.keep_unrepeated_text(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {1: rows[0][1][:41] + "end", 2: "one�", 3: rows[2][1][:30] + rows[2][1][-9:], 4: None, 5: rows[4][1]}
