"""Quality rules and the quality classifier."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fareline.llm import quality_model, quality_rules


def counted(text):
    """The rules' counts, taken word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, dups = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dups += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated)


def test_counts_and_verdicts(spark, data_root):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(400))
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(9)) for _ in range(400))
    odd = {-1: None, -2: "", -3: "a b\n\n a b\na b\x1c\u2028c #", -4: prose, -5: noise, -6: prose + "\n" + "spam " * 3000, -7: "x" * 200_000}
    documents = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    documents = documents.union(spark.createDataFrame(list(odd.items()), documents.schema)).selectExpr("*", "1 as kept")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    report = {r.doc_id: r for r in quality_rules.quality_report(documents).collect()}
    assert set(report) == set(texts)
    for doc_id, r in report.items():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert report[-4].kept and not any(report[i].kept for i in (-1, -2, -3, -5, -6, -7))
    kept = quality_rules.keep_good_texts(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in report.items() if r.kept}


def test_bands_reject_held_out_poor_texts(spark, data_root, record_property):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(quality_model.held_out(F.col("doc_id")))
    passed = quality_rules.document_quality_rules(spark, folder).filter("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in passed.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    record_property("kept", kept)
    assert kept[1] >= 0.99 and kept[0] <= 0.67


def test_bands_without_good_labels_stay_wide(spark):
    documents = spark.createDataFrame([(1, None), (1, "a b"), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    assert quality_rules.fit_bands(documents, labels) == quality_rules.fit_bands(documents.limit(0), labels.limit(0)) == {}
    assert quality_rules.quality_report(documents.limit(0)).collect() == []


def test_held_out_labels_are_predicted(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality_model.document_quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    for label in (0, 1):
        right = [r.predicted == label for r in rows if labels[r.doc_id] == label]
        assert sum(right) >= 0.8 * len(right) > 0


def test_no_labels_nulls_and_repeats(spark):
    documents = spark.createDataFrame([(1, None, 5), (1, "a", 6), (None, "a b", 7)], "doc_id long, text string, score long")
    weights = quality_model.fit(documents, spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int"))
    assert [r.score for r in quality_model.score_texts(documents, weights).collect()] == [0.5] * 3
    weights = quality_model.fit(documents, spark.createDataFrame([(1, 1), (1, 0)], "doc_id long, quality int"))
    assert quality_model.keep_good_texts(documents, weights).columns == documents.columns
