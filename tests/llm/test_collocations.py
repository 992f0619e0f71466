"""Phrase mining against counting every phrase of small made-up texts in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fareline.llm import collocations as mining

SCHEMA = "lang string, text string, a long"


def plain_collocations(rows, longest, support, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + s]) for s in range(1, longest + 1) for i in range(len(found) - s + 1))
    result = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        inner = {p[i : i + s] for p, a in often.items() for s in range(2, len(p)) for i in range(len(p) - s + 1) if 2 * a >= count[p[i : i + s]]}
        scored = []
        for phrase in often.keys() - inner:
            a = often[phrase]
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            left, right = min(cuts, key=lambda c: a * a * 1_000_000 // (c[0] * c[1]))
            scored.append((-(a * a * 1_000_000 // (left * right)), -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize(("longest", "top"), [(3, 2_000), (4, 5)])
def test_same_phrases_as_counting_all(spark, monkeypatch, longest, top):
    monkeypatch.setattr(mining, "BLOCK_BYTES", 2_000)  # many blocks and shards
    draw = random.Random(longest)
    vocabulary = ["Über", "new", "York", "city", "of", "the", "ÉTÉ", "x\x00y", "a b", "<|end|>"]
    marks = [" ", " ", " ", " ", "\t", ", ", ".\n", "  ", " ! "]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(vocabulary) + draw.choice(marks) for _ in range(draw.randrange(60))), 1) for _ in range(300)]
    rows += [("en", "New York City hall", 1)] * 40 + [("en", None, 2), ("fr", "", 3), ("it", "one two", 4), ("es", " .,\t", 5)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = mining.collocations(frame, longest=longest, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, longest, 10, top)


def test_an_empty_table_has_no_phrases(spark):
    assert mining.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_products_beyond_64_bits_stay_exact(spark, monkeypatch):
    # Made-up counts, as no test can hold so many words.
    many = 9_000_000_000_000
    rows = [("en", 0, "", 3 * many), ("en", 1, "x", many), ("en", 1, "y", many + 1), ("en", 2, "x y", many - 1)]
    monkeypatch.setattr(mining, "phrase_counts", lambda *_: spark.createDataFrame(rows, "lang string, size int, phrase string, count long"))
    (row,) = mining.collocations(spark.createDataFrame([], SCHEMA)).collect()
    assert row.score == 1_000_000 * (many - 1) ** 2 // (many * (many + 1))


def test_registered_query_reads_all_documents(spark, tmp_path):
    rows = [("en", "red fox " * 12, 1), ("de", "kurz", 2)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in mining.document_collocations(spark, str(tmp_path)).collect()]
    assert sorted(found) == plain_collocations(rows, 3, 10, 2_000) and found
