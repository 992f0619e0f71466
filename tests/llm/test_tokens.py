"""Encoding, packing and token totals."""

from __future__ import annotations

import os
import random
import struct
import sys
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from fareline.llm import byte_pairs, packing, token_totals

#: Made up for the test: special tokens, odd white space, characters of several scripts.
ODD = [None, "", " ", "  a\t\n b ", "a<|endoftext|>b <|endoftext|> c", "I'll don't 's", "ab" * 3000, "\0 \x1c\x85\xa0x", "ΑΣ é e\u0301 \U00018ead's"]


def unpack(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@pytest.fixture(scope="module")
def texts(data_root):
    import pyarrow.parquet as pq

    rng = random.Random(1)
    random_text = ["".join(chr(rng.choice([32, 10, 39, 115, rng.randrange(1, 0x3000)])) for _ in range(60)) for _ in range(200)]
    return ODD + random_text + pq.read_table(data_root / "sf0.001" / "documents.parquet")["text"].to_pylist()[:60]


def documents_of(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def test_ids_and_round_trip_match_the_tokenizers_library(spark, texts):
    definition = byte_pairs.read_definition()
    library = Tokenizer.from_str(definition)
    decoded = byte_pairs.decode_texts(byte_pairs.encode_texts(documents_of(spark, texts), definition), definition).collect()
    assert len(decoded) == len(texts) + 1
    for row in decoded:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert unpack(row.token_ids) == ids
        assert row.text == library.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_packing_keeps_every_token_once_without_padding(spark, texts):
    definition = byte_pairs.read_definition(name="word_bpe_49k.json")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    rows = documents_of(spark, texts).filter("doc_id > 0").repartition(3)
    for r in packing.pack_documents(rows, definition).collect():
        pieces[r.doc_id].append((r.start, unpack(r.token_ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.token_ids) // 4))
    assert set(pieces) == set(range(1, len(texts)))
    for doc_id, parts in pieces.items():
        ids = []
        for start, some, total in sorted(parts):
            assert start == len(ids)
            ids += some
        assert ids == [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1] and total == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0  # a power of two needs no padding


def test_a_window_goes_where_squared_counts_stay_smallest():
    packer = packing.Packer(10)
    for size in (6, 6, 3):
        assert not list(packer.add("d", b"0000" * size))
    assert packer.count[[3, 6, 9]].tolist() == [0, 1, 1]
    assert [len(s) for s in packer.add("d", b"0000" * 4)] == [2]


def test_remembered_words_take_little_memory():
    definition = byte_pairs.read_definition(name="word_bpe_49k.json")
    encoder = packing.WordIds(definition)
    texts = [" ".join(f"w{n}" for n in range(start, start + 10_000)) for start in range(0, 300_000, 10_000)]
    ids = [encoder.encode(text) for text in texts]
    held = sys.getsizeof(encoder.known) + sum(sys.getsizeof(w) + sys.getsizeof(i) for w, i in encoder.known.items())
    assert held < 32 << 20
    library = Tokenizer.from_str(definition)
    assert [unpack(ids[i]) for i in (0, -1)] == [library.encode(texts[i], add_special_tokens=False).ids for i in (0, -1)]


def test_batches_of_signed_changes_apply_once(spark, scratch):
    schema = "source string, lang string, tokenizer string, tokens long"

    def counts(*rows):
        return spark.createDataFrame(list(rows), schema)

    none, folder = counts(), f"{scratch}/totals"
    first = counts(("a", "en", "t1", 10), ("a", "en", "t1", 5), (None, "de", "t1", 7))
    assert token_totals.totals(spark, folder).collect() == []
    assert token_totals.commit_batch(token_totals.signed_changes(none, first), folder, "1")
    assert not token_totals.commit_batch(token_totals.signed_changes(none, first), folder, "1")
    before = counts(("a", "en", "t1", 5), (None, "de", "t1", 7))  # one revised, one deleted
    assert token_totals.commit_batch(token_totals.signed_changes(before, counts(("a", "en", "t1", 8))), folder, "2")
    assert token_totals.commit_batch(token_totals.signed_changes(none, none), folder, "3")
    assert not token_totals.commit_batch(token_totals.signed_changes(none, none), folder, "3")
    assert [tuple(r) for r in token_totals.totals(spark, folder).collect()] == [("a", "en", "t1", 2, 18)]
