"""Byte-pair encoding of whole texts to token ids, and decoding back to text.

A text is split into words by the vocabulary's pattern. Within a word, a priority queue hands
out the merge of lowest rank among neighbouring symbols, which form a doubly linked list; an
entry whose symbols have changed since it was queued is skipped. Words repeat, so each Python
worker remembers the ids of those it has met, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from fareline.llm.batches import map_texts

#: Splits a text into the words that byte-level vocabularies of this kind merge within.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that Unicode versions class differently, so that the pattern's engine matters.
UNSTABLE_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7f1\uab6c\uab6d\U00010000-\U0010ffff]"
)
REMEMBERED_WORDS = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in order.
    """
    shown = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class BytePairs(dict):
    """A vocabulary with its merges; as a dict, the packed ids of the words met so far."""

    def __init__(self, definition: str):
        super().__init__()
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.first = [vocabulary[s] for s in symbols]
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.pieces[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        for token, i in self.added.items():
            self.pieces += [b""] * (i + 1 - len(self.pieces))
            self.pieces[i] = token.encode()
        self.pattern = regex.compile(WORD_PATTERN)
        self.unstable = re.compile(UNSTABLE_CHARACTERS)
        self.splitter = ByteLevel(add_prefix_space=False)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def words(self, text: str) -> list[str]:
        if self.unstable.search(text):
            return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]
        return self.pattern.findall(text)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids = [self.first[b] for b in word]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merges = self.merges
        queue = [
            (found[0], i, pair, found[1])
            for i, pair in enumerate(zip(ids, ids[1:]))
            if (found := merges.get(pair)) is not None
        ]
        heapq.heapify(queue)
        while queue:
            _, i, pair, merged = heapq.heappop(queue)
            j = after[i]
            if j >= end or (ids[i], ids[j]) != pair:
                continue  # a merge has changed one of the two symbols since
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (found := merges.get((merged, ids[k]))) is not None:
                    heapq.heappush(queue, (found[0], i, (merged, ids[k]), found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], merged))) is not None:
                heapq.heappush(queue, (found[0], h, (ids[h], merged), found[1]))
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.merge(word.encode()), dtype="<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self.split_added is None or not any(token in text for token in self.added):
            return b"".join(map(self.__getitem__, self.words(text)))
        return b"".join(
            self.added[part].to_bytes(4, "little")
            if part in self.added
            else b"".join(map(self.__getitem__, self.words(part)))
            for part in self.split_added.split(text)
        )

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(packed, dtype="<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(definition: str) -> BytePairs:
    return BytePairs(definition)


def read_definition(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON definition, by default ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row, the ids packed as 32-bit little-endian integers.

    A null text counts as empty and has no ids. Added tokens of the vocabulary are recognised in
    the text. Repeated rows are encoded each; other columns are ignored.
    """

    def encode(texts: list[str]) -> list[list[bytes]]:
        return [list(map(encoder(definition).encode, texts))]

    return map_texts(documents, ["doc_id"], "text", "token_ids binary", encode)


def decode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows of packed ``token_ids``, which stay beside them."""

    def decode(ids: list[bytes]) -> list[list[str]]:
        return [[encoder(definition).decode(i or b"") for i in ids]]

    return map_texts(documents, ["doc_id", "token_ids"], "token_ids", "text string", decode)


def document_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    definition = read_definition()
    decoded = decode_texts(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition), definition)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
