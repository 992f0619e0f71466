"""Pack tokenized documents into training sequences of a fixed length with little padding.

Each task packs the documents of its own partition, so nothing is shuffled. Whole windows are
cut off long documents first. What is left of a document goes to the open window whose fill
level makes the sum of squared counts of open windows per level smallest; the counts are kept
in an array by level. When a partition ends, or its open windows hold too many tokens, their
contents are joined and cut into whole windows, and the rest into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fareline.llm.batches import text_slices
from fareline.llm.byte_pairs import read_definition

WINDOW = 2_048
END_ID = 1
#: Each worker of an executor remembers words of its own, so their memory adds up.
REMEMBERED_WORDS = 170_000
#: Open windows are joined and cut once they hold this many tokens, which bounds a task's memory.
MAX_OPEN_TOKENS = 8_000_000

Piece = tuple[object, int, bytes, int]  # doc_id, start in the document, packed ids, the document's ids


class WordIds:
    """Packed ids of the words met so far, for vocabularies that never merge across blanks."""

    #: A character between unseen words, so that one call of the tokenizer encodes many of them.
    BETWEEN = b"\0"

    def __init__(self, definition: str):
        self.known: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        (self.between,) = self.ids(self.BETWEEN)

    def ids(self, text: bytes) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4")

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of new ``words``; capitals and a closing mark don't need the tokenizer again."""
        known = self.known
        parts = {w: self.split(w) for w in words}
        unseen = {part for pair in parts.values() for part in pair if part}.difference(known)
        # The tokenizer leaves a-z as they are, so such words go straight to its merges.
        plain = [part for part in unseen if part.isalpha()]
        merged = [[token.id for token in self.model.tokenize(part.decode())] for part in plain]
        ends = (4 * np.cumsum([0, *map(len, merged)])).tolist()
        packed = np.fromiter(chain.from_iterable(merged), dtype="<u4", count=ends[-1] // 4).tobytes()
        known.update(zip(plain, (packed[a:b] for a, b in zip(ends, ends[1:]))))
        if len(unseen) > len(plain):
            others = list(unseen.difference(plain))
            ids = self.ids((b" " + self.BETWEEN + b" ").join(others))
            cuts = np.flatnonzero(ids == self.between)
            starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
            packed = ids.tobytes()
            known.update(zip(others, (packed[a:b] for a, b in zip(starts, ends))))
        known.update({w: known[core] + known[mark] if mark else known[core] for w, (core, mark) in parts.items()})

    @staticmethod
    def split(word: bytes) -> tuple[bytes, bytes]:
        """The word in small letters, without one mark after a letter, and that mark."""
        if b"<|" in word:  # may be a special token, which is matched as it is written
            return word, b""
        small = word.lower()
        return (small[:-1], small[-1:]) if small[-1] in b".,;:!?" and small[-2:-1].isalpha() else (small, b"")

    def encode(self, text: str) -> bytes:
        words = text.encode().split()
        distinct = set(words)
        if new := distinct.difference(self.known):
            odd = {w: self.ids(w).tobytes() for w in new if len(w) > 64 or self.BETWEEN in w}
            if len(self.known) + 2 * len(new) > REMEMBERED_WORDS:
                self.known.clear()
                new = distinct
            self.learn(new.difference(odd))
            if odd:
                return b"".join([odd[w] if w in odd else self.known[w] for w in words])
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


class Packer:
    """Places pieces into windows and yields each sequence as a list of pieces once it is closed."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.count = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]
        self.open_tokens = 0

    def level_for(self, size: int) -> int:
        """The fill level to add ``size`` tokens to; 0 opens a window, ties go to the fullest."""
        window, count = self.window, self.count
        here, there = count[: window - size + 1], count[size:]
        change = 2 * (there - here) + 2
        change[here == 0] = np.iinfo(np.int64).max
        change[0] = 2 * count[size] + 1
        if here[-1]:
            change[-1] = 1 - 2 * here[-1]
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc_id: object, ids: bytes) -> Iterator[list[Piece]]:
        total, window = len(ids) // 4, self.window
        whole = total - total % window
        for start in range(0, whole, window):
            yield [(doc_id, start, ids[4 * start : 4 * (start + window)], total)]
        size = total - whole
        if not size:
            return
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        pieces.append((doc_id, whole, ids[4 * whole :], total))
        self.count[level] -= level > 0
        self.open_tokens += size
        if level + size == window:
            self.open_tokens -= window
            yield pieces
        else:
            self.open[level + size].append(pieces)
            self.count[level + size] += 1
        if self.open_tokens > MAX_OPEN_TOKENS:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Join the open windows, fullest first, and cut them without padding."""
        left = self.open_tokens
        room = size = self._next_size(left)
        sequence: list[Piece] = []
        for level in range(self.window, 0, -1):
            for doc_id, start, ids, total in (piece for pieces in self.open[level] for piece in pieces):
                while ids:
                    taken = ids[: 4 * room]
                    sequence.append((doc_id, start, taken, total))
                    start, ids, room = start + len(taken) // 4, ids[4 * room :], room - len(taken) // 4
                    if not room:
                        yield sequence
                        left -= size
                        sequence, room = [], self._next_size(left)
                        size = room
            self.open[level] = []
        self.count[:] = 0
        self.open_tokens = 0

    def _next_size(self, left: int) -> int:
        return self.window if left >= self.window else 1 << max(left.bit_length() - 1, 0)


def pack_documents(documents: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``window`` tokens.

    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``token_ids``, packed as
    32-bit little-endian integers; ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence.
    Every document ends with ``end_id``, so a null or empty text is one piece of one token.
    Repeated rows are packed each; other columns are ignored. A sequence lies in one task, and
    its id holds the task's partition, so a task that runs again makes whole sequences.
    """
    key = documents.select("doc_id").schema.fields
    fields = "start long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    schema = StructType([*key, *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder = Packer(window), word_ids(definition)
        first_id = TaskContext.get().partitionId() << 33

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                        yield from packer.add(doc_id, encoder.encode(text or "") + end)
            yield from packer.close()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)]
            return pa.RecordBatch.from_arrays(columns, schema=arrow)

        rows: list[tuple] = []
        for number, pieces in enumerate(sequences()):
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, ids, total, first_id + number, offset))
                offset += len(ids) // 4
            if number % 500 == 499:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(documents, read_definition(name="word_bpe_49k.json")).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
