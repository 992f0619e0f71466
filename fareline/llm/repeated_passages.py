"""Remove passages that occur more than once in a corpus, by default those of 400 bytes or more.

Sorting all byte positions would shuffle many times the corpus, so positions are first brought
together by anchors. The anchor of a string of that length is the place inside it where the hash of 50
bytes is smallest, so equal strings have equal anchors at the same distance. Only strings whose
anchor occurs again can be repeated. Spark groups those by anchor, each with the bytes around it,
and hashes compare them within a task. A rank is such a 64-bit hash: the ranks of two positions
``length`` apart make the rank of the string twice as long, and positions whose rank is unique drop
out, until the full length is reached.

Texts that are equal as a whole are found by their hash and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline.llm.batches import map_texts, small_slices
from fareline.llm.staging import staged, whole_groups

ANCHOR_BYTES = 50
#: The shortest passage that is removed: the anchor's bytes, doubled any number of times.
PASSAGE_BYTES = 400
#: The same for ``keep_unrepeated_text``, where passages of 50 words should go: words of four bytes.
TRAINING_PASSAGE_BYTES = 200
#: An anchor with more places than this is compared in several parts, then across the parts.
PART_PLACES = 8_000
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: What two parts of an anchor's places exchange: string rank, text, start, found again already.
RANKED = np.dtype([("rank", "u8"), ("text_key", "i8"), ("start", "i8"), ("found", "?")])


def joined(ranks: np.ndarray, offset: int) -> np.ndarray:
    """The ranks of strings made of the one at each position and the one ``offset`` further."""
    pair = ranks[offset:] ^ (ranks[offset:] >> np.uint64(32))
    pair *= MIX[0]
    pair += ranks[: len(ranks) - offset]
    pair ^= pair >> np.uint64(29)
    pair *= MIX[1]
    return pair


def anchor_ranks(raw: np.ndarray) -> np.ndarray:
    """The rank of the 50 bytes from each position on."""
    ranks = raw.astype(np.uint64)
    for offset in (1, 2, 4):  # eight bytes fill an integer
        ranks = ranks[:-offset] | (ranks[offset:] << np.uint64(8 * offset))
    for offset in (8, 16, ANCHOR_BYTES - 32):
        ranks = joined(ranks, offset)
    return ranks


def anchors(ranks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's strings of ``length``, with the first and last start that each serves."""
    order = ranks & np.uint64(0xFFFFFFFF00000000) | np.arange(len(ranks), dtype=np.uint64)
    width = length - ANCHOR_BYTES + 1
    span = 1
    while span < width:
        step = min(span, width - span)
        order = np.minimum(order[:-step], order[step:])
        span += step
    places = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    return places[first], first, np.r_[first[1:], len(places)] - 1


def recurring(ranks: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    order = np.argsort(ranks)
    same = ranks[order[1:]] == ranks[order[:-1]]
    found = np.zeros(len(ranks), dtype=bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def repeated_starts(ranks: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ``starts`` begin a string of ``length`` that another one begins too, and all final ranks."""
    left = np.arange(len(starts))
    done = ANCHOR_BYTES
    while done < length:
        ranks = joined(ranks, done)
        done *= 2
        left = left[recurring(ranks[starts[left]])]
    found = np.zeros(len(starts), dtype=bool)
    found[left] = True
    return found, ranks[starts]


def runs(text_keys: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """The bytes covered by strings from sorted ``starts``, consecutive starts as one row."""
    cut = np.flatnonzero((np.diff(starts) != 1) | (np.diff(text_keys) != 0))
    first, last = (np.r_[0, cut + 1], np.r_[cut, len(starts) - 1]) if len(starts) else (cut, cut)
    columns = [text_keys[first], starts[first], starts[last] + length]
    columns = [pa.array(c, type=pa.int64()) for c in columns]
    empty = [pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.binary())]
    return pa.RecordBatch.from_arrays([*columns, *empty], names=["text_key", "from", "to", "bucket", "ranked"])


def text_anchors(length: int, texts: list[str]) -> list[list[np.ndarray]]:
    found = []
    for text in texts:
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        if len(raw) < length:
            found.append(np.zeros(0, dtype=np.int64))
        else:
            ranks = anchor_ranks(raw)
            found.append(ranks[anchors(ranks, length)[0]].view(np.int64))
    return [found]


def anchored_places(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place of a text's wanted anchors, with the bytes of the strings that it serves.

    A string that recurs within the text is sent once, and the bytes that it covers come as rows
    without content.
    """
    names = ["bucket", "anchor", "parts", "text_key", "start", "stop", "content"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for part in small_slices(batches, "text"):
        rows: list[tuple] = []
        for text, key, wanted in zip(*(part.column(c).to_pylist() for c in ("text", "text_key", "wanted"))):
            raw = text.encode()
            ranks = anchor_ranks(np.frombuffer(raw, dtype=np.uint8))
            places, first, last = anchors(ranks, length)
            names_of = ranks[places].view(np.int64).tolist()
            parts = {w["anchor"]: w["parts"] for w in wanted}
            if len(set(names_of)) < len(names_of):
                starts = np.arange(len(raw) - length + 1)
                again, full = repeated_starts(ranks, starts, length)
                covered = runs(np.full(again.sum(), key), starts[again], length)
                for _, begin, end, *_ in zip(*(c.to_pylist() for c in covered.columns)):
                    rows.append((begin, 0, 1, key, begin, end, None))
                fresh = np.zeros(len(starts) + 1, dtype=np.int64)
                fresh[np.unique(full, return_index=True)[1] + 1] = 1
                fresh = np.cumsum(fresh)
                new = fresh[last + 1] > fresh[first]
            else:
                new = np.ones(len(places), dtype=bool)
            for anchor, begin, end, is_new in zip(names_of, first.tolist(), last.tolist(), new.tolist()):
                if is_new and anchor in parts:
                    bucket = anchor ^ (key % parts[anchor])
                    rows.append((bucket, anchor, parts[anchor], key, begin, end, raw[begin : end + length]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)


def compare_places(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes covered by strings that recur in their bucket.

    For an anchor in several parts, the distinct ranks of a part follow, dealt to new buckets.
    """
    for table in whole_groups(small_slices(batches, "content"), "bucket"):
        local = table.filter(table["content"].is_null()).combine_chunks()
        if local.num_rows:
            empty = [pa.nulls(local.num_rows, pa.int64()), pa.nulls(local.num_rows, pa.binary())]
            columns = [local[c].combine_chunks() for c in ("text_key", "start", "stop")]
            yield pa.RecordBatch.from_arrays([*columns, *empty], names=["text_key", "from", "to", "bucket", "ranked"])
        table = table.filter(table["content"].is_valid())
        if not table.num_rows:
            continue
        content = table["content"].to_pylist()
        raw = np.frombuffer(b"".join(content), dtype=np.uint8)
        begins = np.cumsum([0, *map(len, content)])[:-1]
        begin, stop, key = (table[c].to_numpy() for c in ("start", "stop", "text_key"))
        counts = stop - begin + 1
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found, ranks = repeated_starts(anchor_ranks(raw), np.repeat(begins, counts) + inner, length)
        keys, starts = np.repeat(key, counts), np.repeat(begin, counts) + inner
        yield runs(keys[found], starts[found], length)

        parts = table["parts"].to_numpy()
        if parts.max() > 1:
            split = np.flatnonzero(np.repeat(parts, counts) > 1)
            split = split[np.unique(ranks[split], return_index=True)[1]]
            ranked = np.zeros(len(split), dtype=RANKED)
            for name, values in (("rank", ranks), ("text_key", keys), ("start", starts), ("found", found)):
                ranked[name] = values[split]
            part = (ranked["rank"] % np.repeat(parts, counts)[split].astype(np.uint64)).astype(np.int64)
            dealt = np.repeat(table["anchor"].to_numpy(), counts)[split] ^ part
            order = np.argsort(dealt, kind="stable")
            buckets, first = np.unique(dealt[order], return_index=True)
            pieces = np.split(ranked[order], first[1:])
            none = pa.nulls(len(pieces), pa.int64())
            columns = [none, none, none, pa.array(buckets, pa.int64()), pa.array([p.tobytes() for p in pieces], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["text_key", "from", "to", "bucket", "ranked"])


def compare_parts(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes covered by strings that are unique in their part but not across the parts."""
    for table in whole_groups(small_slices(batches, "ranked"), "bucket"):
        ranked = np.frombuffer(b"".join(table["ranked"].to_pylist()), dtype=RANKED)
        ranked = ranked[recurring(ranked["rank"]) & ~ranked["found"]]
        ranked = ranked[np.lexsort((ranked["start"], ranked["text_key"]))]
        yield runs(ranked["text_key"], ranked["start"], length)


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """``text_key`` (Spark's xxhash64 of a text) and the ``spans`` (from, to) to remove from it.

    Spans count bytes from 0, may overlap and are not sorted. Texts without any are missing.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = staged(map_texts(keyed, ["doc_id", "text_key"], "text", "anchors array<long>", partial(text_anchors, length)))
    found = found.filter(F.size("anchors") > 0)
    texts = found.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("anchors").alias("anchors")
    )
    texts = staged(texts)
    places = texts.select("text_key", "first_id", F.explode("anchors").alias("anchor"))
    parts = F.ceil(F.count("*") / PART_PLACES).cast("int")
    shared = staged(places.groupBy("anchor").agg(F.count("*").alias("places"), parts.alias("parts")).filter("places > 1"))
    wanted = places.distinct().join(shared, "anchor").groupBy("text_key", "first_id")
    wanted = staged(wanted.agg(F.collect_list(F.struct("anchor", "parts")).alias("wanted")))

    # What grows with the corpus is merged with the texts and never broadcast, here and below.
    same_row = keyed["doc_id"].eqNullSafe(wanted["first_id"]) & (keyed["text_key"] == wanted["text_key"])
    rows = keyed.join(wanted.hint("merge"), same_row).select("text", wanted["text_key"], "wanted")
    schema = "bucket long, anchor long, parts int, text_key long, start long, stop long, content binary"
    rows = rows.mapInArrow(partial(anchored_places, length), schema).repartition("bucket").sortWithinPartitions("bucket")
    schema = "text_key long, `from` long, `to` long, bucket long, ranked binary"
    compared = staged(rows.mapInArrow(partial(compare_places, length), schema))
    across = compared.filter("bucket is not null").repartition("bucket").sortWithinPartitions("bucket")
    spans = compared.filter("bucket is null").union(across.mapInArrow(partial(compare_parts, length), schema))
    whole = texts.filter("copies > 1").select("text_key", F.lit(0).cast("long"), F.lit(2**40))
    spans = spans.select("text_key", "from", "to").union(whole)
    return staged(spans.groupBy("text_key").agg(F.collect_list(F.struct("from", "to")).alias("spans")))


def cut_text(text: str, spans: list[tuple[int, int]], whole_characters: bool) -> tuple[bytes, int]:
    """What is left of the text's bytes without the spans, and the number of separate runs removed.

    With ``whole_characters``, a character of which a span holds a part goes as a whole.
    """
    raw = text.encode()
    kept, end, n_spans = [], 0, 0
    for start, stop in sorted(spans):
        stop = min(stop, len(raw))
        while whole_characters and start < len(raw) and raw[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and stop < len(raw) and raw[stop] & 0xC0 == 0x80:
            stop += 1
        if start > end or not n_spans:
            kept.append(raw[end:start])
            n_spans += 1
        end = max(end, stop)
    kept.append(raw[end:])
    return b"".join(kept), n_spans


def remove_repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES, whole_characters: bool = False) -> DataFrame:
    """The documents with all their columns, and a last one, ``remaining``, beside them.

    ``remaining`` is a struct: ``kept``, the bytes left of the text, and ``n_spans``, the number of
    runs removed. Every byte goes that lies in a string of ``length`` bytes (50, 100, 200, 400 and so
    on) which also starts elsewhere, in the same or another document. Matches never cross documents.
    A null text counts as empty. Repeated rows are copies, so a text of that length or more is removed
    from each of them.
    """
    spans = repeated_spans(documents.select("doc_id", "text"), length).withColumnRenamed("text_key", "_text_key")
    names = [f"c{i}" for i in range(len(documents.columns))]
    text = names[documents.columns.index("text")]
    joined_rows = documents.toDF(*names).withColumn("_key", F.xxhash64(text))
    joined_rows = joined_rows.join(spans.hint("merge"), F.col("_key") == F.col("_text_key"), "left")
    schema = StructType([*joined_rows.select(*names).schema.fields, *StructType.fromDDL("kept binary, n_spans long").fields])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, some in zip(batch.column(names.index(text)).to_pylist(), batch.column(len(names)).to_pylist()):
                found.append(cut_text(own or "", [(s["from"], s["to"]) for s in some or []], whole_characters))
            kept, n_spans = zip(*found) if found else ((), ())
            columns = [*batch.columns[: len(names)], pa.array(kept, pa.binary()), pa.array(n_spans, pa.int64())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    rows = joined_rows.select(*names, "spans").mapInArrow(cut, schema)
    return rows.select(*names, F.struct("kept", "n_spans")).toDF(*documents.columns, "remaining")


def keep_unrepeated_text(documents: DataFrame, length: int = TRAINING_PASSAGE_BYTES) -> DataFrame:
    """The documents with what is left of their texts, and ``n_chars`` to match where it is a column.

    A character cut in two goes as a whole. Documents with nothing left go.
    """
    rows = remove_repeated_passages(documents, length, whole_characters=True)
    text = F.when(F.col("remaining.n_spans") > 0, F.col("remaining.kept").cast("string")).otherwise(F.col("text"))
    rows = rows.withColumn("text", text).filter("remaining.n_spans = 0 or text <> ''")
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return rows.select(*documents.columns)


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts, a digest and text.

    In ``text``, the parts left of a character that was cut are replacement characters.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_passages(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remaining.kept")).alias("n_removed"),
        "remaining.n_spans",
        F.sha2("remaining.kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("remaining.kept").cast("string")).alias("text"),
    )
