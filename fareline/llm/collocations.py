"""Phrases whose words stand together more often than their parts would by chance.

Counting every phrase of a corpus moves several times its size between tasks. So the corpus is
divided into a few shards and each is mined completely, at a support so much lower that a phrase
frequent in the corpus is frequent in a shard. Only these phrases are then counted in all texts.

Texts of one language are first dealt to blocks of some megabytes. For the shards' counts a block
sends short hashes of its phrases; two phrases with one hash can only make a further candidate, never
lose one. The counts that are reported are those of the phrases themselves. Within a block, phrases
with the same 64-bit hash are taken for equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.batches import small_slices
from fareline.llm.staging import staged, whole_groups

LONGEST = 3
SUPPORT = 10
TOP = 2_000
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
COVERED_PERCENT = 50
SHARDS = 3
BLOCK_BYTES = 8 << 20
#: The least number of parts that hashes are dealt to, and how many blocks add one beyond that.
PARTS, BLOCKS_A_PART = 1_024, 4
BREAK = b"."
BREAKS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with the number of their ``block``, which holds about ``BLOCK_BYTES`` of one language."""
    waiting: dict[str, list[str]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    number = TaskContext.get().partitionId() << 33

    def block(lang: str) -> pa.RecordBatch:
        nonlocal number
        number += 1
        sizes.pop(lang)
        texts = waiting.pop(lang)
        return pa.RecordBatch.from_pydict({"block": [number] * len(texts), "lang": [lang] * len(texts), "text": texts})

    for batch in small_slices(batches, "text"):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            waiting[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= BLOCK_BYTES:
                yield block(lang)
        while sum(sizes.values()) > 4 * BLOCK_BYTES:  # many languages
            yield block(max(sizes, key=sizes.get))
    for lang in list(waiting):
        yield block(lang)


def split_words(texts: list[str]) -> list[bytes]:
    """The words in small letters; a full stop stands where no phrase may cross."""
    return "\n".join(texts).encode().lower().translate(BREAKS).replace(BREAK, b" . ").split()


def phrase_hashes(words: list[bytes], lang: str, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places where phrases start and the phrases' hashes, which depend on the language."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    inside = hashes != np.uint64(xxhash.xxh3_64_intdigest(BREAK))
    hashes ^= np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    value, whole = hashes * FACTOR, inside
    for size in range(1, longest + 1):
        if size > 1:
            value = value[:-1] ^ (value[:-1] >> np.uint64(29))
            value += hashes[size - 1 :]
            value *= FACTOR
            whole = whole[:-1] & inside[size - 1 :]
        places = np.flatnonzero(whole)
        mixed = value[places]
        mixed ^= mixed >> np.uint64(32)
        yield places, mixed * FACTOR


def runs_of(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal neighbours."""
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    return list(zip(first.tolist(), [*first[1:].tolist(), len(values)]))


def mined(texts: DataFrame, longest: int, support: int, bits: int) -> DataFrame:
    """``block``, ``part`` and ``hashes`` of the block's phrases that are frequent in any shard.

    A phrase's hash lies in the part that its first ``bits`` name; the next 32 are sent.
    """
    local_support = 1 + (support - 1) // SHARDS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for start, end in runs_of(blocks):  # a block cut in two sends twice, which changes nothing
                words = split_words(batch.column("text").slice(start, end - start).to_pylist())
                found = phrase_hashes(words, batch.column("lang")[start].as_py(), longest)
                hashes = np.sort(np.concatenate([h for _, h in found]) >> np.uint64(32 - bits))
                first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
                counts = np.minimum(np.diff(np.r_[first, len(hashes)]), local_support).astype(np.uint8)
                hashes = hashes[first]
                parts, short = (hashes >> np.uint64(32)).astype(np.int64), hashes.astype(np.uint32)
                cuts = runs_of(parts)
                columns = [
                    pa.array(parts[[a for a, _ in cuts]]),
                    pa.array(np.full(len(cuts), blocks[start])),
                    pa.array([short[a:b].tobytes() for a, b in cuts], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "hashes", "counts"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            part, block = table["part"].to_numpy(), table["block"].to_numpy()
            sent, sent_counts = table["hashes"].to_pylist(), table["counts"].to_pylist()
            for a, b in runs_of(part):
                hashes = np.frombuffer(b"".join(sent[a:b]), dtype=np.uint32)
                counts = np.frombuffer(b"".join(sent_counts[a:b]), dtype=np.uint8)
                sizes = np.array([len(c) for c in sent_counts[a:b]])
                keys = hashes.astype(np.uint64) * np.uint64(SHARDS) + np.repeat(block[a:b] % SHARDS, sizes).astype(np.uint64)
                packed = np.sort(keys << np.uint64(8) | counts)
                keys = packed >> np.uint64(8)
                first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                often = np.add.reduceat((packed & np.uint64(255)).astype(np.int64), first) >= local_support
                candidates = np.unique(keys[first[often]] // np.uint64(SHARDS)).astype(np.uint32)
                if not len(candidates):
                    continue
                at = np.minimum(np.searchsorted(candidates, hashes), len(candidates) - 1)
                cuts = np.cumsum(sizes)[:-1]
                chosen = zip(np.split(hashes, cuts), np.split(candidates[at] == hashes, cuts))
                wanted = [own[often].tobytes() for own, often in chosen]
                columns = [pa.array(block[a:b]), pa.array(part[a:b]), pa.array(wanted, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "part", "hashes"])

    rows = texts.mapInArrow(send, "part long, block long, hashes binary, counts binary")
    rows = rows.repartition("part").sortWithinPartitions("part")
    return staged(rows.mapInArrow(frequent, "block long, part long, hashes binary").filter("octet_length(hashes) > 0"))


def phrase_counts(documents: DataFrame, longest: int = LONGEST, support: int = SUPPORT) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``count`` of all phrases of up to ``longest`` words with the support.

    One row per language has size 0, the empty phrase and the number of its words. Words are runs of
    anything but blanks and tabs, with A-Z in small letters; no phrase crosses one of ``.,;:!?`` or a
    line break. A null lang counts as ``und``, a null text as empty. Repeated rows count each.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text <> ''")
    texts = staged(texts.mapInArrow(text_blocks, "block long, lang string, text string"))
    n_blocks = texts.select("block").distinct().count()
    bits = (max(PARTS, n_blocks // BLOCKS_A_PART) - 1).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            for a, b in runs_of(table["block"].to_numpy()):
                block = table.slice(a, b - a)
                wanted = block.filter(block["hashes"].is_valid())
                block = block.filter(block["text"].is_valid())
                lang, words = block["lang"][0].as_py(), split_words(block["text"].to_pylist())
                rows = [(0, "", len(words) - words.count(BREAK))]
                own = [np.frombuffer(h, dtype=np.uint32) for h in wanted["hashes"].to_pylist()]
                high = np.repeat(wanted["part"].to_numpy().astype(np.uint64) << np.uint64(32), list(map(len, own)))
                sought = np.sort(high | np.concatenate(own)) if own else np.zeros(0, dtype=np.uint64)
                likely = np.zeros(1 << 24, dtype=bool)  # passes over most other phrases before the search
                likely[sought & np.uint64(0xFFFFFF)] = True
                for size, (places, hashes) in enumerate(phrase_hashes(words, lang, longest), 1):
                    short = hashes >> np.uint64(32 - bits)
                    some = np.flatnonzero(likely[short & np.uint64(0xFFFFFF)])
                    some = some[sought[np.minimum(np.searchsorted(sought, short[some]), len(sought) - 1)] == short[some]]
                    places, hashes = places[some], hashes[some]
                    order = np.argsort(hashes)
                    for first, end in runs_of(hashes[order]):
                        place = places[order[first]]
                        rows.append((size, b" ".join(words[place : place + size]).decode(), end - first))
                sizes, found, counts = zip(*rows)
                columns = [pa.array([lang] * len(rows)), pa.array(sizes, pa.int32()), pa.array(found), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "count"])

    known = texts.unionByName(mined(texts, longest, support, bits), allowMissingColumns=True)
    known = known.repartition("block").sortWithinPartitions("block")
    counted = known.mapInArrow(count, "lang string, size int, phrase string, count long")
    counted = counted.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    return staged(counted.filter((F.col("count") >= support) | (F.col("size") == 0)))


def words_of(phrase: Column, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(documents: DataFrame, longest: int = LONGEST, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts suggest.

    A phrase of two to ``longest`` words with ``a`` occurrences, cut into a left part with ``l`` and a
    right part with ``r``, scores a million times a * a / (l * r), rounded down; the cut with the lowest
    score counts, the first of equal ones. A phrase inside a longer one that has at least half as many
    occurrences is left out. ``n`` is the number of words in the language. Ties in score go by ``a``,
    then by the phrase. For null, empty and repeated texts see ``phrase_counts``.
    """
    counted = phrase_counts(documents, longest, support)
    phrases = counted.filter("size > 1").withColumnRenamed("count", "a")
    parts = counted.filter("size > 0").select("lang", F.col("phrase").alias("part"), "count")

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    left, right = words_of("phrase", F.lit(1), F.col("k")), words_of("phrase", F.col("k") + 1, F.col("size") - F.col("k"))
    cut = cut.select("*", left.alias("left"), right.alias("right"))
    cut = cut.join(parts.select("lang", F.col("part").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cut = cut.join(parts.select("lang", F.col("part").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")}
    scored = cut.withColumn("score", F.call_function("div", wide["a"] * wide["a"] * 1_000_000, wide["l"] * wide["r"]))
    scored = scored.groupBy("lang", "size", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    inner = phrases.filter("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inside"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inside") + 1)).alias("start"))
    inner = inner.select("lang", words_of("phrase", F.col("start"), F.col("inside")).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left")
    kept = kept.filter(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counted.filter("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
