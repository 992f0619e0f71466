"""Judge urls by lists of blocked and allowed hosts and path prefixes.

Each url is turned into the keys that could be listed for it: endings of its host joined with
beginnings of its path. A blocked Bloom filter of the listed keys, one 64-bit word per key, lets
possible hits pass, and an exact hash join with the list removes the false ones.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and path; a host also covers its subdomains, and a path all that it begins.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: The filter has 16 bits for each listed key, but at most this many bytes.
MAX_FILTER_BYTES = 8 << 20
#: Up to this many listed keys are broadcast to the exact join.
MAX_BROADCAST_KEYS = 100_000
BITS_SET = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def word_and_mask(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's word for each key hash, and the bits that the key sets there."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    mask = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(BITS_SET):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return (hashes >> np.uint64(32)) % np.uint64(words), mask


def build_filter(rules: DataFrame) -> np.ndarray:
    """The filter of the rules' ``key``; Spark combines the keys of a word before they are collected."""
    words = min(max(rules.count() // 4, 64), MAX_FILTER_BYTES // 8)

    @F.pandas_udf("word long, mask long")
    def placed(hashes: pd.Series) -> pd.DataFrame:
        word, mask = word_and_mask(hashes.to_numpy(), words)
        return pd.DataFrame({"word": word.view(np.int64), "mask": mask.view(np.int64)})

    rows = rules.select(placed(F.xxhash64("key")).alias("p")).groupBy("p.word").agg(F.bit_or("p.mask").alias("mask"))
    found = rows.toPandas()
    bits = np.zeros(words, dtype=np.uint64)
    bits[found["word"].to_numpy(dtype=np.int64)] = found["mask"].to_numpy(dtype=np.int64).view(np.uint64)
    return bits


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. The longest rule that fits decides, and a url
    that none fits is allowed, with a null ``rule``. A null url, or one without ``://``, has an
    empty host and path. Repeated pages are judged each; other columns are ignored.
    """
    rules = rules.select("verdict", F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    rules = rules.filter("key is not null").groupBy("key", "labels", "chars").agg(F.min("verdict").alias("verdict"))
    shapes = rules.select("labels", "chars").distinct().collect()  # bounded by the longest host and path
    bits = build_filter(rules)

    @F.pandas_udf("array<boolean>")
    def possible(hashes: pd.Series) -> pd.Series:
        sizes = hashes.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series([[] for _ in sizes])
        word, mask = word_and_mask(np.concatenate(hashes.to_list()), len(bits))
        return pd.Series(np.split(bits[word.astype(np.int64)] & mask == mask, np.cumsum(sizes)[:-1]))

    keys = F.array_distinct(
        F.array(*[F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)) for s in shapes])
        if shapes
        else F.array().cast("array<string>")
    )
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("keys", keys)
    judged = judged.withColumn("hits", possible(F.transform("keys", lambda k: F.xxhash64(k))))
    hits = F.filter(F.arrays_zip("keys", "hits"), lambda k: k["hits"])
    # Equal rows of one input partition are counted, so that they can be told apart again below.
    row = ["page_id", "url", "host", "path", "partition"]
    judged = judged.select(*row[:-1], F.spark_partition_id().alias("partition"), F.posexplode_outer(hits).alias("place", "hit"))
    judged = judged.select(*row, "place", F.col("hit.keys").alias("key"))
    listed = rules.select("key", "verdict")
    if rules.count() <= MAX_BROADCAST_KEYS:
        listed = F.broadcast(listed)
    found = F.when(F.col("verdict").isNotNull(), F.struct(F.length("key").alias("size"), "key", "verdict"))
    judged = judged.join(listed, "key", "left").groupBy(*row).agg(
        F.max(found).alias("best"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("copies")
    )
    return judged.select(
        "page_id",
        "url",
        "host",
        "path",
        F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the built-in rules on every page's url."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules).drop("url")
