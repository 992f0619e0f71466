"""Totals of documents and tokens by source, language and tokenizer, kept up to date by batches.

A batch holds signed changes: a new document adds its tokens, a deleted one takes them away, and
a revised count adds the difference. Each batch is summed by Spark and committed as one file, which
appears as a whole or not at all; a batch that is already there is not applied again. The totals
are the sums of all committed batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.batches import map_texts
from fareline.llm.byte_pairs import encoder, read_definition
from fareline.session import shared_dir

KEYS = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
COMMITTED = f"{SUMS}, batch string"


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What ``after`` adds to and takes from the totals of ``before``.

    Both have the keys and ``tokens`` of each counted document. A deleted document is in ``before``
    only, a new one in ``after`` only, and a revised one in both, with its old and new count.
    """
    taken = before.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))
    return taken.union(after.select(*KEYS, F.lit(1), "tokens"))


def committed(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITTED).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMITTED)


def commit_batch(changes: DataFrame, folder: str, batch: str) -> bool:
    """Apply a batch of signed changes once; false if ``folder`` has it already.

    Null keys are a group of their own, and null counts change nothing. A batch without rows is
    committed too. One writer at a time may commit to a folder.
    """
    spark = changes.sparkSession
    if not committed(spark, folder).filter(F.col("batch") == batch).isEmpty():
        return False
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums = sums.union(spark.createDataFrame([(None, None, None, 0, 0)], SUMS))  # marks an empty batch
    sums.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").parquet(folder)
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` and ``tokens`` by source, language and tokenizer; groups without documents are left out."""
    sums = committed(spark, folder).groupBy(*KEYS)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0")


def token_counts(documents: DataFrame, definition: str, tokenizer: str) -> DataFrame:
    """Each document's source, language, tokenizer name and number of tokens; a null text has 0."""

    def count(texts: list[str]) -> list[list[int]]:
        return [[len(encoder(definition).encode(text)) // 4 for text in texts]]

    return map_texts(documents, ["source", "lang"], "text", "tokens long", count).select(
        "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens"
    )


def document_token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals over all documents, committed as the first batch of a new folder."""
    folder = f"{shared_dir(spark)}/fareline/token-totals/{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = token_counts(documents, read_definition(), "byte_bpe_50k")
    commit_batch(signed_changes(counted.filter("false"), counted), folder, "documents")
    return totals(spark, folder)
