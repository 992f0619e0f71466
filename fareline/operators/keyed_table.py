"""A persistent table keyed by one column, merged batch by batch, latest version winning.

Layout under the table's root folder:

``appended/<rewrites so far>/``
    The rows of the batches applied since, each reduced to its latest version per
    key, with their batch in a column, so that no rows move to be written by batch.
``batches/<rewrites so far>/batch=<key>/``
    The same in tables that were written with a folder per batch. Still read.
``applied/batch=<key>/``
    The commit record of that batch (its key, row count and commit time),
    written only after the batch's rows.
``rewritten/<id>/``
    The whole table as one current row per key, written by ``compact``.
``rewrites/``
    One record per finished rewrite, written only after its rows. Readers take
    the newest one and merge into it the batches applied since.

Applying a batch appends the rows that it does not hold yet and then writes its
commit record. A batch may come in parts, and a part again: stored rows are left
out, also those of a run that stopped before the record, so no row is lost or
doubled. Readers see only committed batches.

The merge rule, the row with the greatest ordering value per key, is
commutative and associative, so any set of pending batches can be applied in
one Spark job with the same result as applying them one after the other in
key order. The current table is computed on read with the current-version plan;
after a rewrite it is read as it lies.

One writer at a time. Folders of earlier rewrites and their batches stay for
readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.current import current_versions
from fareline.operators.joins import broadcast_if_small

_APPLIED_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
    ]
)

_REWRITE_SCHEMA = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("folder", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class KeyedTable:
    """Merge-on-read table of rows with schema ``schema``, keyed by ``key`` and versioned by ``order``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "trip_id", order: str = "loaded_at"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = order

    @property
    def batches_path(self) -> str:
        """Where batches applied since the last rewrite may have a folder each."""
        return f"{self.root}/batches/{self._last_rewrite()[0]}"

    @property
    def appended_path(self) -> str:
        """Folder that the rows of applied batches are added to until the next rewrite."""
        return f"{self.root}/appended/{self._last_rewrite()[0]}"

    def _batch_folders(self) -> list[str]:
        """The folders with rows of batches since the last rewrite."""
        return [path for path in (self.appended_path, self.batches_path) if self._exists(path)]

    @property
    def applied_path(self) -> str:
        return f"{self.root}/applied"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def _last_rewrite(self) -> tuple[int, str | None]:
        """Number and folder name of the newest finished rewrite; 0 and None before the first."""
        path = f"{self.root}/rewrites"
        if not self._exists(path):
            return 0, None
        last = self.spark.read.schema(_REWRITE_SCHEMA).parquet(path).orderBy(F.desc("number")).first()
        return (last["number"], last["folder"]) if last else (0, None)

    def rewritten(self) -> DataFrame:
        """The rows of the last rewrite as they lie, one per key; empty before the first."""
        _, folder = self._last_rewrite()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/rewritten/{folder}")

    def compact(self) -> None:
        """Rewrite the table as one current row per key, so that reads need no merging.

        The record of applied batches stays. A stop before the rewrite's own record
        leaves the old state in force. Without batches since the last rewrite, nothing happens.
        """
        number, _ = self._last_rewrite()
        if not self._batch_folders():
            return
        folder = uuid.uuid4().hex
        self.current().write.parquet(f"{self.root}/rewritten/{folder}")
        record = self.spark.createDataFrame([(number + 1, folder, _now())], _REWRITE_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/rewrites")

    def applied(self) -> DataFrame:
        """Commit records of the applied batches."""
        if not self._exists(self.applied_path):
            return self.spark.createDataFrame([], _APPLIED_SCHEMA)
        return self.spark.read.schema(_APPLIED_SCHEMA).parquet(self.applied_path)

    def apply(self, rows: DataFrame, batch_col: str = "batch") -> int:
        """Apply the rows of ``rows`` (labelled by string column ``batch_col``) that their batch does not hold yet.

        A batch may be delivered in parts, and a part again: rows that are stored
        already are left out, so a repeated or interrupted call changes nothing
        that is there. Returns the number of batches with new rows or without a
        commit so far.
        """
        labelled = rows.withColumn("batch", F.col(batch_col).cast("string"))
        if batch_col != "batch":
            labelled = labelled.drop(batch_col)
        latest = current_versions(labelled, ["batch", self.key], self.order)
        reduced = latest
        if self._batch_folders():
            stored = self._stored().select("batch", self.key, self.order)
            reduced = reduced.join(stored, ["batch", self.key, self.order], "left_anti")
        if self._last_rewrite()[1] is not None:
            kept = self.rewritten().select(F.col(self.key).alias("_key"), F.col(self.order).alias("_order"))
            older = (F.col(self.key) == F.col("_key")) & (F.col("_order") >= F.col(self.order))
            reduced = reduced.join(kept, older, "left_anti")
        reduced = reduced.select(*[f.name for f in self.schema.fields], "batch").persist()
        try:
            new = reduced.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
            uncommitted = labelled.select("batch").distinct().join(self.applied().select("batch"), "batch", "left_anti")
            counts = new.join(uncommitted, "batch", "full").select("batch", F.coalesce("rows", F.lit(0)).alias("rows")).collect()
            if not counts:
                return 0
            reduced.write.mode("append").parquet(self.appended_path)
            now = _now()
            records = self.spark.createDataFrame(
                [(int(r["rows"]), now, r["batch"]) for r in counts], _APPLIED_SCHEMA
            )
            (
                records.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(self.applied_path)
            )
            return len(counts)
        finally:
            reduced.unpersist()

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
        parts = [self.spark.read.schema(schema).parquet(path) for path in self._batch_folders()]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def versions(self) -> DataFrame:
        """The rows of committed batches since the last rewrite, with their ``batch`` label."""
        return self._stored().join(broadcast_if_small(self.applied().select("batch")), "batch", "left_semi")

    def current(self) -> DataFrame:
        """The table: per key, the committed row with the greatest ordering value."""
        if not self._batch_folders():
            return self.rewritten()
        return current_versions(self.rewritten().unionByName(self.versions().drop("batch")), self.key, self.order)
