"""A keyed table kept current by upserts: merge on read over a batch log.

Every micro-batch appends its row versions under its own ``_batch=<id>``
folder, written in overwrite mode, so re-running a batch (after a restart
before the stream committed it) replaces its own output and never doubles
it. The current table is the newest version of every key: a grouped
row-number filter over the log, which Spark cuts per task before the
shuffle. Writes cost one batch; nothing rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "_batch"


class KeyedLog:
    """Row versions of a table keyed by ``keys``.

    ``order`` names the columns that rank versions, greatest first; by
    default the newest batch wins. A version-time column placed before
    ``_batch`` lets an older version that arrives late lose to a newer one.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order or [BATCH])

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's versions; writing the same batch again replaces them."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            return None

    def current(self) -> DataFrame | None:
        """The highest-ranked version of every key."""
        log = self.log()
        if log is None:
            return None
        w = Window.partitionBy(*self.keys).orderBy(*[F.col(c).desc_nulls_last() for c in self.order])
        out = log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
        return out.drop(BATCH)


def stream_source(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table's Parquet files under ``root`` read as a stream.

    The schema is taken from the stored table (a stream needs it up front). New
    files named ``<table>*.parquet``, and new part files in folders of such
    a name, are picked up as they land.
    """
    schema = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{table}*.parquet")


def run_available(query_builder, checkpoint: str):
    """Start a foreachBatch query that processes everything available, then stops.

    Progress is kept in ``checkpoint``; a restart with the same folder resumes
    after the last committed batch.
    """
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
