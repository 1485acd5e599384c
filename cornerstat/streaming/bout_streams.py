"""Streaming upkeep of the bout tables and of derived per-fighter history.

Three continuous jobs, each a Structured Streaming query with a
``foreachBatch`` sink and a progress checkpoint:

* ``BoutHeaderStream``: crawl pages arrive in any order; every batch keeps
  its latest successful fetch per url, parses the bout pages among them and
  upserts the version into a url-keyed log ranked by fetch time, so a late
  older fetch never replaces a newer one.
* ``BoutTableStream``: bout details, results and fighter profiles arrive as one
  stream of tagged rows; each batch upserts them into keyed logs (newest batch
  wins, repeats inside a batch collapse) and merges the wide row of every
  bout that it touches into the stored wide table.
* ``PriorRecordStream``: the same merge, then the pre-bout records of every
  fighter touched by the batch are recomputed from the current bouts and
  stored as that fighter's newest generation; a late bout therefore revises
  the fighter's later rows.

Each batch writes under its own batch folder in overwrite mode, so a batch
replayed after a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornerstat.operators import bouts as B
from cornerstat.operators import history as H
from cornerstat.operators import pages as P
from cornerstat.operators import reshape as R
from cornerstat.operators.profiles import CAREER_COLUMNS, normalize_profiles
from cornerstat.streaming.keyed_log import BATCH, KeyedLog, run_available, stream_source

RECORD_COLUMNS = ["fight_id", "corner", "fighter_id", "wins", "losses", "draws", "total_fights"]


# --- bout pages --------------------------------------------------------------

class BoutHeaderStream:
    """Bout headers kept current from a stream of crawl pages."""

    def __init__(self, spark: SparkSession, state_path: str):
        self.spark = spark
        self.state = state_path.rstrip("/")
        self.pages = KeyedLog(spark, f"{self.state}/pages", ["url"], ["fetched_at", BATCH])

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter(F.col("http_status") == P.OK)
        w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
        latest = ok.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
        parsed = P.parse_bout_pages(latest.filter(F.col("page_kind") == "bout"),
                                    keep=("url", "page_kind", "fetched_at"))
        others = latest.filter(F.col("page_kind") != "bout").select(
            "url", "page_kind", "fetched_at",
            *[F.lit(None).cast(parsed.schema[c].dataType).alias(c) for c in P.HEADER_COLUMNS],
            F.lit(None).cast("string").alias("reason"))
        self.pages.write_batch(parsed.unionByName(others), batch_id)

    def run(self, root: str, checkpoint: str, max_files: int | None = None) -> None:
        source = stream_source(self.spark, root, "crawl_pages", max_files)
        run_available(source.writeStream.foreachBatch(self.merge_batch), checkpoint)

    def current(self) -> DataFrame:
        """One header row per bout whose latest successful fetch parsed."""
        cur = self.pages.current()
        return (cur.filter((F.col("page_kind") == "bout") & F.col("reason").isNull())
                .select(*P.HEADER_COLUMNS))

    def rejected(self) -> DataFrame:
        """(url, reason) of bout pages whose latest successful fetch failed to parse."""
        cur = self.pages.current()
        return cur.filter((F.col("page_kind") == "bout") & F.col("reason").isNotNull()).select("url", "reason")


# --- bout details and results ------------------------------------------------

TABLE_KEYS = {"bout_details": "fight_id", "bout_results": "fight_id", "fighter_profiles": "id"}
PROFILE_COLUMNS = ("nick_name", "wins", "losses", "draws", "height", "weight", "reach", "stance", "dob", *CAREER_COLUMNS)


def tagged_stream(spark: SparkSession, root: str, kinds: list[str], max_files: int | None = None) -> DataFrame:
    """The given tables as one stream of (kind, fight_id, payload); profiles have no fight_id."""
    parts = []
    for kind in kinds:
        src = stream_source(spark, root, kind, max_files)
        fight = F.col("fight_id") if "fight_id" in src.columns else F.lit(None).cast("string")
        parts.append(src.select(F.lit(kind).alias("kind"), fight.alias("fight_id"),
                                F.to_json(F.struct(*src.columns)).alias("payload")))
    return reduce(DataFrame.unionByName, parts)


class BoutTableStream:
    """The wide bout table kept current by upserts on fight_id.

    ``schemas`` names the tables to follow: details and results, and profiles
    if the wide table shall carry both fighters' profile columns.
    """

    def __init__(self, spark: SparkSession, state_path: str, schemas: dict):
        self.spark = spark
        self.state = state_path.rstrip("/")
        self.schemas = schemas
        self.logs = {k: KeyedLog(spark, f"{self.state}/{k}", [TABLE_KEYS[k]]) for k in schemas}
        self.wide = KeyedLog(spark, f"{self.state}/wide", ["fight_id"])

    def merge_rows(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's row versions."""
        for kind, schema in self.schemas.items():
            rows = (batch.filter(F.col("kind") == kind)
                    .select(F.from_json("payload", schema).alias("r")).select("r.*")
                    .dropDuplicates([TABLE_KEYS[kind]]))
            self.logs[kind].write_batch(rows, batch_id)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch and merge the wide rows of the bouts that it touches."""
        self.merge_rows(batch, batch_id)
        bouts, touched = self.bouts(), batch.select("fight_id").where("fight_id IS NOT NULL")
        if "fighter_profiles" in self.schemas:
            changed = self.logs["fighter_profiles"].log().where(F.col(BATCH) == int(batch_id)).select("id")
            sides = bouts.select("fight_id", F.explode(F.array("r_id", "b_id")).alias("id"))
            touched = touched.union(sides.join(changed, "id", "left_semi").select("fight_id"))
            profiles = normalize_profiles(self.logs["fighter_profiles"].current())
            bouts = B.attach_profile_columns(bouts, profiles, {c: F.col(c) for c in PROFILE_COLUMNS})
        self.wide.write_batch(bouts.join(touched.distinct(), "fight_id", "left_semi"), batch_id)

    def run(self, root: str, checkpoint: str, max_files: int | None = None) -> None:
        source = tagged_stream(self.spark, root, list(self.schemas), max_files)
        run_available(source.writeStream.foreachBatch(self.merge_batch), checkpoint)

    def bouts(self) -> DataFrame:
        """Current details joined to current results, with outcome labels."""
        details = self.logs["bout_details"].current()
        results = self.logs["bout_results"].current()
        return B.label_outcomes(B.join_bouts(details, results))


class PriorRecordStream(BoutTableStream):
    """Pre-bout records kept current as bouts arrive, late ones included."""

    def __init__(self, spark: SparkSession, state_path: str, schemas: dict):
        super().__init__(spark, state_path, schemas)
        self.records = f"{self.state}/records"

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.merge_rows(batch, batch_id)
        ids = batch.select("fight_id").distinct()
        # Every version of a touched bout names fighters whose history changes
        # (a newer version may even move a bout to another fighter).
        touched = (self.logs["bout_details"].log().join(ids, "fight_id", "left_semi")
                   .select(F.explode(F.array("r_id", "b_id")).alias("fighter_id")).distinct())
        bouts = self.bouts().filter(F.col("label").isin(0, 1, 2))
        app = H.with_order_keys(R.to_appearances(bouts).join(touched, "fighter_id", "left_semi"),
                                key="fighter_id")
        rows = H.prior_record(app).select(*RECORD_COLUMNS)
        # A marker row per touched fighter makes an empty history a generation too.
        markers = touched.select(*[F.lit(None).cast("string").alias(c) for c in ("fight_id", "corner")],
                                 "fighter_id", *[F.lit(None).cast("long").alias(c)
                                                 for c in ("wins", "losses", "draws", "total_fights")])
        rows.unionByName(markers).write.mode("overwrite").parquet(f"{self.records}/{BATCH}={int(batch_id)}")

    def current(self) -> DataFrame:
        """Rows of each fighter's newest generation."""
        log = self.spark.read.option("basePath", self.records).parquet(self.records)
        newest = log.groupBy("fighter_id").agg(F.max(BATCH).alias("_newest"))
        return (log.join(newest, "fighter_id").filter((F.col(BATCH) == F.col("_newest")) & F.col("fight_id").isNotNull())
                .select(*RECORD_COLUMNS))
