"""Streaming jobs run to completion over the stored tables.

Each job starts a Structured Streaming query over the table files with an
available-now trigger, lets it process everything, and returns the current
result table. State and progress live in a fresh folder of the shared
folder unless one is given; running again with the same folders resumes
where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cornerstat.session import fresh_dir
from cornerstat.sources.tables import read_table
from cornerstat.streaming.bout_streams import BoutHeaderStream, BoutTableStream, PriorRecordStream

BOUT_TABLE_COLUMNS = ["fight_id", "date", "r_id", "b_id", "winner_id", "method"]


def _schemas(spark: SparkSession, root: str, *more: str) -> dict:
    return {t: read_table(spark, root, t).schema for t in ("bout_details", "bout_results", *more)}


def stream_bout_headers(spark: SparkSession, root: str, state: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Bout headers parsed from the crawl as it is stored, one row per bout."""
    state = state or fresh_dir(spark, "bout_headers_stream")
    job = BoutHeaderStream(spark, f"{state}/state")
    job.run(root, f"{state}/checkpoint", max_files)
    return job.current()


def upsert_bout_table(spark: SparkSession, root: str, state: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """The wide bout table, with both fighters' profiles, kept by merging all three tables as they arrive."""
    state = state or fresh_dir(spark, "bout_table_stream")
    job = BoutTableStream(spark, f"{state}/state", _schemas(spark, root, "fighter_profiles"))
    job.run(root, f"{state}/checkpoint", max_files)
    return job.wide.current().select(*BOUT_TABLE_COLUMNS)


def stream_prior_record(spark: SparkSession, root: str, state: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Pre-bout records revised as late and out-of-order bouts arrive."""
    state = state or fresh_dir(spark, "prior_record_stream")
    job = PriorRecordStream(spark, f"{state}/state", _schemas(spark, root))
    job.run(root, f"{state}/checkpoint", max_files)
    return job.current()
