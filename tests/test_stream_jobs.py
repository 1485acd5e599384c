from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cornerstat.plans import bout_jobs
from cornerstat.plans import stream_jobs as S
from cornerstat.streaming.bout_streams import BoutTableStream

TABLES = ("bout_details", "bout_results", "crawl_pages", "fighter_profiles")


def _chunks(table, n):
    """Rows in a seeded random order, cut into n files: bouts arrive out of date
    order and a fighter's later bouts often come first."""
    t = table.take(np.random.RandomState(7).permutation(len(table)))
    step = -(-len(t) // n)
    return [t.slice(i * step, step) for i in range(n)]


def _stage(src: str, dst: Path, parts: range, n: int = 4):
    dst.mkdir(exist_ok=True)
    for name in TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        for i, chunk in enumerate(_chunks(table, n)):
            if i in parts:
                pq.write_table(chunk, dst / (f"{name}.parquet" if i == 0 else f"{name}_{i}.parquet"))


@pytest.fixture(scope="module")
def staged(odd, tmp_path_factory):
    """The odd-rows tables split into four files per table, in two rounds."""
    return tmp_path_factory.mktemp("stream")


def _same(a, b):
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.select(*a.columns).collect()), key=key)


def test_replayed_batch_changes_nothing(spark, odd, tmp_path):
    schemas = {t: spark.read.parquet(f"{odd}/{t}.parquet").schema for t in ("bout_details", "bout_results")}
    job = BoutTableStream(spark, str(tmp_path / "state"), schemas)
    from pyspark.sql import functions as F

    details = spark.read.parquet(f"{odd}/bout_details.parquet")
    results = spark.read.parquet(f"{odd}/bout_results.parquet")
    batch = (details.select(F.lit("bout_details").alias("kind"), "fight_id",
                            F.to_json(F.struct(*details.columns)).alias("payload"))
             .unionByName(results.select(F.lit("bout_results").alias("kind"), "fight_id",
                                         F.to_json(F.struct(*results.columns)).alias("payload"))))
    job.merge_batch(batch, 0)
    once = job.bouts().select(*S.BOUT_TABLE_COLUMNS)
    first = once.collect()
    job.merge_batch(batch, 0)
    assert sorted(job.bouts().select(*S.BOUT_TABLE_COLUMNS).collect()) == sorted(first)
    assert len(first) == bout_jobs.load_bouts(spark, odd).count()
