"""Bouts in date order: positions over the whole table, fighters' timelines, and bouts without debuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.functions.exprs import strip_ws
from cornerstat.operators import bouts as B
from cornerstat.operators import history as H
from cornerstat.plans.bout_jobs import APPEARANCES_SQL, BOUTS_SQL, appearances, load_bouts


def chronological(spark: SparkSession, root: str) -> DataFrame:
    """Every bout with its position by date and fight id, counted from both ends.

    Bouts are dealt out in ranges of that order and counted within them; the
    totals of earlier ranges add up. So neither a busy day nor the bouts without a date share one task.
    """
    day = F.coalesce(F.datediff("date", F.lit("1970-01-01")), F.lit(2 ** 31 - 1))
    rows = H.in_ranges(load_bouts(spark, root).select(
        "fight_id", "date", "event_name", strip_ws("r_name").alias("r_name"), strip_ws("b_name").alias("b_name"),
        "method", "winner_id", day.alias("_day")), ["_day", "fight_id"])
    placed = H.prior_aggregates(rows, [], ["_day", "fight_id"], [H.Agg("position", "sum", F.lit(1).cast("long"))],
                                include_current=True)
    return placed.select("position", (F.lit(rows.count() + 1) - F.col("position")).alias("position_from_end"),
                         "fight_id", "date", "event_name", "r_name", "b_name", "method", "winner_id")


def drop_debuts(spark: SparkSession, root: str) -> DataFrame:
    """Decided bouts in which both fighters have fought before, with how often."""
    prior = H.prior_record(appearances(spark, root, "record")).select("fight_id", "corner", "total_fights")
    counts = prior.groupBy("fight_id").agg(
        F.max(F.when(F.col("corner") == "red", F.col("total_fights"))).alias("r_total_fights"),
        F.max(F.when(F.col("corner") == "blue", F.col("total_fights"))).alias("b_total_fights"))
    decided = B.filter_outcomes(load_bouts(spark, root))
    return B.drop_debuts(decided.join(counts, "fight_id")).select(
        "fight_id", "date", "r_id", "b_id", "r_total_fights", "b_total_fights", F.col("label").cast("int").alias("label"))


def fighter_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every fighter's bouts in date order, with opponent, result, method and the record before and after."""
    app = appearances(spark, root).withColumn("_side", (F.col("corner") == "blue").cast("int"))
    results = ("win", "loss", "draw")
    known = H.prior_aggregates(app, ["fighter_id"], ["_dk", "fight_id", "_side"], [
        H.Agg("_bouts", "sum", F.lit(1).cast("long")),
        *[H.Agg(f"_{r}", "sum", (F.col("result") == r).cast("long")) for r in results]])
    names = app.select("fight_id", F.col("corner").alias("_other"), F.col("fighter_name").alias("opponent_name"))
    other = F.when(F.col("corner") == "red", "blue").otherwise("red")
    before = F.concat_ws("-", *[F.col(f"_{r}") for r in results])
    after = F.concat_ws("-", *[F.col(f"_{r}") + (F.col("result") == r).cast("long") for r in results])
    return known.withColumn("_other", other).join(names, ["fight_id", "_other"]).select(
        "fighter_id", (F.col("_bouts") + 1).alias("bout_number"), "fight_id", "corner", "date", "fighter_name",
        "opponent_id", "opponent_name", "result", "method", before.alias("record_before"), after.alias("record_after"))


CHRONOLOGICAL_SQL = BOUTS_SQL + """
SELECT row_number() OVER (ORDER BY date ASC NULLS LAST, fight_id) AS position,
       row_number() OVER (ORDER BY date DESC NULLS FIRST, fight_id DESC) AS position_from_end,
       fight_id, date, event_name, trim(r_name) AS r_name, trim(b_name) AS b_name, method, winner_id
FROM bouts
"""

DROP_DEBUTS_SQL = APPEARANCES_SQL + """,
n AS (
  SELECT fight_id, corner, row_number() OVER (
           PARTITION BY fighter_id ORDER BY date ASC NULLS LAST, fight_id, corner) - 1 AS earlier
  FROM app WHERE label IN (0, 1, 2))
SELECT b.fight_id, b.date, b.r_id, b.b_id, r.earlier AS r_total_fights, o.earlier AS b_total_fights, b.label::INT AS label
FROM bouts b
JOIN n r ON r.fight_id = b.fight_id AND r.corner = 'red'
JOIN n o ON o.fight_id = b.fight_id AND o.corner = 'blue'
WHERE b.label IN (0, 1) AND b.method IS DISTINCT FROM 'DQ' AND r.earlier > 0 AND o.earlier > 0
"""

FIGHTER_TIMELINE_SQL = APPEARANCES_SQL + """,
t AS (
  SELECT *, row_number() OVER w AS bout_number,
         sum((result = 'win')::BIGINT) OVER w AS wins, sum((result = 'loss')::BIGINT) OVER w AS losses,
         sum((result = 'draw')::BIGINT) OVER w AS draws
  FROM app WINDOW w AS (PARTITION BY fighter_id ORDER BY date ASC NULLS LAST, fight_id, corner DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT t.fighter_id, t.bout_number, t.fight_id, t.corner, t.date, t.fighter_name, t.opponent_id,
       o.fighter_name AS opponent_name, t.result, t.method,
       concat_ws('-', wins - (t.result = 'win')::BIGINT, losses - (t.result = 'loss')::BIGINT,
                 draws - (t.result = 'draw')::BIGINT) AS record_before,
       concat_ws('-', wins, losses, draws) AS record_after
FROM t JOIN app o ON o.fight_id = t.fight_id AND o.corner <> t.corner
"""
