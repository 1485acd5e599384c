import math

import pytest
from pyspark.sql import functions as F

from cornerstat.operators import bouts as B
from cornerstat.operators import history as H
from cornerstat.plans import bout_jobs


def test_rows_are_not_shuffled_to_find_their_chunk(spark):
    days = spark.range(40).selectExpr("if(id % 4 = 0, null, 'a') AS fighter_id", "date_add(DATE'2020-01-01', int(id div 5)) AS date", "id")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = H.with_order_keys(days, key="fighter_id", chunk_rows=6)
        assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()
        got = {r.id: r["_chunk"] for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    rows = [(i, i // 5) for i in range(40) if i % 4]
    want = {i: sum(d < day for _, d in rows) // 6 for i, day in rows}
    assert got == want | {i: 0 for i in range(0, 40, 4)} and max(want.values()) > 3


def test_fused_passes_equal_the_separate_operators(spark, odd):
    dec = bout_jobs.appearances(spark, odd, "decided", with_rates=True)
    cols = [f"rate_{n}" for n in B.RATE_NAMES]
    feats = ([f"{w}_by_{g}" for w in ("wins", "losses") for g in H.METHOD_GROUPS]
             + [f"{c}_career" for c in cols])
    fused = H.prior_form(dec, cols).select("fight_id", "corner", *feats)
    apart = H.career_means(H.prior_method_record(dec), cols).select("fight_id", "corner", *feats)
    assert fused.count() == apart.count() == dec.count()
    assert fused.exceptAll(apart).count() == 0 and apart.exceptAll(fused).count() == 0


@pytest.mark.parametrize("chunk_rows", [1, 3, 1_000_000])
def test_streaks_match_a_plain_loop(spark, chunk_rows):
    import datetime
    import random

    rng = random.Random(4)
    rows = [(f"f{i:03}", "red", rng.choice("aaab"), rng.choice(["win"] * 5 + ["loss"] * 3 + ["draw"]),
             datetime.date(2020, 1, 1) + datetime.timedelta(rng.randint(0, 90))) for i in range(250)]
    df = spark.createDataFrame(rows, "fight_id string, corner string, fighter_id string, result string, date date")
    got = {r.fight_id: r for r in H.prior_streaks(H.with_order_keys(df, key="fighter_id", chunk_rows=chunk_rows)).collect()}
    assert len(got) == len(rows)
    for fighter in "ab":
        now, best = {"win": 0, "loss": 0}, {"win": 0, "loss": 0}
        for fight, _, _, result, _ in sorted((r for r in rows if r[2] == fighter), key=lambda r: (r[4], r[0])):
            r = got[fight]
            assert (r.current_win_streak, r.current_lose_streak, r.longest_win_streak, r.longest_lose_streak) == (
                now["win"], now["loss"], best["win"], best["loss"]), fight
            now = {k: now[k] + 1 if k == result else 0 for k in now}
            best = {k: max(best[k], now[k]) for k in best}


def test_row_chunks_give_the_same_history_as_day_chunks(spark, odd, sf001, tmp_path):
    from cornerstat.operators import reshape as R

    cols = [f"rate_{n}" for n in B.RATE_NAMES]

    def history(app):
        out = H.prior_streaks(H.prior_record(app))
        return H.activity(H.prior_form(out, cols)).drop("_dk", "_chunk")

    for i, root in enumerate((odd, sf001)):
        bouts = B.add_bout_rates(bout_jobs.load_bouts(spark, root))
        base = R.to_appearances(bouts, stems=R.APPEARANCE_STATS + tuple(cols))
        assert H.with_order_keys(base, key="fighter_id", chunk_rows=2).agg(F.max("_chunk")).first()[0] > 3
        history(H.with_order_keys(base, chunk_days=30)).write.parquet(str(tmp_path / f"days{i}"))
        history(H.with_order_keys(base, key="fighter_id", chunk_rows=2)).write.parquet(str(tmp_path / f"rows{i}"))
        a = spark.read.parquet(str(tmp_path / f"days{i}"))
        b = spark.read.parquet(str(tmp_path / f"rows{i}"))
        joined = a.alias("a").join(b.alias("b"), ["fight_id", "corner"])
        assert a.count() == b.count() == joined.count()
        for c, kind in a.dtypes:
            if c in ("fight_id", "corner"):
                continue
            x, y = F.col(f"a.`{c}`"), F.col(f"b.`{c}`")
            same = (F.abs(x - y) <= 1e-9) | (x.isNull() & y.isNull()) if kind == "double" else x.eqNullSafe(y)
            assert joined.filter(~same).count() == 0, c
