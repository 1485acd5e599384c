import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from cornerstat.operators import bouts as B
from cornerstat.operators import history as H
from cornerstat.plans import bout_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.label_outcomes, J.LABEL_OUTCOMES_SQL),
    (J.decided_bouts, J.DECIDED_BOUTS_SQL),
    (J.bout_ages, J.BOUT_AGES_SQL),
    (J.recompute_accuracy, J.RECOMPUTE_ACCURACY_SQL),
    (J.bout_rates, J.BOUT_RATES_SQL),
    (J.clean_stances, J.CLEAN_STANCES_SQL),
    (J.to_appearances, J.TO_APPEARANCES_SQL),
    (J.to_legacy_layout, J.TO_LEGACY_LAYOUT_SQL),
    (J.participant_ids, J.PARTICIPANT_IDS_SQL),
    (J.prior_record, J.PRIOR_RECORD_SQL),
    (J.prior_streaks, J.PRIOR_STREAKS_SQL),
    (J.prior_method_record, J.PRIOR_METHOD_RECORD_SQL),
    (J.days_since_last_bout, J.DAYS_SINCE_LAST_BOUT_SQL),
    (J.days_since_debut, J.DAYS_SINCE_DEBUT_SQL),
    (J.days_since_last_win, J.DAYS_SINCE_LAST_WIN_SQL),
    (J.recent_activity, J.RECENT_ACTIVITY_SQL),
    (J.regular_fighters, J.REGULAR_FIGHTERS_SQL),
    (J.yearly_last_appearance, J.YEARLY_LAST_APPEARANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_sample(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_career_form_joins_the_bouts_once(spark, odd):
    rates = [f"rate_{n}" for n in B.RATE_NAMES]
    form = J.career_form(spark, odd)
    assert not [f for f in form.inputFiles() if "bout_details" in f or "bout_results" in f]
    whole = H.career_means(J.appearances(spark, odd, "decided", with_rates=True), rates).select(form.columns)
    assertDataFrameEqual(form, whole)


def test_drop_debuts_and_chronological_order(spark):
    import datetime as dt

    d = dt.date
    rows = [("f3", d(2020, 1, 1), 1, 0), ("f1", d(2019, 5, 1), 2, 3), ("f2", d(2020, 1, 1), 4, 1),
            ("f4", None, 5, 5), ("f0", d(2018, 1, 1), 0, 0)]
    df = spark.createDataFrame(rows, "fight_id string, date date, r_total_fights int, b_total_fights int")
    assert sorted(r.fight_id for r in B.drop_debuts(df).collect()) == ["f1", "f2", "f4"]
    order = [r.fight_id for r in B.chronological(df).collect()]
    assert order == ["f0", "f1", "f2", "f3", "f4"]
    assert [r.fight_id for r in B.chronological(df, 2).collect()] == ["f0", "f1"]
    assert [r.fight_id for r in B.chronological(df, 2, "last").collect()] == ["f3", "f4"]
    sample = [r.fight_id for r in B.chronological(df, 3, "sample").collect()]
    assert len(sample) == 3 and sample == [f for f in order if f in sample]
    assert sample == [r.fight_id for r in B.chronological(df.repartition(3), 3, "sample").collect()]


def test_fighter_timeline_keeps_each_bout_once(spark):
    import datetime as dt

    d = dt.date
    rows = [("f1", d(2020, 1, 1), "a", "b"), ("f2", d(2019, 1, 1), "c", "a"), ("f3", d(2021, 1, 1), "b", "c"),
            ("f4", d(2018, 1, 1), "a", "c"), ("f5", d(2022, 1, 1), "d", "e")]
    bouts = spark.createDataFrame(rows, "fight_id string, date date, r_id string, b_id string")
    ids = spark.createDataFrame([("a",), ("c",), ("c",)], "fighter_id string")
    got = [r.fight_id for r in B.fighter_timeline(bouts, ids).collect()]
    want = sorted((r for r in rows if r[2] in ("a", "c") or r[3] in ("a", "c")), key=lambda r: r[1])
    assert got == [r[0] for r in want]
    assert [r.fight_id for r in B.fighter_timeline(bouts, ids, n=2, which="last").collect()] == ["f1", "f3"]


def test_recent_counts_match_brute_force(spark):
    import datetime as dt

    from cornerstat.operators import history as H

    base = dt.date(2020, 1, 1)
    days = [0, 0, 10, 183, 184, 365, 366, 366, 700, None, 5]
    keys = ["a", "a", "a", "a", "a", "a", "a", "a", "a", "a", None]
    rows = [(i, k, None if d is None else base + dt.timedelta(days=d), 1 + i % 3)
            for i, (k, d) in enumerate(zip(keys, days))]
    df = spark.createDataFrame(rows, "rid int, k string, date date, w int")
    got = {r.rid: (r.fights_last_365, r.fights_last_183)
           for r in H.recent_counts(df, ["k"], weight=F.col("w")).collect()}
    for rid, k, d, _ in rows:
        want = []
        for n in (365, 183):
            want.append(0 if d is None or k is None else sum(
                w for _, k2, d2, w in rows if k2 == k and d2 is not None and 1 <= (d - d2).days <= n))
        assert got[rid] == tuple(want), (rid, got[rid], want)
