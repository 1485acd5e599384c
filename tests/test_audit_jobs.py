import pytest

from cornerstat.functions.exprs import parse_event_date
from cornerstat.operators import audit as A
from cornerstat.plans import audit_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.null_profile, J.NULL_PROFILE_SQL),
    (J.duplicate_count, J.DUPLICATE_COUNT_SQL),
    (J.date_quality, J.DATE_QUALITY_SQL),
    (J.value_counts, J.VALUE_COUNTS_SQL),
    (J.normalize_fighter_measures, J.NORMALIZE_FIGHTER_MEASURES_SQL),
    (J.quarantine_bout_details, J.QUARANTINE_BOUT_DETAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_sample(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_unreadable_dates_are_counted_while_writing(spark, tmp_path):
    # Made-up dates, three of them not to be read.
    texts = ["March 02, 2024", "Mar 02, 2024", "02.03.2024", "March 2024", "soon", " ", "--", None]
    typed, seen = A.typed_dates(spark.newSession().createDataFrame([(t,) for t in texts], "date string").repartition(3),
                                {"date": parse_event_date("date")})
    typed.write.parquet(str(tmp_path / "typed"))
    assert seen.get == {"rows": 8, "date_missing": 3, "date_unreadable": 3}
    assert spark.read.parquet(str(tmp_path / "typed")).where("date = DATE '2024-03-02'").count() == 2


def test_quarantine_splits_every_row(spark, odd, tmp_path):
    counts = J.write_quarantine(spark, odd, str(tmp_path / "clean"), str(tmp_path / "bad"))
    stored = spark.read.parquet(f"{odd}/bout_details.parquet").count()
    assert counts["clean"] + counts["quarantined"] == stored
    assert counts["quarantined"] == J.quarantine_bout_details(spark, odd).count()
    J.quarantine_bout_details(spark, odd, str(tmp_path / "both"))
    assert spark.read.parquet(str(tmp_path / "both/clean")).count() == counts["clean"]
