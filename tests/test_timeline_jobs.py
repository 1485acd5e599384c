import pytest

from cornerstat.plans import timeline_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.chronological, J.CHRONOLOGICAL_SQL),
    (J.drop_debuts, J.DROP_DEBUTS_SQL),
    (J.fighter_timeline, J.FIGHTER_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


def test_names_lose_all_white_space_at_both_ends(spark):
    from cornerstat.operators import reshape as R

    # Made-up names with a tab and a line break around them.
    row = spark.createDataFrame([("f", "\tAnn B \n", " Cy\t", "1", "2", 0, None)],
                                "fight_id string, r_name string, b_name string, r_id string, b_id string, label int, date date")
    app = R.to_appearances(row, stems=(), shared=())
    assert sorted(r.fighter_name for r in app.collect()) == ["Ann B", "Cy"]
