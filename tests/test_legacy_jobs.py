import pytest

from cornerstat.plans import legacy_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.weight_groups, J.WEIGHT_GROUPS_SQL),
    (J.custom_profile_ratios, J.CUSTOM_PROFILE_RATIOS_SQL),
    (J.build_fighter_snapshots, J.BUILD_FIGHTER_SNAPSHOTS_SQL),
    (J.fighter_roster, J.FIGHTER_ROSTER_SQL),
    (J.resolve_matchups, J.RESOLVE_MATCHUPS_SQL),
    (J.matchup_features, J.MATCHUP_FEATURES_SQL),
    (J.build_activity_features, J.BUILD_ACTIVITY_FEATURES_SQL),
    (J.legacy_appearances, J.LEGACY_APPEARANCES_SQL),
    (J.attach_odds, J.ATTACH_ODDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
