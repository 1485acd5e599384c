"""Jobs over the older flat export: weight groups, snapshots, roster, activity,
and the resolution of matchup requests against the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.functions.exprs import parse_legacy_date, strip_ws
from cornerstat.operators import bouts as B
from cornerstat.operators import matchup as M
from cornerstat.plans.bout_jobs import BOUTS_SQL, load_bouts
from cornerstat.session import fresh_dir
from cornerstat.sources.tables import read_table


def store(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a result table to the shared folder and return it read back.

    Reading the written files cuts the lineage, so later stages (and a lost
    executor) start from storage rather than recomputing the whole plan.
    """
    path = path or fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def weight_groups(spark: SparkSession, root: str) -> DataFrame:
    """Legacy bouts tagged Light / Medium / Heavy / Women; catch weight dropped."""
    return (M.add_weight_group(read_table(spark, root, "legacy_bouts"))
            .select("Date", "RedFighter", "BlueFighter", "WeightClass", "WeightGroup"))


def custom_profile_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Record text and career ratios of typed-in hypothetical fighters."""
    prof = read_table(spark, root, "custom_profiles")
    return (M.profile_ratios(prof, doctor_stoppages=False, reach_floor=True)
            .select("profile_id", "TotalFights", "Record", "WinRatio", "FinishRate", "KOPerFight",
                    "SubPerFight", "HeightReachRatio"))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return M.fighter_snapshots(read_table(spark, root, "legacy_bouts"))


def build_fighter_snapshots(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The fighter-year profile table used for scoring, written to storage."""
    return store(spark, snapshots(spark, root), "fighter_snapshots", out_path)


def fighter_roster(spark: SparkSession, root: str) -> DataFrame:
    """Per weight class, each fighter with the sorted years on file."""
    return M.roster(snapshots(spark, root)).select("WeightClass", "Fighter", "years", "n_years")


def resolve_matchups(spark: SparkSession, root: str) -> DataFrame:
    """A status for every matchup request, with both fighters' years."""
    res = M.resolve_requests(read_table(spark, root, "matchup_requests"), snapshots(spark, root))
    return res.select("request_id", "status", "red_years", "blue_years")


def matchup_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's feature row for every accepted matchup request."""
    res = M.resolve_requests(read_table(spark, root, "matchup_requests"), snapshots(spark, root))
    return M.matchup_features(res.filter(F.col("status") == "ok")).select("request_id", *M.FEATURE_COLUMNS)


def build_activity_features(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Recency features of both corners at every legacy bout, written to storage."""
    return store(spark, M.legacy_activity(read_table(spark, root, "legacy_bouts")), "activity_features", out_path)


def legacy_appearances(spark: SparkSession, root: str) -> DataFrame:
    """The older export as one row per fighter and bout, with the fighter's figures at the time."""
    return M.legacy_appearances(read_table(spark, root, "legacy_bouts")).select(
        "Date", "Year", "Corner", "Fighter", "Win", "Location", "WeightClass", "Gender", "Odds", *M.PROFILE_STEMS)


def attach_odds(spark: SparkSession, root: str) -> DataFrame:
    """Betting odds of the older export for every decided bout of the current tables.

    Date and both names are the only common key. ``match`` says whether they
    name one bout ('one'), none, or are 'ambiguous': the export gives several
    odds for them, or two current bouts share them. Only clear matches get odds.
    """
    key = ["date", "red", "blue"]
    bouts = load_bouts(spark, root).withColumns({"red": strip_ws("r_name"), "blue": strip_ws("b_name")})
    shared = bouts.groupBy(key).agg(F.count(F.lit(1)).alias("_bouts")).where("_bouts > 1")
    odds = F.struct(F.col("RedOdds").alias("red_odds"), F.col("BlueOdds").alias("blue_odds"))
    offers = read_table(spark, root, "legacy_bouts").select(
        parse_legacy_date("Date").alias("date"), strip_ws("RedFighter").alias("red"),
        strip_ws("BlueFighter").alias("blue"), odds.alias("odds"))
    offers = offers.groupBy(key).agg(F.min("odds").alias("_low"), F.max("odds").alias("_high"))
    match = F.when(F.col("_low").isNull(), "none").when(
        F.col("_bouts").isNotNull() | ~F.col("_low").eqNullSafe(F.col("_high")), "ambiguous").otherwise("one")
    found = B.filter_outcomes(bouts).join(offers, key, "left").join(shared, key, "left").withColumn("match", match)
    sure = [F.when(F.col("match") == "one", F.col(f"_low.{c}")).alias(c) for c in ("red_odds", "blue_odds")]
    return found.select("fight_id", "date", F.col("label").cast("int").alias("label"), "match", *sure).withColumn(
        "odds_dif", F.col("blue_odds") - F.col("red_odds"))


# --- SQL statements of the same results --------------------------------------

LEGACY_APPEARANCES_SQL = """
WITH l AS (SELECT *, try_strptime(Date, '%Y/%m/%d')::DATE AS d FROM legacy_bouts)
SELECT d AS Date, year(d)::INT AS Year, 'Red' AS Corner, RedFighter AS Fighter,
  CASE WHEN Winner = 'Red' THEN 'Yes' ELSE 'No' END AS Win, Location, WeightClass, Gender, RedOdds AS Odds,
  RedStance AS Stance, RedWins AS Wins, RedLosses AS Losses, RedDraws AS Draws,
  RedCurrentWinStreak AS CurrentWinStreak, RedCurrentLoseStreak AS CurrentLoseStreak,
  RedLongestWinStreak AS LongestWinStreak, RedWinsByKO AS WinsByKO,
  RedWinsByTKODoctorStoppage AS WinsByTKODoctorStoppage, RedWinsBySubmission AS WinsBySubmission,
  RedTotalTitleBouts AS TotalTitleBouts, RedAvgSigStrLanded AS AvgSigStrLanded, RedAvgSubAtt AS AvgSubAtt,
  RedAvgTDLanded AS AvgTDLanded, RedHeightCms AS HeightCms, RedReachCms AS ReachCms, RedAge AS Age
FROM l
UNION ALL
SELECT d, year(d)::INT, 'Blue', BlueFighter, CASE WHEN Winner = 'Blue' THEN 'Yes' ELSE 'No' END,
  Location, WeightClass, Gender, BlueOdds, BlueStance, BlueWins, BlueLosses, BlueDraws, BlueCurrentWinStreak,
  BlueCurrentLoseStreak, BlueLongestWinStreak, BlueWinsByKO, BlueWinsByTKODoctorStoppage, BlueWinsBySubmission,
  BlueTotalTitleBouts, BlueAvgSigStrLanded, BlueAvgSubAtt, BlueAvgTDLanded, BlueHeightCms, BlueReachCms, BlueAge
FROM l
"""

ATTACH_ODDS_SQL = BOUTS_SQL + r""",
named AS (SELECT *, regexp_replace(r_name, '^\s+|\s+$', '', 'g') AS red,
                 regexp_replace(b_name, '^\s+|\s+$', '', 'g') AS blue FROM bouts),
offers AS (
  SELECT DISTINCT try_strptime(Date, '%Y/%m/%d')::DATE AS date, RedOdds, BlueOdds,
         regexp_replace(RedFighter, '^\s+|\s+$', '', 'g') AS red,
         regexp_replace(BlueFighter, '^\s+|\s+$', '', 'g') AS blue FROM legacy_bouts),
found AS (
  SELECT n.fight_id, n.date, n.label,
    (SELECT count(*) FROM offers o WHERE o.date = n.date AND o.red = n.red AND o.blue = n.blue) AS n_odds,
    (SELECT count(*) FROM named m WHERE m.date = n.date AND m.red = n.red AND m.blue = n.blue) AS n_bouts,
    (SELECT max(RedOdds) FROM offers o WHERE o.date = n.date AND o.red = n.red AND o.blue = n.blue) AS r,
    (SELECT max(BlueOdds) FROM offers o WHERE o.date = n.date AND o.red = n.red AND o.blue = n.blue) AS b
  FROM named n WHERE n.label IN (0, 1) AND n.method IS DISTINCT FROM 'DQ')
SELECT fight_id, date, label::INT AS label,
  CASE WHEN n_odds = 0 THEN 'none' WHEN n_odds > 1 OR n_bouts > 1 THEN 'ambiguous' ELSE 'one' END AS match,
  CASE WHEN n_odds = 1 AND n_bouts = 1 THEN r END AS red_odds,
  CASE WHEN n_odds = 1 AND n_bouts = 1 THEN b END AS blue_odds,
  CASE WHEN n_odds = 1 AND n_bouts = 1 THEN b - r END AS odds_dif
FROM found
"""

_GROUPS_SQL = """
groups(WeightClass, WeightGroup) AS (VALUES ('Flyweight', 'Light'), ('Bantamweight', 'Light'),
  ('Featherweight', 'Light'), ('Lightweight', 'Light'), ('Welterweight', 'Medium'), ('Middleweight', 'Medium'),
  ('Light Heavyweight', 'Heavy'), ('Heavyweight', 'Heavy'), ('Women''s Strawweight', 'Women'),
  ('Women''s Flyweight', 'Women'), ('Women''s Bantamweight', 'Women'), ('Women''s Featherweight', 'Women'))
"""

WEIGHT_GROUPS_SQL = "WITH " + _GROUPS_SQL + """
SELECT l.Date, l.RedFighter, l.BlueFighter, l.WeightClass, g.WeightGroup
FROM legacy_bouts l LEFT JOIN groups g ON g.WeightClass = l.WeightClass
WHERE l.WeightClass IS DISTINCT FROM 'Catch Weight'
"""

CUSTOM_PROFILE_RATIOS_SQL = """
WITH t AS (SELECT *, Wins + Losses + Draws AS tf FROM custom_profiles)
SELECT profile_id, tf::INT AS TotalFights, concat(Wins, '-', Losses, '-', Draws) AS Record,
  Wins / (CASE WHEN tf = 0 THEN 1 ELSE tf END) AS WinRatio,
  (WinsByKO + WinsBySubmission) / (CASE WHEN Wins = 0 THEN 1 ELSE Wins END) AS FinishRate,
  WinsByKO / (CASE WHEN tf = 0 THEN 1 ELSE tf END) AS KOPerFight,
  WinsBySubmission / (CASE WHEN tf = 0 THEN 1 ELSE tf END) AS SubPerFight,
  HeightCms / greatest(ReachCms, 1.0) AS HeightReachRatio
FROM t
"""

_STEMS = ("Stance", "Wins", "Losses", "Draws", "CurrentWinStreak", "CurrentLoseStreak", "LongestWinStreak",
          "WinsByKO", "WinsByTKODoctorStoppage", "WinsBySubmission", "TotalTitleBouts", "AvgSigStrLanded",
          "AvgSubAtt", "AvgTDLanded", "HeightCms", "ReachCms", "Age")


def _side_sql(p: str) -> str:
    cols = ", ".join(f"{p}{s} AS {s}" for s in _STEMS)
    return (f"SELECT {p}Fighter AS Fighter, strptime(Date, '%Y/%m/%d')::DATE AS Date, WeightClass, Gender, {cols}"
            f" FROM legacy_bouts WHERE WeightClass IS DISTINCT FROM 'Catch Weight'")


SNAPSHOTS_SQL = "WITH " + _GROUPS_SQL + """,
app AS (""" + _side_sql("Red") + " UNION ALL " + _side_sql("Blue") + """),
regular AS (SELECT Fighter FROM app GROUP BY Fighter HAVING count(*) >= 4),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, year(Date)::INT AS Year,
      row_number() OVER (PARTITION BY Fighter, year(Date) ORDER BY Date DESC, WeightClass DESC, Gender DESC,
        """ + ", ".join(f"{s} DESC" for s in _STEMS) + """) AS rn
    FROM app WHERE Fighter IN (SELECT Fighter FROM regular)) WHERE rn = 1),
ratios AS (
  SELECT l.*, g.WeightGroup, coalesce(Wins, 0) + coalesce(Losses, 0) + coalesce(Draws, 0) AS tf
  FROM latest l LEFT JOIN groups g ON g.WeightClass = l.WeightClass),
snap AS (
  SELECT Fighter, Year, Date, WeightClass, WeightGroup, Gender, """ + ", ".join(_STEMS) + """,
    tf::INT AS TotalFights, concat(coalesce(Wins, 0), '-', coalesce(Losses, 0), '-', coalesce(Draws, 0)) AS Record,
    coalesce(Wins, 0) / (CASE WHEN tf = 0 THEN 1 ELSE tf END) AS WinRatio,
    (WinsByKO + WinsBySubmission + WinsByTKODoctorStoppage)
      / (CASE WHEN coalesce(Wins, 0) = 0 THEN 1 ELSE coalesce(Wins, 0) END) AS FinishRate,
    (WinsByKO + WinsByTKODoctorStoppage) / (CASE WHEN tf = 0 THEN 1 ELSE tf END) AS KOPerFight,
    WinsBySubmission / (CASE WHEN tf = 0 THEN 1 ELSE tf END) AS SubPerFight,
    CASE WHEN ReachCms <> 0 THEN HeightCms / ReachCms END AS HeightReachRatio
  FROM ratios),
snapshots AS (SELECT * FROM snap WHERE COLUMNS(*) IS NOT NULL)
"""

BUILD_FIGHTER_SNAPSHOTS_SQL = SNAPSHOTS_SQL + "SELECT * FROM snapshots"

FIGHTER_ROSTER_SQL = SNAPSHOTS_SQL + """
SELECT WeightClass, Fighter, list_sort(list(DISTINCT Year)) AS years, count(DISTINCT Year)::INT AS n_years
FROM snapshots GROUP BY WeightClass, Fighter
"""

_RESOLVED_SQL = SNAPSHOTS_SQL + """,
years AS (SELECT Fighter, list_sort(list(DISTINCT Year)) AS years FROM snapshots GROUP BY Fighter),
resolved AS (
  SELECT q.*, coalesce(yr.years, []::INT[]) AS red_years, coalesce(yb.years, []::INT[]) AS blue_years,
    CASE WHEN yr.Fighter IS NULL THEN 'red_unknown'
         WHEN yb.Fighter IS NULL THEN 'blue_unknown'
         WHEN q.red_year IS NULL THEN 'red_year_missing'
         WHEN q.blue_year IS NULL THEN 'blue_year_missing'
         WHEN sr.Fighter IS NULL THEN 'red_year_unavailable'
         WHEN sb.Fighter IS NULL THEN 'blue_year_unavailable'
         WHEN q.red_fighter = q.blue_fighter AND q.red_year = q.blue_year THEN 'same_fighter_year'
         WHEN sr.WeightClass IS DISTINCT FROM sb.WeightClass THEN 'class_mismatch'
         ELSE 'ok' END AS status,
    sr.CurrentLoseStreak AS r_CurrentLoseStreak, sb.CurrentLoseStreak AS b_CurrentLoseStreak,
    sr.CurrentWinStreak AS r_CurrentWinStreak, sb.CurrentWinStreak AS b_CurrentWinStreak,
    sr.LongestWinStreak AS r_LongestWinStreak, sb.LongestWinStreak AS b_LongestWinStreak,
    sr.WinsByKO AS r_WinsByKO, sb.WinsByKO AS b_WinsByKO,
    sr.WinsBySubmission AS r_WinsBySubmission, sb.WinsBySubmission AS b_WinsBySubmission,
    sr.HeightCms AS r_HeightCms, sb.HeightCms AS b_HeightCms, sr.ReachCms AS r_ReachCms, sb.ReachCms AS b_ReachCms,
    sr.Age AS r_Age, sb.Age AS b_Age, sr.AvgSigStrLanded AS r_AvgSigStrLanded, sb.AvgSigStrLanded AS b_AvgSigStrLanded,
    sr.AvgSubAtt AS r_AvgSubAtt, sb.AvgSubAtt AS b_AvgSubAtt, sr.AvgTDLanded AS r_AvgTDLanded,
    sb.AvgTDLanded AS b_AvgTDLanded, sr.HeightReachRatio AS r_HeightReachRatio,
    sb.HeightReachRatio AS b_HeightReachRatio,
    sr.TotalTitleBouts AS r_TotalTitleBouts, sb.TotalTitleBouts AS b_TotalTitleBouts,
    sr.TotalFights AS r_TotalFights, sb.TotalFights AS b_TotalFights, sr.FinishRate AS r_FinishRate,
    sb.FinishRate AS b_FinishRate, sr.WinRatio AS r_WinRatio, sb.WinRatio AS b_WinRatio,
    sr.KOPerFight AS r_KOPerFight, sb.KOPerFight AS b_KOPerFight, sr.SubPerFight AS r_SubPerFight,
    sb.SubPerFight AS b_SubPerFight, sr.Stance AS r_Stance, sb.Stance AS b_Stance, sb.WeightGroup AS b_WeightGroup
  FROM matchup_requests q
  LEFT JOIN years yr ON yr.Fighter = q.red_fighter
  LEFT JOIN years yb ON yb.Fighter = q.blue_fighter
  LEFT JOIN snapshots sr ON sr.Fighter = q.red_fighter AND sr.Year = q.red_year
  LEFT JOIN snapshots sb ON sb.Fighter = q.blue_fighter AND sb.Year = q.blue_year)
"""

RESOLVE_MATCHUPS_SQL = _RESOLVED_SQL + "SELECT request_id, status, red_years, blue_years FROM resolved"

_DIFFS = (("LoseStreakDif", "CurrentLoseStreak"), ("WinStreakDif", "CurrentWinStreak"),
          ("LongestWinStreakDif", "LongestWinStreak"), ("KODif", "WinsByKO"), ("SubDif", "WinsBySubmission"),
          ("HeightDif", "HeightCms"), ("ReachDif", "ReachCms"), ("AgeDif", "Age"),
          ("SigStrDif", "AvgSigStrLanded"), ("AvgSubAttDif", "AvgSubAtt"), ("AvgTDDif", "AvgTDLanded"),
          ("HeightReachRatioDif", "HeightReachRatio"))
_CORNER = ("TotalTitleBouts", "TotalFights", "FinishRate", "WinRatio", "KOPerFight", "SubPerFight")

MATCHUP_FEATURES_SQL = _RESOLVED_SQL + "SELECT request_id, " + ", ".join(
    [f"b_{c}::DOUBLE - r_{c}::DOUBLE AS {n}" for n, c in _DIFFS]
    + ["blue_odds - red_odds AS OddsDif"]
    + [f"r_{c}::DOUBLE AS Red{c}" for c in _CORNER]
    + [f"b_{c}::DOUBLE AS Blue{c}" for c in _CORNER]
    + ["CASE WHEN r_Stance = b_Stance THEN 'Closed Stance' ELSE 'Open Stance' END AS FightStance",
       "b_WeightGroup AS WeightGroup", "is_five_round_fight::INT AS IsFiveRoundFight"]) \
    + " FROM resolved WHERE status = 'ok'"


def _before(o: str, x: str) -> str:
    return (f"({o}.d < {x}.d OR ({o}.d = {x}.d AND ({o}.rf < {x}.rf OR ({o}.rf = {x}.rf AND {o}.bf < {x}.bf))))")


def _activity_cols(p: str, k: str) -> str:
    src = f"FROM app o WHERE o.k = {k} AND "
    return ", ".join([
        f"NOT EXISTS (SELECT 1 {src}{_before('o', 'x')}) AS {p}IsDebut",
        f"coalesce((x.d - (SELECT max(o.d) {src}{_before('o', 'x')}))::INT, 180) AS {p}DaysSinceLastFight",
        f"(x.d - least(x.d, (SELECT min(o.d) {src}{_before('o', 'x')})))::INT AS {p}DaysSinceDebut",
        f"(SELECT count(*) {src}o.d BETWEEN x.d - 365 AND x.d - 1)::BIGINT AS {p}FightsLast365",
        f"(SELECT count(*) {src}o.d BETWEEN x.d - 183 AND x.d - 1)::BIGINT AS {p}FightsLast183",
        f"coalesce((x.d - (SELECT max(o.d) {src}o.won AND {_before('o', 'x')}))::INT, 246) AS {p}DaysSinceLastWin",
    ])


BUILD_ACTIVITY_FEATURES_SQL = """
WITH rows AS (SELECT *, strptime(Date, '%Y/%m/%d')::DATE AS d, RedFighter AS rf, BlueFighter AS bf FROM legacy_bouts),
app AS (SELECT trim(RedFighter) AS k, d, rf, bf, Winner = 'Red' AS won FROM rows
        UNION ALL SELECT trim(BlueFighter), d, rf, bf, Winner = 'Blue' FROM rows)
SELECT x.d AS Date, x.RedFighter, x.BlueFighter, """ + _activity_cols("Red", "trim(x.RedFighter)") + ", " \
    + _activity_cols("Blue", "trim(x.BlueFighter)") + " FROM rows x"
