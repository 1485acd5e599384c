"""Jobs over the scraped bout tables: outcomes, cleaning, reshaping, history.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame. The SQL constants state the same results in plain SQL over
the stored tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.operators import bouts as B
from cornerstat.operators import history as H
from cornerstat.operators import reshape as R
from cornerstat.operators.recent import recent_means
from cornerstat.session import stored
from cornerstat.sources.tables import read_table


#: What recent form averages: the eight per-bout rates and the detailed statistics.
FORM_COLUMNS = (*[f"rate_{n}" for n in B.RATE_NAMES], *R.DETAILED_STATS)


def load_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct details joined to distinct results, with ``label``."""
    return B.label_outcomes(B.join_bouts(read_table(spark, root, "bout_details"),
                                         read_table(spark, root, "bout_results")))


def label_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per bout: outcome ('Red', 'Blue', 'Draw' or null) and label 0..3."""
    return load_bouts(spark, root).select("fight_id", "outcome", "label")


def decided_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Bouts won by one corner, without disqualifications."""
    return (B.filter_outcomes(load_bouts(spark, root))
            .select("fight_id", "date", "r_id", "b_id", "method", "label"))


def bout_ages(spark: SparkSession, root: str) -> DataFrame:
    """Each corner's age in whole years on the bout date, and blue minus red."""
    return (B.add_ages(load_bouts(spark, root), read_table(spark, root, "fighter_profiles"))
            .select("fight_id", "r_age", "b_age", "age_dif"))


def recompute_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Every accuracy percent recomputed from landed and attempted counts."""
    details = B.distinct_by(read_table(spark, root, "bout_details"), "fight_id")
    cols = [f"{c}_{cat}_acc" for c in B.CORNERS for cat in B.STAT_CATEGORIES]
    return B.recompute_accuracy(details).select("fight_id", *cols)


def bout_rates(spark: SparkSession, root: str) -> DataFrame:
    """The eight per-bout rates of each corner."""
    details = B.distinct_by(read_table(spark, root, "bout_details"), "fight_id")
    cols = [f"{c}_rate_{n}" for c in B.CORNERS for n in B.RATE_NAMES]
    return B.add_bout_rates(details).select("fight_id", *cols)


def clean_stances(spark: SparkSession, root: str) -> DataFrame:
    """Both stances normalized; bouts with an unknown stance dropped."""
    return (B.clean_stances(load_bouts(spark, root), read_table(spark, root, "fighter_profiles"))
            .select("fight_id", "r_stance", "b_stance"))


APPEARANCE_COLUMNS = ["fight_id", "corner", "fighter_id", "fighter_name", "opponent_id", "date", "year",
                      "result", "method", "division", "title_fight", "match_time_sec", *R.APPEARANCE_STATS]


def to_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per bout, one per corner, with the corner's own statistics."""
    return R.to_appearances(load_bouts(spark, root)).select(*APPEARANCE_COLUMNS)


def to_legacy_layout(spark: SparkSession, root: str) -> DataFrame:
    """Bouts renamed and recoded into the older flat red/blue layout."""
    return R.to_legacy_layout(load_bouts(spark, root))


def participant_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct fighter id of either corner."""
    return R.participant_ids(read_table(spark, root, "bout_details"))


# --- history ---------------------------------------------------------------

def appearances(spark: SparkSession, root: str, population: str = "all",
                with_rates: bool = False, only: list[str] | None = None) -> DataFrame:
    """Appearances of one population, with order keys.

    ``population``: 'all' (every label), 'record' (labels 0-2, no-contests
    removed) or 'decided' (labels 0-1 and no disqualification).
    """
    return appearances_of(load_bouts(spark, root), population, with_rates, only=only)


def appearances_of(bouts: DataFrame, population: str = "all", with_rates: bool = False,
                   chunk_rows: int = H.DEFAULT_CHUNK_ROWS, only: list[str] | None = None) -> DataFrame:
    """Appearances of one population of a bout table; see ``appearances``.

    ``chunk_rows`` bounds the rows of one fighter that a history window
    handles in one partition (see ``operators.history``). With ``only``, rows
    hold their keys, date and these statistics alone and are stored: history
    passes read their input several times, and would join the bouts each time."""
    if population == "record":
        bouts = bouts.filter(F.col("label").isin(0, 1, 2))
    elif population == "decided":
        bouts = B.filter_outcomes(bouts)
    stems = R.APPEARANCE_STATS
    if with_rates:
        bouts = B.add_bout_rates(B.recompute_accuracy(bouts))
        stems = tuple(dict.fromkeys(stems + FORM_COLUMNS))
    if only is None:
        rows = R.to_appearances(bouts, stems=stems)
    else:
        rows = stored(R.to_appearances(bouts, stems=tuple(only), shared=()).select(*KEYS, "date", *only), "appearances")
    return H.with_order_keys(rows, key="fighter_id", chunk_rows=chunk_rows)


KEYS = ["fight_id", "corner", "fighter_id"]


def prior_record(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses, draws and bouts before every bout, no-contests removed."""
    return (H.prior_record(appearances(spark, root, "record"))
            .select(*KEYS, "wins", "losses", "draws", "total_fights"))


def prior_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Current and longest win and losing streaks going into every bout."""
    return (H.prior_streaks(appearances(spark, root, "record"))
            .select(*KEYS, "current_win_streak", "current_lose_streak",
                    "longest_win_streak", "longest_lose_streak"))


def prior_method_record(spark: SparkSession, root: str) -> DataFrame:
    """Prior wins and losses by knockout, submission and decision."""
    cols = [f"{w}_by_{g}" for w in ("wins", "losses") for g in H.METHOD_GROUPS]
    return H.prior_method_record(appearances(spark, root, "decided")).select(*KEYS, *cols)


def career_form(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each per-bout rate over the fighter's earlier decided bouts."""
    rates = [f"rate_{n}" for n in B.RATE_NAMES]
    app = appearances(spark, root, "decided", with_rates=True, only=rates)
    return H.career_means(app, rates).select(*KEYS, *[f"{r}_career" for r in rates])


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Means of the per-bout rates and detailed statistics over each fighter's last 3 and last 5 earlier decided bouts."""
    app = appearances(spark, root, "decided", with_rates=True)
    return recent_means(app, list(FORM_COLUMNS), keep=KEYS).select(*KEYS, *[f"{c}_last{n}" for c in FORM_COLUMNS for n in (3, 5)])


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return H.activity(appearances(spark, root, "all"))


def days_since_last_bout(spark: SparkSession, root: str) -> DataFrame:
    """Debut flag and days since the previous appearance (180 when unknown)."""
    return _activity(spark, root).select(*KEYS, "is_debut", F.col("days_since_last").cast("int"))


def days_since_debut(spark: SparkSession, root: str) -> DataFrame:
    """Days since the fighter's first dated appearance."""
    return _activity(spark, root).select(*KEYS, "days_since_debut")


def days_since_last_win(spark: SparkSession, root: str) -> DataFrame:
    """Days since the latest earlier win (246 when there is none)."""
    return _activity(spark, root).select(*KEYS, F.col("days_since_last_win").cast("int"))


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    """Bouts in the 365 and 183 days before every bout, same day excluded."""
    app = appearances(spark, root, "all")
    return H.recent_counts(app, ["fighter_id"]).select(*KEYS, "fights_last_365", "fights_last_183")


def regular_fighters(spark: SparkSession, root: str) -> DataFrame:
    """Fighters with at least four appearances over the whole table."""
    return H.appearance_counts(appearances(spark, root, "all"))


def yearly_last_appearance(spark: SparkSession, root: str) -> DataFrame:
    """Each fighter's latest dated bout in every calendar year."""
    return (H.yearly_last(appearances(spark, root, "all"))
            .select("fighter_id", "year", "fight_id", "corner", "date"))


# --- SQL statements of the same results --------------------------------------

BOUTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bout_details),
r AS (SELECT DISTINCT * FROM bout_results),
bouts AS (
  SELECT d.*,
         coalesce(try_strptime(r.date, '%B %d, %Y'), try_strptime(r.date, '%b %d, %Y'))::DATE AS date,
         r.location, r.winner, r.winner_id,
         CASE WHEN r.winner_id = d.r_id THEN 0 WHEN r.winner_id = d.b_id THEN 1
              WHEN d.method IN ('Decision - Unanimous', 'Decision - Split', 'Decision - Majority') THEN 2
              ELSE 3 END AS label
  FROM d JOIN r ON d.fight_id = r.fight_id)
"""

APPEARANCES_SQL = BOUTS_SQL + """,
app AS (
  SELECT fight_id, 'red' AS corner, r_id AS fighter_id, trim(r_name) AS fighter_name, b_id AS opponent_id,
         date, year(date)::INT AS year, label, method,
         CASE label WHEN 0 THEN 'win' WHEN 1 THEN 'loss' WHEN 2 THEN 'draw' ELSE 'no_contest' END AS result
  FROM bouts
  UNION ALL
  SELECT fight_id, 'blue', b_id, trim(b_name), r_id, date, year(date)::INT, label, method,
         CASE label WHEN 1 THEN 'win' WHEN 0 THEN 'loss' WHEN 2 THEN 'draw' ELSE 'no_contest' END
  FROM bouts)
"""

LABEL_OUTCOMES_SQL = BOUTS_SQL + """
SELECT fight_id,
       CASE label WHEN 0 THEN 'Red' WHEN 1 THEN 'Blue' WHEN 2 THEN 'Draw' END AS outcome,
       label::INT AS label
FROM bouts
"""

DECIDED_BOUTS_SQL = BOUTS_SQL + """
SELECT fight_id, date, r_id, b_id, method, label::INT AS label
FROM bouts WHERE label IN (0, 1) AND method IS DISTINCT FROM 'DQ'
"""

BOUT_AGES_SQL = BOUTS_SQL + """,
p AS (SELECT DISTINCT id, try_strptime(dob, '%b %d, %Y')::DATE AS dob FROM fighter_profiles),
a AS (
  SELECT b.fight_id,
         floor((b.date - pr.dob) / 365.25)::INT AS r_age,
         floor((b.date - pb.dob) / 365.25)::INT AS b_age
  FROM bouts b LEFT JOIN p pr ON pr.id = b.r_id LEFT JOIN p pb ON pb.id = b.b_id)
SELECT fight_id, r_age, b_age, b_age - r_age AS age_dif FROM a
"""

_CATS = ("sig_str", "total_str", "td", "head", "body", "leg", "dist", "clinch", "ground")


def _acc_sql(c: str, cat: str) -> str:
    return (f"CASE WHEN {c}_{cat}_atmpted > 0 THEN round_even({c}_{cat}_landed / {c}_{cat}_atmpted * 100.0 * 1000, 0)"
            f" / 1000 ELSE 0.0 END AS {c}_{cat}_acc")


RECOMPUTE_ACCURACY_SQL = ("SELECT fight_id, "
                          + ", ".join(_acc_sql(c, cat) for c in ("r", "b") for cat in _CATS)
                          + " FROM (SELECT DISTINCT * FROM bout_details)")


def _rate_sql(own: str, opp: str) -> str:
    m = "(match_time_sec / 60.0)"

    def g(den, expr, name):
        return f"CASE WHEN {den} > 0 THEN round_even(({expr}) * 1000, 0) / 1000 ELSE 0.0 END AS {own}_rate_{name}"

    return ", ".join([
        g(m, f"{own}_sig_str_landed / {m}", "slpm"),
        g(f"{own}_sig_str_atmpted", f"{own}_sig_str_landed / {own}_sig_str_atmpted * 100.0", "str_acc"),
        g(m, f"{opp}_sig_str_landed / {m}", "sapm"),
        g(f"{opp}_sig_str_atmpted", f"(1.0 - {opp}_sig_str_landed / {opp}_sig_str_atmpted) * 100.0", "str_def"),
        g(m, f"{own}_td_landed / {m} * 15.0", "td_avg"),
        g(f"{own}_td_atmpted", f"{own}_td_landed / {own}_td_atmpted * 100.0", "td_acc"),
        g(f"{opp}_td_atmpted", f"(1.0 - {opp}_td_landed / {opp}_td_atmpted) * 100.0", "td_def"),
        g(m, f"{own}_sub_att / {m} * 15.0", "sub_avg"),
    ])


BOUT_RATES_SQL = ("SELECT fight_id, " + _rate_sql("r", "b") + ", " + _rate_sql("b", "r")
                  + " FROM (SELECT DISTINCT * FROM bout_details)")

CLEAN_STANCES_SQL = BOUTS_SQL + """,
p AS (SELECT DISTINCT id,
        CASE WHEN trim(stance) IN ('', '--') THEN NULL
             WHEN stance IN ('Sideways', 'Open Stance') THEN 'Switch' ELSE stance END AS stance
      FROM fighter_profiles)
SELECT b.fight_id, pr.stance AS r_stance, pb.stance AS b_stance
FROM bouts b LEFT JOIN p pr ON pr.id = b.r_id LEFT JOIN p pb ON pb.id = b.b_id
WHERE pr.stance IS NOT NULL AND pb.stance IS NOT NULL
"""

TO_APPEARANCES_SQL = BOUTS_SQL + """
SELECT fight_id, 'red' AS corner, r_id AS fighter_id, trim(r_name) AS fighter_name, b_id AS opponent_id,
       date, year(date)::INT AS year,
       CASE label WHEN 0 THEN 'win' WHEN 1 THEN 'loss' WHEN 2 THEN 'draw' ELSE 'no_contest' END AS result,
       method, division, title_fight, match_time_sec, r_kd AS kd, r_sig_str_landed AS sig_str_landed,
       r_sig_str_atmpted AS sig_str_atmpted, r_td_landed AS td_landed, r_td_atmpted AS td_atmpted,
       r_sub_att AS sub_att, r_ctrl AS ctrl
FROM bouts
UNION ALL
SELECT fight_id, 'blue', b_id, trim(b_name), r_id, date, year(date)::INT,
       CASE label WHEN 1 THEN 'win' WHEN 0 THEN 'loss' WHEN 2 THEN 'draw' ELSE 'no_contest' END,
       method, division, title_fight, match_time_sec, b_kd, b_sig_str_landed, b_sig_str_atmpted,
       b_td_landed, b_td_atmpted, b_sub_att, b_ctrl
FROM bouts
"""

TO_LEGACY_LAYOUT_SQL = BOUTS_SQL + """,
classes(name) AS (VALUES ('Flyweight'), ('Bantamweight'), ('Featherweight'), ('Lightweight'),
  ('Welterweight'), ('Middleweight'), ('Light Heavyweight'), ('Heavyweight'), ('Women''s Strawweight'),
  ('Women''s Flyweight'), ('Women''s Bantamweight'), ('Women''s Featherweight'), ('Catch Weight'))
SELECT b.fight_id, b.date AS Date, trim(b.r_name) AS RedFighter, trim(b.b_name) AS BlueFighter,
       CASE b.label WHEN 0 THEN 'Red' WHEN 1 THEN 'Blue' WHEN 2 THEN 'Draw' END AS Winner,
       c.name AS WeightClass,
       CASE WHEN b.division IS NULL THEN NULL WHEN starts_with(lower(b.division), 'women''s') THEN 'FEMALE'
            ELSE 'MALE' END AS Gender,
       b.title_fight = 1 AS TitleBout, b.total_rounds AS NumberOfRounds
FROM bouts b LEFT JOIN classes c ON lower(c.name) = lower(trim(b.division))
"""

PARTICIPANT_IDS_SQL = """
SELECT r_id AS fighter_id FROM bout_details UNION SELECT b_id FROM bout_details
"""

_ORDER = "PARTITION BY fighter_id ORDER BY date ASC NULLS LAST, fight_id, corner"

PRIOR_RECORD_SQL = APPEARANCES_SQL + f"""
SELECT fight_id, corner, fighter_id,
  coalesce(sum((result = 'win')::BIGINT) OVER w, 0)::BIGINT AS wins,
  coalesce(sum((result = 'loss')::BIGINT) OVER w, 0)::BIGINT AS losses,
  coalesce(sum((result = 'draw')::BIGINT) OVER w, 0)::BIGINT AS draws,
  coalesce(count(*) OVER w, 0)::BIGINT AS total_fights
FROM app WHERE label IN (0, 1, 2)
WINDOW w AS ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PRIOR_STREAKS_SQL = APPEARANCES_SQL + f""",
pop AS (SELECT *, row_number() OVER ({_ORDER}) AS g FROM app WHERE label IN (0, 1, 2)),
s1 AS (
  SELECT *,
    coalesce(max(CASE WHEN result <> 'win' THEN g END) OVER w, 0) AS lnw,
    coalesce(max(CASE WHEN result <> 'loss' THEN g END) OVER w, 0) AS lnl
  FROM pop WINDOW w AS ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s2 AS (
  SELECT *, CASE WHEN result = 'win' THEN g - lnw END AS rw, CASE WHEN result = 'loss' THEN g - lnl END AS rl
  FROM s1)
SELECT fight_id, corner, fighter_id,
  (g - 1 - lnw)::BIGINT AS current_win_streak,
  (g - 1 - lnl)::BIGINT AS current_lose_streak,
  coalesce(max(rw) OVER w, 0)::BIGINT AS longest_win_streak,
  coalesce(max(rl) OVER w, 0)::BIGINT AS longest_lose_streak
FROM s2 WINDOW w AS ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PRIOR_METHOD_RECORD_SQL = APPEARANCES_SQL + f"""
SELECT fight_id, corner, fighter_id,
  coalesce(sum((result = 'win' AND method IN ('KO/TKO', 'TKO - Doctor''s Stoppage'))::BIGINT) OVER w, 0)::BIGINT AS wins_by_ko,
  coalesce(sum((result = 'win' AND method = 'Submission')::BIGINT) OVER w, 0)::BIGINT AS wins_by_sub,
  coalesce(sum((result = 'win' AND method LIKE 'Decision - %'
    AND method IN ('Decision - Unanimous', 'Decision - Split', 'Decision - Majority'))::BIGINT) OVER w, 0)::BIGINT AS wins_by_dec,
  coalesce(sum((result = 'loss' AND method IN ('KO/TKO', 'TKO - Doctor''s Stoppage'))::BIGINT) OVER w, 0)::BIGINT AS losses_by_ko,
  coalesce(sum((result = 'loss' AND method = 'Submission')::BIGINT) OVER w, 0)::BIGINT AS losses_by_sub,
  coalesce(sum((result = 'loss'
    AND method IN ('Decision - Unanimous', 'Decision - Split', 'Decision - Majority'))::BIGINT) OVER w, 0)::BIGINT AS losses_by_dec
FROM app WHERE label IN (0, 1) AND method IS DISTINCT FROM 'DQ'
WINDOW w AS ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

DAYS_SINCE_LAST_BOUT_SQL = APPEARANCES_SQL + f"""
SELECT fight_id, corner, fighter_id,
  (lag(fight_id) OVER w IS NULL) AS is_debut,
  coalesce((date - lag(date) OVER w)::INT, 180) AS days_since_last
FROM app WINDOW w AS ({_ORDER})
"""

DAYS_SINCE_DEBUT_SQL = APPEARANCES_SQL + f"""
SELECT fight_id, corner, fighter_id,
  (date - min(date) OVER ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT AS days_since_debut
FROM app
"""

DAYS_SINCE_LAST_WIN_SQL = APPEARANCES_SQL + f"""
SELECT fight_id, corner, fighter_id,
  coalesce((date - max(CASE WHEN result = 'win' THEN date END)
           OVER ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INT, 246) AS days_since_last_win
FROM app
"""

RECENT_ACTIVITY_SQL = APPEARANCES_SQL + """
SELECT a.fight_id, a.corner, a.fighter_id,
  (SELECT count(*) FROM app o WHERE o.fighter_id = a.fighter_id
     AND o.date BETWEEN a.date - 365 AND a.date - 1)::BIGINT AS fights_last_365,
  (SELECT count(*) FROM app o WHERE o.fighter_id = a.fighter_id
     AND o.date BETWEEN a.date - 183 AND a.date - 1)::BIGINT AS fights_last_183
FROM app a
"""

REGULAR_FIGHTERS_SQL = APPEARANCES_SQL + """
SELECT fighter_id, count(*)::BIGINT AS n_bouts FROM app GROUP BY fighter_id HAVING count(*) >= 4
"""

YEARLY_LAST_APPEARANCE_SQL = APPEARANCES_SQL + """
SELECT fighter_id, year, fight_id, corner, date FROM (
  SELECT *, row_number() OVER (PARTITION BY fighter_id, year ORDER BY date DESC, fight_id DESC, corner DESC) AS rn
  FROM app WHERE date IS NOT NULL) WHERE rn = 1
"""
