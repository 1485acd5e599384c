"""Bout-level cleaning: joining the scraped tables, outcomes, ages, rates.

Every function takes and returns a DataFrame, so they chain with
``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerstat.functions.exprs import (
    DECISION_METHODS, DISQUALIFICATION, guarded_defence, guarded_rate, parse_birth_date,
    parse_event_date, r3,
)

CORNERS = ("r", "b")
# Strike and takedown categories that carry landed / attempted / accuracy.
STAT_CATEGORIES = ("sig_str", "total_str", "td", "head", "body", "leg", "dist", "clinch", "ground")
# The eight per-bout rates, in output order.
RATE_NAMES = ("slpm", "str_acc", "sapm", "str_def", "td_avg", "td_acc", "td_def", "sub_avg")


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated rows. Rows equal in ``key`` are exact copies, so deduplicating
    on the key alone is the same as a full-row distinct and shuffles far less."""
    return df.dropDuplicates([key])


def join_bouts(details: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct bout details joined to distinct results on fight_id (inner).

    Adds date (parsed; invalid is null), location, winner and winner_id. Both
    sides are deduplicated on fight_id, so the join reuses that partitioning.
    """
    res = (distinct_by(results, "fight_id")
           .select("fight_id", parse_event_date("date").alias("date"),
                   "location", "winner", "winner_id"))
    return distinct_by(details, "fight_id").join(res, "fight_id", "inner")


def label_expr() -> F.Column:
    """0 red won, 1 blue won, 2 a decision with no winner (draw), 3 anything else."""
    return (F.when(F.col("winner_id") == F.col("r_id"), F.lit(0))
            .when(F.col("winner_id") == F.col("b_id"), F.lit(1))
            .when(F.col("method").isin(*DECISION_METHODS), F.lit(2))
            .otherwise(F.lit(3)))


def label_outcomes(bouts: DataFrame) -> DataFrame:
    """Add ``label`` (int) and ``outcome`` ('Red', 'Blue', 'Draw' or null)."""
    return (bouts.withColumn("label", label_expr())
            .withColumn("outcome", F.element_at(
                F.array(F.lit("Red"), F.lit("Blue"), F.lit("Draw"), F.lit(None).cast("string")),
                F.col("label") + 1)))


def not_disqualified() -> F.Column:
    """True unless the method is exactly 'DQ'; a null method is kept."""
    return ~F.col("method").eqNullSafe(F.lit(DISQUALIFICATION))


def filter_outcomes(bouts: DataFrame, keep_draws: bool = False,
                    keep_disqualifications: bool = False) -> DataFrame:
    """Drop no-contests, and unless asked to keep them, draws and DQs."""
    labels = [0, 1, 2] if keep_draws else [0, 1]
    out = bouts.filter(F.col("label").isin(*labels))
    if not keep_disqualifications:
        out = out.filter(not_disqualified())
    return out


def fighter_dimension(profiles: DataFrame) -> DataFrame:
    """One profile row per fighter id (stored repeats are identical)."""
    return distinct_by(profiles, "id")


def stance_expr(c: str = "stance") -> F.Column:
    """Stance as stored, with empty or '--' as null."""
    s = F.col(c)
    return F.when((F.trim(s) == "") | (F.trim(s) == "--"), F.lit(None).cast("string")).otherwise(s)


def attach_profile_columns(bouts: DataFrame, profiles: DataFrame, columns: dict) -> DataFrame:
    """Join the profile dimension once per corner, adding ``r_<name>``/``b_<name>``.

    ``columns`` maps an output name to an expression over the profile row. The
    dimension is one row per fighter, so AQE broadcasts it when it is small and
    falls back to a shuffle join when it is not.
    """
    dim = fighter_dimension(profiles).select(
        F.col("id").alias("_pid"), *[expr.alias(name) for name, expr in columns.items()])
    out = bouts
    for corner in CORNERS:
        side = dim.select(F.col("_pid").alias(f"_{corner}_pid"),
                          *[F.col(n).alias(f"{corner}_{n}") for n in columns])
        out = out.join(side, F.col(f"{corner}_id") == F.col(f"_{corner}_pid"), "left").drop(f"_{corner}_pid")
    return out


def add_ages(bouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """r_age, b_age: floor(days since birth / 365.25); age_dif = blue minus red."""
    out = attach_profile_columns(bouts, profiles, {"dob": parse_birth_date("dob")})
    for c in CORNERS:
        out = out.withColumn(f"{c}_age", F.floor(F.datediff("date", f"{c}_dob") / F.lit(365.25)).cast("int"))
    return out.withColumn("age_dif", F.col("b_age") - F.col("r_age")).drop("r_dob", "b_dob")


def recompute_accuracy(bouts: DataFrame) -> DataFrame:
    """Replace every ``<corner>_<category>_acc`` by landed / attempted * 100."""
    return bouts.withColumns({
        f"{c}_{cat}_acc": guarded_rate(F.col(f"{c}_{cat}_landed"), F.col(f"{c}_{cat}_atmpted"), 100.0)
        for c in CORNERS for cat in STAT_CATEGORIES
    })


def rate_columns(own: str, opp: str) -> dict:
    """The eight per-bout rates of corner ``own`` against ``opp``."""
    minutes = F.col("match_time_sec") / F.lit(60.0)

    def o(name):
        return F.col(f"{own}_{name}")

    def p(name):
        return F.col(f"{opp}_{name}")

    return {
        f"{own}_rate_slpm": guarded_rate(o("sig_str_landed"), minutes),
        f"{own}_rate_str_acc": guarded_rate(o("sig_str_landed"), o("sig_str_atmpted"), 100.0),
        f"{own}_rate_sapm": guarded_rate(p("sig_str_landed"), minutes),
        f"{own}_rate_str_def": guarded_defence(p("sig_str_landed"), p("sig_str_atmpted")),
        f"{own}_rate_td_avg": guarded_rate(o("td_landed"), minutes, 15.0),
        f"{own}_rate_td_acc": guarded_rate(o("td_landed"), o("td_atmpted"), 100.0),
        f"{own}_rate_td_def": guarded_defence(p("td_landed"), p("td_atmpted")),
        f"{own}_rate_sub_avg": guarded_rate(o("sub_att"), minutes, 15.0),
    }


def add_bout_rates(bouts: DataFrame) -> DataFrame:
    """Eight rates per corner in one projection (strikes and takedowns per
    minute, accuracies, defences, submission attempts per 15 minutes)."""
    return bouts.withColumns({**rate_columns("r", "b"), **rate_columns("b", "r")})


def normalized_stance() -> F.Column:
    """Stance with 'Sideways' and 'Open Stance' as 'Switch'; unknown is null."""
    return F.when(stance_expr().isin("Sideways", "Open Stance"), F.lit("Switch")).otherwise(stance_expr())


def add_ages_and_stances(bouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ages (as ``add_ages``) and normalized stances (as ``clean_stances``, bouts
    with an unknown stance dropped) from one profile join per corner."""
    out = attach_profile_columns(bouts, profiles, {"dob": parse_birth_date("dob"), "stance": normalized_stance()})
    for c in CORNERS:
        out = out.withColumn(f"{c}_age", F.floor(F.datediff("date", f"{c}_dob") / F.lit(365.25)).cast("int"))
    out = out.withColumn("age_dif", F.col("b_age") - F.col("r_age")).drop("r_dob", "b_dob")
    return out.dropna(subset=["r_stance", "b_stance"])


def clean_stances(bouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach both stances; 'Sideways' and 'Open Stance' become 'Switch';
    bouts with either stance unknown are dropped."""
    out = attach_profile_columns(bouts, profiles, {"stance": normalized_stance()})
    return out.dropna(subset=["r_stance", "b_stance"])


def add_differences(df: DataFrame, stems: list[str], prefix: tuple[str, str] = ("r_", "b_"),
                    suffix: str = "_dif") -> DataFrame:
    """Blue minus red for each stem: ``<stem>_dif = b_<stem> - r_<stem>``."""
    red, blue = prefix
    return df.withColumns({f"{s}{suffix}": F.col(f"{blue}{s}") - F.col(f"{red}{s}") for s in stems})


def round3(c: str) -> F.Column:
    return r3(F.col(c))


def drop_debuts(bouts: DataFrame, count: str = "total_fights", prefix: tuple[str, str] = ("r_", "b_")) -> DataFrame:
    """Bouts where both corners have an earlier recorded bout (``<corner>_<count>`` > 0)."""
    red, blue = prefix
    return bouts.filter((F.col(f"{red}{count}") > 0) & (F.col(f"{blue}{count}") > 0))


def chronological(df: DataFrame, n: int | None = None, which: str = "first", date_col: str = "date",
                  key_col: str = "fight_id", seed: int = 42) -> DataFrame:
    """Rows in date order (nulls last, then by key): all of them, or the first,
    last or a seeded sample of ``n``.

    A bounded ``n`` is a top-n: Spark keeps n rows per task before merging.
    The sample takes the n smallest seeded hashes of the key, so it does not
    depend on partitioning.
    """
    order = [F.col(date_col).asc_nulls_last(), F.col(key_col).asc()]
    if n is None:
        return df.orderBy(*order)
    if which == "first":
        picked = df.orderBy(*order).limit(n)
    elif which == "last":
        picked = df.orderBy(F.col(date_col).desc_nulls_first(), F.col(key_col).desc()).limit(n)
    elif which == "sample":
        picked = df.orderBy(F.xxhash64(F.lit(seed), F.col(key_col)), F.col(key_col)).limit(n)
    else:
        raise ValueError(f"which must be 'first', 'last' or 'sample', not {which!r}")
    return picked.orderBy(*order)


def fighter_timeline(bouts: DataFrame, fighters: DataFrame, id_col: str = "fighter_id",
                     n: int | None = None, which: str = "first") -> DataFrame:
    """Bouts of the given fighters in either corner, in date order.

    ``fighters`` is a table of ids (column ``id_col``); each bout is kept once
    even when both corners are listed. Matching is a semi join on each
    corner, so the id table may be as large as the bout table.
    """
    ids = fighters.select(F.col(id_col).alias("_fid")).distinct()
    red = bouts.join(ids, F.col("r_id") == F.col("_fid"), "left_semi")
    blue = bouts.join(ids, F.col("b_id") == F.col("_fid"), "left_semi")
    both = red.unionByName(blue).dropDuplicates(["fight_id"])
    return chronological(both, n, which)
