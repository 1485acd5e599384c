"""Fighter-year snapshots from the older flat export, and matchup requests.

A snapshot is a fighter's latest appearance in a calendar year, with the
export's own as-of figures. Requests name two fighter-years; each corner
resolves by equi-joins to the per-fighter years and to the snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cornerstat.functions.exprs import nz, parse_legacy_date
from cornerstat.operators.history import Agg, prior_aggregates, recent_counts, with_order_keys

# Coarse weight groups of the legacy weight classes; matching is exact.
WEIGHT_GROUPS = {
    "Flyweight": "Light", "Bantamweight": "Light", "Featherweight": "Light", "Lightweight": "Light",
    "Welterweight": "Medium", "Middleweight": "Medium",
    "Light Heavyweight": "Heavy", "Heavyweight": "Heavy",
    "Women's Strawweight": "Women", "Women's Flyweight": "Women", "Women's Bantamweight": "Women",
    "Women's Featherweight": "Women",
}
CATCH_WEIGHT = "Catch Weight"

# Per-corner columns of the older export, in snapshot order.
PROFILE_STEMS = ("Stance", "Wins", "Losses", "Draws", "CurrentWinStreak", "CurrentLoseStreak",
                 "LongestWinStreak", "WinsByKO", "WinsByTKODoctorStoppage", "WinsBySubmission",
                 "TotalTitleBouts", "AvgSigStrLanded", "AvgSubAtt", "AvgTDLanded", "HeightCms",
                 "ReachCms", "Age")

SNAPSHOT_COLUMNS = ("Fighter", "Year", "Date", "WeightClass", "WeightGroup", "Gender", *PROFILE_STEMS,
                    "TotalFights", "Record", "WinRatio", "FinishRate", "KOPerFight", "SubPerFight",
                    "HeightReachRatio")


def weight_group_expr(c: str = "WeightClass") -> F.Column:
    m = F.create_map(*[F.lit(x) for kv in WEIGHT_GROUPS.items() for x in kv])
    return F.try_element_at(m, F.col(c))


def drop_catch_weight(legacy: DataFrame) -> DataFrame:
    """Rows whose class is not exactly 'Catch Weight' (null kept)."""
    return legacy.filter(~F.col("WeightClass").eqNullSafe(F.lit(CATCH_WEIGHT)))


def add_weight_group(legacy: DataFrame) -> DataFrame:
    return drop_catch_weight(legacy).withColumn("WeightGroup", weight_group_expr())


def profile_ratios(df: DataFrame, doctor_stoppages: bool = True, reach_floor: bool = False) -> DataFrame:
    """Record text and career ratios of a profile row.

    TotalFights = W + L + D (nulls as 0); Record 'W-L-D'; WinRatio, FinishRate,
    KOPerFight, SubPerFight over nz() denominators. Stored profiles count
    doctor stoppages as knockouts; typed-in custom ones have no such column
    and guard the reach with greatest(reach, 1) instead of a null at zero.
    """
    w, l, d = [F.coalesce(F.col(c), F.lit(0)) for c in ("Wins", "Losses", "Draws")]
    total = w + l + d
    ko = F.col("WinsByKO") + (F.col("WinsByTKODoctorStoppage") if doctor_stoppages else F.lit(0))
    sub = F.col("WinsBySubmission")
    reach = F.greatest(F.col("ReachCms"), F.lit(1.0)) if reach_floor else F.col("ReachCms")
    return df.withColumns({
        "TotalFights": total.cast("int"),
        "Record": F.concat_ws("-", w.cast("string"), l.cast("string"), d.cast("string")),
        "WinRatio": w / nz(total),
        "FinishRate": (ko + sub) / nz(w),
        "KOPerFight": ko / nz(total),
        "SubPerFight": sub / nz(total),
        "HeightReachRatio": F.try_divide(F.col("HeightCms").cast("double"), reach.cast("double")),
    })


def legacy_appearances(legacy: DataFrame) -> DataFrame:
    """Two rows per row of the older export, one per corner, the ``Red``/``Blue`` prefix removed.

    ``Win`` is 'Yes' for the winning corner, else 'No', so a draw has two 'No'.
    """
    def side(p: str) -> F.Column:
        won = F.when(F.col("Winner") == p, "Yes").otherwise("No")
        return F.struct(F.lit(p).alias("Corner"), F.col(f"{p}Fighter").alias("Fighter"), won.alias("Win"),
                        *[F.col(f"{p}{s}").alias(s) for s in ("Odds", *PROFILE_STEMS)])

    date = parse_legacy_date("Date")
    return legacy.select(date.alias("Date"), F.year(date).alias("Year"), "Location", "WeightClass", "Gender",
                         F.inline(F.array(side("Red"), side("Blue"))))


def fighter_snapshots(legacy: DataFrame, min_bouts: int = 4) -> DataFrame:
    """Latest appearance per fighter and year, for fighters with at least
    ``min_bouts`` appearances, with ratios; rows with any null dropped.

    The latest row comes from a grouped max of a struct (date first, the rest
    as a deterministic tie-break), and the appearance count is summed from the
    same grouping, so every step is a partial aggregate: a very active fighter
    never lands in one task with all of its rows.
    """
    app = legacy_appearances(drop_catch_weight(legacy))
    others = ["WeightClass", "Gender", *PROFILE_STEMS]
    yearly = (app.groupBy("Fighter", "Year")
              .agg(F.max(F.struct("Date", *others)).alias("_s"), F.count(F.lit(1)).alias("_n")))
    totals = yearly.groupBy("Fighter").agg(F.sum("_n").alias("_total")).filter(F.col("_total") >= min_bouts)
    snap = (yearly.join(totals, "Fighter", "left_semi")
            .select("Fighter", "Year", "_s.*"))
    snap = profile_ratios(snap.withColumn("WeightGroup", weight_group_expr()))
    return snap.select(*SNAPSHOT_COLUMNS).dropna()


def roster(snapshots: DataFrame) -> DataFrame:
    """Per weight class and fighter, the ascending years on file."""
    return (snapshots.groupBy("WeightClass", "Fighter")
            .agg(F.sort_array(F.collect_set("Year")).alias("years"))
            .withColumn("n_years", F.size("years")))


def fighter_years(snapshots: DataFrame) -> DataFrame:
    """One row per fighter with the ascending years on file (bounded by the
    number of calendar years)."""
    return snapshots.groupBy("Fighter").agg(F.sort_array(F.collect_set("Year")).alias("years"))


def resolve_requests(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach both corners' years and snapshots and a status to every request.

    Status is the first that applies: red_unknown, blue_unknown,
    red_year_missing, blue_year_missing, red_year_unavailable,
    blue_year_unavailable, same_fighter_year, class_mismatch, else ok.
    Each lookup is an equi-join; AQE broadcasts the snapshot side when its
    measured size allows and splits skewed request partitions otherwise.
    """
    years = fighter_years(snapshots)
    cols = [c for c in SNAPSHOT_COLUMNS if c not in ("Fighter", "Year")]
    snaps = snapshots.select("Fighter", "Year", F.struct(*cols).alias("snap"))
    out = requests
    for corner in ("red", "blue"):
        name, year = F.col(f"{corner}_fighter"), F.col(f"{corner}_year")
        y = years.select(F.col("Fighter").alias(f"_{corner}_yn"), F.col("years").alias(f"{corner}_years"))
        s = snaps.select(F.col("Fighter").alias(f"_{corner}_sn"), F.col("Year").alias(f"_{corner}_sy"),
                         F.col("snap").alias(f"{corner}_snap"))
        out = (out.join(y, name == F.col(f"_{corner}_yn"), "left")
               .join(s, (name == F.col(f"_{corner}_sn")) & (year == F.col(f"_{corner}_sy")), "left"))
    status = (F.when(F.col("_red_yn").isNull(), "red_unknown")
              .when(F.col("_blue_yn").isNull(), "blue_unknown")
              .when(F.col("red_year").isNull(), "red_year_missing")
              .when(F.col("blue_year").isNull(), "blue_year_missing")
              .when(F.col("_red_sn").isNull(), "red_year_unavailable")
              .when(F.col("_blue_sn").isNull(), "blue_year_unavailable")
              .when((F.col("red_fighter") == F.col("blue_fighter")) & (F.col("red_year") == F.col("blue_year")),
                    "same_fighter_year")
              .when(~F.col("red_snap.WeightClass").eqNullSafe(F.col("blue_snap.WeightClass")), "class_mismatch")
              .otherwise("ok"))
    empty = F.array().cast("array<int>")
    return (out.withColumn("status", status)
            .withColumn("red_years", F.coalesce("red_years", empty))
            .withColumn("blue_years", F.coalesce("blue_years", empty))
            .drop("_red_yn", "_blue_yn", "_red_sn", "_red_sy", "_blue_sn", "_blue_sy"))


# Blue-minus-red features: output name -> snapshot column.
DIFFERENCES = {
    "LoseStreakDif": "CurrentLoseStreak", "WinStreakDif": "CurrentWinStreak",
    "LongestWinStreakDif": "LongestWinStreak", "KODif": "WinsByKO", "SubDif": "WinsBySubmission",
    "HeightDif": "HeightCms", "ReachDif": "ReachCms", "AgeDif": "Age", "SigStrDif": "AvgSigStrLanded",
    "AvgSubAttDif": "AvgSubAtt", "AvgTDDif": "AvgTDLanded", "HeightReachRatioDif": "HeightReachRatio",
}
CORNER_FEATURES = ("TotalTitleBouts", "TotalFights", "FinishRate", "WinRatio", "KOPerFight", "SubPerFight")
FEATURE_COLUMNS = (*DIFFERENCES, "OddsDif", *[f"Red{c}" for c in CORNER_FEATURES],
                   *[f"Blue{c}" for c in CORNER_FEATURES], "FightStance", "WeightGroup", "IsFiveRoundFight")


def matchup_features(resolved: DataFrame, red: str = "red_snap", blue: str = "blue_snap") -> DataFrame:
    """The model's feature row from two snapshot structs (one select)."""
    def r(c):
        return F.col(f"{red}.{c}").cast("double")

    def b(c):
        return F.col(f"{blue}.{c}").cast("double")

    cols = {name: b(c) - r(c) for name, c in DIFFERENCES.items()}
    cols["OddsDif"] = F.col("blue_odds") - F.col("red_odds")
    cols.update({f"Red{c}": r(c) for c in CORNER_FEATURES})
    cols.update({f"Blue{c}": b(c) for c in CORNER_FEATURES})
    cols["FightStance"] = F.when(F.col(f"{red}.Stance") == F.col(f"{blue}.Stance"), "Closed Stance") \
        .otherwise("Open Stance")
    cols["WeightGroup"] = F.col(f"{blue}.WeightGroup")
    cols["IsFiveRoundFight"] = F.col("is_five_round_fight").cast("int")
    return resolved.select("*", *[v.alias(k) for k, v in cols.items()])


def pair_profiles(profiles: DataFrame, block_ids: int = 1_000_000) -> DataFrame:
    """Typed-in profiles of a weight class in pairs by ascending id, as ``red_snap`` and ``blue_snap``.

    A last profile without a partner stays out. Places are counted within
    blocks of ids and carried over from block to block, so a popular class is
    spread over many tasks.
    """
    rows = profiles.withColumn("_block", F.floor(F.col("profile_id") / block_ids))
    blocks = rows.groupBy("WeightClass", "_block").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("WeightClass").orderBy("_block"))
    blocks = blocks.select("WeightClass", "_block", (upto - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("WeightClass", "_block").orderBy("profile_id"))
    place = F.col("_before") + F.col("_in") - 1
    placed = rows.withColumn("_in", within).join(blocks, ["WeightClass", "_block"]).select(
        F.col("WeightClass").alias("_class"), F.floor(place / 2).alias("_pair"), (place % 2).alias("_side"),
        F.struct("profile_id", *[c for c in profiles.columns if c != "profile_id"]).alias("_profile"))
    sides = [F.max(F.when(F.col("_side") == i, F.col("_profile"))).alias(name)
             for i, name in enumerate(("red_snap", "blue_snap"))]
    return placed.groupBy("_class", "_pair").agg(*sides).where("blue_snap IS NOT NULL").drop("_class", "_pair")


def corner_profile(prefix: str) -> F.Column:
    """One corner of a legacy row as a snapshot-shaped struct, ratios included."""
    def c(s):
        return F.col(f"{prefix}{s}")

    w, l, d = [F.coalesce(c(s), F.lit(0)) for s in ("Wins", "Losses", "Draws")]
    total = w + l + d
    ko = c("WinsByKO") + c("WinsByTKODoctorStoppage")
    fields = {s: c(s) for s in PROFILE_STEMS}
    fields.update({
        "Fighter": c("Fighter"), "WeightClass": F.col("WeightClass"), "WeightGroup": weight_group_expr(),
        "TotalFights": total.cast("int"), "WinRatio": w / nz(total), "FinishRate": (ko + c("WinsBySubmission")) / nz(w),
        "KOPerFight": ko / nz(total), "SubPerFight": c("WinsBySubmission") / nz(total),
        "HeightReachRatio": F.try_divide(c("HeightCms").cast("double"), c("ReachCms").cast("double")),
    })
    return F.struct(*[v.alias(k) for k, v in fields.items()])


def labelled_bouts(legacy: DataFrame) -> DataFrame:
    """Decided non-catch-weight legacy bouts as (bout_key, label, red_snap,
    blue_snap, odds, five-round flag), ready for ``matchup_features``.

    Each corner's figures are the export's own as of the bout, so a model
    trained on these rows sees what a matchup request will supply. label is
    0 for a red win and 1 for a blue win; draws are dropped. bout_key is a
    content hash standing in for the missing bout id.
    """
    decided = drop_catch_weight(legacy).filter(F.col("Winner").isin("Red", "Blue"))
    key = F.sha2(F.concat_ws("|", "Date", "RedFighter", "BlueFighter", "WeightClass"), 256)
    return decided.select(
        key.alias("bout_key"), (F.col("Winner") == "Blue").cast("int").alias("label"),
        parse_legacy_date("Date").alias("Date"),
        corner_profile("Red").alias("red_snap"), corner_profile("Blue").alias("blue_snap"),
        F.col("RedOdds").alias("red_odds"), F.col("BlueOdds").alias("blue_odds"),
        (F.col("NumberOfRounds") == 5).cast("int").alias("is_five_round_fight"))


# --- recency features of the older export -----------------------------------

ACTIVITY_OUT = ("IsDebut", "DaysSinceLastFight", "DaysSinceDebut", "FightsLast365", "FightsLast183",
                "DaysSinceLastWin")


def legacy_activity(legacy: DataFrame, last_fill: int = 180, win_fill: int = 246,
                    spans: tuple[int, int] = (365, 183)) -> DataFrame:
    """Recency features of both corners for every row of the older export.

    Appearances are keyed by trimmed name and ordered by date, then the
    row's RedFighter and BlueFighter. Rows tied in that order (repeats) are
    peers: none of them is prior to another, so they are first collapsed into
    one step per fighter with a count, the history runs over steps, and every
    row takes its step's values.
    """
    rows = legacy.withColumn("_date", parse_legacy_date("Date"))

    def side(p: str) -> F.Column:
        return F.struct(F.trim(F.col(f"{p}Fighter")).alias("_key"), (F.col("Winner") == p).alias("_won"))

    app = rows.select("_date", "RedFighter", "BlueFighter", F.inline(F.array(side("Red"), side("Blue"))))
    steps = (app.groupBy("_key", "_date", "RedFighter", "BlueFighter")
             .agg(F.count(F.lit(1)).alias("_n"), F.max(F.coalesce("_won", F.lit(False))).alias("_won")))
    steps = with_order_keys(steps, "_date", key="_key")
    order = ["_dk", "RedFighter", "BlueFighter"]
    d = F.col("_date")
    steps = prior_aggregates(steps, ["_key"], order, [
        Agg("_n_prior", "sum", F.col("_n")),
        Agg("_prev_date", "max", d),
        Agg("_last_win_date", "max", F.when(F.col("_won"), d)),
    ])
    steps = prior_aggregates(steps, ["_key"], order, [Agg("_first_date", "min", d)], include_current=True)
    steps = recent_counts(steps, ["_key"], date_col="_date", spans=spans, weight=F.col("_n"))
    feats = steps.select(
        "_key", "_date", "RedFighter", "BlueFighter",
        (F.col("_n_prior") == 0).alias("IsDebut"),
        F.when(F.col("_n_prior") == 0, F.lit(last_fill))
         .otherwise(F.coalesce(F.datediff(d, "_prev_date"), F.lit(last_fill))).cast("int").alias("DaysSinceLastFight"),
        F.datediff(d, "_first_date").cast("int").alias("DaysSinceDebut"),
        F.col(f"fights_last_{spans[0]}").alias("FightsLast365"),
        F.col(f"fights_last_{spans[1]}").alias("FightsLast183"),
        F.coalesce(F.datediff(d, "_last_win_date"), F.lit(win_fill)).cast("int").alias("DaysSinceLastWin"))
    out = rows
    for p in ("Red", "Blue"):
        f = feats.select(F.col("_key").alias(f"_{p}_key"), F.col("_date").alias(f"_{p}_date"),
                         F.col("RedFighter").alias(f"_{p}_rf"), F.col("BlueFighter").alias(f"_{p}_bf"),
                         *[F.col(c).alias(f"{p}{c}") for c in ACTIVITY_OUT])
        cond = ((F.trim(F.col(f"{p}Fighter")) == F.col(f"_{p}_key"))
                & F.col("_date").eqNullSafe(F.col(f"_{p}_date"))
                & (F.col("RedFighter") == F.col(f"_{p}_rf")) & (F.col("BlueFighter") == F.col(f"_{p}_bf")))
        out = out.join(f, cond, "left").drop(f"_{p}_key", f"_{p}_date", f"_{p}_rf", f"_{p}_bf")
    return out.select(F.col("_date").alias("Date"), "RedFighter", "BlueFighter",
                      *[f"{p}{c}" for p in ("Red", "Blue") for c in ACTIVITY_OUT])
