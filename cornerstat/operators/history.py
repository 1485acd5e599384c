"""Point-in-time history of each fighter, computed without looking ahead.

Every feature is an aggregate over a fighter's *earlier* appearances in a
fixed order (date, nulls last, then a tie-break). A plain window partitioned
by fighter would put every bout of a very active fighter into one task; one
fighter may hold a large share of all rows. So the prior aggregates here are
computed in two levels:

1. inside ``(fighter, chunk)`` partitions, a running window gives the
   in-chunk part. A chunk is a run of whole days holding about
   ``chunk_rows`` of the fighter's rows (from per-(fighter, day) counts), so
   no task holds more than that beyond one day of one fighter; without a key
   it is a fixed span of days (``chunk_days``);
2. a grouped aggregate per ``(fighter, chunk)`` (partially aggregated before
   its shuffle) gives chunk totals, and a window over that small table gives
   the carry-in from all earlier chunks, which is joined back.

Sums, counts, minima and maxima combine exactly across the two levels, so the
result equals the single-window definition. Day-range counts (bouts in the
last 365 days) run their range window over one row per (fighter, day), a
table bounded by the calendar, and join the counts back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cornerstat.session import stored

# Rows with a null date sort after every dated row.
NULL_DATE_KEY = 100_000_000
DEFAULT_CHUNK_DAYS = 365
DEFAULT_CHUNK_ROWS = 1_000_000


@dataclass(frozen=True)
class Agg:
    """One prior aggregate: ``kind`` is 'sum', 'max' or 'min' over ``expr``."""
    name: str
    kind: str
    expr: Column


_AGG_FUNCS = {"sum": F.sum, "max": F.max, "min": F.min}


def with_order_keys(df: DataFrame, date_col: str = "date", chunk_days: int = DEFAULT_CHUNK_DAYS,
                    key: str | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``_dk`` (day number, nulls last) and ``_chunk``.

    With ``key``, a chunk is a run of the key's days: the chunk of a day is
    the key's row count on earlier days divided by ``chunk_rows``. The counts
    come from a grouped count per (key, day), partially aggregated before its
    shuffle, and a window over each key's distinct days (bounded by the
    calendar, not by the rows). Without ``key`` a chunk is ``chunk_days``.
    """
    dk = F.coalesce(F.unix_date(F.col(date_col)), F.lit(NULL_DATE_KEY))
    out = df.withColumn("_dk", dk)
    if key is None:
        return out.withColumn("_chunk", F.floor(F.col("_dk") / F.lit(chunk_days)).cast("long"))
    earlier = Window.partitionBy(key).orderBy("_dk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (out.groupBy(key, "_dk").agg(F.count(F.lit(1)).alias("_day_rows"))
              .select(key, "_dk", F.floor(F.coalesce(F.sum("_day_rows").over(earlier), F.lit(0))
                                          / F.lit(chunk_rows)).cast("long").alias("_no")))
    # Only keys with more than chunk_rows rows have a chunk after the first, so the starts of
    # those are few and go to every task: the rows themselves are not shuffled for their chunk.
    starts = (chunks.where("_no > 0").groupBy(key, "_no").agg(F.min("_dk").alias("_from"))
              .groupBy(key).agg(F.collect_list(F.struct("_from", "_no")).alias("_starts")))
    begun = F.transform(F.filter("_starts", lambda s: s["_from"] <= F.col("_dk")), lambda s: s["_no"])
    # A null key matches no start; all its rows then share chunk 0.
    return (out.join(F.broadcast(starts), key, "left")
            .withColumn("_chunk", F.coalesce(F.array_max(begun), F.lit(0).cast("long"))).drop("_starts"))


def in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` stored in ranges of about equal size, with the range as ``_chunk``, for ``prior_aggregates`` in this order."""
    ranges = df.repartitionByRange(*order).withColumn("_chunk", F.spark_partition_id())
    return stored(ranges, "ranges")


def prior_aggregates(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
                     include_current: bool = False, chunk: str = "_chunk") -> DataFrame:
    """Add one column per ``Agg``: its value over the rows of the same ``keys``
    that come strictly before this row in ``order`` (or up to and including it
    with ``include_current``). ``chunk`` must be non-decreasing in ``order``.

    A sum over no rows is 0; a min or max over no rows is null.
    """
    end = 0 if include_current else -1
    w_local = (Window.partitionBy(*keys, chunk).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    local = df.select("*", *[_AGG_FUNCS[a.kind](a.expr).over(w_local).alias(f"_in_{a.name}") for a in aggs])

    totals = df.groupBy(*keys, chunk).agg(*[_AGG_FUNCS[a.kind](a.expr).alias(f"_t_{a.name}") for a in aggs])
    w_carry = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, chunk, *[
        _AGG_FUNCS[a.kind](F.col(f"_t_{a.name}")).over(w_carry).alias(f"_c_{a.name}") for a in aggs])

    out = local.join(carry, [*keys, chunk], "left")
    combined = {}
    for a in aggs:
        inner, before = F.col(f"_in_{a.name}"), F.col(f"_c_{a.name}")
        if a.kind == "sum":
            combined[a.name] = F.coalesce(inner, F.lit(0)) + F.coalesce(before, F.lit(0))
        elif a.kind == "max":
            combined[a.name] = F.greatest(inner, before)
        else:
            combined[a.name] = F.least(inner, before)
    out = out.withColumns(combined)
    return out.drop(*[f"_in_{a.name}" for a in aggs], *[f"_c_{a.name}" for a in aggs])


def _indicator(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


APPEARANCE_ORDER = ["_dk", "fight_id", "corner"]


def prior_record(app: DataFrame, key: str = "fighter_id", order: list[str] = APPEARANCE_ORDER) -> DataFrame:
    """wins, losses, draws, total_fights before each appearance (0 at debut)."""
    return prior_aggregates(app, [key], order, record_aggs())


def record_aggs() -> list[Agg]:
    """Prior sums behind ``prior_record``."""
    r = F.col("result")
    return [
        Agg("wins", "sum", _indicator(r == "win")),
        Agg("losses", "sum", _indicator(r == "loss")),
        Agg("draws", "sum", _indicator(r == "draw")),
        Agg("total_fights", "sum", F.lit(1).cast("long")),
    ]


def prior_streaks(app: DataFrame, key: str = "fighter_id", order: list[str] = APPEARANCE_ORDER) -> DataFrame:
    """Current and longest win and losing streaks going into each appearance.

    A draw is neither a win nor a loss, so it ends both streaks. Each chunk is
    summed up by its length, the place of the first and last appearance that
    ended a streak, and its longest streak. From these, the streak that reaches
    into a chunk and the longest one before it follow for all chunks at once, so
    a single pass over the appearances is enough.
    """
    place = Window.partitionBy(key, "_chunk").orderBy(*order)
    before, earlier = place.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(key).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    kinds = {"win": "win", "lose": "loss"}
    zero = F.lit(0)
    rows = app.withColumn("_g", F.row_number().over(place))
    ends = {k: F.when(F.col("result") != result, F.col("_g")) for k, result in kinds.items()}
    rows = rows.withColumns({f"_first_{k}": F.min(e).over(before) for k, e in ends.items()}
                            | {f"_last_{k}": F.max(e).over(before) for k, e in ends.items()})
    rows = rows.withColumns({f"_run_{k}": F.when(F.col("result") == result, F.col("_g") - F.coalesce(f"_last_{k}", zero))
                             for k, result in kinds.items()})
    chunks = rows.groupBy(key, "_chunk").agg(F.count("_g").alias("_n"), *[
        f(x).alias(f"{name}_{k}") for k, e in ends.items() for name, f, x in (
            ("first", F.min, e), ("last", F.max, e), ("best", F.max, F.col(f"_run_{k}")))])
    chunks = chunks.withColumn("_from", F.coalesce(F.sum("_n").over(earlier), zero))
    chunks = chunks.withColumns({f"_in_{k}": F.col("_from") - F.coalesce(
        F.max(F.col("_from") + F.col(f"last_{k}")).over(earlier), zero) for k in kinds})
    # A chunk's first streak goes on from the one that reaches into it.
    joined = {k: F.col(f"_in_{k}") + F.coalesce(F.col(f"first_{k}") - 1, F.col("_n")) for k in kinds}
    carried = chunks.select(key, "_chunk", *[f"_in_{k}" for k in kinds], *[
        F.max(F.greatest(f"best_{k}", joined[k])).over(earlier).alias(f"_best_{k}") for k in kinds])
    out = rows.withColumns({f"_run_{k}": F.max(f"_run_{k}").over(before) for k in kinds}).join(carried, [key, "_chunk"], "left")
    streaks = {}
    for k in kinds:
        reach, first, last = F.coalesce(f"_in_{k}", zero), F.col(f"_first_{k}"), F.col(f"_last_{k}")
        streaks[f"current_{k}_streak"] = (F.col("_g") - 1 + F.when(last.isNull(), reach).otherwise(-last)).cast("long")
        streaks[f"longest_{k}_streak"] = F.greatest(
            zero, f"_best_{k}", f"_run_{k}", reach + F.coalesce(first, F.col("_g")) - 1).cast("long")
    return out.select(*app.columns, *[v.alias(name) for name, v in streaks.items()])


METHOD_GROUPS = {
    "ko": ("KO/TKO", "TKO - Doctor's Stoppage"),
    "sub": ("Submission",),
    "dec": ("Decision - Unanimous", "Decision - Split", "Decision - Majority"),
}


def prior_method_record(app: DataFrame, key: str = "fighter_id", order: list[str] = APPEARANCE_ORDER,
                        groups: dict = METHOD_GROUPS) -> DataFrame:
    """wins_by_<group> and losses_by_<group> before each appearance."""
    return prior_aggregates(app, [key], order, method_aggs(groups))


def method_aggs(groups: dict = None) -> list[Agg]:
    """Prior sums behind ``wins_by_<group>`` and ``losses_by_<group>``."""
    r, m = F.col("result"), F.col("method")
    aggs = []
    for outcome, word in (("win", "wins"), ("loss", "losses")):
        for g, methods in (METHOD_GROUPS if groups is None else groups).items():
            aggs.append(Agg(f"{word}_by_{g}", "sum", _indicator((r == outcome) & m.isin(*methods))))
    return aggs


def _value_sums(columns: list[str]) -> list[Agg]:
    aggs = []
    for c in columns:
        aggs.append(Agg(f"_s_{c}", "sum", F.col(c).cast("double")))
        aggs.append(Agg(f"_n_{c}", "sum", F.col(c).isNotNull().cast("long")))
    return aggs


def _career_from_sums(out: DataFrame, columns: list[str], suffix: str = "_career") -> DataFrame:
    return out.withColumns({
        f"{c}{suffix}": F.when(F.col(f"_n_{c}") > 0, F.col(f"_s_{c}") / F.col(f"_n_{c}")).otherwise(F.lit(0.0))
        for c in columns})


def _drop_sums(out: DataFrame, columns: list[str]) -> DataFrame:
    return out.drop(*[f"_s_{c}" for c in columns], *[f"_n_{c}" for c in columns])


def career_means(app: DataFrame, columns: list[str], key: str = "fighter_id",
                 order: list[str] = APPEARANCE_ORDER, suffix: str = "_career") -> DataFrame:
    """Mean of the non-null earlier values of each column, 0 when there are none."""
    out = prior_aggregates(app, [key], order, _value_sums(columns))
    return _drop_sums(_career_from_sums(out, columns, suffix), columns)


def prior_form(app: DataFrame, columns: list[str], key: str = "fighter_id", order: list[str] = APPEARANCE_ORDER,
               groups: dict | None = None, others: list[Agg] = ()) -> DataFrame:
    """``prior_method_record`` and ``career_means`` together, with any ``others``.

    All rest on prior sums in the same order, so one two-level pass gives them.
    """
    pri = prior_aggregates(app, [key], order, [*others, *method_aggs(groups), *_value_sums(columns)])
    return _drop_sums(_career_from_sums(pri, columns), columns)


def activity(app: DataFrame, key: str = "fighter_id", order: list[str] = APPEARANCE_ORDER,
             date_col: str = "date", won: Column | None = None, last_fill: int = 180,
             win_fill: int = 246) -> DataFrame:
    """Recency of each appearance from prior ones:

    - ``is_debut``: no earlier appearance;
    - ``days_since_last``: days since the previous appearance; ``last_fill``
      at a debut or when a date is null (the previous appearance is the latest
      earlier date, because dates sort first and nulls last);
    - ``days_since_debut``: days since the earliest date up to this one, null
      when this date is null;
    - ``days_since_last_win``: days since the latest earlier win, ``win_fill``
      when there is none or a date is null.
    """
    won = F.col("result") == "win" if won is None else won
    d = F.col(date_col)
    out = prior_aggregates(app, [key], order, [
        Agg("_n_prior", "sum", F.lit(1).cast("long")),
        Agg("_prev_date", "max", d),
        Agg("_last_win_date", "max", F.when(won, d)),
    ])
    out = prior_aggregates(out, [key], order, [Agg("_first_date", "min", d)], include_current=True)
    return (out.withColumn("is_debut", F.col("_n_prior") == 0)
            .withColumn("days_since_last", F.when(F.col("is_debut"), F.lit(last_fill))
                        .otherwise(F.coalesce(F.datediff(d, F.col("_prev_date")), F.lit(last_fill))))
            .withColumn("days_since_debut", F.datediff(d, F.col("_first_date")))
            .withColumn("days_since_last_win",
                        F.coalesce(F.datediff(d, F.col("_last_win_date")), F.lit(win_fill)))
            .drop("_n_prior", "_prev_date", "_last_win_date", "_first_date"))


def recent_counts(app: DataFrame, keys: list[str], date_col: str = "date", spans: tuple[int, ...] = (365, 183),
                  weight: Column | None = None) -> DataFrame:
    """``fights_last_<n>``: earlier appearances 1..n days before this date.

    Same-day and later rows never count; a null date gives 0 and is never
    counted. Rows are first summed per (key, day), partially before the
    shuffle. The range window then runs over those day rows, whose number
    per key is bounded by the calendar rather than by the key's rows, and the
    counts are joined back by (key, day). ``weight`` counts a row more than
    once (a pre-grouped row of copies).
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    base = app.withColumn("_day", F.unix_date(F.col(date_col)))
    per_day = base.filter(F.col("_day").isNotNull()).groupBy(*keys, "_day").agg(F.sum(w).alias("_w"))
    win = Window.partitionBy(*keys).orderBy("_day")
    names = [f"fights_last_{n}" for n in spans]
    counts = per_day.select(*keys, "_day", *[
        F.sum("_w").over(win.rangeBetween(-n, -1)).cast("long").alias(name) for n, name in zip(spans, names)])
    out = base.join(counts, [*keys, "_day"], "left")
    return (out.withColumns({name: F.coalesce(F.col(name), F.lit(0).cast("long")) for name in names})
            .select(*app.columns, *names))


def yearly_last(app: DataFrame, key: str = "fighter_id", date_col: str = "date",
                tie: list[str] = ("fight_id", "corner")) -> DataFrame:
    """The latest dated appearance per fighter and calendar year (ties to the
    greater ``tie`` values). A grouped max of a struct, so each group is
    reduced partially before the shuffle."""
    ordered = F.struct(F.col(date_col).alias("date"), *[F.col(t) for t in tie])
    return (app.filter(F.col(date_col).isNotNull())
            .groupBy(key, F.year(date_col).alias("year"))
            .agg(F.max(ordered).alias("_last"))
            .select(key, "year", *[F.col(f"_last.{t}").alias(t) for t in tie], F.col("_last.date").alias(date_col)))


def appearance_counts(app: DataFrame, key: str = "fighter_id", min_bouts: int = 4,
                      name: str = "n_bouts") -> DataFrame:
    """Fighters with at least ``min_bouts`` appearances over the whole table.
    This looks ahead on purpose: it selects a roster, not a feature."""
    return app.groupBy(key).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) >= min_bouts)
