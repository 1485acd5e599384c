"""Data-quality audits of scraped tables: nulls, repeats, vocabularies and
row-level consistency checks.

Each audit is one scan with map-side partial aggregation, so its shuffle
carries one small row per task (or per distinct value), never the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cornerstat.functions.exprs import blank_to_null, strip_ws
from cornerstat.operators.bouts import CORNERS, STAT_CATEGORIES


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column with at least one null: (column, null_count).

    All counts come from a single aggregation pass; the one-row result is
    then unpivoted, so the cost is one scan whatever the column count.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("null_count")) for c in df.columns
    ])).alias("kv")).select("kv.column", "kv.null_count")
    return long.filter(F.col("null_count") > 0)


def duplicate_count(df: DataFrame, table_name: str, key: list[str] | None = None) -> DataFrame:
    """(table_name, rows, duplicates): stored rows and rows repeating an earlier one.

    ``key`` names columns whose equality implies full-row equality (a stored
    copy); counting distinct keys is then the same as counting distinct rows
    and shuffles only the key. Without a key every column is compared, nulls
    equal to nulls.
    """
    cols = key or df.columns
    # A struct is never null and compares its null fields as equal, so counting
    # distinct structs counts distinct rows with nulls equal to nulls.
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("d"))
            .select(F.lit(table_name).alias("table_name"), "rows",
                    (F.col("rows") - F.col("d")).alias("duplicates")))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, n) for every distinct value of each column, null included.

    Each row is exploded into one (column, value) pair per audited column and
    counted in one aggregation, so the audit is a single scan and shuffle of
    distinct values with partial counts.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ]))
    return (df.select(pairs.alias("kv")).select("kv.column", "kv.value")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))


def typed_dates(df: DataFrame, dates: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` with the text columns in ``dates`` parsed by the given expressions, and counts of what couldn't be read.

    The counts are taken while ``df`` is written or collected, without another
    pass: ``rows`` and, per column, ``<column>_missing`` (null, blank or '--')
    and ``<column>_unreadable`` (a text that isn't a date).

    Give ``df`` a session of its own (``spark.newSession()``): once a session
    has observed a table, Spark fails to send tree models fitted in it to executors.
    """
    counts = [F.count(F.lit(1)).alias("rows")]
    for name, parsed in dates.items():
        text = blank_to_null(strip_ws(name))
        missing = F.coalesce(text == "--", F.lit(True))
        counts += [F.count_if(missing).alias(f"{name}_missing"),
                   F.count_if(~missing & parsed.isNull()).alias(f"{name}_unreadable")]
    seen = Observation()
    return df.observe(seen, *counts).withColumns(dates), seen


# Names of the row checks, as reported in ``reasons``.
CHECK_NAMES = ("same_fighter", "time_range", "round_range", "landed_above_attempted")


def bout_checks(df: DataFrame) -> dict:
    """Each check as a boolean column that is true only when the row fails.

    A null input never fails a check.
    """
    landed_above = F.lit(False)
    for c in CORNERS:
        for cat in STAT_CATEGORIES:
            landed_above = landed_above | F.coalesce(
                F.col(f"{c}_{cat}_landed") > F.col(f"{c}_{cat}_atmpted"), F.lit(False))
    return {
        "same_fighter": F.coalesce(F.col("r_id") == F.col("b_id"), F.lit(False)),
        "time_range": F.coalesce((F.col("match_time_sec") < 0) | (F.col("match_time_sec") > 300),
                                 F.lit(False)),
        "round_range": F.coalesce(F.col("finish_round") < 1, F.lit(False))
        | F.coalesce(F.col("finish_round") > F.col("total_rounds"), F.lit(False)),
        "landed_above_attempted": landed_above,
    }


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted names of the checks the row fails."""
    checks = bout_checks(df)
    failed = F.array(*[F.when(checks[n], F.lit(n)) for n in CHECK_NAMES])
    return df.withColumn("reasons", F.array_sort(F.filter(failed, lambda x: x.isNotNull())))


def quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into (clean, quarantined); quarantined rows carry ``reasons``.

    Both sides come from the same narrow projection of the input, so the
    split adds no shuffle; every stored row lands on exactly one side.
    """
    checked = with_reasons(df)
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    bad = checked.filter(F.size("reasons") > 0)
    return clean, bad
