"""Audits of the scraped tables, profile normalization and row quarantine.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; the SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cornerstat.functions.exprs import parse_birth_date, parse_event_date
from cornerstat.operators import audit as A
from cornerstat.operators.bouts import CORNERS, STAT_CATEGORIES, distinct_by
from cornerstat.operators.profiles import normalize_profiles
from cornerstat.session import fresh_dir
from cornerstat.sources.tables import read_table, write_table

AUDITED_VOCABULARIES = ["method", "division", "referee"]


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of bout_details that has any nulls."""
    return A.null_profile(read_table(spark, root, "bout_details"))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and exact repeats of bout_details and bout_results.

    Rows equal in fight_id are stored copies in both tables, so the key
    stands for the full row.
    """
    return (A.duplicate_count(read_table(spark, root, "bout_details"), "bout_details", ["fight_id"])
            .unionByName(A.duplicate_count(read_table(spark, root, "bout_results"), "bout_results",
                                           ["fight_id"])))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of method, division and referee with their frequency."""
    details = read_table(spark, root, "bout_details").dropDuplicates(["fight_id"])
    return A.value_counts(details, AUDITED_VOCABULARIES)


def normalize_fighter_measures(spark: SparkSession, root: str) -> DataFrame:
    """Typed fighter profiles: record counts, metric measures, stance, birth date."""
    return normalize_profiles(read_table(spark, root, "fighter_profiles"))


def quarantine_bout_details(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Stored bout rows failing a consistency check, with the sorted reasons.

    Writes the passing rows to ``clean`` and the failing ones to ``quarantined``
    below ``out_path``, or below a new folder of the shared one.
    """
    out_path = out_path or fresh_dir(spark, "checked-bouts")
    clean, bad = A.quarantine(read_table(spark, root, "bout_details"))
    write_table(clean, f"{out_path}/clean", overwrite=False)
    write_table(bad, f"{out_path}/quarantined", overwrite=False)
    return spark.read.schema(bad.schema).parquet(f"{out_path}/quarantined").select("fight_id", "reasons")


def date_quality(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Stores bout results and fighter profiles with typed dates; how many dates were missing or unreadable.

    The tables go below ``out_path``, or below a new folder of the shared one.
    """
    out_path = out_path or fresh_dir(spark, "typed-dates")
    own, report = spark.newSession(), []
    for table, key, column, parsed in (("bout_results", "fight_id", "date", parse_event_date("date")),
                                       ("fighter_profiles", "id", "dob", parse_birth_date("dob"))):
        typed, seen = A.typed_dates(distinct_by(read_table(own, root, table), key), {column: parsed})
        write_table(typed, f"{out_path}/{table}", overwrite=False)
        counts = seen.get
        report.append((table, column, counts["rows"], counts[f"{column}_missing"], counts[f"{column}_unreadable"]))
    return spark.createDataFrame(
        report, "table_name string, column string, rows long, missing long, unreadable long")


def write_quarantine(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> dict:
    """Write passing rows as the clean bout_details and failing rows with reasons.

    Both outputs come from one cached check pass; returns the row counts.
    """
    checked = A.with_reasons(read_table(spark, root, "bout_details")).persist()
    try:
        clean = checked.filter("size(reasons) = 0").drop("reasons")
        bad = checked.filter("size(reasons) > 0")
        write_table(clean, clean_path, overwrite=False)
        write_table(bad, quarantine_path, overwrite=False)
        written = spark.read.parquet(clean_path).count(), spark.read.parquet(quarantine_path).count()
    finally:
        checked.unpersist()
    return {"clean": written[0], "quarantined": written[1]}


# --- SQL statements of the same results --------------------------------------

NULL_PROFILE_SQL = """
SELECT "column", null_count FROM (
  UNPIVOT (SELECT COUNT_IF(COLUMNS(*) IS NULL) FROM bout_details)
  ON COLUMNS(*) INTO NAME "column" VALUE null_count)
WHERE null_count > 0
"""

DUPLICATE_COUNT_SQL = """
SELECT 'bout_details' AS table_name, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bout_details)) AS duplicates
FROM bout_details
UNION ALL
SELECT 'bout_results', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bout_results))
FROM bout_results
"""

DATE_QUALITY_SQL = """
WITH dates AS (
  SELECT 'bout_results' AS table_name, 'date' AS "column", trim(date) AS text,
         coalesce(try_strptime(date, '%B %d, %Y'), try_strptime(date, '%b %d, %Y')) AS parsed
  FROM (SELECT DISTINCT * FROM bout_results)
  UNION ALL
  SELECT 'fighter_profiles', 'dob', trim(dob), try_strptime(dob, '%b %d, %Y')
  FROM (SELECT DISTINCT * FROM fighter_profiles))
SELECT table_name, "column", count(*) AS rows, count_if(coalesce(text IN ('', '--'), TRUE)) AS missing,
       count_if(text NOT IN ('', '--') AND parsed IS NULL) AS unreadable
FROM dates GROUP BY ALL
"""

VALUE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bout_details)
SELECT 'method' AS "column", method AS value, COUNT(*) AS n FROM d GROUP BY method
UNION ALL SELECT 'division', division, COUNT(*) FROM d GROUP BY division
UNION ALL SELECT 'referee', referee, COUNT(*) FROM d GROUP BY referee
"""

NORMALIZE_FIGHTER_MEASURES_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM fighter_profiles),
r AS (SELECT *, string_split(record, '-') AS parts FROM p)
SELECT id, trim(name) AS name, CASE WHEN trim(nick_name) <> '' THEN nick_name END AS nick_name,
  TRY_CAST(string_split(trim(parts[1]), ' ')[1] AS INT) AS wins,
  TRY_CAST(string_split(trim(parts[2]), ' ')[1] AS INT) AS losses,
  TRY_CAST(string_split(trim(parts[3]), ' ')[1] AS INT) AS draws,
  round((TRY_CAST(regexp_extract(height, '^\s*(\d+)''\s*(\d+)"\s*$', 1) AS DOUBLE) * 12
        + TRY_CAST(regexp_extract(height, '^\s*(\d+)''\s*(\d+)"\s*$', 2) AS DOUBLE)) * 2.54, 2) AS height,
  round(TRY_CAST(regexp_extract(weight, '^\s*(\d+(?:\.\d+)?)\s*lbs', 1) AS DOUBLE) * 0.45359237, 2) AS weight,
  round(TRY_CAST(regexp_extract(reach, '^\s*(\d+(?:\.\d+)?)"\s*$', 1) AS DOUBLE) * 2.54, 2) AS reach,
  CASE WHEN trim(stance) IN ('', '--') THEN NULL ELSE stance END AS stance,
  TRY_CAST(TRY_STRPTIME(trim(dob), '%b %d, %Y') AS DATE) AS dob,
  splm, str_acc, sapm, str_def, td_avg, td_avg_acc, td_def, sub_avg
FROM r
"""

_LANDED_ABOVE = " OR ".join(f"COALESCE({c}_{k}_landed > {c}_{k}_atmpted, FALSE)"
                            for c in CORNERS for k in STAT_CATEGORIES)

QUARANTINE_BOUT_DETAILS_SQL = f"""
WITH c AS (
  SELECT fight_id, list_sort(list_filter([
    CASE WHEN COALESCE(r_id = b_id, FALSE) THEN 'same_fighter' END,
    CASE WHEN COALESCE(match_time_sec < 0 OR match_time_sec > 300, FALSE) THEN 'time_range' END,
    CASE WHEN COALESCE(finish_round < 1, FALSE) OR COALESCE(finish_round > total_rounds, FALSE)
         THEN 'round_range' END,
    CASE WHEN {_LANDED_ABOVE} THEN 'landed_above_attempted' END], lambda x: x IS NOT NULL)) AS reasons
  FROM bout_details)
SELECT fight_id, reasons FROM c WHERE len(reasons) > 0
"""
