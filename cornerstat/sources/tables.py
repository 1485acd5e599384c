"""Reading and writing stored tables.

Tables live as one Parquet file (or folder) per name under a root path; CSV
exports are read with declared types, and their broken records are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cornerstat.session import fresh_dir, stored

TABLE_NAMES = (
    "bout_details", "bout_results", "fighter_profiles", "crawl_pages",
    "legacy_bouts", "matchup_requests", "custom_profiles", "model_scores",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one named table from a root folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


_TEXT = "_record"


def import_csv(spark: SparkSession, path: str, schema: StructType, key: str, rejects_path: str | None = None) -> DataFrame:
    """Every record of a headed CSV export, with declared types and a ``reason`` for broken ones.

    Reasons are ``bad_value``, ``too_few_fields`` and ``too_many_fields``; such
    rows keep only their ``key``. Their full text and reason are stored at
    ``rejects_path``, or in a new folder of the shared one. Quotes inside a text
    are doubled, and a quoted text may hold commas, quotes and line breaks. White
    space stays as it is; an empty text is null. A file is read by one task, since
    only its start shows which line breaks are quoted, so large exports should be folders of files.
    """
    full = StructType([*schema.fields, StructField(_TEXT, StringType())])
    read = spark.read.schema(full).options(
        header=True, multiLine=True, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=_TEXT)
    # Stored whole: a read of fewer columns would no longer notice missing or extra fields.
    rows = stored(read.csv(path), "csv-records")
    outside_quotes = F.regexp_replace(_TEXT, r'"(?:[^"]|"")*"', "")
    fields = F.length(F.regexp_replace(outside_quotes, "[^,]", "")) + 1
    reason = F.when(F.col(_TEXT).isNull(), F.lit(None)).when(fields < len(schema), "too_few_fields").when(
        fields > len(schema), "too_many_fields").otherwise("bad_value")
    marked = rows.withColumn("reason", reason)
    marked.where("reason IS NOT NULL").select(key, F.col(_TEXT).alias("record"), "reason").write.parquet(
        rejects_path or fresh_dir(spark, "csv-rejects"))

    def value(field: StructField):
        own = F.col(f"`{field.name}`")
        sound = own if field.name == key else F.when(F.col("reason").isNull(), own)
        return (F.nullif(sound, F.lit("")) if field.dataType == StringType() else sound).alias(field.name)

    return marked.select(*[value(f) for f in schema.fields], "reason")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = True,
                partition_by: list[str] | None = None) -> None:
    """Write a stage; without ``overwrite`` an existing target is an error."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
