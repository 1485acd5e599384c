from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cornerstat.sources.tables import import_csv

SCHEMA = StructType([StructField("id", StringType()), StructField("name", StringType()), StructField("rounds", IntegerType()),
                     StructField("note", StringType())])


def test_csv_import_keeps_every_record(spark, tmp_path):
    # Made-up records; five of them are deliberately broken.
    (tmp_path / "one.csv").write_text('id,name,rounds,note\n1," Ann, ""Ace"" ",3,"two\nlines"\n2,Bo,n/a,\n3,"Cy, D",3\n4,Ed,5,x,"y,z"\n5,,,""\n')
    (tmp_path / "two.csv").write_text('id,name,rounds,note\n6\n7,Fay,99999999999,ok\n8,"  ",0," "\n')
    got = {r.id: tuple(r)[1:] for r in import_csv(spark, f"{tmp_path}/*.csv", SCHEMA, "id", f"{tmp_path}/rejects").collect()}
    broken = lambda reason: (None, None, None, reason)
    assert got == {
        "1": (' Ann, "Ace" ', 3, "two\nlines", None), "2": broken("bad_value"), "3": broken("too_few_fields"),
        "4": broken("too_many_fields"), "5": (None, None, None, None), "6": broken("too_few_fields"), "7": broken("bad_value"),
        "8": ("  ", 0, " ", None)}
    rejects = {r.id: (r.record, r.reason) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()}
    assert rejects["3"] == ('3,"Cy, D",3', "too_few_fields") and set(rejects) == {"2", "3", "4", "6", "7"}
