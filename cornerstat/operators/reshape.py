"""Wide bouts to long appearances and back, and the older flat layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerstat.functions.exprs import strip_ws
from cornerstat.operators.bouts import CORNERS

# Weight classes of the older flat layout, written as it writes them.
LEGACY_WEIGHT_CLASSES = (
    "Flyweight", "Bantamweight", "Featherweight", "Lightweight", "Welterweight",
    "Middleweight", "Light Heavyweight", "Heavyweight", "Women's Strawweight",
    "Women's Flyweight", "Women's Bantamweight", "Women's Featherweight", "Catch Weight",
)

#: The detailed statistics of a corner that recent form averages, beside the per-bout rates.
DETAILED_STATS = (
    "sig_str_landed", "sig_str_atmpted", "total_str_landed", "total_str_atmpted", "total_str_acc",
    "td_landed", "td_atmpted", "sub_att", "ctrl",
    *[f"{part}_{x}" for part in ("head", "body", "leg", "dist", "clinch", "ground") for x in ("landed", "atmpted", "acc")],
    *[f"landed_{part}_per" for part in ("head", "body", "leg", "dist", "clinch", "ground")],
)

CORNER_NAMES = {"r": "red", "b": "blue"}

# Per-corner statistics carried onto an appearance.
APPEARANCE_STATS = ("kd", "sig_str_landed", "sig_str_atmpted", "td_landed", "td_atmpted", "sub_att", "ctrl")


def result_expr(own_label: int) -> F.Column:
    other = 1 - own_label
    return (F.when(F.col("label") == own_label, F.lit("win"))
            .when(F.col("label") == other, F.lit("loss"))
            .when(F.col("label") == 2, F.lit("draw"))
            .otherwise(F.lit("no_contest")))


def to_appearances(bouts: DataFrame, stems: tuple[str, ...] = APPEARANCE_STATS,
                   shared: tuple[str, ...] = ("method", "division", "title_fight", "match_time_sec")) -> DataFrame:
    """Two rows per labelled bout, one per corner, in a single scan.

    Each row has fight_id, corner ('red' / 'blue'), fighter_id, fighter_name
    (without white space at its ends), opponent_id, date, year, result ('win', 'loss', 'draw',
    'no_contest'), the shared bout columns and the corner's own ``stems``
    without their prefix. Built with ``inline(array(struct, struct))`` rather
    than a union, so the input is read once.
    """
    def side(c: str, o: str, own_label: int) -> F.Column:
        fields = [F.lit(CORNER_NAMES[c]).alias("corner"),
                  F.col(f"{c}_id").alias("fighter_id"),
                  strip_ws(f"{c}_name").alias("fighter_name"),
                  F.col(f"{o}_id").alias("opponent_id"),
                  result_expr(own_label).alias("result")]
        fields += [F.col(f"{c}_{s}").alias(s) for s in stems]
        return F.struct(*fields)

    keep = ["fight_id", "date", "label", *shared]
    return (bouts.select(*keep, F.inline(F.array(side("r", "b", 0), side("b", "r", 1))))
            .withColumn("year", F.year("date")))


def to_bouts(app: DataFrame, columns: list[str], key: str = "fight_id") -> DataFrame:
    """Put per-appearance columns back on the bout as ``r_<col>`` / ``b_<col>``.

    Each bout has one appearance per corner. Its columns travel as one struct,
    so a bout's two rows are shuffled as they are, however many columns there are.
    """
    values = app.select(key, "corner", F.struct(*columns).alias("_values")).repartition(key)
    sides = values.groupBy(key).agg(*[
        F.max(F.when(F.col("corner") == name, F.col("_values"))).alias(p) for p, name in CORNER_NAMES.items()])
    return sides.select(key, *[F.col(f"{p}.{c}").alias(f"{p}_{c}") for p in CORNER_NAMES for c in columns])


def participant_ids(details: DataFrame) -> DataFrame:
    """Distinct fighter ids over both corners, from a single scan."""
    return (details.select(F.explode(F.array("r_id", "b_id")).alias("fighter_id"))
            .distinct())


def to_legacy_layout(bouts: DataFrame) -> DataFrame:
    """Bouts in the older flat layout: Date, RedFighter, BlueFighter, Winner,
    WeightClass, Gender, TitleBout, NumberOfRounds."""
    division = F.lower(F.trim(F.col("division")))
    cls = F.lit(None).cast("string")
    for name in reversed(LEGACY_WEIGHT_CLASSES):
        cls = F.when(division == name.lower(), F.lit(name)).otherwise(cls)
    return bouts.select(
        "fight_id",
        F.col("date").alias("Date"),
        F.trim("r_name").alias("RedFighter"),
        F.trim("b_name").alias("BlueFighter"),
        F.element_at(F.array(F.lit("Red"), F.lit("Blue"), F.lit("Draw"), F.lit(None).cast("string")),
                     F.col("label") + 1).alias("Winner"),
        cls.alias("WeightClass"),
        F.when(F.col("division").isNull(), F.lit(None).cast("string"))
         .when(F.lower(F.col("division")).startswith("women's"), F.lit("FEMALE"))
         .otherwise(F.lit("MALE")).alias("Gender"),
        (F.col("title_fight") == 1).alias("TitleBout"),
        F.col("total_rounds").alias("NumberOfRounds"),
    )


__all__ = ["CORNERS", "to_appearances", "to_bouts", "participant_ids", "to_legacy_layout"]
