"""Preparing a labelled table for modelling: split, roles, scaling, encoding.

Fitting always means one aggregation over the train rows that returns one
small row of statistics per feature (a mean, a quantile, a vocabulary);
applying is then a projection over all rows, so preparation never moves
the table through the driver and never shuffles it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cornerstat.operators.history import Agg, in_ranges, prior_aggregates
from cornerstat.session import stored

TRAIN, TEST = "train", "test"
# A split key's leading hex digits pick one of 16**4 bins for exact selection.
BIN_HEX_DIGITS = 4


# --- split -------------------------------------------------------------------

def split_key(key_col: str, seed: int) -> Column:
    """A seeded pseudo-random order key: md5 of '<seed>:<key>' as hex text.

    It depends only on the row's key and the seed, never on partitioning.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))


def test_quota(counts: dict, test_size: float) -> dict:
    """Rows per label for the test part.

    The total is ceil(test_size * n); each label first gets the floor of its
    exact share, and the rows left over go to the labels with the largest
    fractional remainders (then the smaller label). Every label ends within
    one row of its exact proportion.
    """
    n = sum(counts.values())
    total = math.ceil(test_size * n - 1e-9)
    exact = {k: test_size * v if n else 0.0 for k, v in counts.items()}
    quota = {k: min(counts[k], math.floor(e + 1e-9)) for k, e in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))
    for k in order:
        if left <= 0:
            break
        if quota[k] < counts[k]:
            quota[k] += 1
            left -= 1
    return quota


def stratified_split(df: DataFrame, label_col: str = "label", key_col: str = "fight_id",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test'): within each label the rows with the
    smallest seeded keys, up to the label's quota, form the test part.

    Selection is exact and distributed. Label counts and a histogram of key
    bins per label (at most 65,536 bins each, whatever the table size) are
    small grouped aggregates. Rows in bins below a label's cut bin go to test
    outright; only the rows of the single cut bin are ranked, and that bin
    holds about 1/65,536 of the label's rows.
    """
    keyed = (df.withColumn("_key", split_key(key_col, seed))
             .withColumn("_bin", F.substring("_key", 1, BIN_HEX_DIGITS)))
    hist = keyed.groupBy(label_col, "_bin").agg(F.count(F.lit(1)).alias("_n")).collect()
    counts: dict = {}
    bins: dict = {}
    for r in hist:
        counts[r[label_col]] = counts.get(r[label_col], 0) + r["_n"]
        bins.setdefault(r[label_col], []).append((r["_bin"], r["_n"]))
    quota = test_quota(counts, test_size)
    cuts = []
    for label, rows in bins.items():
        need, seen = quota[label], 0
        for b, n in sorted(rows):
            if seen + n >= need:
                cuts.append((label, b, need - seen))
                break
            seen += n
    spark = df.sparkSession
    label_type = df.schema[label_col].dataType
    cut_df = spark.createDataFrame(cuts, T.StructType([
        T.StructField(label_col, label_type), T.StructField("_cut_bin", T.StringType()),
        T.StructField("_cut_take", T.LongType())]))
    # The cut table has one row per label: a broadcast of a proven tiny side.
    joined = keyed.join(F.broadcast(cut_df), label_col, "left")
    ranked = (joined.filter(F.col("_bin") == F.col("_cut_bin"))
              .withColumn("_r", F.row_number().over(Window.partitionBy(label_col).orderBy("_key", key_col)))
              .filter(F.col("_r") <= F.col("_cut_take"))
              .select(key_col, F.lit(True).alias("_take")))
    test = (F.col("_bin") < F.col("_cut_bin")) | F.col("_take").isNotNull()
    return (joined.join(ranked, key_col, "left")
            .select(*df.columns, F.when(test, F.lit(TEST)).otherwise(F.lit(TRAIN)).alias("split")))


# --- roles -------------------------------------------------------------------

CATEGORICAL_TYPES = (T.StringType, T.BooleanType)


def categorical_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, CATEGORICAL_TYPES) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def infer_roles(df: DataFrame, exclude: tuple[str, ...] = ("fight_id", "label", "split")) -> DataFrame:
    """(column, role): 'numeric', or for string/boolean columns 'binary' when
    exactly two distinct non-null values occur, else 'multiclass'.

    Distinct counts are exact, in one aggregation over the categorical
    columns only.
    """
    cats = categorical_columns(df, exclude)
    spark = df.sparkSession
    distinct = df.agg(*[F.count_distinct(c).alias(c) for c in cats]).first() if cats else {}
    rows = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if f.name in cats:
            rows.append((f.name, "binary" if distinct[f.name] == 2 else "multiclass"))
        else:
            rows.append((f.name, "numeric"))
    return spark.createDataFrame(rows, "column string, role string")


# --- scaling -----------------------------------------------------------------

@dataclass
class Scaler:
    """Fitted per-column centre and scale: x -> (x - centre) / scale.

    ``zero_scale`` is the output for a zero scale: 0.0 ('standard', 'minmax')
    or None to divide by 1 ('robust').
    """
    kind: str
    centre: dict
    scale: dict
    zero_scale: float | None = 0.0
    columns: list = field(default_factory=list)

    def apply(self, df: DataFrame) -> DataFrame:
        out = {}
        for c in self.columns:
            centre, scale = self.centre[c], self.scale[c]
            x = F.col(c).cast("double") - F.lit(centre)
            if scale == 0 or scale is None:
                out[c] = F.lit(0.0) if self.zero_scale is not None else x
            else:
                out[c] = x / F.lit(scale)
        return df.withColumns(out)

    def to_rows(self) -> list[tuple]:
        return [(self.kind, c, float(self.centre[c]), float(self.scale[c])) for c in self.columns]


def _train(df: DataFrame, split_col: str) -> DataFrame:
    return df.filter(F.col(split_col) == TRAIN) if split_col in df.columns else df


def fit_scaler(df: DataFrame, columns: list[str], kind: str = "standard", split_col: str = "split",
               accuracy: int = 10_000) -> Scaler:
    """Fit a scaler on the train rows in one aggregation.

    'standard': mean and population deviation; 'minmax': minimum and range;
    'robust': exact median and interquartile range (linear interpolation);
    'robust_approx': the same from ``percentile_approx`` (rank error at most
    1/accuracy of the row count), for data too large for exact quantiles.
    An unknown kind falls back to 'standard'.
    """
    train = _train(df, split_col)
    if kind == "minmax":
        row = train.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                        *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
        centre = {c: row[f"lo_{c}"] for c in columns}
        scale = {c: row[f"hi_{c}"] - row[f"lo_{c}"] for c in columns}
        return Scaler("minmax", centre, scale, 0.0, list(columns))
    if kind in ("robust", "robust_approx"):
        probs = [0.25, 0.5, 0.75]
        if kind == "robust":
            row = exact_quantiles(train, columns, probs, accuracy=accuracy)
        else:
            row = train.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                              for c in columns]).first()
        centre = {c: row[c][1] for c in columns}
        scale = {c: row[c][2] - row[c][0] for c in columns}
        return Scaler(kind, centre, scale, None, list(columns))
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    return Scaler("standard", {c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns},
                  0.0, list(columns))


# A bracket of at most this many rows is ranked exactly, one bracket per task.
BRACKET_ROWS = 100_000


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000,
                    bracket_rows: int = BRACKET_ROWS) -> dict[str, list]:
    """Exact quantiles of every column with linear interpolation between the
    two nearest ranks (position (n - 1) p over the non-null values).

    Spark's exact ``percentile`` merges every distinct value of a column into
    one task. Here each needed order statistic keeps a value bracket that
    holds it: approximate quantiles of the rows in the bracket propose a
    narrower one, exact counts confirm it (or the proposal is widened), and
    each round cuts the bracket by about ``accuracy`` / 6. The bounds
    themselves are settled by their counts and lie outside the next bracket,
    so a heavily repeated value never has to be ranked. Once a bracket
    holds at most ``bracket_rows`` rows, its rows are ranked in their own
    window partition. Only counts and bracket bounds reach the driver.
    """
    x = {c: F.col(c).cast("double") for c in columns}
    counts = df.agg(*[F.count(x[c]).alias(c) for c in columns]).first()
    stats = []
    for c in columns:
        n = counts[c]
        for p in probs:
            h = (n - 1) * p if n else 0.0
            lo = int(math.floor(h))
            for k in {lo, min(lo + 1, max(n - 1, 0))}:
                stats.append({"col": c, "k": k, "lo": None, "hi": None, "offset": 0, "size": n, "value": None})
    stats = [s for s in stats if s["size"]]

    def inside(s: dict) -> Column:
        cond = x[s["col"]].isNotNull()
        if s["lo"] is not None:
            cond &= x[s["col"]] > F.lit(s["lo"])
        if s["hi"] is not None:
            cond &= x[s["col"]] < F.lit(s["hi"])
        return cond

    width = [3.0] * len(stats)
    while open_ids := [i for i, s in enumerate(stats) if s["value"] is None and s["size"] > bracket_rows]:
        qs = {}
        for i in open_ids:
            s = stats[i]
            q = (s["k"] - s["offset"]) / s["size"]
            qs[i] = [max(0.0, q - width[i] / accuracy), min(1.0, q + width[i] / accuracy)]
        bounds = df.agg(*[F.percentile_approx(F.when(inside(stats[i]), x[stats[i]["col"]]), qs[i], accuracy)
                          .alias(f"_b{i}") for i in open_ids]).first()
        checks = []
        for i in open_ids:
            s, (a, b) = stats[i], bounds[f"_b{i}"]
            v = x[s["col"]]
            checks += [F.count_if(inside(s) & part).alias(f"{name}{i}") for name, part in (
                ("_below_a", v < F.lit(a)), ("_to_a", v <= F.lit(a)), ("_below_b", v < F.lit(b)), ("_to_b", v <= F.lit(b)))]
        got = df.agg(*checks).first()
        for i in open_ids:
            s, (a, b) = stats[i], bounds[f"_b{i}"]
            below_a, to_a, below_b, to_b = (got[f"{name}{i}"] for name in ("_below_a", "_to_a", "_below_b", "_to_b"))
            want = s["k"] - s["offset"]
            if below_a <= want < to_a:
                s["value"] = a
            elif below_b <= want < to_b:
                s["value"] = b
            elif to_a <= want < below_b:
                s.update(lo=a, hi=b, offset=s["offset"] + to_a, size=below_b - to_a)
            else:
                width[i] *= 8

    pending = [i for i, s in enumerate(stats) if s["value"] is None]
    if pending:
        tagged = df.select(*[x[c].alias(c) for c in set(stats[i]["col"] for i in pending)]).select(
            F.explode(F.filter(F.array(*[F.when(inside(stats[i]), F.struct(F.lit(i).alias("s"),
                                                                         F.col(stats[i]["col"]).alias("v")))
                                         for i in pending]), lambda e: e.isNotNull())).alias("e"))
        w = Window.partitionBy("e.s").orderBy("e.v")
        wanted = F.map_from_arrays(F.array(*[F.lit(i) for i in pending]),
                                   F.array(*[F.lit(stats[i]["k"] - stats[i]["offset"] + 1) for i in pending]))
        picked = (tagged.withColumn("_r", F.row_number().over(w))
                  .filter(F.col("_r") == F.element_at(wanted, F.col("e.s")))
                  .select("e.s", "e.v").collect())
        for r in picked:
            stats[r["s"]]["value"] = r["v"]

    found = {(s["col"], s["k"]): s["value"] for s in stats}
    out = {}
    for c in columns:
        n = counts[c]
        if not n:
            out[c] = [None] * len(probs)
            continue
        values = []
        for p in probs:
            h = (n - 1) * p
            lo = int(math.floor(h))
            a, b = found[(c, lo)], found[(c, min(lo + 1, n - 1))]
            values.append(a + (h - lo) * (b - a))
        out[c] = values
    return out


# --- encoding ----------------------------------------------------------------

# Larger vocabularies get no column per level, since their levels would travel
# to the driver; ``one_hot_vectors`` encodes them.
MAX_LEVELS = 10_000


def fit_vocabulary(df: DataFrame, column: str, split_col: str = "split") -> list:
    """Sorted distinct non-null train values of one categorical column."""
    levels = (_train(df, split_col).select(column).where(F.col(column).isNotNull()).distinct()
              .limit(MAX_LEVELS + 1).collect())
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"{column} has more than {MAX_LEVELS} levels; encode it with one_hot_vectors")
    return sorted(r[0] for r in levels)


def one_hot_long(df: DataFrame, column: str, levels: list, keys: list[str]) -> DataFrame:
    """One row per input row and level: (keys..., level, indicator)."""
    level_arr = F.array(*[F.lit(v) for v in levels]) if levels else F.array().cast("array<string>")
    return (df.select(*keys, column, F.explode(level_arr).alias("level"))
            .select(*keys, F.col("level").cast("string").alias("level"),
                    F.coalesce((F.col(column) == F.col("level")).cast("int"), F.lit(0)).alias("indicator")))


def one_hot_wide(df: DataFrame, column: str, levels: list, drop_first: bool = False) -> DataFrame:
    """Replace a categorical column by ``<column>_<level>`` 0/1 columns."""
    use = levels[1:] if drop_first else levels
    return df.withColumns({
        f"{column}_{v}": F.coalesce((F.col(column) == F.lit(v)).cast("int"), F.lit(0)) for v in use
    }).drop(column)


def level_table(df: DataFrame, column: str, split_col: str = "split") -> DataFrame:
    """Stored table of the distinct non-null train values: ``_level`` and its place ``_index`` in sorted order.

    Values are dealt out in ranges and numbered there, so any number of them will do.
    """
    levels = _train(df, split_col).select(F.col(column).alias("_level")).where("_level IS NOT NULL").distinct()
    numbered = prior_aggregates(in_ranges(levels, ["_level"]), [], ["_level"], [Agg("_index", "sum", F.lit(1).cast("long"))])
    return stored(numbered.select("_level", F.col("_index").cast("double")), "levels")


def one_hot_vectors(df: DataFrame, column: str, levels: DataFrame) -> DataFrame:
    """``df`` with the sparse vector ``<column>_levels``: 1 at the place of the row's value in ``levels``.

    Values that ``levels`` (of ``level_table``) lacks, and nulls, give all zeros.
    """
    unseen = float(levels.count())
    encoder = OneHotEncoder(inputCol="_index", outputCol=f"{column}_levels", handleInvalid="keep").fit(levels)
    placed = df.join(levels, F.col(column) == F.col("_level"), "left").fillna(unseen, ["_index"])
    return encoder.transform(placed).drop("_level", "_index")


# --- noise -------------------------------------------------------------------

def uniform_from_key(key_col: str, seed: int) -> Column:
    """A value uniform on [0, 1) from a seeded 64-bit hash of the key: the top
    53 bits of xxhash64(seed, key) over 2**53. Independent of partitioning."""
    h = F.xxhash64(F.lit(seed), F.col(key_col))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def add_noise_feature(df: DataFrame, key_col: str = "fight_id", seed: int = 42,
                      name: str = "Random_Noise") -> DataFrame:
    return df.withColumn(name, uniform_from_key(key_col, seed))


# --- summaries ---------------------------------------------------------------

def summarize(df: DataFrame, columns: list[str], split_col: str = "split") -> DataFrame:
    """Per numeric column: row counts per split, nulls, train mean, sample
    deviation, minimum and maximum (three places). One aggregation."""
    is_train = F.col(split_col) == TRAIN
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if(is_train).alias("_train"),
            F.count_if(F.col(split_col) == TEST).alias("_test")]
    for c in columns:
        v = F.when(is_train, F.col(c).cast("double"))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}"), F.avg(v).alias(f"_mean_{c}"),
                 F.stddev_samp(v).alias(f"_sd_{c}"), F.min(v).alias(f"_min_{c}"), F.max(v).alias(f"_max_{c}")]
    wide = df.agg(*aggs)

    def r3(x):
        return F.round(x, 3)

    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col("_total").alias("rows_total"), F.col("_train").alias("rows_train"),
        F.col("_test").alias("rows_test"), F.col(f"_null_{c}").alias("null_count"),
        r3(F.col(f"_mean_{c}")).alias("mean"), r3(F.col(f"_sd_{c}")).alias("stddev"),
        r3(F.col(f"_min_{c}")).alias("min"), r3(F.col(f"_max_{c}")).alias("max")) for c in columns])
    return wide.select(F.inline(rows))


def distributions(df: DataFrame, categorical: list[str], numeric: list[str], bins: int = 20,
                  max_values: int = 12, split_col: str = "split") -> DataFrame:
    """Train distribution of every feature: (column, value, bin, lower, upper, n).

    Categorical or few-valued columns get value counts; others ``bins``
    equal-width bins from min to max (the max in the last bin), empty bins
    included. Distinct counts are estimated in one pass and confirmed exactly
    only for columns the estimate puts near the limit.
    """
    spark = df.sparkSession
    train = _train(df, split_col)
    stats = train.agg(*[F.approx_count_distinct(c).alias(f"_a_{c}") for c in numeric],
                      *[F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in numeric],
                      *[F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in numeric]).first()
    near = [c for c in numeric if stats[f"_a_{c}"] <= 10 * max_values]
    exact = train.agg(*[F.count_distinct(c).alias(c) for c in near]).first() if near else {}
    few = [c for c in numeric if c in near and exact[c] <= max_values]
    binned = [c for c in numeric if c not in few]
    counted = list(categorical) + few
    parts = []
    if counted:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                    for c in counted]))
        parts.append(train.select(pairs.alias("kv")).select("kv.column", "kv.value")
                     .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
                     .select("column", "value", F.lit(None).cast("int").alias("bin"),
                             F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                             "n"))
    if binned:
        grid = []
        for c in binned:
            lo, hi = stats[f"_lo_{c}"], stats[f"_hi_{c}"]
            if lo is None:
                continue
            width = (hi - lo) / bins
            for b in range(1, bins + 1):
                grid.append((c, b, lo + (b - 1) * width, hi if b == bins else lo + b * width, lo, width))
        grid_df = spark.createDataFrame(grid, "column string, bin int, lower double, upper double, "
                                              "_lo double, _w double")
        edges = {c: (stats[f"_lo_{c}"], stats[f"_hi_{c}"]) for c in binned if stats[f"_lo_{c}"] is not None}

        def bin_of(c):
            lo, hi = edges[c]
            width = (hi - lo) / bins
            if width == 0:
                return F.lit(1)
            return F.least(F.floor((F.col(c).cast("double") - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                           F.lit(bins))

        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), bin_of(c).alias("bin"))
                                    for c in edges]))
        counts = (train.select(pairs.alias("kv")).select("kv.column", "kv.bin")
                  .where(F.col("bin").isNotNull()).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
        # The grid has bins x columns rows, fixed by the parameters.
        parts.append(F.broadcast(grid_df).join(counts, ["column", "bin"], "left")
                     .select("column", F.lit(None).cast("string").alias("value"), "bin", "lower", "upper",
                             F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
