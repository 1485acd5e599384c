"""Jobs that prepare the modelling dataset: split, checks, roles, scaling,
encoding, noise, summaries, distributions and feature correlations.

The modelling dataset is one row per decided bout with its label, division,
both corners' eight per-bout rates and both ages. Every job reads it from
the stored tables and returns a lazy DataFrame; the SQL constants state the
same results for DuckDB, with the split expressed by the same seeded md5 key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.operators import bouts as B
from cornerstat.operators import density
from cornerstat.operators import modeling as ML
from cornerstat.operators import prepare as P
from cornerstat.operators.correlate import pearson_pairs, qualifying_submatrix, strongest_pairs
from cornerstat.operators.kendall import flag_kendall_pairs, kendall_pairs
from cornerstat.operators.ranks import spearman_pairs
from cornerstat.plans.bout_jobs import BOUTS_SQL, _rate_sql, load_bouts
from cornerstat.session import fresh_dir, stored
from cornerstat.sources.tables import read_table

RATE_COLUMNS = [f"{c}_rate_{n}" for c in B.CORNERS for n in B.RATE_NAMES]
NUMERIC_COLUMNS = RATE_COLUMNS + ["r_age", "b_age"]
DATASET_COLUMNS = ["fight_id", "label", "division", *NUMERIC_COLUMNS]
TEST_SIZE = 0.2
SEED = 42


def dataset_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Decided bouts with label, division, the 16 rates and both ages."""
    bouts = B.filter_outcomes(load_bouts(spark, root))
    out = B.add_ages(B.add_bout_rates(bouts), read_table(spark, root, "fighter_profiles"))
    return out.select(*DATASET_COLUMNS)


def dataset(spark: SparkSession, root: str) -> DataFrame:
    """The modelling dataset with incomplete rows dropped."""
    return dataset_with_nulls(spark, root).dropna()


def split_dataset(spark: SparkSession, root: str, join_once: bool = False) -> DataFrame:
    """The modelling dataset with its ``split`` column, written once for the calling job and read back.

    Fitting, applying and correlating then reuse one assignment, and a lost
    executor does not redo the split. Each call reads the tables as they are.
    The split reads its rows several times; with ``join_once`` they are joined and
    written before. That may change the rows' order, by which forests draw their samples.
    """
    rows = dataset(spark, root)
    if join_once:
        rows = stored(rows, "dataset")
    return stored(P.stratified_split(rows, test_size=TEST_SIZE, seed=SEED), "split-dataset")


def write_splits(df: DataFrame, out_path: str, mode: str = "errorifexists") -> ML.Preparation:
    """Writes ``raw`` and ``processed`` rows of ``train`` and ``test`` below ``out_path``.

    Processed rows are standard-scaled, then one-hot encoded, by the returned
    preparation, which is fitted on train.
    """
    prep = ML.fit_preparation(df.filter(F.col("split") == P.TRAIN).drop("split"))
    for form, rows in (("raw", df), ("processed", prep.columns(df))):
        for split in (P.TRAIN, P.TEST):
            rows.filter(F.col("split") == split).drop("split").write.mode(mode).parquet(f"{out_path}/{form}/{split}")
    return prep


def stratified_split(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """fight_id and 'train' / 'test': 20% test, class shares kept, seed 42.

    Both parts are written, raw and processed, below ``out_path`` or a new folder of the shared one.
    """
    df = split_dataset(spark, root)
    write_splits(df, out_path or fresh_dir(spark, "split"))
    return df.select("fight_id", "split")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Decided bouts per label and percent, in the full data and each split."""
    bouts = B.filter_outcomes(load_bouts(spark, root)).select("fight_id", "label")
    split = P.stratified_split(bouts, test_size=TEST_SIZE, seed=SEED)
    tagged = split.select("label", F.explode(F.array(F.lit("full"), F.col("split"))).alias("split"))
    counts = tagged.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("split", F.col("label").cast("int"), "n",
                         (F.lit(100.0) * F.col("n") / F.sum("n").over(_by_split())).alias("percent"))


def _by_split():
    from pyspark.sql import Window

    return Window.partitionBy("split")


class ValidationError(ValueError):
    """The training table failed a check."""


def validation_checks(df: DataFrame) -> DataFrame:
    """(check, passed, detail): a 'label' column exists; no value is missing."""
    spark = df.sparkSession
    incomplete = df.filter(" OR ".join(f"`{c}` IS NULL" for c in df.columns)).count()
    rows = [("has_label", "label" in df.columns, 0), ("no_nulls", incomplete == 0, incomplete)]
    return spark.createDataFrame(rows, "check string, passed boolean, detail bigint")


def validate_training_table(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Checks of the dataset before incomplete rows are dropped.

    With ``fail`` a failed check raises ``ValidationError`` naming it.
    """
    checks = validation_checks(dataset_with_nulls(spark, root))
    if fail:
        failed = [r.check for r in checks.collect() if not r.passed]
        if failed:
            raise ValidationError("failed checks: " + ", ".join(failed))
    return checks


def infer_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every feature column: binary, multiclass or numeric."""
    return P.infer_roles(dataset(spark, root))


def _scaled(spark: SparkSession, root: str, kind: str) -> DataFrame:
    df = split_dataset(spark, root)
    scaler = P.fit_scaler(df, NUMERIC_COLUMNS, kind)
    return scaler.apply(df).select("fight_id", "split", *NUMERIC_COLUMNS)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features standardized with the train mean and population deviation."""
    return _scaled(spark, root, "standard")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features rescaled by the train minimum and range, unclipped."""
    return _scaled(spark, root, "minmax")


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features scaled by the exact train median and interquartile range."""
    return _scaled(spark, root, "robust")


def robust_scale_approx(spark: SparkSession, root: str) -> DataFrame:
    """As robust_scale from approximate quantiles (rank error under 0.01%)."""
    return _scaled(spark, root, "robust_approx")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Division one-hot over the train vocabulary, one row per bout and level."""
    df = split_dataset(spark, root)
    levels = P.fit_vocabulary(df, "division")
    return P.one_hot_long(df, "division", levels, ["fight_id", "split"])


def encode_fighters(spark: SparkSession, root: str) -> DataFrame:
    """Both fighters of every decided bout as sparse indicator vectors over all fighters of the train bouts.

    With one place per fighter, a linear model on the vectors' difference rates every fighter.
    """
    bouts = B.filter_outcomes(load_bouts(spark, root)).select("fight_id", "label", "r_id", "b_id")
    df = stored(P.stratified_split(bouts, test_size=TEST_SIZE, seed=SEED), "split-bouts")
    fighters = P.level_table(df.select("split", F.explode(F.array("r_id", "b_id")).alias("id")), "id")
    for corner in ("r_id", "b_id"):
        df = P.one_hot_vectors(df, corner, fighters)
    return df.select("fight_id", "split", "label", "r_id_levels", "b_id_levels")


def add_noise_feature(spark: SparkSession, root: str) -> DataFrame:
    """A seeded uniform [0, 1) column for every bout, the importance baseline."""
    return P.add_noise_feature(split_dataset(spark, root), seed=SEED).select("fight_id", "split", "Random_Noise")


def summarize_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Counts per split and train mean, deviation, minimum and maximum."""
    return P.summarize(split_dataset(spark, root), NUMERIC_COLUMNS)


def feature_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Train value counts or 20-bin histograms of every feature."""
    return P.distributions(split_dataset(spark, root), ["division"], NUMERIC_COLUMNS)


def density_curves(spark: SparkSession, root: str) -> DataFrame:
    """The smooth density curve of every numeric train feature, to draw over its histogram."""
    return density.density_curves(_train_rows(spark, root), NUMERIC_COLUMNS)


def _train_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_dataset(spark, root, join_once=True).filter(F.col("split") == P.TRAIN)


def pearson_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric features over train."""
    return pearson_pairs(_train_rows(spark, root), NUMERIC_COLUMNS)


def spearman_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of every ordered pair over train (mean ranks for ties)."""
    return spearman_pairs(_train_rows(spark, root), NUMERIC_COLUMNS)


def kendall_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Kendall's tau-b of every ordered pair of numeric features over train.

    Counted exactly, block by block (see ``cornerstat.operators.kendall``),
    so no task ever compares more than one block of rows.
    """
    return kendall_pairs(_train_rows(spark, root), NUMERIC_COLUMNS)


def processed_correlation(spark: SparkSession, root: str) -> DataFrame:
    """All three coefficients of every ordered pair of processed train columns: scaled numbers and encoded divisions."""
    df = split_dataset(spark, root, join_once=True)
    levels = P.fit_vocabulary(df, "division")
    train = P.fit_scaler(df, NUMERIC_COLUMNS, "standard").apply(df).filter(F.col("split") == P.TRAIN)
    named = {c: F.col(c) for c in NUMERIC_COLUMNS} | {
        f"division_{v}": (F.col("division") == F.lit(v)).cast("double") for v in levels}
    short = {f"p{i}": name for i, name in enumerate(named)}  # levels may hold any character
    rows = stored(train.select(*[c.alias(p) for p, c in zip(short, named.values())]), "processed-train")
    numbers, divisions = list(short)[:len(NUMERIC_COLUMNS)], list(short)[len(NUMERIC_COLUMNS):]
    spearman = spearman_pairs(rows, numbers, divisions)
    kendall = kendall_pairs(rows, numbers).unionByName(flag_kendall_pairs(rows, numbers, divisions, spearman))
    out = pearson_pairs(rows, list(short)).withColumnRenamed("r", "pearson")
    for name, pairs in (("spearman", spearman), ("kendall", kendall)):
        out = out.join(pairs.withColumnRenamed("r", name), ["col_a", "col_b"])
    full = F.create_map(*[F.lit(x) for item in short.items() for x in item])
    return out.withColumns({c: F.element_at(full, F.col(c)) for c in ("col_a", "col_b")})


def correlated_features(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pearson sub-matrix of features with some strong but imperfect partner."""
    return qualifying_submatrix(pearson_correlation(spark, root), threshold)


def top_correlations(spark: SparkSession, root: str, threshold: float = 0.5, absval: bool = True,
                     n: int = 50) -> DataFrame:
    """The strongest distinct feature pairs at or above the threshold."""
    return strongest_pairs(pearson_correlation(spark, root), threshold, absval, n)


# --- SQL statements of the same results --------------------------------------

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in DATASET_COLUMNS)

DATASET_SQL = BOUTS_SQL + f""",
p AS (SELECT DISTINCT id, try_strptime(dob, '%b %d, %Y')::DATE AS dob FROM fighter_profiles),
ds0 AS (
  SELECT b.fight_id, b.label::INT AS label, b.division, {_rate_sql("r", "b")}, {_rate_sql("b", "r")},
         floor((b.date - pr.dob) / 365.25)::INT AS r_age, floor((b.date - pb.dob) / 365.25)::INT AS b_age
  FROM bouts b LEFT JOIN p pr ON pr.id = b.r_id LEFT JOIN p pb ON pb.id = b.b_id
  WHERE b.label IN (0, 1) AND b.method IS DISTINCT FROM 'DQ'),
ds AS (SELECT * FROM ds0 WHERE {_NOT_NULL})
"""


def _split_sql(source: str) -> str:
    """CTEs splitting ``source`` (fight_id, label, ...) into ``sp`` with ``split``."""
    return f""",
cnt AS (SELECT label, count(*) AS n, floor(0.2 * count(*)) AS base, 0.2 * count(*) - floor(0.2 * count(*)) AS rem
        FROM {source} GROUP BY label),
tot AS (SELECT ceil(0.2 * sum(n)) - sum(base) AS extra FROM cnt),
quota AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= (SELECT extra FROM tot)
                                    THEN 1 ELSE 0 END AS q FROM cnt),
sp AS (
  SELECT s.*, CASE WHEN row_number() OVER (PARTITION BY s.label ORDER BY md5('42:' || s.fight_id), s.fight_id)
                        <= q.q THEN 'test' ELSE 'train' END AS split
  FROM {source} s JOIN quota q USING (label))
"""


SPLIT_SQL = DATASET_SQL + _split_sql("ds")

STRATIFIED_SPLIT_SQL = SPLIT_SQL + "SELECT fight_id, split FROM sp"

LABEL_DISTRIBUTION_SQL = BOUTS_SQL + """,
dec AS (SELECT fight_id, label::INT AS label FROM bouts WHERE label IN (0, 1) AND method IS DISTINCT FROM 'DQ')
""" + _split_sql("dec") + """,
t AS (SELECT 'full' AS split, label FROM sp UNION ALL SELECT split, label FROM sp)
SELECT split, label, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS percent
FROM t GROUP BY split, label
"""

VALIDATE_TRAINING_TABLE_SQL = BOUTS_SQL + f""",
p AS (SELECT DISTINCT id, try_strptime(dob, '%b %d, %Y')::DATE AS dob FROM fighter_profiles),
ds0 AS (
  SELECT b.fight_id, b.label::INT AS label, b.division, {_rate_sql("r", "b")}, {_rate_sql("b", "r")},
         floor((b.date - pr.dob) / 365.25)::INT AS r_age, floor((b.date - pb.dob) / 365.25)::INT AS b_age
  FROM bouts b LEFT JOIN p pr ON pr.id = b.r_id LEFT JOIN p pb ON pb.id = b.b_id
  WHERE b.label IN (0, 1) AND b.method IS DISTINCT FROM 'DQ'),
bad AS (SELECT count(*) AS k FROM ds0 WHERE NOT ({_NOT_NULL}))
SELECT 'has_label' AS "check", TRUE AS passed, 0::BIGINT AS detail
UNION ALL SELECT 'no_nulls', k = 0, k FROM bad
"""

INFER_ROLES_SQL = DATASET_SQL + """,
dv AS (SELECT count(DISTINCT division) AS k FROM ds)
SELECT 'division' AS "column", CASE WHEN k = 2 THEN 'binary' ELSE 'multiclass' END AS role FROM dv
UNION ALL SELECT unnest(""" + "[" + ", ".join(f"'{c}'" for c in NUMERIC_COLUMNS) + "]" + """), 'numeric'
"""

_NUM_LIST = ", ".join(NUMERIC_COLUMNS)


def _scale_sql(stats: str, expr: str) -> str:
    cols = ", ".join(f"{expr.format(c=c)} AS {c}" for c in NUMERIC_COLUMNS)
    return SPLIT_SQL + f""",
st AS (SELECT {stats} FROM sp WHERE split = 'train')
SELECT fight_id, split, {cols} FROM sp, st
"""


STANDARD_SCALE_SQL = _scale_sql(
    ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC_COLUMNS),
    "CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END")

MINMAX_SCALE_SQL = _scale_sql(
    ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in NUMERIC_COLUMNS),
    "CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END")

ROBUST_SCALE_SQL = _scale_sql(
    ", ".join(f"quantile_cont({c}, 0.25) AS a_{c}, quantile_cont({c}, 0.5) AS m_{c}, "
              f"quantile_cont({c}, 0.75) AS z_{c}" for c in NUMERIC_COLUMNS),
    "CASE WHEN z_{c} = a_{c} THEN {c} - m_{c} ELSE ({c} - m_{c}) / (z_{c} - a_{c}) END")

ONE_HOT_ENCODE_SQL = SPLIT_SQL + """,
voc AS (SELECT DISTINCT division AS level FROM sp WHERE split = 'train')
SELECT fight_id, split, level, CASE WHEN division = level THEN 1 ELSE 0 END AS indicator FROM sp, voc
"""

SUMMARIZE_DATASET_SQL = SPLIT_SQL + """,
long AS (UNPIVOT (SELECT fight_id, split, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_COLUMNS) + """
                  FROM sp) ON """ + _NUM_LIST + """ INTO NAME "column" VALUE x)
SELECT "column", count(*) AS rows_total, count(*) FILTER (WHERE split = 'train') AS rows_train,
       count(*) FILTER (WHERE split = 'test') AS rows_test, count(*) - count(x) AS null_count,
       round(avg(x) FILTER (WHERE split = 'train'), 3) AS mean,
       round(stddev_samp(x) FILTER (WHERE split = 'train'), 3) AS stddev,
       round(min(x) FILTER (WHERE split = 'train'), 3) AS min,
       round(max(x) FILTER (WHERE split = 'train'), 3) AS max
FROM long GROUP BY "column"
"""

FEATURE_DISTRIBUTIONS_SQL = SPLIT_SQL + """,
tr AS (SELECT * FROM sp WHERE split = 'train'),
long AS (UNPIVOT (SELECT fight_id, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_COLUMNS) + """
                  FROM tr) ON """ + _NUM_LIST + """ INTO NAME "column" VALUE x),
txt AS (UNPIVOT (SELECT fight_id, """ + ", ".join(f"{c}::VARCHAR AS {c}" for c in NUMERIC_COLUMNS) + """
                 FROM tr) ON """ + _NUM_LIST + """ INTO NAME "column" VALUE v),
dc AS (SELECT "column", count(DISTINCT x) AS d, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w
       FROM long GROUP BY "column"),
grid AS (SELECT "column", b AS bin, lo + (b - 1) * w AS lower, CASE WHEN b = 20 THEN hi ELSE lo + b * w END AS upper
         FROM dc, range(1, 21) t(b) WHERE d > 12),
binned AS (SELECT l."column", CASE WHEN w = 0 THEN 1 ELSE least(floor((x - lo) / w)::INT + 1, 20) END AS bin,
                  count(*) AS n
           FROM long l JOIN dc USING ("column") WHERE d > 12 GROUP BY ALL)
SELECT 'division' AS "column", division AS value, NULL::INT AS bin, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper,
       count(*) AS n FROM tr GROUP BY division
UNION ALL
SELECT t."column", t.v, NULL, NULL, NULL, count(*) FROM txt t JOIN dc USING ("column") WHERE d <= 12 GROUP BY ALL
UNION ALL
SELECT g."column", NULL, g.bin, g.lower, g.upper, coalesce(b.n, 0)
FROM grid g LEFT JOIN binned b USING ("column", bin)
"""

DENSITY_CURVES_SQL = SPLIT_SQL + """,
long AS (UNPIVOT (SELECT """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_COLUMNS) + """ FROM sp WHERE split = 'train')
         ON """ + _NUM_LIST + """ INTO NAME "column" VALUE v),
st AS (SELECT "column", count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
       FROM long GROUP BY "column" HAVING count(DISTINCT v) > 12),
grid AS (SELECT *, i::INT AS point, lo + (i - 1) * (hi - lo) / 199 AS x FROM st, range(1, 201) t(i))
SELECT "column", point, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN long USING ("column") GROUP BY "column", point, x
"""

_PAIRS = ", ".join(f"('{a}', '{b}')" for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)

PEARSON_CORRELATION_SQL = SPLIT_SQL + f""",
tr AS (SELECT * FROM sp WHERE split = 'train'),
long AS (UNPIVOT (SELECT fight_id, {", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_COLUMNS)} FROM tr)
         ON {_NUM_LIST} INTO NAME col VALUE x),
pairs(col_a, col_b) AS (VALUES {_PAIRS}),
j AS (SELECT p.col_a, p.col_b, a.x AS xa, b.x AS xb
      FROM pairs p JOIN long a ON a.col = p.col_a JOIN long b ON b.col = p.col_b AND b.fight_id = a.fight_id)
SELECT col_a, col_b,
       CASE WHEN stddev_pop(xa) = 0 OR stddev_pop(xb) = 0 THEN NULL
            WHEN col_a = col_b THEN 1.0 ELSE corr(xa, xb) END AS r
FROM j GROUP BY col_a, col_b
"""

SPEARMAN_CORRELATION_SQL = SPLIT_SQL + f""",
tr AS (SELECT * FROM sp WHERE split = 'train'),
long AS (UNPIVOT (SELECT fight_id, {", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_COLUMNS)} FROM tr)
         ON {_NUM_LIST} INTO NAME col VALUE x),
rk AS (SELECT fight_id, col, rank() OVER (PARTITION BY col ORDER BY x)
                             + (count(*) OVER (PARTITION BY col, x) - 1) / 2.0 AS x FROM long),
pairs(col_a, col_b) AS (VALUES {_PAIRS}),
j AS (SELECT p.col_a, p.col_b, a.x AS xa, b.x AS xb
      FROM pairs p JOIN rk a ON a.col = p.col_a JOIN rk b ON b.col = p.col_b AND b.fight_id = a.fight_id)
SELECT col_a, col_b,
       CASE WHEN stddev_pop(xa) = 0 OR stddev_pop(xb) = 0 THEN NULL
            WHEN col_a = col_b THEN 1.0 ELSE corr(xa, xb) END AS r
FROM j GROUP BY col_a, col_b
"""

_UPPER_PAIRS = ", ".join(f"('{a}', '{b}')" for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i + 1:])

# Brute force: every pair of train rows compared once.
KENDALL_CORRELATION_SQL = SPLIT_SQL + f""",
tr AS (SELECT * FROM sp WHERE split = 'train'),
long AS (UNPIVOT (SELECT fight_id, {", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_COLUMNS)} FROM tr)
         ON {_NUM_LIST} INTO NAME col VALUE x),
n AS (SELECT count(*)::HUGEINT * (count(*) - 1) // 2 AS n0 FROM tr),
ties AS (SELECT col, (SELECT n0 FROM n) - coalesce(sum(t * (t - 1) // 2), 0) AS untied
         FROM (SELECT col, x, count(*)::HUGEINT AS t FROM long GROUP BY col, x) GROUP BY col),
pairs(col_a, col_b) AS (VALUES {_UPPER_PAIRS}),
j AS (SELECT p.col_a, p.col_b, a.fight_id, a.x AS xa, b.x AS xb
      FROM pairs p JOIN long a ON a.col = p.col_a JOIN long b ON b.col = p.col_b AND b.fight_id = a.fight_id),
s AS (SELECT u.col_a, u.col_b, sum(sign(u.xa - v.xa) * sign(u.xb - v.xb)) AS s
      FROM j u JOIN j v ON u.col_a = v.col_a AND u.col_b = v.col_b AND u.fight_id < v.fight_id
      GROUP BY u.col_a, u.col_b),
upper AS (SELECT p.col_a, p.col_b,
                 CASE WHEN ta.untied > 0 AND tb.untied > 0
                      THEN coalesce(s.s, 0) / sqrt(ta.untied::DOUBLE * tb.untied::DOUBLE) END AS r
          FROM pairs p LEFT JOIN s USING (col_a, col_b)
          JOIN ties ta ON ta.col = p.col_a JOIN ties tb ON tb.col = p.col_b)
SELECT col_a, col_b, r FROM upper
UNION ALL SELECT col_b, col_a, r FROM upper
UNION ALL SELECT col, col, CASE WHEN untied > 0 THEN 1.0 END FROM ties
"""

CORRELATED_FEATURES_SQL = "WITH pc AS (" + PEARSON_CORRELATION_SQL + """),
q AS (SELECT DISTINCT col_a AS c FROM pc WHERE col_a <> col_b AND round(abs(r), 12) >= 0.8 AND round(abs(r), 12) < 1)
SELECT col_a, col_b, r FROM pc WHERE col_a IN (SELECT c FROM q) AND col_b IN (SELECT c FROM q)
"""

TOP_CORRELATIONS_SQL = "WITH pc AS (" + PEARSON_CORRELATION_SQL + """),
u AS (SELECT col_a, col_b, abs(r) AS value FROM pc WHERE col_a < col_b AND abs(r) >= 0.5)
SELECT (row_number() OVER (ORDER BY round(value, 12) DESC, col_a, col_b))::INT AS rank, col_a, col_b, value
FROM u ORDER BY rank LIMIT 50
"""
