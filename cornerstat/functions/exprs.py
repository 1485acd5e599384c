"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bout methods as written on bout pages.
DECISION_METHODS = ("Decision - Unanimous", "Decision - Split", "Decision - Majority")
KO_METHODS = ("KO/TKO", "TKO - Doctor's Stoppage")
SUBMISSION_METHODS = ("Submission",)
DISQUALIFICATION = "DQ"

# Event dates are scraped as 'March 02, 2024' or 'Mar 02, 2024'.
EVENT_DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy")
# Birth dates on fighter pages read 'Jul 13, 1988'.
BIRTH_DATE_FORMAT = "MMM d, yyyy"
# The older flat export writes dates as '2016/08/20'.
LEGACY_DATE_FORMAT = "yyyy/MM/dd"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round like NumPy: scale, round half to even on the double, scale back."""
    scale = float(10**places)
    return F.rint(col(c) * scale) / scale


def r3(c: Column | str) -> Column:
    return round_half_even(c, 3)


def r4(c: Column | str) -> Column:
    return round_half_even(c, 4)


def parse_event_date(c: Column | str) -> Column:
    """Parse a scraped event date; anything unparseable becomes null."""
    return F.coalesce(*[F.try_to_date(col(c), fmt) for fmt in EVENT_DATE_FORMATS])


def parse_birth_date(c: Column | str) -> Column:
    return F.try_to_date(col(c), BIRTH_DATE_FORMAT)


def parse_legacy_date(c: Column | str) -> Column:
    return F.try_to_date(col(c), LEGACY_DATE_FORMAT)


def url_id(c: Column | str) -> Column:
    """Ids are the last 16 characters of a page URL."""
    return F.right(col(c), F.lit(16))


def guarded_rate(num: Column, den: Column, times: float | None = None) -> Column:
    """num / den (optionally times a factor), rounded to 3 places.

    0 when the denominator is 0 or null, null when the numerator is null over a
    positive denominator.
    """
    value = num / den
    if times is not None:
        value = value * F.lit(float(times))
    return F.when(den > 0, r3(value)).otherwise(F.lit(0.0))


def guarded_defence(num: Column, den: Column) -> Column:
    """(1 - num / den) * 100 with the same guards as guarded_rate."""
    return F.when(den > 0, r3((F.lit(1.0) - num / den) * F.lit(100.0))).otherwise(F.lit(0.0))


def nz(c: Column | str) -> Column:
    """1 when the value is 0, else the value; a safe ratio denominator."""
    return F.when(col(c) == 0, F.lit(1)).otherwise(col(c))


def strip_ws(c: Column | str) -> Column:
    """Leading and trailing white space (spaces, tabs, newlines) removed."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty strings turned into null."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
