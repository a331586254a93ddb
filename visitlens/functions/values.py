"""Value rules for categories, places, numbers in text, dates and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: whole-value aliases of the operating-system column
OS_ALIASES = {"Apple iOS": "iOS"}
#: whole-value aliases of the device-maker column
MAKER_ALIASES = {"Huawei Device Company Limited": "Huawei"}

#: age buckets, bounds inclusive: (bucket, lowest age, highest age or None for open)
AGE_BUCKETS = ((1, 19, 25), (2, 26, 35), (3, 36, 45), (4, 46, 55), (5, 56, 65), (6, 66, None))

#: region spelling fixes applied to the log before matching the regional lookups
REGION_REPLACEMENTS = (("область", "обл."), ("Республика ", ""))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical(c, aliases: dict[str, str]) -> Column:
    """Replace whole values found in ``aliases``; keep every other value exactly."""
    out = _col(c)
    expr = None
    for source, target in aliases.items():
        expr = (F.when(out == source, F.lit(target)) if expr is None
                else expr.when(out == source, F.lit(target)))
    return out if expr is None else expr.otherwise(out)


def normalise_region(c) -> Column:
    """Region name as the regional lookups spell it, replacing anywhere, case-sensitive."""
    out = _col(c)
    for old, new in REGION_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def decimal_comma(c) -> Column:
    """Text such as ``'41,5'`` to 41.5; text that is not a decimal number gives null."""
    text = F.replace(_col(c), F.lit(","), F.lit("."))
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"),
                  text.try_cast("double"))


def nan_to_null(c) -> Column:
    """NaN becomes null so that averages and comparisons ignore it."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def weekday(c) -> Column:
    """Day of the week of a date, Monday 0 to Sunday 6."""
    return F.weekday(_col(c))


def age_bucket(c) -> Column:
    """Age to bucket 1..6 (bounds inclusive); null for null, NaN, under 19 or between buckets."""
    age = nan_to_null(_col(c).try_cast("double"))
    expr = None
    for bucket, low, high in AGE_BUCKETS:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.cast("int")


def clean_label(c, allowed=("0", "1")) -> Column:
    """A text label kept only when it is exactly one of ``allowed``, then as an integer."""
    v = _col(c)
    return F.when(v.isin(*allowed), v.cast("int"))
