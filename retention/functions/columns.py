"""Column expressions used across the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Time bucketing works on epoch microseconds,
which makes day, hour and week boundaries UTC whatever the session time zone.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention import FEATURES

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator in that order, as a double; NULL when
    the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def round2(value: Column) -> Column:
    """Round half away from zero to two places on the value's shortest
    decimal form, so 2.675 becomes 2.68 and 0.125 becomes 0.13."""
    return F.round(value, 2)


def churn_probability(probability: Column | str = "probability") -> Column:
    """P(churn), the second element of a [P(stay), P(churn)] pair; NULL when
    the pair is NULL.  Works on arrays; vectors go through vector_to_array."""
    return F.get(col_or_name(probability), 1)


def predicted_class(score: Column | str, cutoff: float) -> Column:
    """1.0 when the score is strictly above the cutoff, else 0.0."""
    return F.when(col_or_name(score) > F.lit(cutoff), F.lit(1.0)).otherwise(F.lit(0.0))


def is_usable_number(c: Column | str, is_double: bool) -> Column:
    """True for a non-null value that is not NaN."""
    c = col_or_name(c)
    return c.isNotNull() & ~F.isnan(c) if is_double else c.isNotNull()


_DOUBLE_FEATURES = {"total_purchase", "years"}


def features_usable(features=FEATURES) -> Column:
    """True when every model feature is present and not NaN."""
    cond = F.lit(True)
    for name in features:
        cond = cond & is_usable_number(name, name in _DOUBLE_FEATURES)
    return cond


def utc_epoch_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC, floor-divided."""
    return F.floor(F.unix_micros(col_or_name(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_epoch_day(ts))


def utc_week_start(ts: Column | str) -> Column:
    """Monday 00:00 UTC on or before the timestamp (1970-01-05 was a Monday)."""
    day = utc_epoch_day(ts)
    monday = day - F.pmod(day - F.lit(4), F.lit(7))
    return F.timestamp_micros(monday.cast("long") * F.lit(MICROS_PER_DAY))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour that holds the timestamp."""
    micros = F.unix_micros(col_or_name(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def before(rows: DataFrame, time_col: str, cut: datetime) -> DataFrame:
    """Rows from strictly before ``cut`` (an aware datetime), wherever they sit
    in the file; the filter is pushed into the Parquet scan."""
    if cut.tzinfo is None:
        raise ValueError("the cut must carry a time zone")
    micros = round(cut.timestamp() * MICROS_PER_SECOND)
    return rows.filter(F.col(time_col) < F.timestamp_micros(F.lit(micros)))


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(col_or_name(later)) - F.unix_micros(col_or_name(earlier))
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")


def fraction_parts(fraction: str | Decimal | float) -> tuple[int, int]:
    """A fraction as an exact integer ratio, read from its decimal text, so
    0.29 is 29/100 and not the binary double just below it."""
    num, den = Decimal(str(fraction)).as_integer_ratio()
    return num, den


def floor_fraction_of(count: Column | str, fraction: str | Decimal | float) -> Column:
    """floor(fraction * count) in exact integer arithmetic."""
    num, den = fraction_parts(fraction)
    product = col_or_name(count).cast("long") * F.lit(num).cast("long")
    return ((product - F.pmod(product, F.lit(den).cast("long"))) / F.lit(den)).cast("long")
