"""Column expressions for votes, times and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer as the CSV loaders accept it: optional minus, digits only.
# \z, unlike $, does not match in front of a final line break.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def helpfulness_ratio(num="helpful_num", den="helpful_den") -> Column:
    """``num / den`` as a double, 0 when either side is 0 or NULL.

    Not capped: it exceeds 1 when the numerator is larger. Negative counts
    are divided like any others.
    """
    n, d = _col(num), _col(den)
    zero = n.isNull() | d.isNull() | (n == 0) | (d == 0)
    return F.when(zero, F.lit(0.0)).otherwise(n.cast("double") / d.cast("double"))


def helpfulness_ratio_nullable(num="helpful_num", den="helpful_den") -> Column:
    """Ratio where a zero on either side decides 0, otherwise a NULL side gives NULL."""
    n, d = _col(num), _col(den)
    return (
        F.when((n == 0) | (d == 0), F.lit(0.0))
        .when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .otherwise(n.cast("double") / d.cast("double"))
    )


def exact_mean(c) -> Column:
    """Mean of a double column that does not depend on summation order.

    Each value is rounded to 18 decimals, as DECIMAL(38, 18); their sum is exact and
    divided once. The result is the same on every run and every partitioning, and
    within 10**-18 and one unit in the last place of the true mean. NULLs are ignored;
    no value gives NULL.
    """
    v = _col(c)
    total = F.sum(v.cast("decimal(38,18)"))
    return total.cast("double") / F.count(v).cast("double")


def epoch_to_year(c) -> Column:
    """UTC calendar year of epoch seconds, whatever the session time zone.

    Whole days since the epoch are turned into a date, so no time zone is
    involved. NULL, or a time too far out to be a date, gives NULL.
    """
    days = F.floor(_col(c) / F.lit(86400))
    return F.year(F.date_from_unix_date(days.try_cast("int")))


def epoch_to_day(c) -> Column:
    """UTC calendar day of epoch seconds, as a DATE."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).try_cast("int"))


def parse_int(c, type_name: str = "int") -> Column:
    """Strict parse of a base-10 integer string; NULL when it does not fit.

    Unlike a cast, spaces, a plus sign or a decimal point make it invalid.
    """
    s = _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(type_name))
