"""Scalar column transforms and predicates.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def ltrimmed(c: str | Column) -> Column:
    """Strip leading white space only."""
    return F.regexp_replace(col(c), r"(?U)^\s+", "")


def blank_to_null(c: str | Column) -> Column:
    """Trim, then turn the empty string into NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def first_token(c: str | Column) -> Column:
    """Text before the first single space; a leading space gives ''."""
    return F.substring_index(col(c), " ", 1)


def id_string(c: str | Column) -> Column:
    """An integer id as its decimal string."""
    return col(c).cast("string")


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(c))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(col(c), "week")


def month_start(c: str | Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(col(c), "month")


def micros_to_currency(c: str | Column) -> Column:
    return col(c).cast("double") / F.lit(1_000_000.0)


def zero_fill(c: str | Column, zero: int | float = 0) -> Column:
    return F.coalesce(col(c), F.lit(zero))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, or 0 when the divisor is 0 or NULL."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def contains_any(c: str | Column, codes: Sequence[str]) -> Column:
    """True if the value holds any code as a substring; NULL for NULL input."""
    pattern = "|".join(re.escape(code) for code in codes)
    return col(c).rlike(pattern)


def lacks_all(c: str | Column, codes: Sequence[str]) -> Column:
    """True if none of the codes occurs; NULL input fails the predicate."""
    return F.coalesce(~contains_any(c, codes), F.lit(False))


def is_test_title(title: str | Column, pattern: str) -> Column:
    """True for NULL titles and titles matching the test pattern."""
    return col(title).isNull() | col(title).rlike(pattern)


def title_case_words(c: str | Column, sep: str = "_") -> Column:
    """Lower-case, then upper-case the first letter of each ``sep``-separated word."""
    words = F.split(F.lower(col(c)), re.escape(sep))
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        sep,
    )


def extract_after(c: str | Column, prefix: str) -> Column:
    """Digits that directly follow the first ``prefix``; NULL if there are none."""
    esc = re.escape(prefix)
    # The tempered prefix (?:(?!prefix).)* stops at the first occurrence only.
    pattern = "(?s)^(?:(?!" + esc + ").)*" + esc + "([0-9]+)"
    return F.nullif(F.regexp_extract(col(c), pattern, 1), F.lit(""))


def attribute_platform(marketing_id: str | Column, channel: str | Column, rules) -> Column:
    """Ad platform credited from the marketing fields of a deal."""
    low = F.lower(col(channel))
    return (
        F.when(col(marketing_id).isNull(), F.lit(None).cast("string"))
        .when(contains_any(low, rules.google_markers), F.lit(rules.google_platform))
        .when(contains_any(low, rules.meta_markers), F.lit(rules.meta_platform))
        .otherwise(F.lit(rules.google_platform))
    )


def translate_region(c: str | Column, translations: Sequence[tuple[str, str]]) -> Column:
    """First translation whose source name occurs in the value, else the value."""
    out = None
    for needle, name in translations:
        out = (F.when if out is None else out.when)(col(c).contains(needle), F.lit(name))
    return out.otherwise(col(c)) if out is not None else col(c)


#: Money and fractional measures while they are added: exact, with room for sums far beyond any long.
FIXED = "decimal(28,10)"


def to_fixed(c: str | Column) -> Column:
    """A double as an exact decimal with ten places, for exact addition."""
    return col(c).cast(FIXED)


def from_fixed(c: str | Column) -> Column:
    return col(c).cast("double")


def exact_sum(c: str | Column) -> Column:
    """Sum of a money or fractional measure, added as decimals.

    Adding doubles depends on row order, so partitions would change the last
    bits of a total. Decimal sums are exact and order-free; NULLs are skipped
    and an all-NULL group gives NULL.
    """
    return from_fixed(F.sum(to_fixed(c)))
