"""Built-in column expressions for cleaning raw cells.

All of them stay inside Spark's code generation: no Python runs per row.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.config import MISSING_MARK, NATIONALITY_TO_ISO3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a text cell is null or holds the missing mark anywhere."""
    c = _col(c)
    return c.isNull() | c.contains(MISSING_MARK)


def present_text(c: Column | str) -> Column:
    """The text, or null when it is missing (null, or containing the mark)."""
    c = _col(c)
    return F.when(~c.contains(MISSING_MARK), c)


# Letters of type suffixes ("12d") and hexadecimal floats, which a cast would
# read as numbers. Infinities hold one of them too.
_NOT_DECIMAL = "dDfFxXpP"


def to_number(c: Column | str) -> Column:
    """Text read as a finite double; null when missing, empty, non-numeric,
    NaN or infinite."""
    c = _col(c)
    # Failed casts are slow, so the many cells with a missing mark are not tried.
    d = F.when(~c.contains(MISSING_MARK) & (F.translate(c, _NOT_DECIMAL, "") == c), c.try_cast("double"))
    # NaN compares above every number in Spark, so this drops NaN and +-inf.
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def to_int(c: Column | str) -> Column:
    """Text read as a whole number; null when unreadable or not whole."""
    c = _col(c)
    d = to_number(c)
    # Nearly all cells are plain digits and never reach the second reading.
    whole = F.coalesce(c.try_cast("int"), F.when(d == F.rint(d), d.try_cast("int")))
    return F.when(~c.contains(MISSING_MARK), whole)


def is_unreadable(c: Column | str) -> Column:
    """True when a cell holds text, not a missing mark, that is no number."""
    return ~is_missing(c) & to_number(c).isNull()


def birth_year(dob: Column | str) -> Column:
    """Year of a YYYY-MM-DD date; null for missing, 'unknown' or invalid dates."""
    return F.year(F.try_to_date(present_text(dob), "yyyy-MM-dd"))


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; null when either part is null."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def iso3_of(nationality: Column | str) -> Column:
    """Country code of a nationality by exact match; null when unmapped.

    The table is a literal map inside the expression, so the lookup needs no
    join and runs in generated code.
    """
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(NATIONALITY_TO_ISO3)])
    return F.try_element_at(table, _col(nationality))


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round a double to `digits` decimals, halves to even (0.25 gives 0.2).

    Scales, rounds to the nearest integer with ties to even, and scales back,
    so the result matches the usual array-library rounding of doubles.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
