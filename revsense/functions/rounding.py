"""Rounding that agrees with Python's ``round`` and ``format``.

Python rounds the exact binary value of a double, ties to even. Spark's
``round`` rounds half up on the decimal string and ``bround`` rounds the
shortest decimal representation, so both disagree with Python on some
inputs (1/32 * 100 is 3.125 in decimal but slightly below it in binary).
``format_number`` formats the exact binary value with HALF_EVEN rounding,
which is what Python does, so it is the basis of every rounded metric here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, digits: int) -> Column:
    """``x`` as text with exactly ``digits`` decimals, without grouping commas.

    Equal to Python's ``f"{x:.{digits}f}"`` for finite doubles.
    """
    return F.regexp_replace(F.format_number(x, digits), ",", "")


def pyround(x: Column, digits: int) -> Column:
    """Python's ``round(x, digits)`` as a DOUBLE column; ``-0.0`` becomes ``0.0``."""
    return fixed(x, digits).cast("double") + F.lit(0.0)


def whole_percent(rate: Column) -> Column:
    """Python's ``f"{rate:.0%}"``: the rate times 100, rounded half to even, plus ``%``."""
    return F.concat(fixed(rate * F.lit(100.0), 0), F.lit("%"))
