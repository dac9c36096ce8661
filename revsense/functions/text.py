"""Text expressions: white space, ASCII case folding, the keyword scorer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (every character for which
# str.isspace() is true): tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# ogham space mark, the en quad to hair space block, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Words that mark a review negative for the keyword scorer used wherever a
# job runs without the trained model.
NEGATIVE_KEYWORDS = ("bad", "broke", "refund")

# Arrival order of messages on the review topic: broker time, then topic
# partition, then offset. It is a total order once copies are removed.
ARRIVAL_ORDER = ("broker_ts", "partition", "offset")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_py_whitespace(s: Column) -> Column:
    """Python's ``str.strip()``: drop leading and trailing Unicode white space."""
    return F.btrim(s, F.lit(PY_WHITESPACE))


def ascii_lower(s: Column) -> Column:
    """Lower-case the ASCII letters only; every other character stays."""
    return F.translate(s, _UPPER, _LOWER)


def is_negative_standin(review: Column) -> Column:
    """1 if the review holds a negative keyword (ASCII case ignored), else 0."""
    low = ascii_lower(review)
    hit = None
    for word in NEGATIVE_KEYWORDS:
        cond = F.instr(low, word) > 0
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def standin_sentiment(review: Column) -> Column:
    """Keyword scorer as a prediction: 0.0 for negative, 1.0 for positive."""
    return (F.lit(1) - is_negative_standin(review)).cast("double")
