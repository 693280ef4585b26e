"""Column expressions shared by the models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts at the start of the text and after white space or one of these
# characters; an apostrophe does not start a word.
WORD_BREAK_CHARS = r"""[]{}()/|\<>!?@"^#$&~_,.:;*%+-"""

_BREAK_CLASS = "".join("\\" + ch for ch in WORD_BREAK_CHARS)
# Spark's initcap starts a word only after a space.  Every other word break is
# followed by this mark and a space, initcap runs, and the marks are removed.
# The mark is a control character that does not occur in names.
_MARK = "\u0001"
# White space besides the plain space: ASCII controls, next line, and Unicode's separators.
_OTHER_SPACE = r"\t\n\r\f\x{B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SPACE_CLASS = f"[ {_OTHER_SPACE}]"
_OTHER_BREAKS = rf"([{_BREAK_CLASS}{_OTHER_SPACE}])"


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    A word starts at the start of the text and after white space or one of
    ``WORD_BREAK_CHARS``, but not after an apostrophe, so ``mogi-guacu``
    becomes ``Mogi-Guacu``.  White space is kept as given.  Built from
    ``regexp_replace`` and ``initcap`` with constant patterns, so it stays in
    generated code.
    """
    c = F.col(col) if isinstance(col, str) else col
    marked = F.regexp_replace(c, _OTHER_BREAKS, "$1" + _MARK + " ")
    return F.regexp_replace(F.initcap(marked), _MARK + " ", "")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient as a double; NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    seconds = e.cast("long") - s.cast("long")
    # Casting the quotient to long truncates toward zero: -36 hours gives -1.
    return (seconds / 86400).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone, which the jobs pin to UTC."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def yyyymmdd(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def yyyymm(d: Column) -> Column:
    return (F.year(d) * 100 + F.month(d)).cast("long")
