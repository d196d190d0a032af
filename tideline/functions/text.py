"""String expressions with the exact semantics of JVM string methods.

All of them are built from Spark SQL built-ins, so they stay inside
whole-stage code generation.  ``\\z`` (end of input) is used instead of ``$``
in every pattern, because ``$`` also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c: ColumnOrName, sep: str = " ") -> Column:
    """Split at every single ``sep`` and drop trailing empty pieces, as ``String.split``.

    An empty string gives ``[""]``; a non-empty string made only of ``sep``
    gives ``[]``; leading and doubled separators give empty pieces.  Only the
    separator is special: tabs and other white space stay inside pieces.
    """
    s = _col(c)
    if sep == " ":
        stripped = F.rtrim(s)
    else:
        stripped = F.regexp_replace(s, "(" + _quote(sep) + r")+\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _quote(sep), -1))
    )


def _quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)


# Characters that String.trim strips: U+0000 to U+0020, in code point order.
TRIMMED_CHARS = "".join(chr(i) for i in range(0x21))


def jvm_trim(c: ColumnOrName) -> Column:
    """Strip every character up to U+0020 (spaces, tabs, CR, LF, controls) from both ends."""
    return F.btrim(_col(c), F.lit(TRIMMED_CHARS))


def utf16_length(c: ColumnOrName) -> Column:
    """Length in UTF-16 code units: code points plus one per supplementary character."""
    s = _col(c)
    return (F.length(s) + F.regexp_count(s, F.lit(r"[\x{10000}-\x{10FFFF}]"))).cast("int")


_LONG_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_signed_long_text(c: ColumnOrName) -> Column:
    """True when the text is an optional sign plus ASCII digits that fits in 64 bits."""
    s = _col(c)
    return F.coalesce(s.rlike(_LONG_PATTERN) & s.try_cast("bigint").isNotNull(), F.lit(False))


def is_signed_int_text(c: ColumnOrName) -> Column:
    """True when the text is an optional sign plus ASCII digits that fits in 32 bits."""
    s = _col(c)
    return F.coalesce(s.rlike(_LONG_PATTERN) & s.try_cast("int").isNotNull(), F.lit(False))


def is_decimal_text(c: ColumnOrName) -> Column:
    """True for a finite decimal number, optionally with an exponent (21.37, -4, 2.137e+01)."""
    s = _col(c)
    finite = F.abs(s.try_cast("double")) < F.lit(float("inf"))
    return F.coalesce(s.rlike(_DECIMAL_PATTERN) & finite, F.lit(False))


def double_text(c: ColumnOrName, max_digits: int = 17) -> Column:
    """Shortest plain decimal that reads back as the same double, with at least one fraction digit.

    -5.0, -12.35, -0.07, 10000000.0.  The first precision p whose rounding
    reproduces the value is the shortest.  Values that need more than
    ``max_digits`` fraction digits take Spark's own digits, with zeros in
    place of an exponent.
    """
    v = _col(c)
    options = [F.when(F.round(v, p) == v, F.format_string(f"%.{p}f", v)) for p in range(1, max_digits + 1)]
    text, tiny = v.cast("string"), r"^(-?)([0-9])\.([0-9]*?)0*E-([0-9]+)$"
    sign, first, more, exponent = (F.regexp_extract(text, tiny, i) for i in range(1, 5))
    zeros = F.repeat(F.lit("0"), exponent.cast("int") - 1)
    plain = F.when(text.rlike(tiny), F.concat(sign, F.lit("0."), zeros, first, more)).otherwise(text)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(*options, plain))
