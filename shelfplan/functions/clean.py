"""Cleaning expressions for text extracts.

Extracts land with every column as untyped, untrimmed text. These helpers
turn such text into keys, numbers, flags and dates. All of them are plain
Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel dates for open-ended validity ranges.
OPEN_START = "1990-01-01"
OPEN_END = "9999-12-31"

# Text that marks an unknown number in the price and vendor extracts.
NOT_AVAILABLE = "#N/A"

DATE_PATTERN = "yyyy-MM-dd"
DATE_FORM = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

WHITE_SPACE = " \t\n\x0b\f\r"

AMOUNT = "decimal(24,8)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string turned into null."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def is_blank(c: str | Column) -> Column:
    """True when the text is null or only blanks."""
    return F.coalesce(F.trim(col_(c)) == "", F.lit(True))


def strip_leading_zeros(c: str | Column, prefix: str = "0") -> Column:
    """Trimmed code with leading zeros removed when it starts with ``prefix``.

    Master extracts pad article codes with zeros (prefix ``'0'``); billing and
    order extracts add ``'00'`` in front (prefix ``'00'``). An all-zero code
    becomes the empty string.
    """
    t = F.trim(col_(c))
    return F.when(t.startswith(prefix), F.ltrim(t, F.lit("0"))).otherwise(t)


def article_code(c: str | Column) -> Column:
    """Article code as stored in the master: trimmed, zeros stripped after a leading '0'."""
    return strip_leading_zeros(c, "0")


def sales_article_code(c: str | Column) -> Column:
    """Article code of a billing or order line: zeros stripped after a leading '00'."""
    return strip_leading_zeros(c, "00")


def parse_amount(c: str | Column, dtype: str = AMOUNT) -> Column:
    """Numeric text to decimal; blank and '#N/A' give 0, other junk gives null."""
    t = F.trim(col_(c))
    return (
        F.when(t.isNull() | (t == "") | (t == NOT_AVAILABLE), F.lit(0).cast(dtype))
        .otherwise(t.try_cast(dtype))
    )


def int_or_zero(c: str | Column, dtype: str = "int") -> Column:
    """Text to a whole number; blank text and all that is no whole number give 0, null stays null."""
    return F.when(col_(c).isNotNull(), F.coalesce(F.trim(col_(c)).try_cast(dtype), F.lit(0).cast(dtype)))


def parse_number_or_zero(c: str | Column, dtype: str = AMOUNT) -> Column:
    """Blank text counts as 0; otherwise the number (null when not numeric)."""
    t = F.trim(col_(c))
    return F.when(t.isNull() | (t == ""), F.lit(0).cast(dtype)).otherwise(
        t.try_cast(dtype)
    )


def parse_date(c: str | Column) -> Column:
    """Trimmed ``yyyy-MM-dd`` text to a date; blank or malformed gives null.

    Text of exactly that form is cast, which is many times faster than parsing by a pattern; the cast alone would
    also take forms such as ``2024-1-5``. The expression is short because filters repeat it for each comparison, and
    Java does not compile the code of a scan that grows too long.
    """
    t = F.trim(col_(c))
    return F.when(t.rlike(DATE_FORM), t.try_cast("date")).otherwise(F.try_to_date(t, DATE_PATTERN))


def yes_no_flag(c: str | Column) -> Column:
    """'x' flag text to Yes/No: blank gives 'No', 'x' gives 'Yes', others kept lower case."""
    t = F.lower(F.trim(col_(c)))
    return F.when(t.isNull() | (t == ""), F.lit("No")).when(t == "x", F.lit("Yes")).otherwise(t)


def percent_multiplier(c: str | Column) -> Column:
    """Discount text to a multiplier: '5%', '5 %' and '5' give 1.05, '-5%' 0.95, blank 1."""
    t = F.regexp_replace(F.trim(col_(c)), r"[%\s]", "")
    num = t.try_cast(AMOUNT)
    return (
        F.when(t.isNull() | (t == ""), F.lit(1).cast(AMOUNT))
        .otherwise(((num + F.lit(100)) / F.lit(100)).cast(AMOUNT))
    )


def clean_field(c: str | Column) -> Column:
    """Landing clean-up of one extract field: drop '"', ',' to '_', white space off both ends."""
    return F.btrim(F.replace(F.replace(col_(c), F.lit('"'), F.lit("")), F.lit(","), F.lit("_")), F.lit(WHITE_SPACE))


def null_as_blank(c: str | Column) -> Column:
    return F.coalesce(col_(c).cast("string"), F.lit(""))


def differs_blank_equal(a: str | Column, b: str | Column) -> Column:
    """Inequality where null and the empty string count as equal."""
    return null_as_blank(a) != null_as_blank(b)


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda x, y: x | y, conds, F.lit(False))


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, conds, F.lit(True))


def contains_any_ci(c: str | Column, words: list[str]) -> Column:
    """Case-insensitive test whether the text holds any of ``words``."""
    low = F.lower(col_(c))
    return any_of([F.instr(low, w.lower()) > 0 for w in words])


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b as double, 0 when b is 0 or null."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

