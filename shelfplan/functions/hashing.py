"""Short signed hash keys of codes, taken from the leading hex digits of MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfplan.functions.clean import col_


def hash32(c: str | Column) -> Column:
    """First 8 hex digits of md5 as a signed 32-bit integer."""
    u = F.conv(F.substring(F.md5(col_(c)), 1, 8), 16, 10).cast("bigint")
    return F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u).cast("int")


def hash64(c: str | Column) -> Column:
    """First 16 hex digits of md5 as a signed 64-bit integer."""
    u = F.conv(F.substring(F.md5(col_(c)), 1, 16), 16, 10).cast("decimal(20,0)")
    half = F.lit(str(2**63)).cast("decimal(20,0)")
    full = F.lit(str(2**64)).cast("decimal(20,0)")
    return F.when(u >= half, u - full).otherwise(u).cast("bigint")
