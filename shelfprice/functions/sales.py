"""Reading sales-volume text such as ``2K+ bought in past month``.

Two readings are offered:

* ``digits`` keeps the historical rule of the listing jobs: every ASCII digit
  of the text concatenated and read as an int, times 1000 when the text holds
  an upper-case ``K``. ``1.5K+`` therefore reads as 15000 and ``2k+`` as 2.
  Text with no digit, or a value beyond the int range, gives NULL.
* ``scaled`` reads the number the text states: the first number (thousands
  commas and one decimal point allowed), times 1000 for a directly following
  K or k and 1,000,000 for M or m, truncated to a whole bigint.

Both are native expressions, so the projection stays in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First number: digits, optional thousands groups, optional fraction, then an optional suffix letter.
_FIRST_NUMBER = r"([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)([KkMm]?)"


def sales_volume_digits(text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "").try_cast("int")
    factor = F.when(text.contains("K"), F.lit(1000)).otherwise(F.lit(1))
    return F.try_multiply(digits, factor)


def sales_volume_scaled(text: Column) -> Column:
    trimmed = F.trim(text)
    number = F.regexp_extract(trimmed, _FIRST_NUMBER, 1)
    suffix = F.regexp_extract(trimmed, _FIRST_NUMBER, 2)
    value = F.regexp_replace(number, ",", "").try_cast("decimal(38,6)")
    factor = (
        F.when(F.lower(suffix) == "k", F.lit(1000))
        .when(F.lower(suffix) == "m", F.lit(1000000))
        .otherwise(F.lit(1))
    )
    return F.try_multiply(value, factor).try_cast("bigint")


def parse_sales_volume(text: Column, mode: str = "digits") -> Column:
    if mode == "digits":
        return sales_volume_digits(text)
    if mode == "scaled":
        return sales_volume_scaled(text)
    raise ValueError(f"unknown sales volume mode: {mode!r}")
