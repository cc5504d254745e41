"""Text helpers: field access, address splitting, file ids and integer checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province names that take three characters instead of two (黑龙江, 内蒙古):
# an address whose province part starts with one of these two prefixes keeps
# three characters for the province.
LONG_PROVINCE_PREFIXES = ("黑龙", "内蒙")

# Address text that means "no address".
NO_ADDRESS = "None"

# Length of the prefix in front of a device id on a header line (e.g. "id:").
ID_PREFIX_LEN = 3

# State text of a reading taken while the appliance is on.
ACTIVE_STATE = "poweron"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(fields: Column | str, index: int) -> Column:
    """0-based element of a split line, NULL when the line is shorter."""
    return F.get(col_or(fields), F.lit(index))


def empty_as_null(c: Column | str) -> Column:
    return F.nullif(col_or(c), F.lit(""))


def null_as_empty(c: Column | str) -> Column:
    return F.coalesce(col_or(c).cast("string"), F.lit(""))


def strip_one_cr_sql(name: str) -> str:
    """SQL that removes one carriage return at the end of `name`, if present.

    Written as SQL text so it can sit inside a higher-order lambda.
    """
    return f"IF(endswith({name}, char(13)), left({name}, length({name}) - 1), {name})"


def device_id_of(first_field: Column | str, prefix_len: int = ID_PREFIX_LEN) -> Column:
    """Header field 0 without its prefix; empty text when shorter."""
    return F.substring(col_or(first_field), prefix_len + 1, 1 << 30)


def province_city(address: Column | str,
                  long_prefixes: tuple[str, ...] = LONG_PROVINCE_PREFIXES) -> tuple[Column, Column]:
    """Split an address `<country:2><province:2|3><city>` by position.

    Province is characters 3-4, or 3-5 when characters 3-4 are one of the long
    prefixes; city is the rest. NULL, empty and 'None' addresses give NULLs,
    and an empty province or city is NULL. Characters are code points.
    """
    a = col_or(address)
    valid = a.isNotNull() & (a != F.lit("")) & (a != F.lit(NO_ADDRESS))
    width = F.when(F.substring(a, 3, 2).isin(*long_prefixes), F.lit(3)).otherwise(F.lit(2))
    province = F.substring(a, F.lit(3), width)
    city = F.substring(a, width + F.lit(3), F.lit(1 << 30))
    return (F.when(valid, empty_as_null(province)), F.when(valid, empty_as_null(city)))


def file_id_of(path: Column | str) -> Column:
    """The path's text before its first '.', then the part after the last '/'.

    'devlog/gw-1.3/0000106.csv' gives 'gw-1'; 'devlog/2016-01-02/7.csv' gives '7'.
    """
    return F.substring_index(F.substring_index(col_or(path), ".", 1), "/", -1)


#: A number as the devices report it; some send long hexadecimal text instead.
NUMBER_TEXT = r"^-?[0-9]{1,9}([.][0-9]{1,9})?\z"


def number_or_null(c: Column | str) -> Column:
    """Text of a plain decimal number as double."""
    c = col_or(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def integer_or_null(c: Column | str) -> Column:
    """Text of an optional sign and digits, spaces around allowed, as bigint."""
    c = col_or(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("bigint"))
