"""Comma-delimited text output: one line per row, no quoting, NULL as empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powertrail.functions.text import null_as_empty


def delimited_line(columns: list[str], sep: str = ",") -> Column:
    """Fields joined by `sep`; NULL becomes an empty field so positions hold."""
    return F.concat_ws(sep, *[null_as_empty(c) for c in columns])


def write_delimited(df: DataFrame, folder: str, columns: list[str] | None = None,
                    sep: str = ",") -> None:
    """Write rows as UTF-8 text lines, replacing earlier contents of `folder`."""
    cols = columns or df.columns
    df.select(delimited_line(cols, sep).alias("value")).write.mode("overwrite").text(folder)
