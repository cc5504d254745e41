"""Evaluate computed columns once, even when later steps filter on them.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting the expressions into the filter; expensive parsing (splits,
regular expressions, date-time checks) then runs again inside the filter,
once per reference. Passing the row through a one-element `inline` keeps the
projection where it is: every expression runs once per row, and filters on
the results stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pinned(df: DataFrame, pass_through: tuple[str, ...] = ()) -> DataFrame:
    """`df` with its columns computed once; same rows and columns.

    `pass_through` columns bypass the struct and keep their identity, so a
    partitioning on them (e.g. by file path) is still recognised downstream.
    """
    rest = [c for c in df.columns if c not in pass_through]
    return df.select(*pass_through, F.inline(F.array(F.struct(*rest)))).select(*df.columns)


def unnested(df: DataFrame, structs: Column, *keep: str) -> DataFrame:
    """A row per element of an array of structs, with the columns of `keep`; the array is computed once.

    For a plain `inline`, Catalyst first tests whether the array is empty, and
    so computes it twice.
    """
    return (df.select(*keep, F.posexplode_outer(structs).alias("_place", "_element"))
            .where("_place is not null").select(*keep, "_element.*"))
