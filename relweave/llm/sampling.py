"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a split that does not depend on the rows at hand."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def held_out(id_col: str, divisor: int, remainder: int) -> Column:
    """Whether a row is kept back from fitting; rows without an id are."""
    return F.coalesce(text_remainder(id_col, divisor) == remainder, F.lit(True))


def spread_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """``id_col`` of at most ``size`` rows, those with the smallest hash: the same on every run.

    Only ids under a threshold that about twice ``size`` rows meet are sorted,
    so the sample costs one task the same whatever the number of rows.
    """
    ids = rows.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 40))
    enough = int((1 << 40) * min(1.0, (2 * size + 100) / max(1, rows.count())))
    return ids.filter(place < enough).orderBy(place, id_col).limit(size)
