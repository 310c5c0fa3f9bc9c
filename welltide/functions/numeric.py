"""Numeric helpers: NaN handling and chemical dose conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GALLONS_PER_BARREL = 42.0
PARTS_PER_MILLION = 1_000_000.0


# Decimal places kept on sums and means of measured values. Floating-point
# addition depends on the order rows arrive, which differs with partitioning;
# rounding the aggregate to 9 places gives the same value however the work is
# split, so thresholds (ratios, flags, rounded scores) never flip between runs.
SNAP_DECIMALS = 9


def snap(c: Column) -> Column:
    """An aggregate rounded to ``SNAP_DECIMALS`` places (null stays null)."""
    return F.round(c, SNAP_DECIMALS)


def round_half_even(c: Column, places: int) -> Column:
    """Half-even rounding of the decimal value: a tie such as 2.0525 goes to 2.052.

    The value is first rounded to ``SNAP_DECIMALS`` places, so a product like
    0.1 x 3.445, stored a hair above or below 0.3445, is rounded as 0.3445.
    """
    return F.bround(snap(c), places)


def nan_to_null(c) -> Column:
    """Feeds use NaN and null alike for a missing measure; keep only null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def liquid_bbl(oil: Column, water: Column) -> Column:
    """Oil plus water, a missing part counting as 0."""
    return F.coalesce(oil, F.lit(0.0)) + F.coalesce(water, F.lit(0.0))


def ppm_of_liquid(gpd: Column, liquid: Column) -> Column:
    """Dose in parts per million of liquid: gpd / (bbl x 42) x 10^6.

    Null when the rate is null or the liquid is null or not above 0.
    """
    return F.when(liquid > 0, gpd / (liquid * F.lit(GALLONS_PER_BARREL)) * F.lit(PARTS_PER_MILLION))
