"""Per-observation formulas and masks, as native column expressions.

Everything here stays inside whole-stage code generation: no Python runs
per row.  Missing data is always NULL; NaN is turned into NULL on input
because ``NaN > 0`` is true and would slip through every guard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
# Magnus coefficients for saturation vapour pressure over water.
MAGNUS_A = 17.625
MAGNUS_B = 243.04
# Reflectance bands are stored scaled by 10,000; this value marks fill.
REFLECTANCE_SCALE = 0.0001
REFLECTANCE_FILL = -28672
GRAVITY = 9.81


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp that keeps NULL (``greatest``/``least`` would turn NULL into a bound)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def celsius(kelvin: Column) -> Column:
    return kelvin - F.lit(KELVIN_OFFSET)


def relative_humidity(temp_c: Column, dewpoint_c: Column) -> Column:
    """Relative humidity in percent from temperature and dew point in Celsius; not clamped."""
    return 100.0 * F.exp(F.lit(MAGNUS_A) * dewpoint_c / (F.lit(MAGNUS_B) + dewpoint_c)
                         - F.lit(MAGNUS_A) * temp_c / (F.lit(MAGNUS_B) + temp_c))


def wind_speed(u: Column, v: Column) -> Column:
    return F.sqrt(u * u + v * v)


def cloud_clear(state: Column) -> Column:
    """True when the quality bit field marks a clear observation.

    Cloud state (bits 0-1) is clear (0) or assumed clear (3), the shadow bit
    (2) is unset, cirrus (bits 8-9) is none or small, and the internal cloud
    (10) and adjacent cloud (13) bits are unset.
    """
    cloud = state.bitwiseAND(3)
    shadow = F.shiftright(state, 2).bitwiseAND(1)
    cirrus = F.shiftright(state, 8).bitwiseAND(3)
    internal = F.shiftright(state, 10).bitwiseAND(1)
    adjacent = F.shiftright(state, 13).bitwiseAND(1)
    return (cloud.isin(0, 3) & (shadow == 0) & (cirrus <= 1)
            & (internal == 0) & (adjacent == 0))


def ndvi(red_raw: Column, nir_raw: Column, state: Column) -> Column:
    """Cloud-masked NDVI of one observation, clamped to [-1, 1] before any averaging."""
    red = red_raw * F.lit(REFLECTANCE_SCALE)
    nir = nir_raw * F.lit(REFLECTANCE_SCALE)
    usable = (cloud_clear(state) & (red_raw != REFLECTANCE_FILL) & (nir_raw != REFLECTANCE_FILL)
              & ((nir + red) != 0))
    raw = F.when(usable, (nir - red) / (nir + red))
    return clamp(raw, -1.0, 1.0)


def deepwater_wavelength(period_s: Column) -> Column:
    return F.lit(GRAVITY) * period_s * period_s / F.lit(2.0 * math.pi)


def runup_proxy(height_m: Column, period_s: Column, beta: float) -> tuple[Column, Column]:
    """Deep-water wavelength and a Stockdon-style run-up proxy.

    Both are NULL unless height and period are positive.
    """
    ok = (height_m > 0) & (period_s > 0)
    length = deepwater_wavelength(period_s)
    hl = height_m * length
    runup = 1.1 * (F.lit(0.35 * beta) * F.sqrt(hl)
                   + F.sqrt(hl * F.lit(0.563 * beta * beta + 0.004)) / 2.0)
    return F.when(ok, length), F.when(ok, runup)
