"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from welltide.functions.text import (
    clean_text, normalize_chem_name, fallback_key, is_truthy, clean_lift_type,
)
from welltide.functions.numeric import nan_to_null, ppm_of_liquid, liquid_bbl, snap, round_half_even
from welltide.functions.dates import parse_event_date, parse_reading_ts, yyyymmdd_or_na
