"""Date and time parsing for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from welltide.functions.text import clean_text


def parse_event_date(c) -> Column:
    """Parse YYYY-MM-DD or MM/DD/YYYY; anything else (or an impossible date) is null."""
    s = clean_text(c)
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    us = F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def parse_reading_ts(c) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS' into a zone-less timestamp.

    Second 60 is the first second of the next minute.
    """
    s = clean_text(c)
    minute = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:"
    # The pattern fixes the length. One cast of the whole text costs far less than a cast of every field.
    leap = F.concat(F.substring(s, 1, 17), F.lit("59")).try_cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND")
    return F.when(s.rlike(minute + r"[0-5]\d$"), F.substring(s, 1, 19).try_cast("timestamp_ntz")).when(s.rlike(minute + "60$"), leap)


def yyyymmdd_or_na(c) -> Column:
    """Date as yyyyMMdd text, or NA when null (used in readable event ids)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.date_format(c, "yyyyMMdd"), F.lit("NA"))
