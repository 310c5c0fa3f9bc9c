"""Staging: typed, trimmed copies of each raw feed, plus their exceptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions import (clean_text, nan_to_null, parse_event_date, parse_reading_ts)
from welltide.operators.dedupe import first_non_null_by_rank, with_group_count
from welltide.operators.exceptions import exception_rows, union_all


def _opt(df: DataFrame, name: str, dtype: str) -> Column:
    """Column ``name`` if the feed has it, else a typed null (optional columns)."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


# ---------------------------------------------------------------- well master

def stage_well_master(well_master: DataFrame, batch_id: str = "manual") -> DataFrame:
    """Trimmed master list; every row kept, ``dup_count`` tells repeated ids."""
    staged = well_master.select(
        clean_text("well_id").alias("well_id"),
        clean_text("well_name").alias("well_name"),
        clean_text("asset").alias("asset"),
        clean_text("route").alias("route"),
        clean_text(_opt(well_master, "lift_type", "string")).alias("lift_type"),
        _opt(well_master, "spud_date", "date").alias("spud_date"),
    )
    staged = with_group_count(staged, ["well_id"], "dup_count")
    return staged.select("*", F.lit(batch_id).alias("batch_id"),
                         F.lit("MASTER_WELL").alias("source_system"))


def well_master_exceptions(staged_master: DataFrame) -> DataFrame:
    dups = staged_master.filter(F.col("dup_count") > 1)
    return exception_rows(dups, "well_master", F.col("well_id"), "DUPLICATE",
                          "DUPLICATE_BUSINESS_KEY", "WARNING",
                          F.concat(F.lit("well_id listed "), F.col("dup_count").cast("string"),
                                   F.lit(" times")))


# ---------------------------------------------------------------- production

def production_rows(daily_production: DataFrame) -> DataFrame:
    """Raw production rows with trimmed ids, renamed volumes and NaN as null."""
    d = daily_production
    return d.select(
        clean_text("well_id").alias("well_id"),
        F.col("date"),
        clean_text("well_name").alias("well_name"),
        clean_text("asset").alias("asset"),
        clean_text("route").alias("route"),
        nan_to_null(_opt(d, "bopd", "double")).alias("oil_bbl"),
        nan_to_null(_opt(d, "mcfd", "double")).alias("gas_mcf"),
        nan_to_null(_opt(d, "bwpd", "double")).alias("water_bbl"),
        nan_to_null(_opt(d, "gfflap", "double")).alias("gfflap"),
        F.col("load_seq"),
    )


def _volume_count(c=None) -> Column:
    return sum(F.col(v).isNotNull().cast("int") for v in ("oil_bbl", "gas_mcf", "water_bbl"))


def _volume_sum() -> Column:
    return sum(F.coalesce(F.col(v), F.lit(0.0)) for v in ("oil_bbl", "gas_mcf", "water_bbl"))


def stage_production(daily_production: DataFrame) -> DataFrame:
    """One row per well and day; repeated reports merged column by column.

    Rows are ranked by non-null volume count, then volume total, then a present
    ``gfflap``, then earlier arrival; each column takes the first non-null value
    in that order. A single aggregation, combined map-side before the shuffle.
    """
    rows = production_rows(daily_production).filter(F.col("date").isNotNull())
    rank = F.struct(_volume_count(), _volume_sum(), F.col("gfflap").isNotNull(), -F.col("load_seq"))
    cols = ["well_name", "asset", "route", "oil_bbl", "gas_mcf", "water_bbl", "gfflap"]
    merged = rows.groupBy("well_id", "date").agg(
        *[first_non_null_by_rank(c, rank).alias(c) for c in cols],
        # A well-day has a few arrivals only; a set of them needs no second shuffle, as a distinct count does.
        F.size(F.collect_set("load_seq")).cast("long").alias("source_rows"))
    return merged.select("well_id", "date", "well_name", "asset", "route", "oil_bbl",
                         "gas_mcf", "water_bbl", "gfflap", "source_rows")


def production_exceptions(daily_production: DataFrame) -> DataFrame:
    rows = production_rows(daily_production)
    null_dates = exception_rows(rows.filter(F.col("date").isNull()), "daily_production",
                                F.col("well_id"), "FIELD", "NULL_REQUIRED_FIELD", "WARNING",
                                "row without a date dropped from staging")
    negs = [exception_rows(rows.filter(F.col(c) < 0), "daily_production", F.col("well_id"),
                           "FIELD", "NEGATIVE_VALUE", "WARNING",
                           F.concat(F.lit(f"{c} = "), F.col(c).cast("string")))
            for c in ("oil_bbl", "gas_mcf", "water_bbl")]
    return union_all([null_dates] + negs)


def latest_production_feed(daily_production: DataFrame) -> DataFrame:
    """Rows of the newest production file only (greatest file name, binary order)."""
    newest = daily_production.agg(F.max("source_file").alias("source_file"))
    # The one-row side is broadcast; the semi join keeps the feed's columns.
    kept = daily_production.join(F.broadcast(newest), "source_file", "left_semi")
    return kept.select(*daily_production.columns)


def production_file_inventory(daily_production: DataFrame) -> DataFrame:
    """Per delivered file: rows, wells, date range and late rows; newest file marked."""
    d = daily_production
    file_date = F.try_to_date(F.regexp_extract("source_file", r"(\d{8})", 1), "yyyyMMdd")
    per_file = d.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(clean_text("well_id")).alias("well_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_if(F.datediff(file_date, F.col("date")) > 2).alias("late_rows"),
    )
    # One row per file: the whole-table window is bounded by the file count.
    newest = F.max("source_file").over(Window.partitionBy())
    return per_file.select("*", (F.col("source_file") == newest).alias("is_latest"))


# ---------------------------------------------------------------- chemistry feeds

def stage_chemical_rates(chem_rate_changes: DataFrame) -> DataFrame:
    r = chem_rate_changes
    rate = nan_to_null(F.col("target_gpd"))
    return r.select(
        "load_seq",
        clean_text("well_id").alias("well_id"),
        F.col("date"),
        clean_text("chem_name").alias("chem_name"),
        clean_text("chem_type").alias("chem_type"),
        rate.alias("target_gpd"),
        F.coalesce(rate < 0, F.lit(False)).alias("negative_rate_flag"),
    )


def chemical_rate_exceptions(staged_rates: DataFrame) -> DataFrame:
    return exception_rows(staged_rates.filter("negative_rate_flag"), "chem_rate_changes",
                          F.col("well_id"), "FIELD", "NEGATIVE_VALUE", "WARNING",
                          F.concat(F.lit("target_gpd = "), F.col("target_gpd").cast("string")))


def line_category_std(c) -> Column:
    """Normalized invoice line category (null stays null)."""
    u = F.upper(clean_text(c))
    return (F.when(u == "CHEM", "CHEMICAL")
            .when(u.isin("EQUIP", "RENTAL", "SERVICE"), "EQUIPMENT")
            .when(u.isin("CREDIT", "REBATE"), "DISCOUNT")
            .otherwise(u))


def stage_chemical_cost(chem_invoice_lines: DataFrame) -> DataFrame:
    c = chem_invoice_lines
    return c.select(
        "load_seq", "date",
        clean_text("well_id").alias("well_id"),
        clean_text("vendor").alias("vendor"),
        clean_text("line_category").alias("line_category"),
        line_category_std("line_category").alias("line_category_std"),
        nan_to_null("qty").alias("qty"),
        nan_to_null("unit_cost").alias("unit_cost"),
        nan_to_null("actual_cost").alias("actual_cost"),
        clean_text(_opt(c, "chem_name", "string")).alias("chem_name"),
        clean_text(_opt(c, "chem_type", "string")).alias("chem_type"),
        clean_text(_opt(c, "equipment", "string")).alias("equipment"),
        clean_text(_opt(c, "truck_treat", "string")).alias("truck_treat"),
        clean_text(_opt(c, "uom", "string")).alias("uom"),
    )


def chem_cost_category_counts(chem_invoice_lines: DataFrame) -> DataFrame:
    cat = F.coalesce(line_category_std("line_category"), F.lit("UNSPECIFIED"))
    return (chem_invoice_lines.groupBy(cat.alias("line_category_std"))
            .agg(F.count(F.lit(1)).alias("line_count")))


# ---------------------------------------------------------------- events

def stage_failures(failure_events: DataFrame) -> DataFrame:
    f = failure_events
    return f.select(
        clean_text("well_id").alias("well_id"),
        "install_date", "fail_date",
        *[clean_text(c).alias(c) for c in ("equipment_type", "failure_type", "failure_cause",
                                            "failure_location")],
        nan_to_null("depth").alias("depth"),
        nan_to_null("failure_cost").alias("failure_cost"),
        clean_text("vendor").alias("vendor"),
        F.col("comment"),
    )


def stage_workovers(workover_jobs: DataFrame) -> DataFrame:
    w = workover_jobs
    parsed = parse_event_date("event_date")
    return w.select(
        "load_seq",
        clean_text("well_id").alias("well_id"),
        F.col("event_date").cast("string").alias("event_date_raw"),
        parsed.alias("event_date"),
        F.when(parsed.isNotNull(), "VALID").otherwise("INVALID_DATE").alias("date_status"),
        *[clean_text(c).alias(c) for c in ("work_type", "repair_detail", "parts_replaced", "vendor")],
        nan_to_null("cost").alias("cost"),
        F.col("comment"),
    )


def workover_exceptions(staged_workovers: DataFrame) -> DataFrame:
    bad = staged_workovers.filter(F.col("date_status") == "INVALID_DATE")
    return exception_rows(bad, "workover_jobs", F.col("well_id"), "FIELD", "INVALID_DATE",
                          "WARNING", F.concat(F.lit("unreadable event_date: "),
                                              F.coalesce(F.col("event_date_raw"), F.lit("<null>"))))


# ---------------------------------------------------------------- telemetry

RAW_SCADA_COLUMNS = ["well_id", "timestamp", "tag_name", "tag_value", "ingest_ts", "load_seq"]

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def value_as_number(c) -> Column:
    v = clean_text(c)
    return F.when(v.rlike(_PLAIN_NUMBER), v.try_cast("double"))


def _timed_readings(scada_readings: DataFrame) -> DataFrame:
    """Readings with parsed times, values as they came; unreadable times kept as null ts."""
    s = scada_readings
    ts = parse_reading_ts("timestamp")
    return s.select(
        "load_seq",
        clean_text("well_id").alias("well_id"),
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        clean_text("tag_name").alias("tag_name"),
        F.col("tag_value").alias("value_raw"),
        *([F.col("ingest_ts").cast("timestamp_ntz").alias("ingest_ts")] if "ingest_ts" in s.columns else []),
    )


def _with_values(timed: DataFrame) -> DataFrame:
    """The value split into number and text."""
    return timed.select(
        "load_seq", "well_id", "ts", "date", "tag_name", "value_raw",
        value_as_number("value_raw").alias("value_num"), clean_text("value_raw").alias("value_text"),
        *[c for c in ("ingest_ts",) if c in timed.columns])


def parse_readings(scada_readings: DataFrame) -> DataFrame:
    """Readings with parsed times and split values; unreadable times kept as null ts."""
    return _with_values(_timed_readings(scada_readings))


def stage_scada(scada_readings: DataFrame, with_arrival: bool = True) -> DataFrame:
    """Readings with a readable time, one per arrival sequence number.

    ``with_arrival=False`` leaves out ``ingest_ts``; consumers that do not need
    it (the daily fact, tag mapping) then scan one column less.
    """
    missing = [c for c in ("well_id", "timestamp", "tag_name", "tag_value") if c not in scada_readings.columns]
    if missing:
        raise ValueError(f"scada_readings lacks required columns: {missing}")
    # Rows equal in load_seq are exact copies, so removing whole-row repeats keeps one per load_seq.
    # Readings are dealt by well and day first: copies meet there, and the daily facts find each day's
    # readings together without another shuffle. A well polled far more than others still spreads by day.
    cols = RAW_SCADA_COLUMNS if with_arrival else [c for c in RAW_SCADA_COLUMNS if c != "ingest_ts"]
    timed = _timed_readings(scada_readings.select(*cols)).filter(F.col("ts").isNotNull())
    return _with_values(timed.repartition("well_id", "date").distinct())


def scada_well_days(scada_readings: DataFrame) -> DataFrame:
    """Distinct (well, day) of readings with a readable time; reads two columns.

    Copies of a reading share its day, so no dedupe by load_seq is needed.
    """
    ts = parse_reading_ts("timestamp")
    days = scada_readings.select(clean_text("well_id").alias("well_id"), F.to_date(ts).alias("date"))
    return days.filter(F.col("date").isNotNull()).distinct()


def scada_dropped_rows(scada_readings: DataFrame) -> DataFrame:
    """Count of readings dropped for an unreadable time (one row)."""
    return (parse_readings(scada_readings)
            .agg(F.count_if(F.col("ts").isNull()).alias("dropped_rows")))
