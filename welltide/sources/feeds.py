"""Feed locations, header cleanup and the required columns of each feed.

A feed folder holds one table per feed, as Parquet (``name.parquet``, a file or
a folder of part files). CSV deliveries become such a folder by :mod:`welltide.sources.landing`,
which applies the same header cleanup so both paths give the same columns.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# The seven operational feeds the daily jobs receive.
FEEDS = [
    "well_master", "daily_production", "chem_rate_changes", "chem_invoice_lines",
    "failure_events", "workover_jobs", "scada_readings", "chem_programs",
]

# Small rule tables that ship with the warehouse; they do not grow with the
# data, so joins against them are broadcast.
RULE_TABLES = ["chem_name_map", "chem_tolerance", "month_locks", "tag_catalog"]

# Columns each feed must carry (after header cleanup).
REQUIRED_COLUMNS = {
    "well_master": ["well_id", "well_name", "asset", "route"],
    "daily_production": ["asset", "route", "well_id", "well_name", "date", "bopd", "mcfd", "bwpd"],
    "chem_rate_changes": ["date", "asset", "route", "well_id", "well_name", "chem_name",
                          "chem_type", "target_gpd"],
    "chem_invoice_lines": ["date", "asset", "route", "well_id", "well_name", "vendor",
                           "line_category", "qty", "unit_cost", "actual_cost"],
    "failure_events": ["asset", "route", "well_id", "well_name", "install_date", "fail_date",
                       "equipment_type", "failure_type", "failure_cause", "failure_location",
                       "depth", "failure_cost", "vendor", "comment"],
    "workover_jobs": ["well_id", "event_date", "work_type", "repair_detail", "parts_replaced",
                      "vendor", "cost", "comment"],
    "scada_readings": ["well_id", "timestamp", "tag_name", "tag_value"],
}


# Raw schemas of the feeds and rule tables. Used to read streams and CSV
# deliveries with a fixed schema, and to stand in (empty) for a missing feed.
RAW_SCHEMAS = {
    "well_master": "well_id string, well_name string, asset string, route string, lift_type string, "
                   "spud_date date",
    "daily_production": "well_id string, well_name string, asset string, route string, date date, "
                        "bopd double, mcfd double, bwpd double, gfflap double, source_file string, "
                        "load_seq bigint",
    "chem_rate_changes": "date date, asset string, route string, well_id string, well_name string, "
                         "chem_name string, chem_type string, target_gpd double, load_seq bigint",
    "chem_invoice_lines": "date date, asset string, route string, well_id string, well_name string, "
                          "vendor string, line_category string, qty double, unit_cost double, "
                          "actual_cost double, chem_name string, chem_type string, equipment string, "
                          "truck_treat string, uom string, load_seq bigint",
    "failure_events": "well_id string, asset string, route string, well_name string, install_date date, "
                      "fail_date date, equipment_type string, failure_type string, failure_cause string, "
                      "failure_location string, vendor string, depth double, failure_cost double, "
                      "comment string",
    "workover_jobs": "well_id string, event_date string, work_type string, repair_detail string, "
                     "parts_replaced string, vendor string, cost double, comment string, load_seq bigint",
    "scada_readings": "well_id string, timestamp string, tag_name string, tag_value string, "
                      "ingest_ts timestamp_ntz, load_seq bigint",
    "chem_programs": "well_id string, chemical_key string, program_start_date date, program_end_date date, "
                     "required_flag string, default_target_basis string, target_source_preference string, "
                     "actual_source_preference string, notes string",
    "chem_name_map": "chem_name string, chemical_key string, normalized_chemical_name string, "
                     "chem_type string, dose_basis string, default_basis string",
    "chem_tolerance": "chem_type string, low_variance_pct double, medium_variance_pct double, "
                      "high_variance_pct double, tolerance_pct double",
    "month_locks": "month_key string, lock_flag string, lock_reason string",
    "tag_catalog": "tag_name string, lift_type string, metric_name string, low_threshold double, "
                   "high_threshold double",
}


def clean_header(name: str) -> str:
    """Trim, lower case, blanks to '_', drop characters outside a-z, 0-9 and '_'."""
    name = name.strip().lower().replace(" ", "_")
    return re.sub(r"[^a-z0-9_]", "", name)


def _clean_columns(df: DataFrame) -> DataFrame:
    cleaned = [clean_header(c) for c in df.columns]
    if cleaned == df.columns:
        return df
    return df.toDF(*cleaned)


class Feeds:
    """Lazy access to the tables of one feed folder.

    ``Feeds(spark, base_dir).daily_production`` reads ``base_dir/daily_production.parquet``.
    Missing tables raise ``FileNotFoundError`` from :meth:`table`; :meth:`has` tells
    whether a table is present.
    """

    def __init__(self, spark: SparkSession, base_dir: str, allow_missing: bool = False):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.allow_missing = allow_missing
        self.missing: list[str] = []
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def has(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if not self.has(name):
                if not (self.allow_missing and name in RAW_SCHEMAS):
                    raise FileNotFoundError(self.path(name))
                # A missing feed reads as empty, so every table that depends
                # on it is published empty rather than left stale.
                log.warning("feed %s is missing; dependent tables will be empty", name)
                self.missing.append(name)
                self._cache[name] = self.spark.createDataFrame([], RAW_SCHEMAS[name])
            else:
                self._cache[name] = _clean_columns(self.spark.read.parquet(self.path(name)))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS or name in RULE_TABLES:
            return self.table(name)
        raise AttributeError(name)


def feed_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed read as a stream of its files, with the feed's raw schema.

    A feed stored as one Parquet file is matched by a one-file pattern, since
    the file stream source watches folders and patterns.
    """
    feeds = Feeds(spark, base_dir)
    path = feeds.path(name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = path if fs.getFileStatus(jpath).isDirectory() else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(feeds.table(name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
