"""Feed validation: schema, null, negative-value and duplicate checks, and the exception log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.functions import clean_text, nan_to_null
from welltide.operators.dedupe import exact_duplicate_groups, with_group_count
from welltide.operators.exceptions import union_all
from welltide.sources.feeds import REQUIRED_COLUMNS, clean_header

# Business fields that must be present on every row, per feed.
REQUIRED_FIELDS = {
    "daily_production": ["date"],
    "chem_rate_changes": ["date", "chem_name", "target_gpd"],
    "chem_invoice_lines": ["date"],
    "failure_events": ["fail_date"],
}

# Measures that can never be negative (invoice costs can: credits are negative).
NON_NEGATIVE = {
    "daily_production": ["bopd", "mcfd", "bwpd", "gfflap"],
    "chem_rate_changes": ["target_gpd"],
    "failure_events": ["depth", "failure_cost"],
    "workover_jobs": ["cost"],
}


def required_column_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One CRITICAL schema exception per required column a feed lacks.

    Reads only the feeds' schemas, never their rows.
    """
    rows = []
    for name, required in REQUIRED_COLUMNS.items():
        if name not in tables:
            continue
        present = {clean_header(c) for c in tables[name].columns}
        rows += [(name, col, "SCHEMA", "MISSING_REQUIRED_COLUMN", "CRITICAL")
                 for col in required if col not in present]
    return spark.createDataFrame(rows, "table_name string, record_key string, exception_category string, "
                                       "exception_code string, severity string")


def _well(df: DataFrame) -> Column:
    return clean_text("well_id") if "well_id" in df.columns else F.lit(None).cast("string")


def _is_null(df: DataFrame, c: str):
    col = F.col(c)
    if dict(df.dtypes)[c] in ("double", "float"):
        return nan_to_null(col).isNull()
    return col.isNull()


def null_required_field_exceptions(tables: dict[str, DataFrame]) -> DataFrame:
    """A warning per row and required business field that is null (NaN counts as null).

    A column that a feed lacks altogether is one schema finding, not a warning per row.
    """
    frames = []
    for name, required in REQUIRED_FIELDS.items():
        df = tables[name]
        cols = [c for c in required if c in df.columns]
        seq = F.col("load_seq") if "load_seq" in df.columns else F.lit(None).cast("bigint")
        # One pass per feed: each null field becomes an array element, then exploded.
        missing = [F.when(_is_null(df, c), F.lit(c)) for c in cols] or [F.lit(None).cast("string")]
        hits = F.filter(F.array(*missing), lambda x: x.isNotNull())
        flagged = df.select(_well(df).alias("record_key"), seq.alias("load_seq"),
                            F.explode(hits).alias("column_name"))
        frames.append(flagged.select(F.lit(name).alias("table_name"), "column_name", "record_key", "load_seq"))
    return union_all(frames).select(
        "table_name", "column_name", "record_key", "load_seq",
        F.lit("FIELD").alias("exception_category"), F.lit("NULL_REQUIRED_FIELD").alias("exception_code"),
        F.lit("WARNING").alias("severity"))


def negative_value_exceptions(tables: dict[str, DataFrame]) -> DataFrame:
    """A warning per row and measure strictly below zero."""
    frames = []
    for name, cols in NON_NEGATIVE.items():
        df = tables[name]
        cols = [c for c in cols if c in df.columns]
        if not cols:
            continue
        pairs = F.array(*[F.when(F.col(c) < 0, F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")))
                          for c in cols])
        flagged = df.select(_well(df).alias("record_key"),
                            F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("p"))
        frames.append(flagged.select(F.lit(name).alias("table_name"), F.col("p.c").alias("column_name"),
                                     "record_key", F.col("p.v").alias("value")))
    return union_all(frames).select(
        "table_name", "column_name", "record_key", "value",
        F.lit("FIELD").alias("exception_category"), F.lit("NEGATIVE_VALUE").alias("exception_code"),
        F.lit("WARNING").alias("severity"))


def duplicate_key_exceptions(well_master: DataFrame, daily_production: DataFrame) -> DataFrame:
    """Every member row of a repeated business key, with the size of its group."""
    wm = with_group_count(well_master.select(clean_text("well_id").alias("k")), ["k"], "member_count")
    wm = wm.filter(F.col("member_count") > 1).select(
        F.lit("well_master").alias("table_name"), F.col("k").alias("record_key"), "member_count")
    dp = with_group_count(daily_production.select(clean_text("well_id").alias("w"), "date"),
                          ["w", "date"], "member_count")
    dp = dp.filter(F.col("member_count") > 1).select(
        F.lit("daily_production").alias("table_name"),
        F.concat_ws("|", F.coalesce("w", F.lit("")),
                    F.coalesce(F.col("date").cast("string"), F.lit(""))).alias("record_key"),
        "member_count")
    return wm.unionByName(dp).select(
        "table_name", "record_key", "member_count",
        F.lit("DUPLICATE").alias("exception_category"), F.lit("DUPLICATE_BUSINESS_KEY").alias("exception_code"),
        F.lit("WARNING").alias("severity"))


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Groups of fully identical rows (size two or more) per feed."""
    frames = []
    for name in ("daily_production", "chem_invoice_lines", "failure_events", "scada_readings"):
        df = tables[name]
        groups = exact_duplicate_groups(df)
        seq = F.col("load_seq") if "load_seq" in df.columns else F.lit(None).cast("bigint")
        frames.append(groups.select(F.lit(name).alias("table_name"), clean_text("well_id").alias("record_key"),
                                    seq.alias("load_seq"), "copies"))
    return union_all(frames)


def exception_records(spark: SparkSession, tables: dict[str, DataFrame],
                      staged_workovers: DataFrame | None) -> DataFrame:
    """All staging and validation findings of a run in the common record shape.

    A check whose columns a feed lacks is left out; the missing column is a finding itself.
    ``staged_workovers`` is None when that feed cannot be staged.
    """
    def shape(df: DataFrame, message) -> DataFrame:
        return df.select(F.col("table_name").alias("module"), "record_key",
                         F.col("exception_code").alias("exception_type"), "severity",
                         message.alias("message"), F.lit(True).alias("_key_is_well"))
    req = required_column_check(spark, tables)
    parts = [
        shape(req, F.concat(F.lit("missing required column "), F.col("record_key")))
        .withColumn("_key_is_well", F.lit(False)),
        shape(null_required_field_exceptions(tables),
              F.concat(F.col("column_name"), F.lit(" is null"))),
        shape(negative_value_exceptions(tables),
              F.concat(F.col("column_name"), F.lit(" = "), F.col("value").cast("string"))),
    ]
    if "well_id" in tables["well_master"].columns and {"well_id", "date"} <= set(tables["daily_production"].columns):
        parts.append(shape(duplicate_key_exceptions(tables["well_master"], tables["daily_production"]),
                           F.concat(F.lit("key shared by "), F.col("member_count").cast("string"), F.lit(" rows")))
                     .withColumn("_key_is_well", F.col("module") == "well_master"))
    if staged_workovers is not None:
        parts.append(staged_workovers.filter(F.col("date_status") == "INVALID_DATE").select(
            F.lit("workover_jobs").alias("module"), F.col("well_id").alias("record_key"),
            F.lit("INVALID_DATE").alias("exception_type"), F.lit("WARNING").alias("severity"),
            F.concat(F.lit("unreadable event_date: "), F.coalesce("event_date_raw", F.lit("<null>"))).alias("message"),
            F.lit(True).alias("_key_is_well")))
    recs = union_all(parts)
    return recs.select(
        "module",
        F.when(F.col("_key_is_well"), F.col("record_key")).alias("well_id"),
        "exception_type",
        F.coalesce("severity", F.lit("ERROR")).alias("severity"),
        "message")


def exception_log_rows(records: DataFrame, batch_id: str, logged_at) -> DataFrame:
    return records.select(F.lit(batch_id).alias("batch_id"),
                          F.lit(logged_at).cast("timestamp_ntz").alias("logged_at"),
                          "module", "well_id", "exception_type", "severity", "message")


def exception_summary(log_rows: DataFrame) -> DataFrame:
    """Logged exceptions counted by type and severity, largest first."""
    return (log_rows.groupBy("exception_type", "severity")
            .agg(F.count(F.lit(1)).alias("exception_count"))
            .orderBy(F.col("exception_count").desc(), "exception_type", "severity"))
