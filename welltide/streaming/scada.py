"""The daily telemetry fact maintained from readings as they arrive (Structured Streaming).

Readings are parsed as in staging. A reading is late when it arrives (its ``ingest_ts``) more than
48 hours after its own timestamp; late readings go to a side table and never enter the fact.

Each micro-batch adds its on-time readings to ``received``, by reading date and batch, and then
recomputes the fact for the dates it touched from all readings received for them. A backfill adds late
readings to ``received`` in the same way, so they stay in the fact whatever arrives later. So files may be
read in any order, redelivered readings count once however late they repeat, and no stream state
grows with time. A batch replayed after a restart replaces its own readings and gives the same fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from welltide.functions.text import clean_text
from welltide.operators.marks import Marks
from welltide.plans.staging import parse_readings, value_as_number
from welltide.plans.telemetry import NUMERIC_TAGS, TEXT_TAGS, scada_daily

LATE_AFTER_SECONDS = 48 * 3600


def classify_readings(readings: DataFrame) -> DataFrame:
    """Parsed readings with a readable time, each marked late or on time."""
    parsed = parse_readings(readings).filter(F.col("ts").isNotNull())
    late = F.col("ingest_ts") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
    return parsed.withColumn("is_late", late)


def _replace_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Replace the partitions that ``df`` has rows for, keep the others.

    Rows of a folder are brought together first, which spares it a small file from every task; a
    folder with very many rows is still written by several tasks.
    """
    df.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        late = rows.filter("is_late").select("load_seq", "well_id", "ts", "tag_name", "value_raw", "ingest_ts")
        late.write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        on_time = rows.filter(~F.col("is_late")).drop("is_late", "ingest_ts").withColumn("batch", F.lit(batch_id))
        _replace_parts(on_time, f"{out_dir}/received", "date", "batch")
        daily = _recomputed(on_time, out_dir)
        _replace_parts(daily, f"{out_dir}/fact", "date")
        rows.unpersist()
    return write


def _recomputed(added: DataFrame, out_dir: str) -> DataFrame:
    """The daily fact of the dates that `added` readings belong to, from all readings received for them.

    The dates are passed as a filter, so only their folders are read; there are at most as many as
    the calendar has days.
    """
    dates = [r.date for r in added.select("date").distinct().collect()]
    received = added.sparkSession.read.schema(added.schema).parquet(f"{out_dir}/received").where(F.col("date").isin(dates))
    # Copies of a reading share its well and day, so one shuffle serves both their removal and the daily fact.
    return scada_daily(received.drop("batch").repartition("well_id", "date").distinct())


def start_scada_daily_stream(readings_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                             available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from a streaming DataFrame of raw readings.

    ``available_now`` processes what is there and stops; otherwise the query
    runs with ``processing_time`` triggers until stopped. Restarting with the
    same ``checkpoint_dir`` resumes after the last committed batch.
    """
    rows = classify_readings(readings_stream)
    writer = (rows.writeStream.foreachBatch(_write_batch(out_dir.rstrip("/")))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def scada_daily_from_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current daily fact maintained by the stream."""
    columns = [f"{c} double" for c in NUMERIC_TAGS] + [f"{c} string" for c in TEXT_TAGS]
    schema = ", ".join(["well_id string", "date date", *columns, "deterioration_score double", "pre_failure_flag boolean"])
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/fact").select(*names)


def late_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings set aside as late, each once, with a batch that saw them."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/late").dropDuplicates(["load_seq"])


def _differs(column: str, numeric: bool) -> Column:
    """True where a value went to or from null, or changed: numbers by more than a millionth."""
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if not numeric:
        return ~old.eqNullSafe(new)
    apart = F.abs(old - new) > 1e-6 * F.greatest(F.abs(old), F.abs(new))
    return (old.isNull() != new.isNull()) | F.coalesce(apart, F.lit(False))


def changed_days(old: DataFrame, new: DataFrame, late: DataFrame) -> DataFrame:
    """Well-days that `new` adds to `old` or changes, with the number of their late readings of known tags."""
    counts = (late.where(F.col("tag_name").isin(NUMERIC_TAGS + TEXT_TAGS)).groupBy("well_id", "date")
              .agg(F.count_distinct("load_seq").alias("late_readings")))
    differs = [_differs(c, True) for c in (*NUMERIC_TAGS, "deterioration_score")] + [_differs(c, False) for c in (*TEXT_TAGS, "pre_failure_flag")]
    added = F.col("old.well_id").isNull()
    both = new.alias("new").join(old.alias("old"), ["well_id", "date"], "left").where(added | reduce(Column.__or__, differs))
    return both.select(
        "well_id", "date", F.when(added, "ADDED").otherwise("CHANGED").alias("change_type"),
        F.col("old.deterioration_score").alias("score_before"), F.col("new.deterioration_score").alias("score_after"),
        F.col("old.pre_failure_flag").alias("flag_before"), F.col("new.pre_failure_flag").alias("flag_after"),
    ).join(counts, ["well_id", "date"]).select(
        "well_id", "date", "change_type", "late_readings", "score_before", "score_after", "flag_before", "flag_after")


CHANGES = ("well_id string, date date, change_type string, late_readings long, score_before double, score_after double, "
           "flag_before boolean, flag_after boolean")


def backfill_late_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fold the late readings set aside since the last backfill into the fact; return the well-days it changed.

    The steps are: add the late readings to those received, write down what will change, replace the
    fact of their dates, and mark the stream's batches as applied. Each step can be repeated, so after a
    stop the next run does the rest and still reports every change. Run it between two runs of the
    stream, not beside one.
    """
    out_dir = out_dir.rstrip("/")
    applied = Marks(spark, f"{out_dir}/late_applied")
    done = applied.latest()
    batches = [b for b in Marks(spark, f"{out_dir}/late", "batch=").numbers() if done is None or b > done]
    if not batches:
        return spark.createDataFrame([], CHANGES)
    late = (spark.read.parquet(f"{out_dir}/late").where(F.col("batch") >= batches[0]).select(
        "load_seq", "well_id", "ts", F.to_date("ts").alias("date"), "tag_name", "value_raw", value_as_number("value_raw").alias("value_num"),
        clean_text("value_raw").alias("value_text"), (-1 - F.col("batch")).alias("batch")))
    _replace_parts(late, f"{out_dir}/received", "date", "batch")
    daily = _recomputed(late, out_dir)
    daily.write.mode("overwrite").parquet(f"{out_dir}/late_recomputed")
    daily = spark.read.schema(daily.schema).parquet(f"{out_dir}/late_recomputed")
    changes = f"{out_dir}/late_changes"
    if batches[-1] not in Marks(spark, f"{changes}_written").numbers():
        changed = changed_days(scada_daily_from_stream(spark, out_dir), daily, late)
        changed.write.mode("overwrite").parquet(f"{changes}/upto={batches[-1]}")
        Marks(spark, f"{changes}_written").add(batches[-1])
    _replace_parts(daily, f"{out_dir}/fact", "date")
    applied.add(batches[-1])
    return spark.read.schema(f"{CHANGES}, upto int").parquet(changes).where(F.col("upto") >= batches[0]).drop("upto")
