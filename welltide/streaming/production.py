"""The daily production fact kept current as production files arrive.

Each run takes the delivered files that no run has committed yet (in file
name order, at most ``files_per_run``), stores their rows by production month,
recomputes the months they touch from every row received for them, and leaves
all other months as they are. A run commits by writing one small commit record
last, which names its files and months; everything before it is written to
folders named after the run number, so a run that stops part-way is simply
redone by the next run, overwriting its own partial output. A file is therefore
never applied twice and never skipped, and the fact after the last file equals
the batch fact over the whole feed.

State folder layout (all under ``state_dir``):

    received/run=N/month=M/   rows of the files taken by run N
    fact/run=N/month=M/       the months that run N replaced
    commits/run=N/            one row per file committed by run N (written last)

The current fact is, for every month, the copy of the last committed run that
touched it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from welltide.plans.facts import fact_production_daily
from welltide.sources.feeds import RAW_SCHEMAS

log = logging.getLogger(__name__)

COMMIT_SCHEMA = "source_file string, months array<int>, run bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def committed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files committed so far, with the run that committed them and the months that run touched."""
    path = f"{state_dir}/commits"
    if not _exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def last_run(spark: SparkSession, state_dir: str) -> int:
    row = committed(spark, state_dir).agg(F.max("run").alias("r")).first()
    return int(row["r"]) if row and row["r"] is not None else 0


def pending_files(daily_production: DataFrame, done: DataFrame, limit: int | None) -> list[str]:
    """Names of delivered files not yet committed, in name order (at most ``limit``)."""
    todo = (daily_production.select("source_file").distinct()
            .join(done.select("source_file"), "source_file", "left_anti").orderBy("source_file"))
    if limit:
        todo = todo.limit(limit)
    # One name per delivered file: this list is bounded by the files of one run.
    return [r["source_file"] for r in todo.collect()]


def _months(df: DataFrame) -> DataFrame:
    """The rows with their production month as a number such as 202401."""
    return df.withColumn("month", F.year("date") * 100 + F.month("date"))


def _replace_run(df: DataFrame, path: str) -> None:
    """Write one run's rows by month, in place of all that an earlier attempt at the run left."""
    df.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)


def current_fact(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Every month as its last committed run left it; None before the first commit."""
    done = committed(spark, state_dir)
    if last_run(spark, state_dir) == 0:
        return None
    # One row per calendar month.
    latest = done.select(F.explode("months").alias("month"), "run").groupBy("month").agg(F.max("run").alias("run")).collect()
    folders = [r.run * 1_000_000 + r.month for r in latest]
    schema = fact_production_daily(spark.createDataFrame([], RAW_SCHEMAS["daily_production"])).schema
    # The filter reads folder names only, so no other copy of a month is opened.
    fact = spark.read.schema(schema.add("run", LongType()).add("month", IntegerType())).parquet(f"{state_dir}/fact")
    return fact.where((F.col("run") * 1_000_000 + F.col("month")).isin(folders)).drop("run", "month")


def apply_next_run(spark: SparkSession, daily_production: DataFrame, state_dir: str,
                   files_per_run: int | None = None, stop_after: str | None = None) -> list[str]:
    """Apply the next pending files; return their names (empty when nothing is pending).

    ``stop_after`` ("received" or "fact") ends the run early after that step,
    as a crash would, without committing; the next run redoes it.
    """
    state_dir = state_dir.rstrip("/")
    prev = last_run(spark, state_dir)
    files = pending_files(daily_production, committed(spark, state_dir), files_per_run)
    if not files:
        return []
    run = prev + 1
    new_rows = daily_production.filter(F.col("source_file").isin(files))
    _replace_run(_months(new_rows), f"{state_dir}/received/run={run}")
    if stop_after == "received":
        return files

    received = spark.read.schema(_months(new_rows).withColumn("run", F.lit(run)).schema).parquet(f"{state_dir}/received")
    # At most one number per calendar month.
    months = [r.month for r in received.where((F.col("run") == run) & F.col("month").isNotNull()).select("month").distinct().collect()]
    # Later folders are left over from runs that never committed.
    rows = received.where((F.col("run") <= run) & F.col("month").isin(months)).drop("run", "month")
    _replace_run(_months(fact_production_daily(rows)), f"{state_dir}/fact/run={run}")
    if stop_after == "fact":
        return files

    commit = spark.createDataFrame([(f, months) for f in files], "source_file string, months array<int>").coalesce(1)
    commit.write.mode("overwrite").parquet(f"{state_dir}/commits/run={run}")
    log.info("production run %d committed %d files", run, len(files))
    return files


def production_fact_incremental(spark: SparkSession, daily_production: DataFrame, state_dir: str,
                                files_per_run: int | None = None) -> DataFrame:
    """Apply runs until no file is pending; return the current fact."""
    while apply_next_run(spark, daily_production, state_dir, files_per_run):
        pass
    fact = current_fact(spark, state_dir.rstrip("/"))
    if fact is None:
        return fact_production_daily(daily_production.limit(0))
    return fact
