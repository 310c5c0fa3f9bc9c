"""Landing: raw CSV deliveries become typed Parquet feeds that every job can run on.

A landed folder looks like any other feed folder (``<feed>.parquet``), so jobs take it as their
feed folder. Lines that do not fit are set aside in ``_quarantine/<feed>`` with the reason.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from welltide.sources.feeds import RAW_SCHEMAS, clean_header

#: Where a landed row came from: the delivered file, the run that landed it, and the delivering system.
LINEAGE = ["source_file_name", "batch_id", "source_system"]

_RAW_LINE = "_raw_line"

#: Quotes inside quoted text are doubled, and quoted text may run over several lines.
_CSV = {"header": True, "multiLine": True, "escape": '"', "recursiveFileLookup": True}


def _schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def read_csv_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Every delivered line of a feed: typed columns, the file's name, and `problem`, null where the line fits.

    Columns are found by their cleaned header; a column that the delivery lacks is null, and one that
    the feed does not know is ignored. Only an empty field is null; other text is kept as it is. All
    files of a delivery must have the same header line: Spark stops at a file that differs.
    """
    headers = spark.read.options(**_CSV).csv(path).columns
    # Positions, not names: loosely spelled headers may hold dots or backticks.
    text = StructType()
    for header in headers:
        text.add(header, "string")
    lines = (spark.read.options(**_CSV, enforceSchema=False, columnNameOfCorruptRecord=_RAW_LINE)
             .schema(text.add(_RAW_LINE, "string")).csv(path)
             .select("*", F.col("_metadata.file_name").alias("source_file_name")))
    lines = lines.toDF(*[f"c{i}" for i in range(len(headers))], _RAW_LINE, "source_file_name")
    place = {clean_header(h): f"c{i}" for i, h in reversed(list(enumerate(headers)))}
    columns: list[Column] = []
    misfits: list[Column] = []
    for field in _schema(name):
        if field.name not in place:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.nullif(F.col(place[field.name]), F.lit(""))
        typed = raw.try_cast(field.dataType)
        columns.append(typed.alias(field.name))
        misfits.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(f"{field.name} is no {field.dataType.simpleString()}")))
    problem = F.when(F.col(_RAW_LINE).isNotNull(), "number of fields differs from the header").otherwise(F.coalesce(*misfits, F.lit(None)))
    given = F.to_json(F.struct(*[F.col(c).alias(h) for h, c in place.items()]))
    return lines.select(*columns, "source_file_name", problem.alias("problem"), F.coalesce(_RAW_LINE, given).alias("line"))


def land_csv_feed(spark: SparkSession, path: str, name: str, out_dir: str, batch_id: str, source_system: str) -> DataFrame:
    """Write one feed's CSV files (a file or a folder) as ``out_dir/name.parquet`` and return the table.

    Lines with a wrong number of fields, or with a value that is not of its column's type, go to
    ``out_dir/_quarantine/name`` with their text, file and problem. They are counted while the
    table is written, so the files are read a second time only if there are any. Landing a feed again
    replaces both tables.
    """
    lines = read_csv_lines(spark, path, name)
    lineage = [F.lit(batch_id).alias("batch_id"), F.lit(source_system).alias("source_system")]
    seen = Observation()
    table = (lines.observe(seen, F.count("problem").alias("misfits")).where("problem is null")
             .select(*[f.name for f in _schema(name)], "source_file_name", *lineage))
    _replace(table, f"{out_dir}/{name}.parquet")
    aside = lines.where("problem is not null") if seen.get["misfits"] else spark.createDataFrame([], lines.schema)
    _replace(aside.select("line", "problem", "source_file_name", *lineage), f"{out_dir}/_quarantine/{name}")
    return spark.read.schema(table.schema).parquet(f"{out_dir}/{name}.parquet")


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """What arrived: rows, filled values and distinct values of every column but the lineage.

    Values are counted per column and value first, so a column with few values shrinks in every task
    and one with many spreads over all of them.
    """
    return reduce(DataFrame.unionByName, (_profile(name, df.drop(*LINEAGE)) for name, df in tables.items()))


def _profile(name: str, df: DataFrame) -> DataFrame:
    def as_text(column: str) -> Column:
        value = F.col(column)
        # Adding zero makes -0.0 and 0.0 the same value, as they compare equal.
        return (value + F.lit(0.0) if isinstance(df.schema[column].dataType, DoubleType) else value).cast("string")

    cells: Iterable[Column] = [F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in df.columns]
    counted = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value").count()
    return counted.groupBy("column_name").agg(
        F.sum("count").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias("filled_count"),
        F.count("value").alias("distinct_count")).select(F.lit(name).alias("table_name"), "column_name", "row_count", "filled_count", "distinct_count")
