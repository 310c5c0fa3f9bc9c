"""Intermediate tables in the cluster's shared folder, and connected components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: it is computed once and survives
    the loss of any executor."""
    return _reread(df, run_dir(df.sparkSession, name))


def _reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A folder of its own in the shared folder for the intermediate tables of one operator's run."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.tables = spark, name, 0
        self.path = run_dir(spark, f"{name}_scratch")

    def written(self, df: DataFrame) -> DataFrame:
        """Write an intermediate table and read it back."""
        self.tables += 1
        return _reread(df, f"{self.path}/{self.tables}")

    def finish(self, result: DataFrame) -> DataFrame:
        """Write the operator's result, then delete the intermediate tables it was made from."""
        return self.finish_all(result)[0]

    def finish_all(self, *results: DataFrame) -> list[DataFrame]:
        """The same for an operator with several results."""
        results = [written(result, self.name) for result in results]
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        return results


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Connected components of links (a, b): one row (node, component) per linked node, where
    component is the smallest node reachable.

    Each pass points the larger neighbours of every node at its smallest neighbour, then every
    node and its smaller neighbours at the smallest of them, so long chains shrink by a factor per
    pass. Only minima are grouped, never neighbour lists: a node with very many links stays cheap.
    """
    edges = scratch.written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        far = (both.join(least, "a").where("b > a")
               .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        joined = far.join(least, "a")
        near = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            joined.select("a", F.col("m").alias("b")))
        edges = scratch.written(near.where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))
