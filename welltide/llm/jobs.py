"""The training-data operators applied to whole tables: one function of (spark, folder) per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.llm.decontamination import contaminated
from welltide.llm.languages import predict_languages, train_languages
from welltide.llm.near_duplicates import near_duplicates
from welltide.llm.near_vectors import near_vectors
from welltide.llm.packing import pack_documents
from welltide.llm.pieces import decode_pieces, encode_pieces
from welltide.llm.quality import GOOD_AT, score_quality, train_quality
from welltide.llm.repeated_passages import repeated_passages
from welltide.llm.search import ranked_search
from welltide.llm.sharding import assign_shards
from welltide.llm.url_filter import filter_urls

#: Reference SQL for DuckDB: the same ranking by plain counting of terms.
RANKED_SEARCH_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (
    SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id
), totals AS (
    SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM sizes
), postings AS (
    SELECT term, doc_id, count(*) AS tf FROM doc_terms GROUP BY term, doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term
), scored AS (
    SELECT i.item_id, p.doc_id,
           sum(w.w * ((1000000000 * p.tf) // (1000 * p.tf + 12 * (75 + (25 * s.n * t.docs) // t.terms))))::BIGINT AS score
    FROM item_terms i JOIN postings p USING (term) JOIN weights w USING (term) JOIN sizes s USING (doc_id), totals t
    GROUP BY i.item_id, p.doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """Fold of a document, from its id alone: the same in every run and table."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return near_vectors(_table(spark, folder, "embeddings"))


def contaminated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    net, names = train_languages(docs.where(fold(3) != 1))
    asked = docs.select("doc_id", "text")
    return predict_languages(asked, net, names).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return near_duplicates(_table(spark, folder, "documents"))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards that depend on ids and the number of shards only."""
    return assign_shards(_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in packed sequences, with a checksum of their token ids."""
    return pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document has already."""
    return repeated_passages(_table(spark, folder, "documents"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    chain = train_quality(docs, _table(spark, folder, "labels").where(fold(5) != 0))
    return score_quality(docs, chain).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_AT).cast("int").alias("predicted"))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return filter_urls(_table(spark, folder, "pages"))


def pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's subword ids, and a checksum of the text decoded from them."""
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decode_pieces(encode_pieces(_table(spark, folder, "documents"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
