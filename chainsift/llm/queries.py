"""Ready-to-run text jobs over the ``documents`` and ``labels`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.llm.language_model import score_documents
from chainsift.llm.licenses import scan_licenses
from chainsift.llm.mixing import plan_mix
from chainsift.llm.packing import pack_documents
from chainsift.llm.quality import judge_quality
from chainsift.llm.ranking import search_documents
from chainsift.llm.resampling import resample
from chainsift.llm.sharding import shard_documents
from chainsift.llm.simhash import near_duplicate_groups
from chainsift.llm.sketches import compare_neighbours
from chainsift.llm.toxicity import fit_toxicity, toxicity_column
from chainsift.llm.warc import read_archives, write_archives
from chainsift.session import fresh_dir

TOXIC_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold for held-out tests, from its id; documents without id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 1,024 tokens."""
    return pack_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document that a mix of all sources by weights 5, 2, 1 takes."""
    return plan_mix(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, compared with that of an edited text and of the next document."""
    return compare_neighbours(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and backoff log-probabilities of all documents; a fifth is held out of learning."""
    return score_documents(table(spark, data_dir, "documents"), fold(5) == 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents; a quarter is held out of learning."""
    documents = table(spark, data_dir, "documents")
    model = fit_toxicity(documents, table(spark, data_dir, "labels"), fold(4) != 2)
    scored = documents.select("doc_id", (fold(4) == 2).alias("held_out"), toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the near-duplicate group it belongs to."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with their place and coverage."""
    return scan_licenses(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, and where each goes when a ninth is added."""
    dealt = shard_documents(table(spark, data_dir, "documents"), 8, fresh_dir(spark, "slot-map"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", "next_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of all documents and whether each is kept."""
    judged = judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as the records of WARC archives, which are written first and then read back."""
    folder = fresh_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder, payloads=False).where("damage is null")

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn by how much they read like the benchmark."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 25)
