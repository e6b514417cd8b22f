"""Queries that run each operator on a full table. Each takes ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``embeddings``, ``pages`` and ``benchmark`` Parquet tables.
When an operator's output is as large as its input, the query returns digests for comparing results
across runs or systems. Output files are written to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.bpe import ByteBpe
from reelmart.llm.decontamination import find_contamination
from reelmart.llm.documents import read_table
from reelmart.llm.language import identify_languages, train_language_model
from reelmart.llm.license_templates import MENTIONS
from reelmart.llm.licenses import scan_licenses
from reelmart.llm.neighbours import nearest_neighbours
from reelmart.llm.passages import remove_passages
from reelmart.llm.simhash import simhash_components
from reelmart.llm.suffix_array import remove_repeats
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.warc import read_archives, write_archives
from reelmart.scratch import scratch_folder

# Vocabulary files in TOKENIZER_DIR.
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )
    return neighbours.orderBy("query_id", "rank")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = ByteBpe(spark, RANKS_FILE).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return licence labels per document; base columns cover only short mentions like "CC BY"."""
    matches = F.col("matches")
    mention_texts = [template.text for template in MENTIONS]
    mentions = F.filter(matches, lambda match: match["template"].isin(mention_texts))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        _join_sorted_distinct(mentions["label"]).alias("base_labels"),
        _join_sorted_distinct(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read back each page's record."""
    folder = scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def grammar_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's offset, length and checksum."""
    folder = scratch_folder(spark, "tokens")
    tokenizer = ByteBpe(spark, TOKENIZER_FILE)
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 50 words that appear verbatim in an earlier document."""
    return _format_dedup_result(
        remove_repeats(read_table(spark, data_dir, "documents"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 50 words that match an earlier document at 80% identity or more."""
    return _format_dedup_result(
        remove_passages(read_table(spark, data_dir, "documents"))
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _join_sorted_distinct(strings: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.array_distinct(strings)))


def _format_dedup_result(df: DataFrame) -> DataFrame:
    has_duplicate = (F.col("removed_words") > 0).alias("has_duplicate")
    return df.select(
        "document.doc_id", has_duplicate, "removed_words", "spans", "document.text"
    )
