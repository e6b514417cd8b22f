"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns,
regardless of their names. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
``doc_id``, keeping the greatest text. Nulls in other columns are preserved, texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.bpe import ByteBpe
from reelmart.llm.decontamination import find_contamination
from reelmart.llm.documents import deduplicate_by_id, read_table, exclude_ids
from reelmart.llm.language import identify_languages, train_language_model
from reelmart.llm.passages import remove_passages
from reelmart.llm.queries import RANKS_FILE
from reelmart.llm.simhash import simhash_components
from reelmart.scratch import keeps_only_result
from reelmart.session import start_session

# The predicted language must be more likely than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to one of the corpus's languages.

    The model is trained on the documents' own labels. If it has no languages, filtering is skipped.
    """
    docs = deduplicate_by_id(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(docs, model)
    return exclude_ids(docs, predictions.filter(F.col("score") <= MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash connected component."""
    docs = deduplicate_by_id(docs)
    components = simhash_components(docs, shingle_words=3, radius=2)
    return exclude_ids(docs, components.filter("doc_id != component_id"))


def cut_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars``, and drop texts left empty."""
    document = F.col("document")
    is_unchanged = F.col("removed_words") == 0
    deduped = remove_passages(docs).filter(is_unchanged | (document["text"] != ""))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, document["n_chars"]).otherwise(
            F.length(document["text"])
        )
        deduped = deduped.withColumn("document", document.withField("n_chars", n_chars))
    return deduped.select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    docs = deduplicate_by_id(docs)
    hits = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_ids(docs, hits.filter("n_hit > 0"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``(doc_id, text, n_tokens, ids)``.

    ``text`` is decoded back from the token ids. Null text is treated as an empty string.
    """
    # The earlier stages have grown the executors' heaps, which leaves less memory for Python.
    return (
        ByteBpe(spark, RANKS_FILE, slice_bytes=1 << 20, remembered_chunks=400_000)
        .round_trip(deduplicate_by_id(docs))
        .select(
            "doc_id",
            F.col("decoded").cast("string").alias("text"),
            F.size("ids").cast("bigint").alias("n_tokens"),
            "ids",
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_copied_passages),
    ("decontamination", drop_contaminated),
    ("bpe_round_trip", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    run_stage = keeps_only_result(lambda df, stage: stage(spark, df, sf_dir))
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    run(start_session("reelmart corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
