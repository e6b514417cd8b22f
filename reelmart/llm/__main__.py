"""Apply a corpus operator to a folder of Parquet tables and write the result."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmart.llm import queries
from reelmart.llm.bpe import ByteBpe
from reelmart.llm.documents import read_table
from reelmart.llm.token_files import write_token_files
from reelmart.llm.warc import write_archives
from reelmart.session import start_session


def write_warc(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the pages as .warc.zst files."""
    write_archives(read_table(spark, data_dir, "pages"), folder)


def write_tokens(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the documents' token ids as grammar-compressed files."""
    tokenizer = ByteBpe(spark, queries.TOKENIZER_FILE)
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer)


WRITERS = {"write_warc": write_warc, "write_tokens": write_tokens}
QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs = QUERIES | WRITERS
    parser = argparse.ArgumentParser(
        prog="python -m reelmart.llm",
        description=__doc__,
        epilog="\n".join(f"{name:21}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument(
        "data", help="the folder of documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    # In local mode, all tasks would otherwise share 1 GB. Explicit Spark settings take precedence.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    spark = start_session(f"reelmart {args.job}")
    if args.job in WRITERS:
        WRITERS[args.job](spark, args.data, args.output)
    else:
        QUERIES[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
