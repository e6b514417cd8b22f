"""Read and write token ids as grammar-compressed binary files, ordered by document id.

A file consists of a header, shards and a trailer. The header holds ``MAGIC`` followed by four
big-endian 64-bit integers: the first and last document id, the token count and the shard count.
A shard stores whole documents as eight arrays: the document ids, the document offsets, and the
fields of its ``Grammar``. Each array is prefixed with its NumPy dtype and its length.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import binary_array, run_bounds
from reelmart.llm.binary_files import FILE_BYTES, read_files, write_files
from reelmart.llm.bpe import ByteBpe
from reelmart.llm.documents import texts_by_id
from reelmart.llm.grammar import Grammar, compress, expand
from reelmart.llm.tasks import Columns, map_batches, map_slices, slices
from reelmart.operators.numbering import OFFSET_HEADROOM
from reelmart.operators.skew import join_lookup
from reelmart.sources.filesystem import escape_glob

EXTENSION = ".tokens"
MAGIC = b"RPTOKEN1"
TRAILER = b"RPTOKEND"
SHARD_TOKENS = 1 << 19

_HEADER = ">8s4q"
_ARRAY_HEADER = "<3sQ"


class Shard(NamedTuple):
    doc_ids: np.ndarray
    offsets: np.ndarray
    grammar: Grammar


class TokenFile:
    """A zero-copy reader over a token file's bytes or memory map. Tokens decompress on access."""

    def __init__(self, content: bytes):
        if content[: len(MAGIC)] != MAGIC or content[-len(TRAILER) :] != TRAILER:
            raise ValueError("not a complete token file")
        self.shards: list[Shard] = []
        offset = struct.calcsize(_HEADER)
        for _ in range(struct.unpack_from(_HEADER, content)[-1]):
            arrays = []
            for _ in range(2 + len(Grammar._fields)):
                dtype, length = struct.unpack_from(_ARRAY_HEADER, content, offset)
                offset += struct.calcsize(_ARRAY_HEADER)
                arrays.append(np.frombuffer(content, dtype.decode(), length, offset))
                offset += arrays[-1].nbytes
            self.shards.append(
                Shard(arrays[0], arrays[1].astype(np.int64), Grammar(*arrays[2:]))
            )

    def ids(
        self, doc_id: int, start: int | None = None, stop: int | None = None
    ) -> np.ndarray:
        """Return the slice ``[start:stop]`` of a document's token ids."""
        for doc_ids, offsets, grammar in self.shards:
            row = np.searchsorted(doc_ids, doc_id)
            if row < len(doc_ids) and doc_ids[row] == doc_id:
                token_range = range(offsets[row], offsets[row + 1])[start:stop]
                return expand(
                    grammar, token_range.start, token_range.start + len(token_range)
                )
        raise KeyError(doc_id)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: ByteBpe,
    eos_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize ``(doc_id, text)``, append ``eos_id`` to each document, and write to a new folder.

    The folder's ``index`` Parquet table is written last. It lists each ``file`` with its first and
    last document id, its ``n_tokens`` and its global token offset, ``start``.

    A null or empty text produces only ``eos_id``, and a very long text produces an oversized shard.
    Null and duplicate ids are handled as in ``deduplicate_by_id``, other columns are ignored, and
    empty input produces an empty index.
    """
    spark = documents.sparkSession
    vocabulary = tokenizer.vocabulary
    slice_bytes = tokenizer.slice_bytes

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        for batch in slices(batches, "text", slice_bytes):
            ids, offsets = vocabulary.get().encode(batch["text"])
            yield from _build_shards(
                batch["doc_id"].to_numpy(), ids, offsets, eos_id, shard_tokens
            )

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [[content]] for content in _pack_files(encode_shards(batches), file_bytes)
        )

    sorted_texts = (
        texts_by_id(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_files(
        map_batches(sorted_texts, build_files, "content binary"),
        folder,
        EXTENSION,
        TRAILER,
    )
    fields = ["first_doc_id", "last_doc_id", "n_tokens"]
    headers = read_files(spark, folder, EXTENSION).select(
        "file", *(_header_field(i).alias(name) for i, name in enumerate(fields))
    )
    # This unpartitioned window only processes one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col("n_tokens")
    headers.withColumn("start", start).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document in a folder.

    ``start`` is the total token count of all earlier documents, and ``ids`` holds little-endian
    unsigned 32-bit integers.
    """

    def decode_files(batch: pa.RecordBatch) -> Iterator[Columns]:
        for content, start in zip(
            batch["content"].to_pylist(), batch["start"].to_pylist()
        ):
            for doc_ids, offsets, grammar in TokenFile(content).shards:
                ids = binary_array(expand(grammar, 0, offsets[-1]), offsets)
                yield doc_ids, start + offsets[:-1], np.diff(offsets), ids
                start += offsets[-1]

    index = spark.read.parquet(escape_glob(f"{folder}/index")).select("file", "start")
    files = read_files(spark, folder, EXTENSION)
    files_with_offsets = join_lookup(files, index, "file", headroom=OFFSET_HEADROOM)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_slices(files_with_offsets, decode_files, schema, "content")


def _build_shards(
    doc_ids: np.ndarray,
    ids: np.ndarray,
    offsets: np.ndarray,
    eos_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    ids = np.insert(ids, offsets[1:], eos_id)
    offsets = offsets + np.arange(len(offsets))
    num_shards = -(-len(ids) // shard_tokens)
    for start, end in pairwise(run_bounds(offsets[:-1] * num_shards // len(ids))):
        bounds = offsets[start : end + 1]
        yield Shard(
            doc_ids[start:end],
            bounds - bounds[0],
            compress(ids[bounds[0] : bounds[-1]]),
        )


def _pack_files(shards: Iterable[Shard], file_bytes: int) -> Iterator[bytes]:
    """Pack consecutive shards into files, rolling over once a file reaches ``file_bytes``."""
    shards = iter(shards)
    for first in shards:
        last = first
        parts = [_serialize_shard(first)]
        num_tokens = first.offsets[-1]
        while sum(map(len, parts)) < file_bytes and (shard := next(shards, None)):
            last = shard
            num_tokens = num_tokens + shard.offsets[-1]
            parts.append(_serialize_shard(shard))
        header = struct.pack(
            _HEADER, MAGIC, first.doc_ids[0], last.doc_ids[-1], num_tokens, len(parts)
        )
        yield b"".join([header, *parts])


def _serialize_shard(shard: Shard) -> bytes:
    downcast_arrays = [
        values.astype(np.min_scalar_type(values.max(initial=0)))
        for values in (shard.offsets, *shard.grammar)
    ]
    return b"".join(
        struct.pack(_ARRAY_HEADER, values.dtype.str.encode(), len(values))
        + values.tobytes()
        for values in (shard.doc_ids, *downcast_arrays)
    )


def _header_field(field_index: int) -> Column:
    hex_digits = F.hex(F.substring("content", len(MAGIC) + 8 * field_index + 1, 8))
    return F.conv(hex_digits, 16, -10).cast("bigint")
