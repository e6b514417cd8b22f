"""Byte-level BPE encoding and decoding of DataFrames, without a shuffle."""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.arrays import flatten_values, list_array
from reelmart.llm.documents import sanitize_text
from reelmart.llm.tasks import SLICE_SIZE, Columns, PerWorker, map_slices, slices
from reelmart.llm.vocabulary import MAX_CACHED_CHUNKS, Vocabulary, load_vocabulary

# Each slice of text is looked up against the whole chunk cache; larger slices amortize that cost.
ENCODED_BYTES = 4 << 20

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class ByteBpe:
    """Distributed byte-level BPE tokenizer using a vocabulary read by ``load_vocabulary``.

    Every method returns one row per input row, even for null or duplicate ids, and ignores extra
    columns. A null text or id list is treated as empty. Texts are never truncated, and special
    tokens are neither added nor recognised.

    Each worker encodes ``slice_bytes`` of text at a time and caches the token ids of
    ``remembered_chunks`` words. Lower values trade speed for memory without affecting results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_bytes: int = ENCODED_BYTES,
        remembered_chunks: int = MAX_CACHED_CHUNKS,
    ):
        self.vocabulary = PerWorker(
            spark, Vocabulary, load_vocabulary(path), remembered_chunks
        )
        self.slice_bytes = slice_bytes

    def encode(self, documents: DataFrame, with_offsets: bool = True) -> DataFrame:
        """Encode ``(doc_id, text)`` rows as ``(doc_id, ids, starts, ends)``.

        ``starts`` and ``ends`` give each token's half-open range of code points. A character split
        across tokens is included in each of their ranges. Both columns are omitted if
        ``with_offsets`` is false.
        """
        worker_vocab = self.vocabulary

        def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            vocabulary = worker_vocab.get()
            texts = batch["text"]
            ids, offsets = vocabulary.encode(texts)
            ranges = (
                vocabulary.character_offsets(texts, ids, offsets)
                if with_offsets
                else ()
            )
            yield batch["doc_id"], *(
                list_array(values, offsets) for values in (ids, *ranges)
            )

        schema = "doc_id bigint, ids array<int>"
        if with_offsets:
            schema += ", starts array<int>, ends array<int>"
        return map_slices(
            _select_texts(documents), encode_batch, schema, size=self.slice_bytes
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``(doc_id, ids)`` rows into ``(doc_id, head, text, tail)``.

        Token bytes are concatenated before UTF-8 decoding to restore characters split across
        tokens. If the ids start or end mid-character, the partial bytes are returned in ``head`` or
        ``tail`` so they can be combined with the adjacent sequence. Other invalid bytes become
        U+FFFD; null and unknown ids are skipped.
        """
        worker_vocab = self.vocabulary

        def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            decoded = _decoded_bytes(worker_vocab.get(), batch["ids"]).to_pylist()
            yield batch["doc_id"], *zip(*map(_split_at_utf8_boundaries, decoded))

        token_ids = encoded.select(F.col("doc_id").cast("bigint"), "ids")
        schema = "doc_id bigint, head binary, text string, tail binary"
        return map_slices(token_ids, decode_batch, schema, "ids")

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode texts and decode them to bytes in one pass, as ``(doc_id, ids, decoded)``."""
        worker_vocab = self.vocabulary

        def round_trip_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            ids = list_array(*worker_vocab.get().encode(batch["text"]))
            pa.default_memory_pool().release_unused()
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            for part in slices([encoded], "ids", SLICE_SIZE // 8):
                yield part["doc_id"], part["ids"], _decoded_bytes(
                    worker_vocab.get(), part["ids"]
                )

        schema = "doc_id bigint, ids array<int>, decoded binary"
        return map_slices(
            _select_texts(documents), round_trip_batch, schema, size=self.slice_bytes
        )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def _decoded_bytes(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_values(id_lists)
    return vocabulary.decode(ids.fill_null(-1).to_numpy(), offsets)


def _split_at_utf8_boundaries(data: bytes) -> tuple[bytes, str, bytes]:
    """Return leading continuation bytes, decoded text and any trailing partial UTF-8 sequence."""
    head_length = len(data[:3]) - len(data[:3].lstrip(_CONTINUATION_BYTES))
    text, consumed = codecs.utf_8_decode(data[head_length:], "replace", False)
    return data[:head_length], text, data[head_length + consumed :]
