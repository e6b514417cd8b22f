"""Byte-level BPE vocabularies for the ``tokenizers`` library, applied to Arrow arrays."""

from __future__ import annotations

import base64
import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    take_ranges,
)

# Per-worker limits on the token id cache: number of distinct text chunks, and their total bytes.
MAX_CACHED_CHUNKS = 1_500_000
MAX_CACHED_BYTES = 24 << 20

_CHUNKS_PER_CALL = 128

_OTHER, _SPACE, _ALPHANUMERIC, _BEYOND_ASCII = range(4)


def byte_characters() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def load_vocabulary(path: str) -> str:
    """Load a byte-level tokenizer's JSON definition from a ``.json`` or ``.tiktoken`` file.

    Relative paths are resolved against ``TOKENIZER_DIR``, if set. Only the driver application reads
    the file. Pre-tokenization follows GPT-2: text is split into English contractions and runs of
    letters, digits, other symbols and whitespace.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.suffix == ".tiktoken":
        return _tokenizer_from_ranks(file.read_bytes()).to_str()
    definition = file.read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


class Vocabulary:
    """Encodes and decodes whole columns. Special tokens in the input are treated as ordinary text.

    Texts are split into roughly word-sized chunks at boundaries that no token can span. The library
    encodes a chunk the first time a worker sees it, and later occurrences are served from a cache
    using array lookups.
    """

    def __init__(self, definition: str, remembered_chunks: int = MAX_CACHED_CHUNKS):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._bytes, self._byte_offsets = flatten_bytes(
            pa.array(_token_bytes(self._tokenizer))
        )
        self._token_sizes = np.diff(self._byte_offsets)
        self._max_chunks = remembered_chunks
        self._chunks = pa.array([], pa.binary())
        self._chunk_ids = np.zeros(0, np.int32)
        self._chunk_offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _safe_split_offsets(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = _take_rows(*self._look_up(binary_array(data, boundaries)))
        self._forget_latest()
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def character_offsets(
        self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open code point range of each token from ``encode`` within its text."""
        data, text_offsets = flatten_bytes(texts)
        byte_to_char = lengths_to_offsets(data & 0xC0 != 0x80)
        token_offsets = lengths_to_offsets(self._token_sizes[ids])
        text_starts = np.repeat(byte_to_char[text_offsets[:-1]], np.diff(offsets))
        starts = byte_to_char[token_offsets[:-1] + 1] - 1
        return starts - text_starts, byte_to_char[token_offsets[1:]] - text_starts

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes, skipping out-of-vocabulary ids."""
        # The entry after the last token is empty.
        unknown_id = len(self._token_sizes) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = _take_rows(self._bytes, self._byte_offsets, ids)
        return binary_array(data, token_offsets[offsets])

    def _look_up(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct chunks' token ids and offsets, and each chunk's dictionary index."""
        dict_encoded = pc.dictionary_encode(chunks)
        distinct = dict_encoded.dictionary
        # Hash the few distinct chunks and probe with the many cached ones to stay in the CPU cache.
        matches = pc.index_in(self._chunks, distinct)
        slots = np.full(len(distinct), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        self._remember(distinct.take(cache_misses))
        return (
            *_take_rows(self._chunk_ids, self._chunk_offsets, slots),
            dict_encoded.indices.to_numpy(),
        )

    def _remember(self, chunks: pa.Array) -> None:
        ids, offsets = self._encode_chunks(chunks)
        self._chunk_offsets = np.append(
            self._chunk_offsets, offsets[1:] + len(self._chunk_ids)
        )
        self._chunk_ids = np.append(self._chunk_ids, ids)
        self._chunks = pa.concat_arrays([self._chunks, chunks])

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(chunks)
        # Batch adjacent chunks into one tokenizer call when their boundary is a safe split point.
        is_batch_boundary = ~_safe_split_offsets(data)[offsets]
        is_batch_boundary[::_CHUNKS_PER_CALL] = True
        texts = binary_array(data, offsets[is_batch_boundary], "string").to_pylist()
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)

    def _forget_latest(self) -> None:
        """Evict the newest entries to fit the cache limits, since frequent chunks appear early."""
        cumulative_bytes = lengths_to_offsets(pc.binary_length(self._chunks).to_numpy())
        num_retained = min(
            self._max_chunks,
            np.searchsorted(cumulative_bytes, MAX_CACHED_BYTES, "right") - 1,
        )
        self._chunks = self._chunks[:num_retained]
        self._chunk_offsets = self._chunk_offsets[: num_retained + 1]
        self._chunk_ids = self._chunk_ids[: self._chunk_offsets[-1]]


def _take_rows(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return take_ranges(values, offsets[:-1][rows], offsets[1:][rows])


def _tokenizer_from_ranks(content: bytes) -> Tokenizer:
    """Build a BPE tokenizer that merges any pair forming a token, lowest resulting rank first."""
    characters = byte_characters()
    entries = (line.split() for line in content.splitlines() if line)
    ranks = {
        "".join(characters[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in entries
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token id's bytes via the inverse byte mapping, plus a trailing empty entry."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_characters())
    }
    base_vocab = tokenizer.get_vocab(with_added_tokens=False)
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = {
        token_id: token.content.encode() for token_id, token in added_tokens.items()
    }
    for token, token_id in base_vocab.items():
        if token_id not in added_tokens:
            tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
    return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]


def _byte_kind(byte: int) -> int:
    if byte >= 0x80:
        return _BEYOND_ASCII
    return (
        _SPACE
        if bytes([byte]).isspace()
        else _ALPHANUMERIC if chr(byte).isalnum() else _OTHER
    )


_BYTE_KINDS = bytes(map(_byte_kind, range(256)))


def _safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer splits regardless of context.

    These are where whitespace begins, and where an ASCII symbol follows an ASCII letter or digit.
    """
    byte_kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    may_end_space = byte_kinds == _SPACE
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_kinds[1:] == _SPACE) & ~may_end_space[:-1]
    is_boundary[1:-1] |= (byte_kinds[1:] == _OTHER) & (byte_kinds[:-1] == _ALPHANUMERIC)
    return is_boundary
