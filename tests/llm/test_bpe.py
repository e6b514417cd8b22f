"""Test that BPE token ids match the tiktoken and tokenizers libraries and decode losslessly."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm.arrays import list_array
from reelmart.llm.bpe import ByteBpe
from reelmart.llm.queries import RANKS_FILE, TOKENIZER_FILE
from reelmart.llm.vocabulary import Vocabulary, load_vocabulary
from reelmart.session import create_local_df
from tests.helpers import get_physical_plan, to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fragments that exercise the boundary cases of the split pattern.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　'.,-_9é漢あ—©😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "A",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=6
)


def tiktoken_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_reference_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, RANKS_FILE)


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_chunking_and_cache_eviction_preserve_token_ids(name):
    vocabulary = Vocabulary(load_vocabulary(name), remembered_chunks=50)
    reference = tiktoken_encoding(name)

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS)
    def check(texts):
        ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
        assert list_array(ids, offsets).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )
        assert vocabulary.decode(ids, offsets).to_pylist() == [
            text.encode() for text in texts
        ]

    check()


def test_ids_and_offsets_match_reference_tokenizer(spark, bpe):
    reference_encode = make_reference_tokenizer().encode
    encoded_df = bpe.encode(make_documents_df(spark, EDGE_CASE_TEXTS))
    rows = to_sorted_tuples(encoded_df)
    assert [row[0] for row in rows] == sorted(EDGE_CASE_TEXTS)
    for doc_id, ids, starts, ends in rows:
        expected = reference_encode(
            EDGE_CASE_TEXTS[doc_id] or "", add_special_tokens=False
        )
        assert (ids, list(zip(starts, ends))) == (expected.ids, expected.offsets)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_round_trip_preserves_every_row(spark, bpe):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, "long é " * 900_000),
    ]
    result_df = bpe.round_trip(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(1)
    )
    assert to_sorted_tuples(result_df.drop("ids")) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_ids_split_mid_character_can_be_reassembled(spark, bpe):
    text = "a😀漢b"
    ids = tiktoken_encoding().encode_ordinary(text)
    id_slices = [
        part for split in range(len(ids)) for part in (ids[:split], ids[split:])
    ]
    id_lists = [None, [None, -1, 10**6, ids[0]], *id_slices]
    ids_df = create_local_df(
        spark, list(enumerate(id_lists)), "doc_id bigint, ids array<int>"
    )
    null_row, invalid_ids_row, *decoded = to_sorted_tuples(
        bpe.decode(ids_df.coalesce(1))
    )
    assert (null_row, invalid_ids_row) == ((0, b"", "", b""), (1, b"", "a", b""))
    assert any(tail for *_, tail in decoded)
    for (_, _, first, tail), (_, head, second, _) in zip(decoded[::2], decoded[1::2]):
        assert first + (tail + head).decode() + second == text


def test_empty_input_returns_no_rows(spark, bpe):
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, {}), with_offsets=False)).count()
        == 0
    )


def test_rejects_lossy_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
