"""Round-trip and random-access tests for grammar compression and token files."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.bpe import ByteBpe
from reelmart.llm.grammar import compress, expand
from reelmart.llm.queries import TOKENIZER_FILE
from reelmart.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.helpers import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    make_dirty_documents_df,
)
from tests.llm.test_bpe import make_reference_tokenizer

RUNS = st.lists(
    st.tuples(st.lists(st.integers(0, 5), max_size=5), st.integers(1, 60)), max_size=30
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteBpe(spark, TOKENIZER_FILE)


@settings(max_examples=300, deadline=None, database=None)
@given(RUNS, st.data())
def test_expand_returns_original_ids_for_any_range(runs, data):
    ids = np.array(
        [token for pattern, repeats in runs for token in pattern * repeats], np.int32
    )
    grammar = compress(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert expand(grammar, 0, len(ids)).tolist() == ids.tolist()
    assert expand(grammar, start, stop).tolist() == ids[start:stop].tolist()


def test_more_frequent_overlapping_pair_is_replaced_first():
    grammar = compress(np.array([0, 1, 2, 3] * 4 + [1, 2, 4, 1, 2, 5]))
    rules = list(zip(grammar.left.tolist(), grammar.right.tolist()))
    assert rules[0] == (1, 2) and (0, 1) not in rules
    assert grammar.lengths.tolist() == [2, 3, 4] and len(grammar.sequence) == 8


def test_compresses_repeats_and_seeks_from_sampled_offsets():
    random_ids = np.random.default_rng(1).integers(0, 200_000, 3000)
    ids = np.concatenate([np.tile(random_ids[:500], 40), random_ids[500:]])
    grammar = compress(ids)
    assert len(grammar.sequence) < 2600 and len(grammar.samples) > 5
    assert expand(grammar, 19_990, 21_000).tolist() == ids[19_990:21_000].tolist()


def test_shard_too_large_for_packed_sort_round_trips():
    ids = np.concatenate([np.arange(2_200_000), np.tile([5, 9], 8)])
    grammar = compress(ids)
    assert len(grammar.left) and np.array_equal(expand(grammar, 0, len(ids)), ids)


def test_token_files_contain_all_documents_in_order(
    spark, many_partitions, tokenizer, tmp_path
):
    rng = random.Random(2)
    texts = {
        doc_id * 3: " ".join(random_words(rng, 40) * rng.randint(1, 9))
        for doc_id in range(120)
    }
    texts |= EDGE_CASE_TEXTS
    output_dir = tmp_path / "odd [name] {1}"
    documents_df = make_dirty_documents_df(spark, texts)
    write_token_files(
        documents_df, str(output_dir), tokenizer, shard_tokens=3000, file_bytes=5000
    )

    encode = make_reference_tokenizer().encode
    expected = []
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert to_sorted_tuples(read_token_files(spark, str(output_dir))) == expected

    files = [path.read_bytes() for path in output_dir.glob("*.tokens")]
    assert len(files) > 8 and sum(map(len, files)) < offset
    for content in files:
        doc_id = TokenFile(content).shards[-1].doc_ids[-1]
        expected_ids = [*encode(texts[doc_id] or "", add_special_tokens=False).ids, 0][
            3:40
        ]
        assert TokenFile(content).ids(doc_id, 3, 40).tolist() == expected_ids
    with pytest.raises(KeyError):
        TokenFile(files[0]).ids(1)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(files[0][:-1])


def test_empty_input_produces_empty_index(spark, tokenizer, tmp_path):
    write_token_files(make_documents_df(spark, {}), str(tmp_path / "tokens"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0
