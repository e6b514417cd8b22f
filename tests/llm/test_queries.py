"""Check the built-in queries on edge-case data against SQL, reference libraries or brute force."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmart.llm import queries, sql
from reelmart.llm.__main__ import main
from reelmart.llm.documents import SPACED_WORD
from tests.helpers import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    spans_to_positions,
    find_duplicate_positions,
    words,
)
from tests.llm.test_bpe import tiktoken_encoding
from tests.llm.test_neighbours import brute_force_neighbours, recall
from tests.llm.test_simhash import cluster_fingerprints, fingerprint

EDGE_CASE_ROWS = {
    "documents": [
        *({"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_TEXTS.items()),
        {
            "doc_id": -20,
            "text": "All rights reserved: CC BY-SA, GNU General Public License. cc by",
        },
    ],
    "pages": [
        {"page_id": -1},
        *({"page_id": -page, "html": "é" * 500} for page in (2, 3)),
    ],
    "benchmark": [{"item_id": 100, "text": "The least"}, {"item_id": 99, "text": "ID"}],
    "embeddings": [{"vec_id": -50}],
}


@pytest.fixture(scope="module")
def tables(samples):
    sample_tables = {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        for name in EDGE_CASE_ROWS
    }
    return {
        name: pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)]
        )
        for name, table in sample_tables.items()
    }


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts(tables):
    return {
        doc_id: text or ""
        for doc_id, text in to_sorted_tuples(tables["documents"].select([0, 1]))
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.warc_round_trip, sql.PAGE_RECORDS),
        (queries.decontamination, sql.BENCHMARK_HITS),
        (queries.license_scan, sql.LICENSE_MENTIONS),
    ],
    ids=["archives", "benchmark", "licences"],
)
def test_query_matches_reference_sql(spark, folder, tables, query, statement):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    expected = connection.sql(statement).to_arrow_table()
    assert to_sorted_tuples(
        query(spark, folder).select(expected.column_names)
    ) == to_sorted_tuples(expected)


def test_token_digests_match_tiktoken(spark, folder, texts):
    encode = tiktoken_encoding().encode_ordinary
    digests = []
    checksums = []
    offset = 0
    for doc_id, text in texts.items():
        ids = encode(text)
        hashes = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        digests.append((doc_id, len(ids), *hashes))
        checksums.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert to_sorted_tuples(queries.bpe_round_trip(spark, folder)) == digests
    assert to_sorted_tuples(queries.grammar_token_files(spark, folder)) == checksums


def test_language_id_is_accurate_on_held_out_documents(spark, folder, tables):
    labels = dict(to_sorted_tuples(tables["documents"].select(["doc_id", "lang"])))
    rows = queries.language_id(spark, folder).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in rows
        if held_out and labels[doc_id]
    ]
    assert len(correct) > 30 and np.mean(correct) >= 0.95


def test_fingerprints_are_written_as_sixteen_hex_digits(spark, folder, texts):
    hashes = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", cluster)
        for doc_id, cluster in cluster_fingerprints(hashes).items()
    ]
    assert to_sorted_tuples(queries.simhash_dedup(spark, folder)) == expected


def test_exact_and_fuzzy_dedup_cover_all_exact_duplicate_spans(spark, folder, texts):
    expected = find_duplicate_positions(
        {doc_id: words(text, SPACED_WORD) for doc_id, text in texts.items()}, 50
    )
    exact, fuzzy = (
        {
            row.doc_id: spans_to_positions(row.spans)
            for row in query(spark, folder).collect()
        }
        for query in (queries.suffix_array_dedup, queries.substring_dedup)
    )
    assert exact == expected and any(expected.values())
    assert all(fuzzy[doc_id] >= positions for doc_id, positions in expected.items())
    assert sum(map(bool, fuzzy.values())) <= 1.2 * sum(map(bool, expected.values()))


def test_nearest_neighbours_meet_recall_target(spark, folder, tables):
    vectors = {
        vec_id: vector
        for vec_id, vector, _ in to_sorted_tuples(tables["embeddings"])
        if vector
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    actual = queries.hilbert_neighbours(spark, folder).collect()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9


def test_cli_writes_query_results_and_archives(spark, folder, tables, tmp_path):
    main(["warc_round_trip", folder, str(tmp_path / "records")])
    main(["write_warc", folder, str(tmp_path / "crawl")])
    assert (
        spark.read.parquet(str(tmp_path / "records")).count()
        == tables["pages"].num_rows
    )
    assert list((tmp_path / "crawl").glob("*.warc.zst"))
