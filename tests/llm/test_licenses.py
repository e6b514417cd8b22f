"""Test that license notices match when their key phrases and enough of their words are present."""

import pytest

from reelmart.llm.documents import PLAIN_WORD
from reelmart.llm.license_templates import MENTIONS, NOTICES, Template
from reelmart.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_dirty_documents_df,
    words,
)

TEMPLATES = dict(enumerate([*MENTIONS, *NOTICES], 100))

TEXTS = EDGE_CASE_TEXTS | {
    1: "CC BY cc-by CC_BY cc",
    2: "Licensed under the Apache License (the Version 2.0)",
    3: "Licensed under the Apache License, Version 1.1",
    4: "The Apache helicopter has a license, version 2.0",
    5: "reserved rights all; general license public; all rights reservedé",
    6: "See the MIT license",
    7: "the " * 50_000 + "All rights reserved. " * 2000,
}
TEXTS |= {
    doc_id: f"Two words: {template.text.upper()} end"
    for doc_id, template in TEMPLATES.items()
}


@pytest.fixture(scope="module")
def found(spark):
    rows = scan_licenses(make_dirty_documents_df(spark, TEXTS)).collect()
    assert sorted((row.doc_id, row.n_words) for row in rows) == [
        (doc_id, len(words(text, PLAIN_WORD))) for doc_id, text in sorted(TEXTS.items())
    ]
    return {row.doc_id: row.matches for row in rows}


def test_every_template_matches_itself_with_full_score(found):
    for doc_id, template in TEMPLATES.items():
        assert found[doc_id].count((2, template.label, 1.0, template.text)) == 1


def test_each_occurrence_matches_once_regardless_of_text_length(found):
    assert [match.start for match in found[1]] == [0, 2, 4]
    assert [match.start for match in found[7]] == list(range(50_000, 56_000, 3))


def test_tolerates_shifted_or_missing_words_but_requires_key_phrases(found):
    assert [(match.label, match.score) for match in found[2]] == [("apache-2.0", 1.0)]
    (partial_match,) = found[6]
    assert partial_match.label == "mit" and 0.5 <= partial_match.score < 1
    assert not any(found[doc_id] for doc_id in (3, 4, 5, *EDGE_CASE_TEXTS))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, {})).count() == 0


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(make_documents_df(spark, {}), [Template("vague", "some rights")])
