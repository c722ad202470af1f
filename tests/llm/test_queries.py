"""Each query returns a row for every document, on tables with nulls and repeated rows too."""

import pytest

from rasterfold.llm import queries
from rasterfold.tables import read_table

PER_DOCUMENT = [
    queries.source_mix, queries.languages, queries.near_duplicates, queries.word_piece_counts, queries.bpe_roundtrip,
    queries.personal_data_spans, queries.text_quality, queries.toxicity_scores, queries.exact_duplicates,
]


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_a_row_for_every_document(spark, odd_dir, query):
    docs = read_table(spark, odd_dir, "documents").select("doc_id")
    got = query(spark, odd_dir).select("doc_id")
    assert got.exceptAll(docs).count() == 0 and docs.exceptAll(got).count() == 0


def test_licenses_belong_to_documents(spark, small_dir):
    assert queries.licenses(spark, small_dir).where("contained < 0.8 or license is null").count() == 0
