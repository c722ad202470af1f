"""The corpus pipeline, stage by stage, on the small tables."""

import corpus_pipeline
from rasterfold.tables import read_table


def test_stages_keep_the_columns_and_drop_rows(spark, small_dir):
    docs, sizes = read_table(spark, small_dir, "documents"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert 200 >= sizes[0] >= sizes[1] >= sizes[2] > 100 and sizes[3] > 100
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == sizes[3]


def test_odd_and_empty_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).columns == ["doc_id", "ids", "decoded"]
    docs = read_table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir))
        assert docs.count() == 0
