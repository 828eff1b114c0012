import os

import corpus_pipeline


def test_stages_take_effect(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = corpus_pipeline.read_table(spark, tables, "documents").cache()
    rows = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).cache()
        assert kept.columns == docs.columns
        assert kept.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        docs = kept
        rows.append(docs.count())
    assert rows == sorted(rows, reverse=True) and rows[2] < rows[1] and rows[-1] > 0.5 * rows[0]
    out = corpus_pipeline.run(spark, tables)
    assert out.count() == rows[-1]
    assert out.filter("n_tokens != size(ids)").isEmpty()
