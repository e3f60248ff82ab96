"""The stages that prepare a corpus, on repeated rows, rows without an id and an empty table."""

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, row_number long, n_chars long"


def test_one_row_of_each_group_stays(spark):
    rng = np.random.default_rng(2)
    base = [str(w) for w in rng.choice([f"w{k}" for k in range(500)], 150)]
    text, near, other = " ".join(base), " ".join([*base[:70], "new", *base[71:]]), " ".join(base[::-1])
    rows = [(1, text), (1, text), (None, text.upper()), (None, text), (2, near), (3, near), (3, other), (4, None), (5, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, 7, 0) for i, t in rows], SCHEMA).repartition(3)
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert once.columns == docs.columns
    assert sorted((r["text"] or "").lower() for r in once.collect()) == sorted([text, near, other, ""])
    apart = corpus_pipeline.drop_near_copies(spark, once, "")
    kept = sorted((r["text"] or "").lower() for r in apart.collect())
    assert kept in (sorted([text, other, ""]), sorted([near, other, ""]))


def test_stages_pass_an_empty_table_on(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, empty, "").count() == 0
