import os

import corpus_pipeline
from revsense.llm.decontamination import drop_leaks
from revsense.llm.near_duplicates import drop_near_duplicates
from revsense.llm.personal_data import mask_personal_data


def test_stages_keep_the_columns_and_end_in_tokens(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    source = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == source.dtypes, name
    left = docs.count()
    assert 0.6 * source.count() < left < source.count()
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "ids"] and tokens.count() == left


def test_rows_with_a_null_or_repeated_id_are_treated_like_others(spark):
    # Made-up texts and address.
    item = "The old river bends twice around the quiet mill before it meets the sea at dawn"
    rows = [(None, "a clean text"), (None, "write to a@b.io"), (None, item), (None, "twice"), (7, "twice"), (7, "twice"), (7, "another text"), (8, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = drop_near_duplicates(docs)
    assert sorted(map(str, docs.collect())) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [*rows[:2], *rows[5:]])
    docs = drop_leaks(docs.union(spark.createDataFrame([rows[2]], docs.schema)), spark.createDataFrame([(1, item)], "item_id long, text string"))
    got = {(r.doc_id, r.text) for r in mask_personal_data(docs).collect()}
    assert got == {(None, "a clean text"), (None, "write to <email>"), (7, "twice"), (7, "another text")}
