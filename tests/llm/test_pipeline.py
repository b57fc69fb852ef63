"""The corpus pipeline, stage by stage, on made-up documents."""

import uuid

import corpus_pipeline
from clickpath.config import shared_dir


def test_stages_take_effect_and_keep_the_columns(spark):
    folder = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    text = "write to me@mail.example.com about the " + " ".join(f"w{i}" for i in range(400))
    rows = [(1, text, "en", "a", len(text)), (2, text + " ", "en", "b", None), (3, text.replace("w399", "x"), None, None, 1), (4, None, None, None, None)]
    rows.append(rows[1])  # delivered twice
    spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        ids.append(sorted(r.doc_id for r in after.collect()))
        docs = after
    assert ids == [[1, 2, 2, 3, 4], [2, 3, 4], [2, 4], [2, 4]]
    assert docs.where("doc_id = 2").first().text.startswith("write to [email] about")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id: r.text for r in packed} == {r.doc_id: r.text or "" for r in docs.collect()} and len(packed) == 2
