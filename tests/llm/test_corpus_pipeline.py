"""The stages of the corpus pipeline on documents made up for the test."""

import pytest

import corpus_pipeline

SENTENCE = "The committee met on Monday to discuss the plans for the new library and its long opening hours. "


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [f"{SENTENCE * 3}Speaker {i} added that chapter {i * 37} needs another {i * 11 % 97} careful readers. "
            + " ".join(f"word{i}x{j}" for j in range(120)) for i in range(61)]
    junk = [f"$$$ {i} !!! " * 40 for i in range(60)]
    item = "Which of the seven hidden rivers below the old city carries water to the eastern mill all year round"
    texts = good[:60] + junk + [good[0], good[1] + " end", good[60] + " " + item]
    rows = [(i, t, 0.25, 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, score double, predicted int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_their_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == ["doc_id", "text", "score", "predicted"]
        assert docs.select("score", "predicted").distinct().collect() == [(0.25, 7)]
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == {*range(60), 120, 121, 122}
    # One of each pair of copies stays; document 122 holds the benchmark item.
    assert kept[1] == {*range(60), 122} and kept[2] == set(range(60))


def test_run_packs_what_is_left(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {p.doc_id for p in pieces} == set(range(60))
