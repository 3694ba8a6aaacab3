import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    """Made-up corpus: clean texts, a copy with one change, a leaked passage, a short text and a toxic one."""
    rng = random.Random(9)
    text = lambda: [f"w{rng.randrange(5000)}" for _ in range(120)]
    clean, leaked = [text() for _ in range(40)], text()
    copy, question = clean[0][:60] + ["other"] + clean[0][61:], " ".join(leaked[20:50])
    toxic = [text() + ["grubnak"] for _ in range(40)]
    texts = [*clean, copy, leaked, ["short"], *toxic]
    rows = [(i, " ".join(t), "en") for i, t in enumerate(texts)] + [(900, None, None), (901, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int("grubnak" in t)) for i, t in enumerate(texts)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in got.collect()) == list(range(40))
    assert got.where("n_tokens = size(tokens) AND n_tokens > 100").count() == 40
    named = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr("*", "doc_id * 2 AS score", "'x' AS predicted")
    kept = corpus_pipeline.drop_toxic(spark, named, str(tmp_path))
    assert kept.columns == named.columns and kept.where("score = doc_id * 2 AND predicted = 'x'").count() == kept.count() > 40
