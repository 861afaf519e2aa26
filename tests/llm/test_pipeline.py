"""The whole pipeline and its last stage, on documents made up for the tests."""

import random

import corpus_pipeline
from tidewater.llm.mixture import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(n, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioubdfglmnprst", k=rng.randint(2, 8))) for _ in range(500)]
    return [" ".join(rng.choices(words, k=80)) + "." for _ in range(n)]


def test_last_stage_keeps_rows_without_and_with_equal_ids(spark):
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(made_up(40))]
    rows += [(None, "no id " * 20, "en", "a", 120), (3, rows[3][1], "en", "b", 9), (50, "", "en", "a", 0), (51, None, "en", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = {(r.doc_id, r.size): r.copies for r in mix_sources(docs).collect()}
    assert copies[50, 0] == copies[51, 0] == 0
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copies"]
    found = sorted((r.doc_id or -1, r.text) for r in mixed.collect())
    most = {i: max(c for (j, _), c in copies.items() if j == i) for i, _ in copies}
    assert found == sorted((r[0] or -1, r[1]) for r in rows if most[r[0]])


def test_all_stages_run_one_after_the_other(spark, tmp_path):
    texts = made_up(120)
    question = "Which of the seven made up rivers in this question is the longest one of them all?"
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate([*texts, texts[0], texts[1] + " more", texts[2] + " " + question])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 > 0), 0) for i in range(0, 120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept and not kept & {120, 121, 122}
