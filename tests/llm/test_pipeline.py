"""All stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline
from dailydiff.session import load_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, folder, docs):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, *_ in docs]  # one class: the fixed rules alone decide
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    fresh = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40))
    texts = [fresh() + "." for _ in range(30)]
    texts += ["too short", "again and again " * 30, None, "", texts[0], texts[1] + " more"]
    texts[2] += " write to ann@host.example"  # an invented address
    folder = written(spark, tmp_path, [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)])
    docs, held = load_table(spark, folder, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        held[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns, name
    ids = {name: {r.doc_id for r in rows} for name, rows in held.items()}
    assert ids["quality rules"] == set(range(36)) - {30, 31, 32, 33}
    assert ids["pseudonyms"] == ids["near-duplicates"] == set(range(30))
    spark.conf.set(corpus_pipeline.KEY_SETTING, "another")
    try:
        again = corpus_pipeline.replace_personal_values(spark, load_table(spark, folder, "documents"), folder)
        other = {r.doc_id: r.text for r in again.collect()}
    finally:
        spark.conf.unset(corpus_pipeline.KEY_SETTING)
    changed = {r.doc_id: r.text for r in held["pseudonyms"]}
    assert "ann@" not in changed[2] and changed[2].endswith("@host.example") and other[2] != changed[2]
    assert ids["packing"] == ids["source mix"] and sum(r.length for r in held["packing"]) > 0


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).count() == 0
