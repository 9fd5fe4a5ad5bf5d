"""The stages of the corpus pipeline on small tables."""
# The texts are made up for the test.

import random

import corpus_pipeline


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 2]


def test_stages_drop_what_they_should_and_keep_every_column(spark, tmp_path):
    rng = random.Random(6)
    word = {"aa": [f"{a}{b}" for a in ("ka", "lo", "mi") for b in ("ran", "tus", "pel", "dor")], "bb": [f"{a}{b}" for a in ("zy", "wex", "quu") for b in ("fj", "vok", "xy", "gg")]}
    texts = {i: " ".join(rng.choices(word["aa" if i % 2 else "bb"], k=120)) for i in range(40)}
    item = " ".join(rng.choices(word["aa"], k=30))
    odd = {100: texts[1].upper(), 101: texts[3] + " karan", 102: f"{texts[5][:200]} {item} {texts[7][:200]}", 103: "12 34", 104: None, 105: ""}
    extra = ["score", "lang_pred", "_text", "group_size", "_text_hash", "_row", "others", "class_id", "a.b"]
    rows = [(i, t, "aa" if i % 2 else "bb", *[f"{c} of {i}" for c in extra]) for i, t in (texts | odd).items()]
    columns = ["doc_id", "text", "lang", *extra]
    docs = spark.createDataFrame(rows, ", ".join(f"`{c}` {'long' if c == 'doc_id' else 'string'}" for c in columns))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    gone = [{103, 104, 105}, {1}, {101}, {102}]
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, gone, strict=False):
        expected = {tuple(r) for r in left.collect() if r.doc_id not in dropped}
        left = stage(spark, left, str(tmp_path))
        assert left.columns == columns and {tuple(r) for r in left.collect()} == expected
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in left.collect()}
