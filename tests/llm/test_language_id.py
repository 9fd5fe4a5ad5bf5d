"""Language identification with many languages."""
# The languages are made up for the test.

import random

from salesmart.llm.language_id import LanguageModel


def test_more_languages_than_one_mask_holds(spark):
    random.seed(5)
    words = {f"l{k:03}": ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(4)] for k in range(130)}
    labelled = [(" ".join(own * 2), lang) for lang, own in words.items() for _ in range(4)]
    model = LanguageModel.fit(spark.createDataFrame(labelled, "text string, lang string"))
    texts = spark.createDataFrame([(" ".join(own), lang) for lang, own in words.items()], "text string, expected string")
    assert all(r.lang_pred == r.expected for r in model.predict(texts).collect())
