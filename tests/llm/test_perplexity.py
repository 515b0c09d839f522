"""Verdicts of the perplexity classifier on labelled documents."""

import random

from graphweave.llm.perplexity import classify_quality


def test_toxic_documents_are_rejected_at_the_price_of_few_clean_ones(spark):
    # All texts, the ones labelled toxic too, are letters made up for the test.
    random.seed(6)
    word = lambda letters: "".join(random.choice(letters) for _ in range(5))
    text = lambda *letters: " ".join(word(random.choice(letters)) for _ in range(60))
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 10 == 0
        rows.append((i, text("abcd", "mnop") if toxic else text("αβγδεζηθ") if i % 33 == 1 else text("abcd"), "en"))
        labels.append((i, 1, int(toxic)))
    found = classify_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()
    assert not any(r.kept for r in found if r.doc_id % 10 == 0)
    assert sum(r.kept for r in found) > 0.9 * 1350
    assert {r.toxic_caught for r in found} == {1.0} and all(r.clean_lost <= 0.1 for r in found)
