"""Language identification on held-out documents and odd texts."""

from graphweave.llm.language import identify, language_report, learn_profiles
from graphweave.sources.tables import read_table


def test_held_out_accuracy(spark, tables_root):
    sf = f"{tables_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in read_table(spark, sf, "documents").select("doc_id", "lang").collect()}
    held = [r for r in language_report(spark, sf).collect() if r.held_out and truth[r.doc_id]]
    assert len(held) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_texts(spark):
    lessons = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)]
    profiles = learn_profiles(spark.createDataFrame(lessons, "text string, lang string"))
    assert set(profiles) == {"en", "de"}
    texts = [None, "", "12 !?", "THE DOG", "und der Hund"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify(df, profiles).collect()}
    assert found == {0: ("und", False), 1: ("und", False), 2: ("und", False), 3: ("en", True), 4: ("de", True)}
    assert {r.lang_pred for r in identify(df, {}).collect()} == {"und"}
    assert identify(df.limit(0), profiles).count() == 0
