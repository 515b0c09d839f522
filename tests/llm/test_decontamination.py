"""Benchmark questions in documents, verbatim and with other numbers and names."""

from graphweave.llm.decontamination import find_questions

QUESTION = "If Anna buys 12 red apples and Ben eats 3 of them before lunch, how many apples does Anna have left?"


def test_questions_are_found(spark):
    other = QUESTION.replace("Anna", "Maria").replace("Ben", "Paul").replace("12", "40").replace("3", "7")
    mixed = other.replace("Maria have", "Paul have")
    texts = [
        f"before that {QUESTION} and after", f"x {other} y", "No apples here at all, only a long line about pears and plums.",
        QUESTION[:40], None, "", f"text {QUESTION.replace(' ', chr(10))}", f"{QUESTION} " * 3,
    ]
    docs = spark.createDataFrame([*enumerate(texts), (None, QUESTION), (0, texts[0])], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION), (2, None), (2, ""), (3, "short one")], "item_id long, text string")
    found = find_questions(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (6, 1), (7, 1)}
    assert len(found) == 4
    again = find_questions(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), items)
    assert again.count() == 0
    assert find_questions(docs, items.limit(0)).count() == 0 and find_questions(docs.limit(0), items).count() == 0
