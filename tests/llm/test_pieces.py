"""Piece segmentation against listing every way to cut a text."""

import itertools
import os

from graphweave.llm import pieces as module
from graphweave.llm.pieces import BYTES_SCORE, MODEL_FILE, Pieces, default_pieces, encode_texts


def test_nbest_equals_all_segmentations_sorted():
    scores = {" ": -2.0, "a": -1.5, "b": -1.75, "ab": -2.5, " a": -3.25, "ba": -2.125, "aba": -4.0, " ab": -4.5}
    pieces = Pieces([(300 + i, p, s) for i, (p, s) in enumerate(scores.items())], list(range(256)))
    text = " ababca"
    every = []
    for cuts in itertools.product((0, 1), repeat=len(text) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(text)]
        parts = [text[a:b] for a, b in itertools.pairwise(at)]
        if all(p in scores or p == "c" for p in parts):
            every.append(sum(scores.get(p, BYTES_SCORE) for p in parts))
    found = pieces.nbest(text, 1000)
    assert [round(s, 4) for s, _ in found] == [round(s, 4) for s in sorted(every, reverse=True)]
    assert len({tuple(ids) for _, ids in found}) == len(every)
    assert all(pieces.decode(ids) == text[1:] for _, ids in found)


def test_texts_are_restored(spark):
    texts = [None, "", " ", "The  cat\n\n sat ▁ on\tthe mat.", "été 😀 \x00 漢字", "a" * 300]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = default_pieces()
    for r in encode_texts(df, pieces).collect():
        assert r.restored
        assert (r.ids is None) == (texts[r.doc_id] is None)
        assert all(o.score <= r.score and pieces.decode(o.ids) == texts[r.doc_id] and o.ids != r.ids for o in r.others)
    assert encode_texts(df.limit(0), pieces).count() == 0


def test_results_of_a_text_equal_those_of_its_whole_lattice():
    pieces = default_pieces()
    text = "An international committee, unaffected by it"
    whole = pieces.nbest(" " + text, 12)
    assert [round(score, 6) for score, _ in pieces.encode(text, 12)] == [round(score, 6) for score, _ in whole]
    assert len({tuple(ids) for _, ids in pieces.encode(text, 12)}) == 12


def test_frequent_words_stay_whole_and_counts_are_close_to_the_models_own(small_tables):
    import pandas as pd
    import sentencepiece

    pieces = default_pieces()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    assert pieces.encode("international", 1)[0][1].tolist() == [model.piece_to_id("▁international")]
    texts = pd.read_parquet(f"{small_tables}/documents.parquet")["text"].dropna()
    own, theirs = (sum(map(len, ids)) for ids in ([pieces.encode(t, 1)[0][1] for t in texts], model.encode(texts.tolist())))
    assert abs(own - theirs) < 0.03 * theirs


def test_a_worker_keeps_one_bounded_memory(monkeypatch):
    first, second = default_pieces(), default_pieces()
    assert first.name == second.name
    first.encode("one two three")
    kept = module._SEGMENTED["stretches"]
    second.encode("one two three")
    assert module._SEGMENTED["stretches"] is kept and " two" in kept
    monkeypatch.setattr(module, "REMEMBERED", 50)
    for i in range(100):
        second.encode(f"word{i} " + "x" * 200)
        assert sum(map(len, module._SEGMENTED["stretches"])) < 50 + module.LONGEST
