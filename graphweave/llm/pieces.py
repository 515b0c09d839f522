"""Segmentation of texts into the pieces of a SentencePiece model, best first.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass finds the best score
of every prefix.  An A* search from the end backwards then uses these scores as its
estimate of what is left; as they are exact, complete segmentations come out in order of
score.  Pieces never reach over a space that follows other text or from a letter to punctuation, so texts
are cut there, each distinct stretch is segmented once, and the best segmentations of a text are put together from those
of its stretches.  Characters without a piece become byte pieces, so every text decodes to itself.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from graphweave.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: No piece reaches from a Latin letter to another character, or over a space after text.
STRETCH = re.compile(r" *[A-Za-zÀ-ɏ]+| *[^ \nA-Za-zÀ-ɏ]+| +|\n")
#: Score of a character spelled in bytes, below that of any piece.
BYTES_SCORE = -1e10
#: Segmentations returned for each text.
BEST = 2
#: Characters of distinct stretches that a Python worker remembers before it starts anew; longer stretches than
#: LONGEST are segmented each time.
REMEMBERED, LONGEST = 2_000_000, 100
#: The stretches that this worker has segmented, for one model at a time.
_SEGMENTED: dict = {"for": None, "size": 0, "stretches": {}}


class Pieces:
    """The pieces of a model with their scores, and segmentation by them."""

    def __init__(self, pieces: list[tuple[int, str, float]], in_bytes: list[int]):
        # Beginnings of pieces are listed as well, with None, to end a search for longer ones.
        self.known: dict[str, tuple | None] = {piece[:k]: None for _, piece, _ in pieces for k in range(1, len(piece))}
        self.known |= {piece: ((number,), score) for number, piece, score in pieces}
        self.in_bytes = in_bytes
        self.spelled = {number: piece.encode() for number, piece, _ in pieces} | {
            number: bytes([b]) for b, number in enumerate(in_bytes)
        }
        if over := [piece for _, piece, _ in pieces if not STRETCH.fullmatch(piece)]:
            raise ValueError(f"pieces that reach over a cut between stretches are not supported: {over[:5]}")
        self.name = hashlib.sha256(repr((pieces, in_bytes)).encode("utf-8", "surrogatepass")).hexdigest()

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model with byte pieces.

        A BPE model has no probabilities, only the order in which its pieces were merged.  That order follows their
        frequency, so a piece gets the log-probability that Zipf's law gives its place in it.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        pieces = [(i, model.id_to_piece(i).replace("▁", " "), model.get_score(i)) for i in every if not special(i)]
        if all(score == int(score) for _, _, score in pieces):
            pieces.sort(key=lambda piece: -piece[2])
            spread = math.log(sum(1 / place for place in range(1, len(pieces) + 1)))
            pieces = [(i, piece, -math.log(place) - spread) for place, (i, piece, _) in enumerate(pieces, 1)]
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def lattice(self, text: str) -> tuple[list[float], list[list]]:
        """The best score of each prefix, and the pieces that end there: start, ids and score."""
        size, known = len(text), self.known
        into: list[list] = [[] for _ in range(size + 1)]
        best = [0.0] + [-math.inf] * size
        for start in range(size):
            before = best[start]
            if not known.get(text[start]):
                ids = tuple(self.in_bytes[b] for b in text[start].encode("utf-8", "surrogatepass"))
                into[start + 1].append((start, ids, BYTES_SCORE))
                best[start + 1] = max(best[start + 1], before + BYTES_SCORE)
            for end in range(start + 1, size + 1):
                found = known.get(text[start:end], False)
                if found:
                    ids, score = found
                    into[end].append((start, ids, score))
                    if before + score > best[end]:
                        best[end] = before + score
                elif found is False:
                    break
        return best, into

    def search(self, text: str) -> Iterator[tuple[float, list[int], float | None]]:
        """Segmentations, best first: score, ids, and the score of the next one if there is any."""
        best, into = self.lattice(text)
        push, pop = heapq.heappush, heapq.heappop
        order = 0
        heap: list = [(-best[-1], order, len(text), 0.0, None)]
        while heap:
            _, _, at, behind, path = pop(heap)
            if at:
                for start, ids, score in into[at]:
                    order -= 1
                    push(heap, (-(behind + score + best[start]), order, start, behind + score, (ids, path)))
                continue
            found: list[int] = []
            while path:
                found += path[0]
                path = path[1]
            # The estimates are exact, so the open path in front has the score of the next segmentation.
            yield behind, found, -heap[0][0] if heap else None

    def nbest(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """Up to ``n`` segmentations with their scores, best first."""
        return [(score, ids) for score, ids, _ in itertools.islice(self.search(text), n)]

    def segmented(self, stretch: str) -> tuple[tuple[int, ...], float, float]:
        """Ids and score of a stretch's best segmentation, and how far the second best is behind it."""
        if _SEGMENTED["for"] != self.name or _SEGMENTED["size"] > REMEMBERED:
            _SEGMENTED.update({"for": self.name, "size": 0, "stretches": {}})
        score, ids, after = next(self.search(stretch))
        own = (tuple(ids), score, math.inf if after is None else score - after)
        if len(stretch) <= LONGEST:
            _SEGMENTED["stretches"][stretch] = own
            _SEGMENTED["size"] += len(stretch)
        return own

    def encode(self, text: str, n: int = BEST) -> list[tuple[float, np.ndarray]]:
        """Up to ``n`` segmentations of a whole text with their scores, best first."""
        known = _SEGMENTED["stretches"] if _SEGMENTED["for"] == self.name else {}
        stretches = STRETCH.findall(" " + text)
        parts = [known.get(stretch) or self.segmented(stretch) for stretch in stretches]
        # The n best results differ from the best one only in the n - 1 stretches whose second segmentation is closest.
        results: list[tuple[float, dict[int, list[int]]]] = [(0.0, {})]
        for at in heapq.nsmallest(n - 1, range(len(parts)), key=lambda at: parts[at][2]):
            found = self.nbest(stretches[at], n)
            more = [(far + found[0][0] - score, changed | {at: ids}) for far, changed in results for score, ids in found[1:]]
            results = sorted(results + more, key=lambda result: result[0])[:n]
        total = sum(score for _, score, _ in parts)
        best = [ids for ids, _, _ in parts]
        out = []
        for far, changed in results:
            own = [changed.get(at, ids) for at, ids in enumerate(best)] if changed else best
            out.append((total - far, np.fromiter(itertools.chain.from_iterable(own), np.int32)))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` spell."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def encode_texts(docs: DataFrame, pieces: Pieces, n: int = BEST) -> DataFrame:
    """``doc_id, ids, n_pieces, score, others, restored``: the ``n`` best segmentations of each text.

    ``others`` lists the ids and scores of those after the best.  ``restored`` tells whether the ids decode to the text.
    A null text has null ids and no pieces; an empty one is the single piece that opens every text.  Repeated
    rows each have their result.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                rows = []
                for text in part["text"]:
                    if text is None:
                        rows.append((None, 0, None, [], True))
                    else:
                        (score, ids), *others = pieces.encode(text, n)
                        others = [{"score": s, "ids": i} for s, i in others]
                        rows.append((ids, len(ids), score, others, pieces.decode(ids.tolist()) == text))
                out = pd.DataFrame(rows, columns=["ids", "n_pieces", "score", "others", "restored"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out

    narrow = docs.select("doc_id", "text")
    return narrow.mapInPandas(
        encode,
        f"doc_id {dict(narrow.dtypes)['doc_id']}, ids array<int>, n_pieces long, score double, "
        "others array<struct<score: double, ids: array<int>>>, restored boolean",
    )


def default_pieces(folder: str | None = None) -> Pieces:
    """The model file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return Pieces.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document."""
    return encode_texts(read_table(spark, data_dir, "documents"), default_pieces())
