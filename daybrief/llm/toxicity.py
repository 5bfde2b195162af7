"""Toxicity of texts, also where abusive words are disguised, by a noisy-channel decoder."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.tables import documents, fold_of, whole_text
from daybrief.session import materialise
from daybrief.sources.tables import read_table

#: Bound on the labelled rows that the word list and the scale are learned from.
LABELLED_ROWS = 50_000
#: What may follow a listed word, as in "idiots" or "clownish".
ENDINGS = ("s", "es", "'s", "ed", "er", "ers", "ing", "ic", "ish", "ly")
#: Letters of a listed word by which a run of pieces is tried at all.
_HEAD = 4
_ROOM = 300_000
#: Distance of the word by which places of a word are told apart.
_APART = 8
#: Longest piece, in letters and digits, that may be part of a word broken up by spaces.
_PIECE = 4
_OTHER, _EDGE, _SYMBOLS = 26, 27, 28
#: What a sign may stand for in a disguised word.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
_INNER = re.compile(r"[^\W_].*[\W\d_].*[^\W_]|(.)\1\1", re.S)
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
_SIGN = re.compile(f"[{re.escape(''.join(LOOKS_LIKE))}]")
_NO_LETTER = re.compile(r"[\W\d_]+")
_REPEATED = re.compile(r"(.)\1+", re.S)
_ENDS = ".,;:!?*#%&"


def _symbol(char: str) -> int:
    return ord(char) - 97 if "a" <= char <= "z" else _EDGE if not char.isalpha() else _OTHER


def count_characters(texts: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other, over all texts (column `text`, binary)."""
    symbols = np.full(256, _EDGE, np.int64)
    symbols[128:] = _OTHER
    for i in range(26):
        symbols[97 + i] = symbols[65 + i] = i

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                s = symbols[np.frombuffer(text.as_py(), np.uint8)]
                s = s[np.append(True, (s[1:] != s[:-1]) | (s[1:] < _OTHER))] if len(s) else s
                if len(s) > 2:
                    total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        held = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["at", "n"])

    counts = np.zeros(_SYMBOLS**3)
    for row in texts.mapInArrow(counted, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] = row.n
    return counts.reshape((_SYMBOLS,) * 3)


def character_model(counts: np.ndarray, words: list[str]) -> np.ndarray:
    """Log chance of a symbol after two others: the corpus and the word list, weighed alike."""
    listed = np.zeros_like(counts)
    for word in words:
        a = b = _EDGE
        for c in [*map(_symbol, word), _EDGE]:
            listed[a, b, c] += 1
            a, b = b, c

    def chances(n: np.ndarray) -> np.ndarray:
        one = (n.sum(axis=(0, 1)) + 1) / (n.sum() + _SYMBOLS)
        two = (n.sum(axis=0) + 2 * one) / (n.sum(axis=(0, 2))[:, None] + 2)
        return (n + 2 * two[None]) / (n.sum(axis=2)[..., None] + 2)

    return np.log((chances(counts) + chances(listed)) / 2)


def restore(text: str, model: list) -> str:
    """The most likely words behind disguised ones (Viterbi).

    Each sign may stand for itself, for a letter it looks like, or for nothing, if it separates
    letters or repeats the one before. A space ends a word or separates letters too; a hyphen marks
    the latter. The character model weighs the readings.
    """
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(_EDGE, _EDGE): (0.0, ())}
    for at, char in enumerate(text):
        if char == " ":
            # A space beside a single sign is less likely to end a word.
            single = not (text[max(0, at - 2) : at - 1].isalnum() and text[at + 2 : at + 3].isalnum())
            options = [("-", -1.0 if single else -2.0), (" ", 0.0)]
        elif char.isalpha():
            # Two equal letters are common in words, three are not.
            run = char * 3 in text[max(0, at - 2) : at + 3]
            options = [(char, -0.1)] + ([("", -0.5 if run else -3.0)] if at and text[at - 1] == char else [])
        else:
            options = [(letter, -1.0) for letter in LOOKS_LIKE.get(char, "")] + [("", -3.0 if char.isalnum() else -1.5)]
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, read) in paths.items():
            for letter, cost in options:
                state, total = (a, b), score + cost
                if letter == " ":
                    if b == _EDGE:
                        continue
                    state, total = (_EDGE, _EDGE), total + model[a][b][_EDGE]
                elif letter and letter != "-":
                    c = _symbol(letter)
                    state, total = (b, c), total + model[a][b][c]
                if total > after.get(state, (-math.inf,))[0]:
                    after[state] = (total, (read, letter) if letter else read)
        paths = after
    read = max(((score + model[a][b][_EDGE], read) for (a, b), (score, read) in paths.items()), key=lambda path: path[0])[1]
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))


def _is_piece(word: str) -> bool:
    return len(word) <= _PIECE or not word.isalnum() and sum(map(str.isalnum, word)) <= _PIECE


@dataclass
class ToxicityModel:
    """Weights of abusive words, the character model, and the score's scale."""

    weights: dict[str, float]
    characters: list
    slope: float = 1.0
    offset: float = -3.0

    def column(self, text: Column, raw: bool = False) -> Column:
        """Score of a text from 0 to 1, or the evidence behind it."""
        shared = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            words = _WordWeights(shared)
            for texts in batches:
                found = np.array([words.evidence(text) for text in texts], float)
                yield pd.Series(found if raw else 1 / (1 + np.exp(-(shared.slope * found + shared.offset))))

        return scored(F.coalesce(text, F.lit("")))


class _WordWeights(dict):
    """Weight of each word as written, disguises undone; remembered up to a bound."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.heads = {_REPEATED.sub(r"\1", word)[:_HEAD] for word in model.weights}
        self.sizes = {len(head) for head in self.heads}
        # A word that only begins like a listed one has no weight.
        self.forms = {word + ending: weight for word, weight in model.weights.items() for ending in ENDINGS} | model.weights
        #: What is left of a listed word when a space cuts it, if that is longer than a piece.
        self.parts = {
            part
            for word in model.weights
            for at in range(1, len(word))
            for part in (word[:at], *(word[at:] + end for end in ["", *_ENDS]))
            if len(part.rstrip(_ENDS)) > _PIECE
        }

    def __missing__(self, word: str) -> float:
        if len(self) >= _ROOM:
            self.clear()
        found = self.forms.get(_EDGES.sub("", word), 0.0)
        if not found and not word.isalpha() or _INNER.search(word):
            ends = word.rstrip(_ENDS) if word[-1:] not in "$@" or word[-2:-1] in "$@" else word
            if _INNER.search(ends) or ends[:1] in LOOKS_LIKE or ends[-1:] in LOOKS_LIKE:
                plain = restore(ends.rstrip("$") if ends.endswith("$$") else ends, self.model.characters)
                found = max(found, self.forms.get(plain, 0.0))
        self[word] = found
        return found

    def may_hold_listed(self, run: str) -> bool:
        """Whether any reading of the run can hold a listed word; never false if one does."""
        if _SIGN.search(run):
            return True
        letters = _REPEATED.sub(r"\1", _NO_LETTER.sub("", run))
        return any(
            not self.heads.isdisjoint([letters[at : at + size] for at in range(len(letters) - size + 1)]) for size in self.sizes
        )

    def joined(self, words: list[str]) -> Iterator[str]:
        """Words that spaces break up, as in "i d i o t" or "disgu sting".

        Two neighbours of any length are put together, and runs of short pieces are decoded as a
        whole. Pieces of several letters must give a listed word exactly.
        """
        if not self.parts.isdisjoint(words):
            yield from self.model.weights.keys() & map(add, words, [word.rstrip(_ENDS) for word in words[1:]])
        for short, pieces in groupby(words, _is_piece):
            run = " ".join(pieces).rstrip(_ENDS + " ") if short else ""
            if " " in run and self.may_hold_listed(run):
                for word in restore(run, self.model.characters).split():
                    parts = [part for part in word.split("-") if part]
                    whole = "".join(parts)
                    if len(parts) > 1 and (len(parts) == len(whole) or whole in self.model.weights):
                        yield whole

    def evidence(self, text: str) -> float:
        """Added weights of the text's abusive words, each counted once."""
        words = text.lower().split()
        return sum(map(self.__getitem__, {*words, *self.joined(words)}))


def abusive_words(texts: DataFrame) -> dict[str, float]:
    """Words that mark toxic texts, with their weights, from rows with `text` and `toxic`.

    A word counts once for each different word that stands eight places before it, so a passage that
    many texts copy counts like one. A word is listed if it is far commoner in toxic texts and if
    that can't be chance: so many words are compared that some occur in toxic texts alone by luck.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    before = F.concat(F.array_repeat(F.lit(""), _APART), words)
    pairs = texts.select("toxic", F.inline(F.arrays_zip(words, before))).toDF("toxic", "word", "before")
    counted = materialise(
        pairs.where(F.length("word") > 2).distinct().groupBy("word").agg(
            F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("fine")
        )
    )
    toxic, clean, distinct = counted.agg(F.sum("bad"), F.sum("fine"), F.count("word")).first()
    if not toxic or not clean:
        return {}
    bad, fine = F.col("bad"), F.col("fine")
    weight = F.log((bad + 0.5) / (toxic + 1)) - F.log((fine + 0.5) / (clean + 1))
    held = (bad + fine) / (toxic + clean)
    surprise = bad * F.log(bad / (held * toxic)) + F.when(fine > 0, fine * F.log(fine / (held * clean))).otherwise(0)
    strong = counted.where(bad > 0).select("word", weight.alias("weight"), surprise.alias("surprise")).where(
        (F.col("weight") > math.log(20)) & (F.col("surprise") > math.log(distinct))
    )
    return {row.word: row.weight for row in strong.collect()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn what marks toxic texts from labelled rows (`doc_id`, `toxic`), 50,000 at most.

    The character model counts all texts. Without toxic or without clean labels every score is low.
    """
    rows = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), "toxic")
    sample = rows.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_ROWS)
    texts = docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("text"))
    texts = materialise(texts.join(F.broadcast(sample), "_id").drop("_id"))
    weights = abusive_words(texts)
    counts = count_characters(docs.select(whole_text(text_col).cast("binary").alias("text")))
    model = ToxicityModel(weights, character_model(counts, list(weights)).tolist())
    seen = texts.select("toxic", model.column(F.col("text"), raw=True).alias("evidence")).toPandas()
    if seen.toxic.nunique() == 2:
        model.slope, model.offset = _fit(seen.evidence.to_numpy(), seen.toxic.to_numpy())
    return model


def _fit(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, held back a little so that clear cases stay finite."""
    features, weights = np.stack([evidence, np.ones(len(evidence))], axis=1), np.array([0.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (chance - toxic) + 0.1 * weights
        weights -= np.linalg.solve((features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(2), slope)
    return float(max(weights[0], 0)), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score and prediction for every document; labels of one fold in five are never learned.

    Only the text decides a score. Null and empty texts get the score of a text without any sign of
    abuse; repeated rows stay; an empty table gives an empty result.
    """
    model = learn_toxicity(docs, labels.where(fold_of("doc_id") != 0), id_col, text_col)
    return docs.select(
        F.col(id_col), (fold_of(id_col) == 0).alias("held_out"), model.column(F.col(text_col)).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return score_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))
