"""Toxic texts and the sentences that make them so, learned from labels of whole documents.

A text is toxic if at least one of its sentences is: with sentence scores p, the text scores
1 - (1 - p1)(1 - p2)... (noisy-or). Fitting this to document labels teaches the sentence scores, which no
label gives.
"""
from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCE, WORD = re.compile(r"[^.!?\n]*[^\s.!?][^.!?\n]*"), re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    """The word and its stems, so that unseen endings of a known stem count too."""
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n)]


def sentence_words(text: str) -> list[set[str]]:
    """The distinct lower-case words of each sentence; an empty text has one empty sentence."""
    return [set(WORD.findall(s.lower())) for s in SENTENCE.findall(text)] or [set()]


class SentenceModel(dict):
    """Maps a word to its weight, the sum over its features; remembers at most ``limit`` words."""

    def __init__(self, weights: dict[str, float], bias: float, limit: int = 500_000):
        super().__init__()
        self.weights, self.bias, self.limit = weights, bias, limit

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias, self.limit)

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return value

    def logits(self, text: str) -> np.ndarray:
        return self.bias + np.array([sum(map(self.__getitem__, words)) for words in sentence_words(text)])


def noisy_or(logits: np.ndarray) -> float:
    """The chance that at least one sentence is toxic."""
    return float(-np.expm1(-np.logaddexp(0, logits).sum()))


def fit(texts: list[str], labels: list[int], steps: int = 150, rate: float = 0.15, l2: float = 1e-4,
        least_texts: int = 3, evidence: float = 10.8) -> SentenceModel:
    """Fit word weights so that noisy-or scores match the labels, by gradient steps over all given texts.

    Only features that occur in ``least_texts`` texts and whose link with the label is significant (a
    likelihood ratio of ``evidence`` or more) get a weight. Without toxic examples all weights are zero.
    """
    y = np.array(labels, float)
    seen, toxic, features = Counter(), Counter(), cache(word_features)
    for text, label in zip(texts, labels, strict=True):
        found = set(chain.from_iterable(map(features, set(WORD.findall(text.lower())))))
        seen.update(found)
        if label:
            toxic.update(found)
    rate_all = np.clip(y.mean(), 1e-9, 1 - 1e-9) if len(y) else 0.5

    def ratio(n: int, k: int) -> float:
        p = k / n
        return 2 * (k * np.log(max(p, 1e-12) / rate_all) + (n - k) * np.log(max(1 - p, 1e-12) / (1 - rate_all)))

    names = [f for f, n in seen.items() if n >= least_texts and ratio(n, toxic[f]) >= evidence]
    number = {f: i for i, f in enumerate(names)}
    numbers = cache(lambda word: [number[f] for f in word_features(word) if f in number])
    doc, sentence, feature = [], [], []
    for d, text in enumerate(texts):
        for words in sentence_words(text):
            known = list(chain.from_iterable(map(numbers, words)))
            sentence += [len(doc)] * len(known)
            feature += known
            doc.append(d)
    doc, sentence, feature = (np.array(x, int) for x in (doc, sentence, feature))
    w = np.zeros(len(names) + 1)
    w[-1] = -4
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1 if len(y) else 1):
        z = w[-1] + np.bincount(sentence, w[feature], len(doc))
        total = np.bincount(doc, np.logaddexp(0, z), len(y))
        slope = np.where(y == 1, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)[doc] / (1 + np.exp(-z)) / len(y)
        gradient = np.append(np.bincount(feature, slope[sentence], len(names)), slope.sum()) + l2 * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({f: float(x) for f, x in zip(names, w, strict=False) if abs(x) > 1e-3}, float(w[-1]))


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from learning: one in five, by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, max_docs: int = 6_000) -> SentenceModel:
    """Fit on at most ``max_docs`` labelled documents that are not held out, chosen by a hash of their id."""
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_docs))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"])
    return fit(rows["text"].fillna("").tolist(), rows["toxic"].tolist())


def score_texts(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Per row: ``doc_id``, ``held_out``, ``score``, ``predicted`` and the offending sentences with their
    places in the text (in characters) and scores.

    Null and empty texts score as one sentence without words. Repeated rows are scored each; only the text
    enters the score.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, offending = [], []
            for text in batch["text"].fillna(""):
                z = model.logits(text)
                scores.append(noisy_or(z))
                bad = set(np.flatnonzero(z >= 0).tolist())
                spans = [m.span() for m in SENTENCE.finditer(text)] if bad else []
                offending.append([{"start": s, "end": e, "score": float(1 / (1 + np.exp(-z[i])))}
                                  for i, (s, e) in enumerate(spans) if i in bad])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores, "offending": offending})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInPandas(score, f"doc_id {kind}, held_out boolean, score double, "
                                    "offending array<struct<start: int, end: int, score: double>>")
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, to keep abuse out of a training corpus and to show where it stands."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
