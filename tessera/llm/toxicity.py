"""Toxic documents and their offending sentences, learned from labels of whole documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import bounded_sample, saved

# The model learns from about so many documents of each label.
SAMPLE_DOCUMENTS = 4000
# Words that may tell: found in so many documents, and more often in toxic ones by so many standard errors.
MIN_DOCUMENTS, MIN_EXCESS = 4, 3.0
_STEPS, _RATE, _SHRINK = 400, 0.1, 0.02
_words = re.compile(r"[^\W\d_]+").findall
_sentences = re.compile(r"[^.!?\n]+").finditer
FOUND = "score double, sentences array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    """The weight of every telling word, and of a sentence that has one."""

    weights: dict[str, float]
    bias: float

    def judge(self, text: str) -> tuple[float, list[dict]]:
        """The score of a text, and place and score of its sentences of 0.5 or more.

        A text is toxic if any sentence is: 1 minus the product of what each
        sentence leaves.  A sentence without a telling word scores 0.
        """
        telling = self.weights.keys() & _words(text.lower())
        if not telling:
            return 0.0, []
        clean, found = 1.0, []
        for sentence in _sentences(text):
            if present := telling.intersection(_words(sentence[0].lower())):
                score = float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, present)))))
                clean *= 1 - score
                if score >= 0.5:
                    found.append({"start": sentence.start(), "end": sentence.end(), "score": score})
        return 1 - clean, found


def _fit(bags: list[tuple[float, list[list[int]]]], words: int, shares: dict[float, float]) -> tuple[np.ndarray, float]:
    """Weights of words and the bias of sentences, by gradient descent on the noisy-or likelihood of the labels."""
    sentence_of, word, bag_of, labels = [], [], [], []
    for label, sentences in bags:
        for sentence in sentences:
            word += sentence
            sentence_of += [len(bag_of)] * len(sentence)
            bag_of.append(len(labels))
        labels.append(label)
    word, sentence_of, bag_of, labels = map(np.array, (word, sentence_of, bag_of, labels))
    cost = np.vectorize(shares.__getitem__, otypes=[float])(labels)
    values = np.zeros(words + 1)
    values[-1] = -1.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        z = values[-1] + np.bincount(sentence_of, values[word], len(bag_of))
        clean = np.exp(-np.bincount(bag_of, np.logaddexp(0, z), len(labels)))
        pull = cost * np.where(labels > 0.5, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[bag_of] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(word, slope[sentence_of], words), slope.sum()) / cost.sum()
        gradient[:-1] += _SHRINK * values[:-1] / len(labels)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values -= _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:-1], float(values[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Multiple-instance learning from a bounded sample of ``labels`` (``doc_id`` and a 0/1 column).

    The words that toxic documents have more often are counted on the
    cluster; then sentence scores, joined by a noisy-or, are fitted to the
    labels of the documents.  Null labels and labels without a document teach
    nothing.  If nothing can be learned, every text scores 0.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).filter(
        F.col("label").isin(0.0, 1.0))
    sample = bounded_sample(known, "doc_id", SAMPLE_DOCUMENTS, "label").dropDuplicates(["doc_id"])
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
        F.broadcast(sample), "doc_id").select("label", F.coalesce("text", F.lit("")).alias("text")))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, value in zip(*batch.to_pydict().values()):
                found = list({*_words(value.lower())})
                yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(found), pa.float64()),
                                                  pa.array(found, pa.string())], ["label", "word"])

    sizes = {row[0]: row[1] for row in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 0.0)
    toxic, clean = sizes[1.0], sizes[0.0]
    rate = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    excess = (F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(rate * (1 - rate + 1e-9) * (1 / toxic + 1 / clean))
    telling = [row[0] for row in rows.mapInArrow(distinct_words, "label double, word string").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).filter(
        (F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS) & (excess >= MIN_EXCESS)).select("word").collect()]
    numbers = {word: k for k, word in enumerate(sorted(telling))}

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, values = batch.to_pydict().values()
            found = [[present for s in _sentences(value) if (present := sorted(
                {numbers[w] for w in _words(s[0].lower()) if w in numbers}))] for value in values]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.float64()),
                                              pa.array(found, pa.list_(pa.list_(pa.int32())))], ["label", "bag"])

    found = [(row[0], row[1]) for row in rows.mapInArrow(bags, "label double, bag array<array<int>>").filter(
        F.size("bag") > 0).collect()]
    if not found:
        return ToxicityModel({}, 0.0)
    counts = {row[0]: row[1] for row in known.groupBy("label").count().collect()}
    weights, bias = _fit(found, len(numbers), {value: counts[value] / sizes[value] for value in sizes})
    return ToxicityModel({word: float(weights[k]) for word, k in numbers.items()}, bias)


def judge_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, sentences`` for every row of ``docs``; ``sentences`` has the place of each offending one.

    Null and empty texts score 0.  Repeated rows stay; other columns are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in batches:
            found = [model.judge(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in found], pa.float64()),
                                              pa.array([p for _, p in found], pa.list_(place))],
                                             ["doc_id", "score", "sentences"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(judge, f"doc_id {kind}, {FOUND}")
