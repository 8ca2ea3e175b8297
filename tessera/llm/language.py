"""Language identification by cross-parsing against a reference text of each language."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import bounded_sample

# A language is learned from about so many documents, from a passage of at most so many characters of each,
# and from so many letters and gaps of them in all.
SAMPLE_DOCUMENTS, PASSAGE_CHARS, REFERENCE_SYMBOLS = 100, 2_000, 20_000
# Letters and gaps that all languages share between them, which bounds a model to about 325 MB.
ALL_SYMBOLS = 200_000
# Letters that are told apart; rarer ones of the references count as one unknown letter.
ALPHABET = 200
UNKNOWN = "und"
_BLOCK = 256
# Texts are parsed side by side until they have so many characters, or are so many.
_CHARS_AT_ONCE, _TEXTS_AT_ONCE = 2_000_000, 1000
_GAP, _OTHER, _PAD = 0, 1, 2


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the automaton that accepts every substring of ``symbols``; state 0 is its start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 < length[target]:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return moves


@dataclass
class LanguageModel:
    """The automata of all languages as one table of moves.

    ``moves[state + symbol]`` is the next state, or its complement if the
    symbol does not continue the match and so begins a phrase.
    """

    languages: list[str]
    alphabet: np.ndarray  # symbol of each code point
    moves: np.ndarray
    starts: np.ndarray
    scale: np.ndarray  # bits that name a place in each reference

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Normalised phrases of every text in every language, and whether the text has a letter.

        A text is parsed greedily into the longest phrases that occur in the
        reference.  It is cut into blocks of ``_BLOCK`` symbols, each with a
        phrase of its own, and all blocks are parsed side by side.
        """
        symbols = [self._symbols(text) for text in texts]
        lettered = np.array([bool((s != _GAP).any()) for s in symbols], bool)
        blocks = np.array([-(-len(s) // _BLOCK) or 1 for s in symbols])
        first = np.cumsum(blocks) - blocks
        grid = np.full((int(blocks.sum()), _BLOCK), _PAD, np.uint8)
        flat = grid.reshape(-1)
        for at, s in zip(first, symbols):
            flat[at * _BLOCK:at * _BLOCK + len(s)] = s
        counts = np.zeros((len(self.languages), len(texts)))
        steps = np.ascontiguousarray(grid.T).astype(np.int32)
        for k, start in enumerate(self.starts):
            state = np.full(len(grid), start, np.int32)
            begun = np.zeros(len(grid), np.int32)
            for column in steps:
                state = self.moves.take(state + column)
                sign = state >> 31
                begun -= sign
                state ^= sign
            counts[k] = np.add.reduceat(begun, first) * self.scale[k]
        return counts, lettered

    def _symbols(self, text: str) -> np.ndarray:
        found = self.alphabet[np.frombuffer(text.lower().encode("utf-32-le"), "<u4")]
        return found[(found != _GAP) | (np.roll(found, 1) != _GAP)] if len(found) else found

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        counts, lettered = self.phrases(texts)
        order = np.sort(counts, axis=0)
        score = 1 - order[0] / np.maximum(order[1], 1e-9) if len(order) > 1 else np.ones(len(texts))
        best = counts.argmin(axis=0)
        return [self.languages[k] if known else UNKNOWN for k, known in zip(best, lettered)], np.where(
            lettered, np.clip(score, 0, 1), 0.0)


def learn_languages(references: dict[str, str]) -> LanguageModel:
    """A model from a reference text for each language; with over ten languages each gets a smaller reference."""
    letters = Counter(c for text in references.values() for c in text.lower() if c.isalpha())
    known = sorted(c for c, _ in sorted(letters.items(), key=lambda c: (-c[1], c[0]))[:ALPHABET])
    alphabet = np.array([_OTHER if chr(c).isalpha() else _GAP for c in range(0x110000)], np.uint8)
    for k, letter in enumerate(known):
        alphabet[ord(letter)] = _PAD + 1 + k
    width = _PAD + 1 + len(known)
    model = LanguageModel(sorted(references), alphabet, np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))
    size = min(REFERENCE_SYMBOLS, ALL_SYMBOLS // max(1, len(references)))
    tables, starts, scale, base = [], [], [], 0
    for name in model.languages:
        symbols = model._symbols(references[name])[:size]
        automaton = _suffix_automaton(symbols.tolist())
        begin = np.full(width, ~base, np.int64)
        for symbol, state in automaton[0].items():
            begin[symbol] = ~(base + state * width)
        table = np.tile(begin, (len(automaton), 1))
        for state, moves in enumerate(automaton[1:], 1):
            for symbol, target in moves.items():
                table[state, symbol] = base + target * width
        table[:, _PAD] = base + np.arange(len(automaton)) * width
        tables.append(table.ravel())
        starts.append(base)
        scale.append(math.log2(len(symbols) + 2))
        base += table.size
    if tables:
        model.moves, model.starts = np.concatenate(tables).astype(np.int32), np.array(starts, np.int32)
        model.scale = np.array(scale)
    return model


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every value of ``lang`` from a bounded sample of its documents.

    A long text teaches by the passage that starts at its first letter.  Rows
    with a null language, or a text without letters, teach nothing.
    """
    passage = F.regexp_extract(F.col(text), rf"(?s)\p{{L}}.{{0,{PASSAGE_CHARS - 1}}}", 0)
    labelled = docs.select(F.col(doc_id).alias("doc_id"), passage.alias("text"), F.col(lang).alias("lang")).filter(
        F.col("lang").isNotNull() & (F.col("text") != ""))
    sample = bounded_sample(labelled, "doc_id", SAMPLE_DOCUMENTS, "lang")
    texts: dict[str, dict[str, None]] = {}
    for row in sorted(sample.collect(), key=lambda r: str(r["doc_id"])):
        texts.setdefault(row["lang"], {})[row["text"]] = None  # copies teach nothing new
    return learn_languages({name: "\n".join(found) for name, found in texts.items()})


def _at_once(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, in lists that are parsed together."""
    part, chars = [], 0
    for value in texts:
        part.append(value.as_py() or "")
        chars += len(part[-1])
        if chars >= _CHARS_AT_ONCE or len(part) == _TEXTS_AT_ONCE:
            yield part
            part, chars = [], 0
    if part:
        yield part


def classify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    The language whose reference explains the whole text in the fewest
    normalised phrases wins; ``score`` is how much fewer they are than the
    runner-up's (0 to 1).  A null text or one without letters is ``und`` with
    score 0.  Repeated rows stay; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by ALL_SYMBOLS

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in _at_once(batch.column(1)):
                names, scores = shared.value.classify(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(names), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])
                start += len(texts)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        classify, f"doc_id {kind}, lang_pred string, score double")


def predicted_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """The language of a text column, as in ``classify_languages``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def predict(column: pa.Array) -> pa.Array:
        return pa.array([name for texts in _at_once(column) for name in shared.value.classify(texts)[0]], pa.string())

    # A filter on the result would otherwise be moved below it and compute it twice.
    return predict.asNondeterministic()(text)
