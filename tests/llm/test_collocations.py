"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import collocations


def _brute_force(rows, least, best=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0B\f\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[k:k + size]) for size in (1, 2, 3, 4) for k in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        candidates = [phrase for phrase, a in count.items() if len(phrase) > 1 and a >= least]
        scored = []
        for phrase in candidates:
            a = count[phrase]
            inside = lambda longer: any(longer[k:k + len(phrase)] == phrase for k in range(len(longer)))
            if not any(len(longer) > len(phrase) and 100 * count[longer] >= 80 * a and inside(longer) for longer in candidates):
                score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


def _made_up_texts():
    rng = random.Random(6)
    vocabulary = ["the", "The", "a", "of", "new", "york", "City", "Été", "été", "x y", "日本", *(f"w{k}" for k in range(12))]
    word = lambda: vocabulary[min(int(rng.expovariate(0.25)), len(vocabulary) - 1)]
    texts = []
    for _ in range(400):
        words = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randint(0, len(words)), rng.choice(["new york City", "in  order\tto be", "ha ha ha ha ha"]))
        texts.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in words),
                      rng.choice(["en", "en", "de", None, "und"])))
    return texts + texts[:150] + [(None, "en"), ("", "fr"), (" \t\n., ", "fr"), ("ha " * 5000, "es")]


@pytest.mark.parametrize("best", [2000, 7])
def test_all_phrases_are_found_and_ranked(spark, best):
    rows = _made_up_texts()
    docs = spark.createDataFrame([(text, lang, "x", k) for k, (text, lang) in enumerate(rows)],
                                 "text string, lang string, piece string, copies int").repartition(5)
    found = collocations.mine_collocations(docs, least=12, best=best)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, 12, best)


def test_the_other_ways_to_join_find_the_same(spark, monkeypatch):
    rows = _made_up_texts()[:300]
    monkeypatch.setattr(collocations, "_SMALL_PHRASES", 3)
    monkeypatch.setattr(collocations, "_SMALL_WORDS", 3)
    found = collocations.mine_collocations(spark.createDataFrame(rows, "text string, lang string"), least=12)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, 12)


def test_odd_rows_and_none(odd_docs):
    rows = [(row.text, row.lang) for row in odd_docs.collect()]
    assert sorted(map(tuple, collocations.mine_collocations(odd_docs).collect())) == _brute_force(rows, 30)
    assert collocations.mine_collocations(odd_docs.limit(0)).count() == 0
