"""Spelling variants: every pair one letter apart, found by comparing all words, and forms followed to their root."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd

from hearth.llm.spelling import BY_FREQUENCY, document_words, neighbourhoods, reduced, spelling_variants, symbol_of, vocabulary


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_neighbourhoods_hold_each_reduced_word_once():
    letters = {int(symbol_of()[ord(c)]): c for c in BY_FREQUENCY}.values()
    for word in ("hello", "aaaaa", "bénné", "x"):
        near = {word}
        for i in range(len(word) + 1):
            near |= {word[:i] + c + word[i:] for c in letters} | {word[:i] + c + word[i + 1 :] for c in letters if i < len(word)}
            near |= {word[:i] + word[i + 1 :]} if i < len(word) else set()
        got = pd.concat(neighbourhoods(iter([pd.DataFrame({"word": [word]})])))["near_short"].tolist()
        assert len(got) == len(set(got)) and set(got) == set(reduced(pd.Series(sorted(near))))


def test_equal_to_comparing_all_words(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choices("abéz", k=rng.randint(1, 6))): rng.choice([3, 3, 4, 6, 9, 20, 100]) for _ in range(700)} | {"ﬀ𝒳": 4, "ﬀ𝒳y": 9, "w" * 300: 3, "w" * 301: 8}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    got = spelling_variants(spark, spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len({root(w) for w in counts}) < len(counts) and any(form[form[w]] for w in counts if form[w])


def test_vocabulary_of_documents(spark):
    texts = ["Straße ÀB àb straße STRASSE x×y " * 2, None, "", "naïve—naïve naïve", "Straße", "ab" * 20_000]
    df = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.translate({c: c + 32 for c in range(65, 91)})))
    got = vocabulary(document_words(df), min_length=1, min_count=1)
    assert {r["word"]: r["n"] for r in got.collect()} == want
    assert {r["word"]: r["n"] for r in vocabulary(document_words(df)).collect()} == {"straße": 5, "naïve": 3}


def test_no_words(spark):
    assert spelling_variants(spark, spark.createDataFrame([], "word string, n long")).collect() == []
