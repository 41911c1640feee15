"""Near words against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cuadra.llm.spelling_variants import spelling_forms, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


@pytest.mark.parametrize("subtree_words", [50_000, 10])
def test_forms_equal_a_comparison_of_all_pairs(spark, subtree_words):
    draw = random.Random(13)
    words = {"".join(draw.choices("aeñkz", k=draw.randint(1, 5))): draw.choice([1, 2, 10, 60, 400]) for _ in range(260)}
    words |= {"e" * 30: 9, "e" * 31: 100, "ee" * 17: 5, "🎉": 50, "": 3, "x" * 24: 1, "x" * 25: 5}
    table = spark.createDataFrame([*((w, n, "own") for w, n in words.items()), (None, 7, "own")],
                                  "word string, n bigint, shape string")
    got = {r.word: r for r in spelling_forms(table, subtree_words=subtree_words).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best is not None and words[best] >= 5 * n else None
    assert got.keys() == words.keys()
    for word in words:
        root = word
        while forms[root] is not None:
            root = forms[root]
        r = got[word]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (
            words[word], len(near[word]), forms[word], words.get(forms[word]), root)


def test_counts_of_letter_runs(spark):
    texts = ["Año AÑO año-x9x", "É é", None, "", "x" * 1_500_000, "Año"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert dict(word_counts(docs).collect()) == Counter(
        {"año": 3, "aÑo": 1, "x": 2, "É": 1, "é": 1, "x" * 1_500_000: 1})
    assert spelling_forms(word_counts(docs.limit(0))).count() == 0
