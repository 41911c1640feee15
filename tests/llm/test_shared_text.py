"""Removed passages against a comparison of every window. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from cuadra.llm.shared_text import SuffixAutomaton, cut_shared_text


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice("uno dos tres red green blue mit der die 42 ñandú".split()) for _ in range(n)]


def expected(texts: dict[int, list[str]]) -> dict[int, str]:
    seen, kept = set(), {}
    for doc, words in sorted(texts.items()):
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        removed = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + 50)}
        seen |= set(windows)
        kept[doc] = " ".join(w for i, w in enumerate(words) if i not in removed)
    return kept


@pytest.mark.parametrize("shard_regions", [2000, 3])
def test_shared_passages_against_every_window(spark, shard_regions):
    common, long = prose(1, 56), prose(2, 400)
    texts = {i: prose(10 + i, i) + common + prose(30 + i, 20) for i in range(12)}
    texts |= {20: long, 21: long, 22: [*long[:200], "new", *long[201:]], 23: long[100:149], 24: long[100:150],
              25: prose(3, 60) * 3, 26: ["a"] * 500, 27: ["a"] * 300, 28: []}
    rows = [(i, " \t".join(words) + "\n", i) for i, words in texts.items()] + [(29, None, 0)]
    random.Random(4).shuffle(rows)
    got = {r.doc_id: r for r in cut_shared_text(spark.createDataFrame(
        rows, "doc_id int, text string, gram int"), shard_regions=shard_regions).collect()}
    assert {i: r.kept for i, r in got.items()} == expected(texts) | {29: ""}
    assert all(r.n_words - r.n_removed == len(r.kept.split()) for r in got.values())


def test_repeated_ids_long_texts_and_no_rows(spark):
    long = " ".join(map(str, range(1_200_000)))
    rows = [(1, long), (1, long), (1, long + " x"), (None, long[-400:]), (2, long)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in cut_shared_text(docs).collect())
    assert got == [(0, 50, 0), (1, 1_200_000, 50), (1, 1_200_000, 50), (1, 1_200_001, 50), (2, 1_200_000, 1_200_000)]
    assert cut_shared_text(docs.limit(0)).count() == 0


def test_automaton_finds_parts_of_earlier_documents():
    draw = random.Random(5)
    automaton, before = SuffixAutomaton(), []
    for doc in range(40):
        words = [draw.randrange(3) for _ in range(draw.randint(4, 30))]
        got = automaton.repeats(words, doc, 4)
        assert got == [any(words[i:i + 4] == w[j:j + 4] for w in before for j in range(len(w) - 3))
                       for i in range(len(words) - 3)]
        for word in [*words, -1 - doc]:
            automaton.add(word, doc)
        before.append(words)
