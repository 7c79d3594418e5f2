"""Periodic runs against a search over every place and period; the texts are made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run, by extending each place for each period; a stretch counts with its smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_texts(seed: int) -> list[str | None]:
    chance, texts = random.Random(seed), [None, "", " \n\t ", "a", "a " * 6, "a " * 5, "\x1c a\x0b\x0ca\xa0 é", "b\n" * 3000]
    for _ in range(250):
        words = []
        while len(words) < chance.randrange(1, 120):
            part = [chance.choice("aabcd") for _ in range(chance.randrange(1, 9))]
            words += part * chance.choice([1, 1, 2, 4, 5, 9]) + part[:chance.randrange(len(part) + 1)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed, together", [(1, 50), (2, 1 << 19), (3, 1 << 19)])
def test_runs_are_those_of_a_plain_search(monkeypatch, seed, together):
    monkeypatch.setattr(periodic_runs, "TOGETHER", together)
    texts = some_texts(seed)
    counts, runs, collapsed = periodic_runs.collapse(pa.array(texts, pa.string()))
    for text, n, own, rest in zip(texts, counts.to_pylist(), runs.to_pylist(), collapsed.to_pylist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = plain_runs(words)
        assert (n, [(r["start"], r["length"], r["period"]) for r in own]) == (len(words), expected)
        assert rest == plain_text(words, expected)


def test_common_stretches_of_any_two_places():
    chance = np.random.default_rng(4)
    text = np.r_[90, np.tile(chance.integers(0, 3, 40), 4), [1] * 30, chance.integers(0, 2, 60), [1] * 17, 91]
    grammar, n = periodic_runs.Grammar(text), len(text)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n)))
    a, b = a[a != b], b[a != b]
    for read, sequence in ((grammar, text), (grammar.mirrored(), text[::-1])):
        expected = [next(k for k in range(n) if sequence[i + k] != sequence[j + k]) for i, j in zip(a.tolist(), b.tolist())]
        assert read.common(a, b).tolist() == expected


def test_documents(spark, monkeypatch):
    rows = [(1, "x y " * 5), (None, "x"), (2, None), (1, "x y " * 5), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS runs")
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()]
    one = (1, 10, [(0, 10, 2)], "x y")
    assert sorted(found, key=str) == sorted([one, one, (None, 1, [], "x"), (2, 0, [], ""), (3, 0, [], "")], key=str)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
