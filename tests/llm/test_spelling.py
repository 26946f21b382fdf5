"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from taquilla.llm import spelling
from taquilla.llm.spelling import cells_within, document_words, group_variants, learn_cells, letter_counts, letters


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, ratio):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 4 and n >= 2}
    near = {w: [o for o in counts if is_near(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("cell_words", [50_000, 20])
def test_equals_comparing_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    rng = random.Random(7)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(3, 8))) for _ in range(60)]
    words = [None, "", "abc"]
    for stem in stems:
        for _ in range(5):
            at = rng.randrange(len(stem))
            changed = rng.choice([stem, stem[:at] + rng.choice("abz×") + stem[at + 1 :], stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at:]])
            words += [changed] * rng.choice([1, 2, 3, 9, 40, 400])
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = group_variants(table, least_letters=4, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == expected(words, 3)
    assert group_variants(table.limit(0)).count() == 0


def test_near_words_lie_in_visited_cells():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(2000)]
    counts = letter_counts(letters(words))
    tree, cells = learn_cells(counts, 30)
    home = {i: cell for cell, at in cells_within(tree, counts, 0) for i in at}
    assert sorted(home) == list(range(2000)) and cells >= 20
    seen = {(i, cell) for cell, at in cells_within(tree, counts, 2) for i in at}
    apart = np.abs(counts[:, None].astype(int) - counts[None]).sum(axis=2)
    assert all((i, home[j]) in seen for i, j in np.argwhere(apart <= 2))


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ-Été x2 ABC×d 漢字 the"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in document_words(docs, 3).collect()] == [(1, "ÉtÉ"), (1, "Été"), (1, "abc×d"), (1, "the")]
