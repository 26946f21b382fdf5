"""Substring dedup against a plain search of all windows."""

import random

import numpy as np
import pyarrow as pa

from taquilla.llm.substring_dedup import COUNTED_WORDS, compress, drop_repeated_words, named_words


def words_left(docs, window):
    """(id, text) with the kept words and the number removed, by comparing every window with all before it."""
    seen, out = set(), []
    order = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, d[1] or ""))
    for name, text in order:
        words = (text or "").encode().split()
        goes = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                goes.update(range(i, i + window))
            seen.add(key)
        out.append((name, b" ".join(w for i, w in enumerate(words) if i not in goes).decode(), len(words), len(goes)))
    return out


def some_texts(rng, n):
    """Texts that share passages, hold periodic parts and repeat as a whole."""
    vocabulary = [f"w{i}" for i in range(40)] + ["é x", " y"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for _ in range(8)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 6)):
            parts.append(rng.choice([
                lambda: rng.choice(passages), lambda: " ".join(rng.choices(vocabulary, k=rng.randint(1, 30))),
                lambda: "na " * rng.randint(1, 30), lambda: "a b " * rng.randint(1, 15),
            ])())
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    return texts + rng.choices(texts, k=n // 4)


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    texts = some_texts(rng, 60) + [None, "", "  \n", "one", "a " * 500]
    docs = [(i if i % 11 else None, t) for i, t in enumerate(texts)] + [(7, texts[7]), (7, texts[9]), (7, texts[7])]
    rows = spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "doc_id long, text string, N_Words int").repartition(5)
    for window in (8, 20):
        found = drop_repeated_words(rows, window).collect()
        got = [(r.doc_id, " ".join((r.text or "").encode().decode().split(" ")), r.n_words, r.n_removed) for r in found]
        key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2], r[3])
        plain = lambda text: b" ".join(text.encode().split()).decode()
        assert sorted([(a, plain(b), c, d) for a, b, c, d in got], key=key) == sorted(words_left(docs, window), key=key)
        assert sum(r.text is None for r in found) == 1


def test_repeated_windows_share_their_symbols():
    rng = random.Random(5)
    for _ in range(200):
        vocabulary = "abcdefgh"[: rng.randint(1, 8)]
        window = " ".join(rng.choices(vocabulary, k=20))
        inside = []
        for _ in range(2):
            before, after = (" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(2))
            words, _, _ = named_words(pa.array([f"{before} {window} {after}"]))
            start = 1 + len(before.split())
            s = compress(words)
            fits = (s.low >= start) & (s.high <= start + 20)
            inside.append(list(zip(s.name[fits], s.start[fits] - start, s.end[fits] - start)))
        assert inside[0] == inside[1]


def test_most_windows_hold_a_counted_symbol():
    rng = np.random.default_rng(1)
    words, _, _ = named_words(pa.array([" ".join(map(str, rng.integers(0, 5000, 20000)))]))
    s = compress(words)
    counted = (s.high - s.low <= 20) & (s.end - s.start >= COUNTED_WORDS)
    settled = np.zeros(len(words), bool)
    for low, high in zip(s.low[counted], s.high[counted]):
        settled[max(high - 20, 0) : low + 1] = True
    assert settled[1:-20].mean() > 0.9


def test_white_space_and_columns_stay(spark):
    passage = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([("a", 1, f" x\n\n{passage}\ty"), ("b", 2, f"\n{passage}  z ")], "lang string, id long, Text string")
    found = drop_repeated_words(rows, 20, "id", "Text").orderBy("id")
    assert found.columns == ["lang", "id", "Text", "n_words", "n_removed"]
    assert [tuple(r) for r in found.collect()] == [("a", 1, f" x\n\n{passage}\ty", 32, 0), ("b", 2, "\nz ", 31, 30)]
    assert drop_repeated_words(rows.limit(0), 20, "id", "Text").count() == 0
