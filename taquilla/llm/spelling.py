"""Grouping of spelling variants: rare words that are one edit away from a frequent one.

One edit changes how often letters occur by at most two in total, so the words
near another lie in a small box around its letter counts. K-d trees over the
counts, one for each word length, prune what is further away; only what remains is
compared letter by letter. The upper part of each tree, learnt from a sample,
deals the words to tasks, which grow the lower part over their own words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taquilla.session import saved

#: A count for each of a to z, and six that all other letters share.
SLOTS = 32
#: Words that a task's part of a tree should hold.
CELL_WORDS = 50_000
#: Words from which the upper parts of the trees are learnt.
SAMPLE_WORDS = 100_000
#: Words that are no longer divided.
LEAF_WORDS = 128
# What a word does in a cell: it lies there, or looks for near words of its length or one letter shorter.
LIES, EQUAL, SHORTER = 0, 1, 2


class Split(NamedTuple):
    """Words with at most ``most`` letters of a slot are on the left."""

    slot: int
    most: int
    left: Split | int
    right: Split | int


def letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row each."""
    size = len(words[0])
    return np.array(words, dtype=f"<U{size}").view(np.uint32).reshape(len(words), size)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has the letters of each slot, up to 127."""
    plain = codes.astype(np.int64) - ord("a")
    slots = np.where((plain >= 0) & (plain < 26), plain, 26 + codes % (SLOTS - 26))
    counts = np.zeros((len(codes), SLOTS), np.int64)
    for column in slots.T:
        counts[np.arange(len(codes)), column] += 1
    return np.minimum(counts, 127).astype(np.int8)


def _halves(counts: np.ndarray) -> tuple[int, int] | None:
    """The slot that varies most and its median, or nothing if all words have the same letters."""
    slot = int(np.argmax(counts.var(axis=0)))
    low, high = counts[:, slot].min(), counts[:, slot].max()
    return (slot, int(min(np.median(counts[:, slot]), high - 1))) if low < high else None


def learn_cells(counts: np.ndarray, cells: int, first: int = 0) -> tuple[Split | int, int]:
    """A tree that divides words like those given into about ``cells`` parts, and the next free number."""
    split = _halves(counts) if cells > 1 and len(counts) > 1 else None
    if not split:
        return first, first + 1
    slot, most = split
    goes_left = counts[:, slot] <= most
    on_left = min(max(round(cells * goes_left.mean()), 1), cells - 1)
    left, free = learn_cells(counts[goes_left], on_left, first)
    right, free = learn_cells(counts[~goes_left], cells - on_left, free)
    return Split(slot, most, left, right), free


def cells_within(tree: Split | int, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell whose box is at most ``reach`` from some of the words, with those words' positions."""
    low, high = np.zeros(SLOTS, np.int16), np.full(SLOTS, 127, np.int16)

    def visit(node: Split | int, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        at = at[_distance_to_box(counts[at], low, high) <= reach]
        if not len(at):
            return
        if not isinstance(node, Split):
            yield node, at
            return
        for bound, edge, child in ((high, node.most, node.left), (low, node.most + 1, node.right)):
            before, bound[node.slot] = bound[node.slot], edge
            yield from visit(child, at)
            bound[node.slot] = before

    yield from visit(tree, np.arange(len(counts)))


def _distance_to_box(counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (np.maximum(low - counts, 0) + np.maximum(counts - high, 0)).sum(axis=1)


def _bits(counts: np.ndarray) -> np.ndarray:
    """Counts up to four as that many bits, so that differing bits are at most the counts' distance."""
    four = np.array([0, 1, 3, 7, 15], np.uint64)[np.minimum(counts, 4)].reshape(len(counts), 2, 16)
    return (four << (4 * np.arange(16, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)


def near_counts(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (point, query) whose letter counts may differ by at most ``reach``, found in boxes of points."""
    point_bits, query_bits = _bits(points), _bits(queries)
    waiting = [(np.arange(len(points)), np.arange(len(queries)))]
    while waiting:
        at, looking = waiting.pop()
        box = points[at]
        looking = looking[_distance_to_box(queries[looking], box.min(axis=0).astype(np.int16), box.max(axis=0).astype(np.int16)) <= reach]
        if not len(looking):
            continue
        split = _halves(box) if len(at) > LEAF_WORDS else None
        if split:
            goes_left = box[:, split[0]] <= split[1]
            waiting += [(at[goes_left], looking), (at[~goes_left], looking)]
            continue
        for start in range(0, len(looking), 4096):
            some = looking[start : start + 4096]
            unlike = sum(np.bitwise_count(point_bits[at, i, None] ^ query_bits[some, i]) for i in range(2))
            point, query = np.nonzero(unlike <= reach)
            yield at[point], some[query]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of equal length differ in exactly one letter."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the longer word is the shorter one with one more letter."""
    size = short.shape[1]
    unlike = short != long[:, :-1]
    same_until = np.where(unlike.any(axis=1), unlike.argmax(axis=1), size)
    unlike = (short != long[:, 1:])[:, ::-1]
    same_from = np.where(unlike.any(axis=1), size - unlike.argmax(axis=1), 0)
    return same_from <= same_until


def _near_words(cell: pd.DataFrame) -> pd.DataFrame:
    """Each word's near words in a cell: how many, and the most frequent one."""
    parts = {role: rows.reset_index(drop=True) for role, rows in cell.groupby("role")}
    points = parts.get(LIES)
    found = [] if points is None else [points.assign(near=0, best=None, best_n=0)]
    for role, reach, is_near in ((EQUAL, 2, one_replaced), (SHORTER, 1, one_inserted)):
        queries = parts.get(role)
        if points is None or queries is None:
            continue
        a, b = letters(points["word"].tolist()), letters(queries["word"].tolist())
        for point, query in near_counts(letter_counts(a), letter_counts(b), reach):
            near = is_near(a[point], b[query])
            sides = [(queries, query[near], points, point[near])]
            # the shorter word never looks for the longer one
            sides += [(points, point[near], queries, query[near])] if role == SHORTER else []
            for one, i, other, j in sides:
                if len(i):
                    found.append(pd.DataFrame({
                        "word": one["word"].to_numpy()[i], "n": one["n"].to_numpy()[i], "near": 1,
                        "best": other["word"].to_numpy()[j], "best_n": other["n"].to_numpy()[j],
                    }))
    if not found:
        return pd.DataFrame({"word": [], "n": [], "near": [], "best": [], "best_n": []})
    every = pd.concat(found, ignore_index=True)
    every = every.sort_values(["word", "best_n", "best"], ascending=[True, False, True], kind="stable")
    return every.groupby("word", sort=False).agg(n=("n", "first"), near=("near", "sum"), best=("best", "first"), best_n=("best_n", "first")).reset_index()


def document_words(docs: DataFrame, least_letters: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of at least ``least_letters`` letters (A to Z, and U+00C0 to U+00FF) of all texts as ``word``, with its document's id.

    Only A to Z are lower-cased. Null texts have no words.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def group_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The distinct words of a column ``word``, each with the word it is a variant of.

    Two words are near if one inserted, deleted or replaced letter makes them
    equal. A word's ``form`` is its most frequent near word (of equals the
    smallest), if that one occurs at least ``ratio`` times as often; else null.
    ``root`` is the last word that forms lead to, the word itself if it has
    none. ``n`` counts the word, ``form_n`` its form and ``n_near`` its near
    words. Shorter and rarer words, and null, are left out everywhere.
    """
    known = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    known = saved(known, "words")
    sizes = {size: count for size, count in known.groupBy(F.length("word")).count().collect()}
    total, most = known.agg(F.count("*"), F.max("n")).first()
    sample = known.sample(min(1.0, SAMPLE_WORDS / max(total, 1)), seed=1).select("word").limit(2 * SAMPLE_WORDS).toPandas()["word"]
    trees = {size: 0 for size in sizes}
    for size, some in sample.groupby(sample.str.len()):
        cells = min(math.ceil(sizes[size] / CELL_WORDS), len(some))
        trees[size], _ = learn_cells(letter_counts(letters(some.tolist())), cells)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letters(rows["word"].tolist()))
                for role, length, reach in ((LIES, size, 0), (EQUAL, size, 2), (SHORTER, size - 1, 1)):
                    for cell, at in cells_within(trees[length], counts, reach) if length in trees else ():
                        yield rows.iloc[at].assign(length=length, cell=cell, role=role)

    dealt = known.mapInPandas(deal, "word string, n long, length int, cell int, role int")
    near = dealt.groupBy("length", "cell").applyInPandas(_near_words, "word string, n long, near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    judged = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), best.alias("top"))
    is_form = (F.col("n_near") > 0) & (-F.col("top.less") >= F.col("n") * ratio)
    judged = saved(judged.select(
        "word", F.when(is_form, F.col("top.best")).alias("form"), "n", "n_near", F.when(is_form, -F.col("top.less")).alias("form_n")
    ), "near-words")

    # each form is ratio times as frequent as the one before, which bounds the way to the last; every turn doubles the step
    links = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(most or 1, ratio), 1))) if ratio > 1 else 63):
        onwards = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return judged.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
