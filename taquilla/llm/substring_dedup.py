"""Substring dedup: remove word sequences that already stood earlier in the corpus.

Texts are recompressed: each round names runs of one symbol, then pairs of a
left and a right symbol, where a symbol's name alone says which side it is on.
Names are fingerprints of what they stand for, so every task gives equal
substrings equal symbols without asking another. A symbol depends on the
few words around it, its context. If a window of words repeats, each symbol
whose context lies in it repeats too. So Spark counts the symbols: windows with
one that stands in a single place are settled, and only the others, few besides
the real repeats, are compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rounds after which a symbol stands for about four words.
ROUNDS = 4
#: Words below which a symbol says too little to be counted.
COUNTED_WORDS = 3
#: Text that a task compresses at once, in bytes, if single texts are not longer.
SLICE_BYTES = 300_000
#: Stands between texts. No word has this name.
GAP = np.uint64(0)
WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64))


class Symbols(NamedTuple):
    """Symbols with the words they stand for, and the words that decide them; all ends are exclusive."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def name_runs(s: Symbols, words: np.ndarray) -> Symbols:
    """Equal neighbours become one symbol, named for what repeats and how often."""
    begins = np.ones(len(s.name), bool)
    begins[1:] = (s.name[1:] != s.name[:-1]) | (s.name[1:] == GAP)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(s.name)) - 1
    times = (last - first + 1).astype(np.uint64)
    name = np.where(times > 1, _mixed(s.name[first] + (times << np.uint64(1)) + np.uint64(1)), s.name[first])
    start, end, low, high = s.start[first], s.end[last], s.low[first], s.high[last]
    # a run ends where its neighbour differs, which one word shows unless both end alike
    shown = words[start[1:] - 1] != words[end[1:] - 1]
    low[1:] = np.minimum(low[1:], np.where(shown, start[1:] - 1, s.low[last[:-1]]))
    shown = words[end[:-1]] != words[start[:-1]]
    high[:-1] = np.maximum(high[:-1], np.where(shown, end[:-1] + 1, s.high[first[1:]]))
    return Symbols(name, start, end, low, high)


def name_pairs(s: Symbols, turn: int) -> Symbols:
    """Each left symbol before a right one becomes one symbol with it; sides change with ``turn``."""
    is_left = _mixed(s.name + np.uint64(turn)) >> np.uint64(63) == 1
    left, right = is_left & (s.name != GAP), ~is_left & (s.name != GAP)
    pair = np.flatnonzero(left[:-1] & right[1:])
    name, end, low, high = s.name.copy(), s.end.copy(), s.low.copy(), s.high.copy()
    # a left symbol looks at the next one, a right symbol at the one before
    looks = np.flatnonzero(left[:-1])
    low[looks], high[looks] = np.minimum(s.low[looks], s.low[looks + 1]), np.maximum(s.high[looks], s.high[looks + 1])
    looks = np.flatnonzero(right[1:]) + 1
    low[looks], high[looks] = np.minimum(s.low[looks], s.low[looks - 1]), np.maximum(s.high[looks], s.high[looks - 1])
    name[pair] = _mixed(s.name[pair] * np.uint64(3) + _mixed(s.name[pair + 1]))
    end[pair] = s.end[pair + 1]
    stays = np.ones(len(name), bool)
    stays[pair + 1] = False
    return Symbols(*(x[stays] for x in (name, s.start, end, low, high)))


def compress(words: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """The symbols that named ``words`` become; gaps keep texts apart."""
    at = np.arange(len(words))
    s = Symbols(words, at, at + 1, at, at + 1)
    for turn in range(rounds):
        s = name_pairs(name_runs(s, words), turn)
    return s


def named_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The names of all texts' words with gaps around each text, where each text begins, and its number of words.

    A word's name is its bytes' polynomial hash, a difference of running sums.
    """
    texts = pa.concat_arrays([texts.fill_null("")])
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]  # a text may begin right after the last one's word
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = np.zeros(len(data) + 1, np.uint64)
    power, inverse = _powers(1 << max(len(data) - 1, 1).bit_length())
    np.cumsum(BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    names = _mixed((sums[last + 1] - sums[first]) * inverse[first]) | np.uint64(1)

    sizes = np.diff(np.searchsorted(first, ends))
    words = np.full(len(names) + len(texts) + 1, GAP)
    words[np.arange(len(names)) + np.repeat(np.arange(len(texts)), sizes) + 1] = names
    return words, np.cumsum(sizes + 1) - sizes, sizes


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64))) for b in (base, pow(base, -1, 2**64)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["_text"]).fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


# A place is one number: which of the rows with its id, and the word there.
ROW = 2**31


def _rows(part: pa.RecordBatch, text: np.ndarray, word: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """The id of each entry's text and its place, with more columns."""
    place = part["_copy"].to_numpy()[text] * ROW + word
    return pa.RecordBatch.from_pydict({**{k: pa.array(v) for k, v in columns.items()}, "_id": part["_id"].take(pa.array(text)), "place": pa.array(place)})


def _places(part: pa.RecordBatch, column: str, begin: np.ndarray, unit: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Where in the texts the places of a list column lie, with what remains of each by ``unit``."""
    text = pc.list_parent_indices(part[column]).to_numpy()
    place, rest = np.divmod(part[column].flatten().to_numpy(), unit)
    copy, word = np.divmod(place, ROW)
    own = copy == part["_copy"].to_numpy()[text]
    return begin[text[own]] + word[own], rest[own]


def _counted_symbols(window: int) -> Callable:
    """Each symbol with the first window that its context lies in, and by how many more windows hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, begin, sizes = named_words(part["_text"])
            s = compress(words)
            text = np.searchsorted(begin, s.start, "right") - 1
            within = (s.low >= begin[text]) & (s.high <= (begin + sizes)[text])
            counted = within & (s.high - s.low <= window) & (s.end - s.start >= COUNTED_WORDS)
            s, text = Symbols(*(x[counted] for x in s)), text[counted]
            first = np.maximum(s.high - window, begin[text])
            rows = _rows(part, text, first - begin[text], symbol=s.name.view(np.int64))
            place = pa.array(rows["place"].to_numpy() * window + s.low - first)
            yield rows.set_column(rows.schema.get_field_index("place"), "place", place)

    return run


def _open_windows(part: pa.RecordBatch, begin: np.ndarray, sizes: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each word, whether the window that starts there may repeat."""
    whole, settled = np.zeros((2, length + 1), np.int64)
    long = np.flatnonzero(sizes >= window)
    whole[begin[long]] += 1
    whole[begin[long] + sizes[long] - window + 1] -= 1
    first, more = _places(part, "settled", begin, window)
    np.add.at(settled, first, 1)
    np.add.at(settled, first + more + 1, -1)
    return ((np.cumsum(whole) > 0) & (np.cumsum(settled) == 0))[:-1]


def _compared_windows(window: int) -> Callable:
    """Each open window's name and its first place among the rows with one id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id, known = None, np.zeros(0, np.uint64)
        for part in _slices(batches):
            words, begin, sizes = named_words(part["_text"])
            at = np.flatnonzero(_open_windows(part, begin, sizes, len(words), window))
            name = np.zeros(len(at), np.uint64)
            for i in range(window):
                name = _mixed(name + words[at + i])
            text = np.searchsorted(begin, at, "right") - 1
            ids = part["_id"].dictionary_encode()
            of_id = ids.indices.to_numpy().astype(np.uint64)
            # rows with one id stand together, though maybe not in one slice
            first_id, end_id = ids.dictionary[0].as_py(), ids.dictionary[-1].as_py()
            fresh = ~((of_id[text] == 0) & np.isin(name, known)) if first_id == last_id else np.ones(len(at), bool)
            ended = name[of_id[text] == of_id[-1]]
            known = np.union1d(known, ended) if first_id == last_id == end_id else ended
            last_id = end_id
            _, kept = np.unique(_mixed(name[fresh]) ^ of_id[text[fresh]], return_index=True)
            kept = np.flatnonzero(fresh)[kept]
            yield _rows(part, text[kept], at[kept] - begin[text[kept]], name=name[kept].view(np.int64))

    return run


def _shortened(window: int, columns: list[str]) -> Callable:
    """The texts without the words of open windows that are not the first of their name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, begin, sizes = named_words(part["_text"])
            repeats = _open_windows(part, begin, sizes, len(words), window)
            repeats[_places(part, "firsts", begin)[0]] = False
            change = np.zeros(len(words) + window, np.int64)
            change[: len(words)] += repeats
            change[window:] -= repeats
            goes = np.cumsum(change)[: len(words)] > 0
            removed = np.add.reduceat(goes, begin, dtype=np.int64)
            texts = part["_text"].to_pylist()
            for i in np.flatnonzero(removed):
                data = texts[i].encode()
                kept = ~goes[begin[i] : begin[i] + sizes[i]]
                ahead = len(data) - len(data.lstrip(b" \t\n\r\x0b\x0c"))
                texts[i] = (data[:ahead] + b"".join(w for w, k in zip(WORD_AND_SPACE.findall(data), kept) if k)).decode()
            found = {"_text": pa.array(texts, pa.string()), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_pydict({c: found[c] if c in found else part[c] for c in columns})

    return run


def drop_repeated_words(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of sequences that already stood earlier.

    A word goes if one of the ``window`` consecutive words around it also
    start earlier: in a document with a smaller id, or further up in the same
    one. Words are what ASCII white space separates. White space after a word
    goes with it; all else stays as written. Adds ``n_words`` and ``n_removed``,
    in place of columns called so.

    All rows stay. A null text stays null and has no words. Rows with equal
    ids are documents of their own, in the order of their texts, so of a repeated
    row all but the first lose every word, if they have ``window`` words. Ids are
    whole numbers or strings; null counts as the smallest whole number or the
    empty string.
    """
    others = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", text_col.lower())]
    id_type = docs.schema[id_col].dataType.simpleString()
    smallest = F.lit("") if id_type == "string" else F.lit(-(2**63))
    key_type = "string" if id_type == "string" else "long"
    texts = docs.select(
        F.coalesce(F.col(id_col).cast(key_type), smallest).alias("_id"), F.col(text_col).alias("_text"),
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(others)],
    ).withColumn("_copy", F.row_number().over(Window.partitionBy("_id").orderBy("_text")).cast("long") - 1)

    def with_places(rows: DataFrame, places: DataFrame, name: str) -> DataFrame:
        """All rows, which are never shuffled again, with the places found for their id."""
        gathered = places.groupBy("_id").agg(F.collect_list("place").alias(name))
        return rows.join(gathered, "_id", "left").withColumn(name, F.coalesce(name, F.array().cast("array<long>")))

    # the smallest id and place of a symbol that stands once are those it has
    symbols = texts.mapInArrow(_counted_symbols(window), f"symbol long, _id {key_type}, place long")
    once = symbols.groupBy("symbol").agg(F.count("*").alias("n"), F.min("_id").alias("_id"), F.min("place").alias("place")).where("n = 1")
    judged = with_places(texts, once, "settled")
    windows = judged.mapInArrow(_compared_windows(window), f"name long, _id {key_type}, place long")
    first = windows.groupBy("name").agg(F.min_by("place", "_id").alias("place"), F.min("_id").alias("_id"))
    complete = with_places(judged, first, "firsts")

    columns = ["_text", *[f"_{i}" for i in range(len(others))], "n_words", "n_removed"]
    types = {f.name: f.dataType.simpleString() for f in texts.schema} | {"n_words": "long", "n_removed": "long"}
    kept = complete.mapInArrow(_shortened(window, columns), ", ".join(f"{c} {types[c]}" for c in columns))
    named = kept.toDF(text_col, *others, "n_words", "n_removed")
    return named.select(*[c for c in docs.columns if c in (text_col, *others)], "n_words", "n_removed")
