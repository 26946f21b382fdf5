"""Statistics of whole texts, from which quality is judged."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares per word, letter or line, which long and short texts have alike.
SHARES = (
    "word_length", "symbol_share", "dup_line_share", "repeat_share", "echo_share", "new_word_share",
    "upper_share", "digit_share", "exclaim_share", "bar_share", "stop_share",
)
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"
#: Words of a window that counts as repeated.
WINDOW = 5


def repeated_words(codes: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in windows of ``width`` words found twice or more. ``codes`` stand for words, from 0 up."""
    if len(codes) <= width:
        return 0
    base = int(codes.max()) + 1
    windows, most = codes, base
    for step in range(1, width):
        if most * base >= 2**63:  # number the windows so far anew, so that the next step fits 64 bits
            windows = np.unique(windows, return_inverse=True)[1]
            most = len(windows)
        windows, most = windows[:-1] * base + codes[step:], most * base
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    if not again.any():
        return 0
    covered = np.zeros(len(codes), dtype=bool)
    for step in range(width):
        covered[step : step + len(again)] |= again
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[float, ...]:
    """``COUNTS`` and ``SHARES`` of a text. Words are separated by ASCII white space; null has none."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    if not n:
        return (0,) * (len(COUNTS) + len(SHARES))
    first: dict[bytes, int] = {}
    codes = np.fromiter(map(first.setdefault, words, range(n)), dtype=np.int64, count=n)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_words(codes)
    by_byte = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    upper, lower = int(by_byte[65:91].sum()), int(by_byte[97:123].sum())
    return (
        n, chars, symbols, dup_lines, repeated,
        chars / n, symbols / n, dup_lines / len(lines), repeated / n,
        float((codes[1:] == codes[:-1]).sum()) / n, len(first) / n,
        upper / max(1, upper + lower), by_byte[48:58].sum() / chars, by_byte[33] / n, by_byte[124] / n,
        (by_byte[46] + by_byte[44]) / n,
    )


def statistics(text: Column) -> Column:
    """``COUNTS`` (longs) and ``SHARES`` (doubles) of each text, as a struct."""
    kinds = [f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES]

    def of(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([text_statistics(t) for t in texts], columns=[*COUNTS, *SHARES], dtype="float64")
        return rows.astype(dict.fromkeys(COUNTS, "int64"))

    return F.pandas_udf(of, ", ".join(kinds))(text)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[np.ndarray, np.ndarray]:
    """``SHARES`` and 0/1 labels of up to ``max_rows`` labelled documents, for fitting a small model.

    The rows are those whose ids have the smallest hashes, so the sample is
    the same in every run. Only it is collected, and only it is broadcast.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("label", statistics(F.col("text")).alias("of"))
        .select("label", *[f"of.{c}" for c in SHARES])
        .toPandas().to_numpy(dtype=np.float64)
    )
    return rows[:, 1:], rows[:, 0]
