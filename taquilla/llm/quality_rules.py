"""Quality rules: which documents are worth keeping, by statistics of their text.

Fixed limits reject texts that are too short or repeat themselves. The rest is
judged by boosted trees over the text's statistics. For statistics that only
ever speak against a text, the trees are held to that direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taquilla.llm.statistics import COUNTS, SHARES, labelled_sample, text_statistics
from taquilla.llm.trees import Forest, fit_forest

#: More of these never makes a text better.
AGAINST = ("symbol_share", "dup_line_share", "repeat_share", "echo_share", "exclaim_share", "bar_share")
TREND = tuple(-(name in AGAINST) for name in SHARES)
#: Labelled documents that the trees are fitted to.
SAMPLE_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Chance of good quality from which a document stays; junk is rejected, doubtful texts are kept.
KEEP_FROM = 0.3


def fit_quality_trees(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = SAMPLE_ROWS) -> Forest:
    """Trees for the chance of label 1, fitted to at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label_col``. Without labels the trees give
    every text an even chance.
    """
    return fit_forest(*labelled_sample(docs, labels, label_col, max_rows), trend=TREND)


def judge_quality(docs: DataFrame, forest: Forest, keep_from: float = KEEP_FROM, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words and those of which
    over ``MAX_REPEAT_PERCENT`` percent of words lie in repeated windows.
    ``quality`` is the trees' chance of good quality. Null and empty texts have
    no words and fail. Repeated rows are judged alike. All rows stay; columns
    of the added names are replaced.
    """
    names = [*COUNTS, "base_failed", "quality", "kept"]
    kinds = [f"{c} long" for c in COUNTS] + ["base_failed boolean", "quality double", "kept boolean"]

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = np.array([text_statistics(t) for t in texts], dtype=np.float64).reshape(-1, len(COUNTS) + len(SHARES))
            out = pd.DataFrame(found[:, : len(COUNTS)].astype(np.int64), columns=list(COUNTS))
            out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
            out["quality"] = 1 / (1 + np.exp(-forest.margins(found[:, len(COUNTS) :])))
            out["kept"] = ~out["base_failed"] & (out["quality"] >= keep_from)
            yield out

    judged = docs.select(F.struct("*").alias("row"), F.pandas_udf(judge, ", ".join(kinds))(F.col(text_col)).alias("of"))
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in names]
    return judged.select(*own, *[F.col("of").getField(c).alias(c) for c in names])
