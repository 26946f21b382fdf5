"""Quality classifier: a short list of weighted rules over text statistics.

Paths of boosted trees give many rules, each a few conditions that must hold
together. A logistic model with a lasso penalty keeps the few that matter. They
are compiled into one Spark column, so the model can be read and reused in SQL.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taquilla.llm.statistics import SHARES, labelled_sample, statistics
from taquilla.llm.trees import Forest, fit_forest, log_odds

#: Labelled documents that the rules are fitted to.
SAMPLE_ROWS = 20_000


class Condition(NamedTuple):
    """``feature`` lies below ``threshold``, or else does not."""

    feature: int
    threshold: float
    below: bool


class RuleModel(NamedTuple):
    """Rules, the weight that each adds to the log-odds where it holds, and the log-odds without any."""

    rules: list[frozenset[Condition]]
    weights: list[float]
    base: float

    def score(self, of: Column) -> Column:
        """The chance of label 1, from a struct of text statistics."""
        total = F.lit(self.base)
        for rule, weight in zip(self.rules, self.weights):
            holds = reduce(Column.__and__, (_holds(of, c) for c in sorted(rule)))
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(of: Column, c: Condition) -> Column:
    value = of.getField(SHARES[c.feature])
    return value < c.threshold if c.below else value >= c.threshold


def tree_rules(forest: Forest) -> list[frozenset[Condition]]:
    """The conditions on the way to every node of every tree, each set once."""
    found: dict[frozenset[Condition], None] = {}
    open_nodes = [(int(root), frozenset()) for root in forest.roots]
    while open_nodes:
        node, way = open_nodes.pop()
        if way:
            found[way] = None
        if (f := int(forest.feature[node])) >= 0:
            at = float(forest.threshold[node])
            open_nodes.append((int(forest.below[node]), way | {Condition(f, at, True)}))
            open_nodes.append((int(forest.above[node]), way | {Condition(f, at, False)}))
    return list(found)


def fit_lasso(held: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic model, most weights zero: accelerated proximal gradient steps."""
    size = 4 / max(1.0, np.linalg.norm(held, 2) ** 2 / len(held) + 1)
    weights = ahead = np.zeros(held.shape[1])
    base = base_ahead = log_odds(labels)
    for step in range(1, steps + 1):
        error = labels - 1 / (1 + np.exp(-(held @ ahead + base_ahead)))
        moved = ahead + size * (held.T @ error) / len(held)
        last, last_base = weights, base
        weights = np.sign(moved) * np.maximum(np.abs(moved) - size * penalty, 0)
        base = base_ahead + size * error.mean()
        push = (step - 1) / (step + 2)
        ahead, base_ahead = weights + push * (weights - last), base + push * (base - last_base)
    return weights, float(base)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = SAMPLE_ROWS, penalty: float = 0.001
) -> RuleModel:
    """Rules for the chance of label 1, fitted to at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label_col``; only the texts' statistics
    enter the rules. Without labels, or with one kind only, there are no rules
    and every text scores alike.
    """
    rows, given = labelled_sample(docs, labels, label_col, max_rows)
    rules = tree_rules(fit_forest(rows, given, trees=12))
    if not rules:
        return RuleModel([], [], log_odds(given))
    held = np.column_stack([
        np.all([(rows[:, c.feature] < c.threshold) == c.below for c in rule], axis=0) for rule in rules
    ]).astype(np.float64)
    weights, base = fit_lasso(held, given, penalty)
    kept = np.flatnonzero(weights)
    return RuleModel([rules[i] for i in kept], [float(weights[i]) for i in kept], base)


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the model's chance that each whole text is of good quality, from 0 to 1.

    Null and empty texts have statistics of zero and are scored by them. All
    rows and columns stay; a column called ``score_col`` is replaced.
    """
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != score_col.lower()]
    scored = docs.select(F.struct("*").alias("row"), statistics(F.col(text_col)).alias("of"))
    return scored.select(*own, model.score(F.col("of")).alias(score_col))
