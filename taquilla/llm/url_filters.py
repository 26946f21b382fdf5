"""URL filters: many pattern rules, of which each address tries only a few.

Rules are indexed by one literal token each, the one fewest addresses hold.
An address looks up its own tokens in that index, and only the rules found
there run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDED = ("host", "path", "rule", "verdict")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """One filter rule.

    A site rule such as ``example.org/news/`` covers the host, all its
    subdomains and the paths that start with its path. A rule with ``*`` is a
    wildcard pattern that host and path must match as a whole.
    """

    verdict: str
    rule: str

    @property
    def is_pattern(self) -> bool:
        return "*" in self.rule

    @property
    def regex(self) -> str:
        if self.is_pattern:
            return "(?s)^" + ".*".join(_escape(x) for x in self.rule.split("*")) + r"\z"
        return r"^(?:[^/]*\.)?" + _escape(self.rule)

    @property
    def tokens(self) -> list[str]:
        """Words that every matching address holds whole; one empty word if there is none."""
        rule = self.rule if self.is_pattern else self.rule + "*"
        # a word beside a wildcard may be part of a longer one in the address
        whole = re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", rule)
        return sorted(set(whole)) or [""]


def _escape(text: str) -> str:
    return re.sub(r"(\W)", r"\\\1", text)


#: Addresses that rarely hold text worth training on. The words count at the start of a host and after a dot.
DEFAULT_PATTERNS = (
    Rule("block", "adult-*"),
    Rule("block", "casino-*"),
    Rule("block", "spam-*"),
    Rule("block", "*.adult-*"),
    Rule("block", "*.casino-*"),
    Rule("block", "*.spam-*"),
    Rule("block", "*/cgi-bin/*"),
    Rule("block", "*/wp-login.php*"),
    Rule("block", "*/cart/*"),
    Rule("block", "*/login/*"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    rest = _after_scheme(url)
    for end in "/?#":
        rest = F.substring_index(rest, end, 1)
    return F.translate(rest, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.substr(_after_scheme(url), F.length(url_host(url)) + 1)
    return F.substring_index(F.substring_index(rest, "?", 1), "#", 1)


def _after_scheme(url: Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    return F.substr(url, F.length(F.substring_index(url, "://", 1)) + 4)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest site rule that fits decides and is named in ``rule``. Where
    none fits, the longest wildcard pattern decides, and ``rule`` is null.
    Where no pattern fits either, the verdict is ``default``. Among equally
    long rules the one later in the alphabet wins.

    Null addresses and those without ``://`` have an empty host and path, which
    only a pattern can fit. Repeated rows each get their verdict. Columns of
    the same four names in ``pages`` are replaced.
    """
    spark = pages.sparkSession
    kept = [F.col("_row").getField(c).alias(c) for c in pages.columns if c.lower() not in ADDED]
    own = pages.select(F.struct("*").alias("_row"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    if not rules:
        return own.select(*kept, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    rule_rows = spark.createDataFrame(
        [(r.rule, r.verdict, r.is_pattern, r.regex, r.tokens) for r in dict.fromkeys(rules)],
        "fit_rule string, fit_verdict string, is_pattern boolean, regex string, tokens array<string>",
    )
    words = F.split(F.concat_ws("/", "host", "path"), "[^A-Za-z0-9]+")
    by_token = own.select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_distinct(F.array_append(words, F.lit("")))).alias("token")
    )

    rule_tokens = rule_rows.select("fit_rule", F.explode("tokens").alias("token"))
    common = by_token.join(rule_tokens.select("token").distinct(), "token").groupBy("token").count()
    rarest = (
        rule_tokens.join(common, "token", "left")
        .groupBy("fit_rule")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).getField("token").alias("token"))
    )
    index = rule_rows.drop("tokens").join(rarest, "fit_rule")

    ranked = F.struct(F.length("fit_rule").alias("size"), "fit_rule", "fit_verdict")
    fits = (
        by_token.join(index, "token")
        .where(F.expr("concat(host, path) rlike regex"))
        .groupBy("host", "path")
        .agg(
            F.max(F.when(~F.col("is_pattern"), ranked)).alias("site"),
            F.max(F.when(F.col("is_pattern"), ranked)).alias("pattern"),
        )
    )
    verdict = F.coalesce("site.fit_verdict", "pattern.fit_verdict", F.lit(default))
    return own.join(fits, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("site.fit_rule").alias("rule"), verdict.alias("verdict")
    )
