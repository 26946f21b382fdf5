"""BPE encoding and decoding of whole texts.

A tokenizer first splits a text, then merges pairs within each part. Parts are
mostly words, but one without a split point can be as long as the text. Such a
part is cut into leaves that are encoded in parallel and joined like a tree.
Ids near a cut can be wrong, so each join encodes a window around it anew and
widens it until its first and last tokens equal those already there. BPE
decides locally: if all neighbouring tokens are right together, all are.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taquilla.session import saved
from taquilla.llm.tokens import ID, text_encoder

#: Characters above which a part without a split point is encoded as a tree.
LEAF_CHARS = 4096
#: Tokens on either side of a join that are encoded anew at first.
WINDOW = 8


def join_halves(left: list[int], right: list[int], tokenizer: Tokenizer, window: int = WINDOW) -> list[int]:
    """The ids of two neighbouring parts' text encoded as one."""
    if not left or not right:
        return left + right
    model, text_of = tokenizer.model, tokenizer.id_to_token
    while True:
        a, b = left[-window:], right[:window]
        middle = [t.id for t in model.tokenize("".join(map(text_of, a + b)))]
        left_agrees = len(left) <= window or middle[0] == a[0]
        right_agrees = len(right) <= window or middle[-1] == b[-1]
        if left_agrees and right_agrees:
            return left[:-window] + middle + right[window:]
        window *= 2


def encode(text: Column, tokenizer: str, decoded: bool = False) -> Column:
    """The token ids of each text, which has no long part without a split point.

    With ``decoded``, a struct of these ids and the ``text`` that they stand for.
    """

    def ids_of(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(tokenizer)
        packed = [encoder.packed(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
        back = pa.array((encoder.text(np.frombuffer(ids, ID).tolist()) for ids in packed), pa.string(), size=len(packed)) if decoded else None
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), ID).view(np.int32)))
        return pa.StructArray.from_arrays([ids, back], ["ids", "text"]) if decoded else ids

    return F.arrow_udf(ids_of, "struct<ids: array<int>, text: string>" if decoded else "array<int>")(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text that token ids stand for, special tokens included; null for null."""

    def text_of(arrays: pa.Array) -> pa.Array:
        encoder = text_encoder(tokenizer)
        return pa.array((encoder.text(a.as_py()) if a.is_valid else None for a in arrays), pa.string(), size=len(arrays))

    return F.arrow_udf(text_of, "string")(ids)


def encode_texts(
    docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids", leaf_chars: int = LEAF_CHARS, decoded_col: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of every whole text, as the tokenizer alone gives them.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that workers
    can read. Special tokens written in a text become their ids; none are
    added. Null and empty texts have no ids (an empty array). All rows and
    columns stay; a column called ``ids_col`` is replaced. ``decoded_col`` names a
    column for the text that the ids stand for, if it is wanted too.
    """
    columns = [c for c in docs.columns if c.lower() not in (ids_col.lower(), (decoded_col or ids_col).lower())]
    unsplit = F.coalesce(F.col(text_col).rlike(rf"(?<!\S)\S{{{leaf_chars}}}|(?<!\s)\s{{{leaf_chars}}}"), F.lit(False))
    direct = docs.where(~unsplit).select(*columns, encode(F.col(text_col), tokenizer, decoded=bool(decoded_col)).alias(ids_col))
    if decoded_col:
        direct = direct.select(*columns, F.col(ids_col)["ids"].alias(ids_col), F.col(ids_col)["text"].alias(decoded_col))
    rows = saved(docs.where(unsplit).select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("key")), "unsplit-texts")
    if rows.isEmpty():
        return direct
    ids = encode_unsplit(rows.select("key", F.col("row").getField(text_col).alias("text")), tokenizer, leaf_chars)
    joined = rows.join(ids, "key").select("row.*", F.col("ids").alias(ids_col))
    return direct.unionByName(joined.withColumn(decoded_col, decode(F.col(ids_col), tokenizer)) if decoded_col else joined)


def encode_unsplit(texts: DataFrame, tokenizer: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``key`` and ``ids`` of texts (``key``, ``text``) with long parts that have no split point."""
    parts = texts.mapInPandas(lambda batches: _parts(batches, tokenizer, leaf_chars), "key long, part int, leaf int, ids array<int>, cut string")

    def leaf_ids(cuts: pd.Series) -> pd.Series:
        model = text_encoder(tokenizer).tokenizer.model
        return cuts.map(lambda cut: [t.id for t in model.tokenize(cut)])

    def joined(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        known = text_encoder(tokenizer).tokenizer
        return pd.Series([join_halves(list(a), list(b), known) for a, b in zip(lefts, rights)])

    parts = saved(parts, "text-parts")
    ready = parts.where("cut is null").select("key", "part", "ids")
    nodes = parts.where("cut is not null").repartition("key", "part", "leaf").select("key", "part", "leaf", F.pandas_udf(leaf_ids, "array<int>")("cut").alias("ids"))
    last = parts.agg(F.max("leaf")).first()[0]
    while last:
        nodes = saved(nodes, "text-tree")
        left = nodes.where("leaf % 2 = 0").withColumn("leaf", F.expr("int(leaf / 2)"))
        right = nodes.where("leaf % 2 = 1").select("key", "part", F.expr("int(leaf / 2)").alias("leaf"), F.col("ids").alias("right"))
        nodes = left.join(right, ["key", "part", "leaf"], "left").select(
            "key", "part", "leaf", F.pandas_udf(joined, "array<int>")("ids", F.coalesce("right", F.array().cast("array<int>"))).alias("ids")
        )
        last //= 2
    in_order = F.sort_array(F.collect_list(F.struct("part", "ids")))
    return ready.union(nodes.select("key", "part", "ids")).groupBy("key").agg(F.flatten(F.transform(in_order, lambda x: x["ids"])).alias("ids"))


def _parts(batches: Iterator[pd.DataFrame], tokenizer: str, leaf_chars: int) -> Iterator[pd.DataFrame]:
    """Short parts of each text with their ids, and long parts cut into leaves."""
    known = text_encoder(tokenizer).tokenizer
    special = {t.content: i for i, t in known.get_added_tokens_decoder().items()}
    marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
    if known.model.end_of_word_suffix or known.model.continuing_subword_prefix:
        leaf_chars = sys.maxsize  # such a part has other ids at its ends than within
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            rows, ids, number = [], [], 0
            for between in marks.split(text) if marks else [text]:
                if between in special:
                    ids.append(special[between])
                    continue
                between = known.normalizer.normalize_str(between) if known.normalizer else between
                for part, _ in known.pre_tokenizer.pre_tokenize_str(between):
                    if len(part) <= leaf_chars:
                        ids.extend(t.id for t in known.model.tokenize(part))
                        continue
                    rows.append((key, number, 0, ids, None))
                    cuts = range(0, len(part), leaf_chars)
                    rows.extend((key, number + 1, i, None, part[at : at + leaf_chars]) for i, at in enumerate(cuts))
                    ids, number = [], number + 2
            rows.append((key, number, 0, ids, None))
            yield pd.DataFrame(rows, columns=["key", "part", "leaf", "ids", "cut"])
