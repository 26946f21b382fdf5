"""Packing examples into training sequences as vector bin packing.

A sequence has three limits at once: tokens, examples it may hold parts of,
and tokens that bear loss. The next example is the one whose needs have the
largest dot product with what the sequence has left, so examples that use up
what is plentiful go first. If none fits whole, one is cut to fill the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taquilla.llm.tokens import ID, text_encoder

#: Examples among which a sequence chooses.
POOL_EXAMPLES = 2_000
#: Tokens of a pool, at which it is packed even with fewer examples.
POOL_TOKENS = 8_000_000


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """Part of an example in a sequence."""

    example: int
    start: int
    length: int


def fill_sequences(tokens: list[int], silent: list[int], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences that together hold every token of the examples once.

    ``tokens`` has each example's length and ``silent`` how many of its first
    tokens bear no loss.
    """
    start = np.zeros(len(tokens), dtype=np.int64)
    size, silent = np.array(tokens, dtype=np.int64), np.array(silent, dtype=np.int64)
    most = np.array(limits, dtype=np.float64)
    open_examples = np.flatnonzero(size)
    while len(open_examples):
        room, pieces = np.array(limits, dtype=np.int64), []
        while room[0] and room[1] and len(open_examples):
            left = size[open_examples] - start[open_examples]
            quiet = np.maximum(silent[open_examples] - start[open_examples], 0)
            loss = np.maximum(left - quiet, 0)
            weight = room / most / most
            score = left * weight[0] + weight[1] + loss * weight[2]
            fits = (left <= room[0]) & (loss <= room[2])
            if fits.any():
                at = int(np.argmax(np.where(fits, score, -1.0)))
                length = int(left[at])
            else:
                prefix = np.minimum(np.minimum(left, room[0]), quiet + room[2])
                at = int(np.argmax(prefix))
                length = int(prefix[at])
                if not length:
                    break
            example = int(open_examples[at])
            pieces.append(Piece(example, int(start[example]), length))
            start[example] += length
            room -= (length, 1, max(0, length - int(quiet[at])))
            if start[example] == size[example]:
                open_examples = np.delete(open_examples, at)
        yield pieces


def unpadded(pieces: list[Piece], full: int) -> Iterator[list[Piece]]:
    """The sequence as it is if full, else cut into sequences whose lengths are powers of two."""
    total = sum(p.length for p in pieces)
    sizes = [full] if total == full else [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]
    rest = pieces[::-1]
    for size in sizes:
        part = []
        while size:
            p = rest.pop()
            length = min(size, p.length)
            part.append(p._replace(length=length))
            size -= length
            if length < p.length:
                rest.append(Piece(p.example, p.start + length, p.length - length))
        yield part


def pack(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """All examples cut into pieces and packed into sequences.

    An example is its prompt, if ``prompt_col`` is given, then its text, then
    ``end_id``; the prompt's tokens bear no loss. ``tokenizer`` is the path of a
    tokenizer file that workers can read. Each row is a piece: the example's
    id, ``start`` and ``length`` within its ``doc_tokens`` tokens, the tokens
    themselves in ``ids`` (little-endian unsigned 32-bit integers),
    ``loss_tokens``, and its place: ``sequence_id`` and ``offset``.

    A sequence that the limits leave short of ``limits.tokens`` is cut into
    sequences whose lengths are powers of two, which can be batched without
    padding. Each partition is packed on its own, a bounded pool of examples at
    a time, so nothing is shuffled and tasks can run again on their own. Null
    texts count as empty: such an example is just ``end_id``. Null ids and
    repeated rows are packed like any other. Other columns are not read.
    """
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    columns += [F.col(prompt_col).alias("prompt")] if prompt_col else []
    id_type = examples.schema[id_col].dataType.simpleString()
    end = np.array([end_id], dtype=ID).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []
        held = 0
        for batch in batches:
            prompts = batch["prompt"] if prompt_col else [None] * len(batch)
            for name, text, prompt in zip(batch["id"].astype(object), batch["text"], prompts):
                head = encoder.packed(prompt)
                pool.append((name, head + encoder.packed(text) + end, len(head) // 4))
                held += len(pool[-1][1]) // 4
                if len(pool) >= POOL_EXAMPLES or held >= POOL_TOKENS:
                    rows, sequence = packed_pool(pool, sequence)
                    yield rows
                    pool, held = [], 0
        if pool:
            yield packed_pool(pool, sequence)[0]

    def packed_pool(pool: list[tuple], sequence: int) -> tuple[pd.DataFrame, int]:
        rows = []
        lengths = [len(ids) // 4 for _, ids, _ in pool]
        for pieces in fill_sequences(lengths, [silent for *_, silent in pool], limits):
            for part in unpadded(pieces, limits.tokens):
                offset = 0
                for p in part:
                    name, ids, silent = pool[p.example]
                    loss = p.length - min(p.length, max(0, silent - p.start))
                    piece = ids[4 * p.start : 4 * (p.start + p.length)]
                    rows.append((name, p.start, p.length, lengths[p.example], piece, loss, sequence, offset))
                    offset += p.length
                sequence += 1
        names = ["id", "start", "length", "doc_tokens", "ids", "loss_tokens", "sequence_id", "offset"]
        return pd.DataFrame(rows, columns=names), sequence

    schema = f"id {id_type}, start long, length long, doc_tokens long, ids binary, loss_tokens long, sequence_id long, offset long"
    return examples.select(*columns).mapInPandas(run, schema).withColumnRenamed("id", id_col)
