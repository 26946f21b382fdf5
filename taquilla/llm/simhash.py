"""Near-duplicate documents by SimHash fingerprints.

To find fingerprints that differ in at most four of 64 bits, each is cut into
three segments: one of them then differs in one bit at most. Every segment is
indexed once for each of its bits with that bit left out. Two segments that
differ in one bit at most agree in one such variant, so equal variants bring
all candidates together, and the full fingerprints decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taquilla.llm.components import connected_components
from taquilla.session import saved, spread

BITS = 64
#: Hashes whose bits are summed at a time.
CHUNK = 65_536
#: Fingerprints of one bucket that a task compares at a time; larger buckets are dealt out in pairs of blocks.
BLOCK = 20_000


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated
    shingles count each time. A text with fewer words is one shingle; one
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    joined = b" ".join(words)
    starts = [0, *ends[:-1]]
    stops = [x - 1 for x in ends[shingle_words - 1 :]] or [len(joined)]
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(stops), CHUNK):
        part = stops[at : at + CHUNK]
        hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts[at:], part)), dtype="<u8", count=len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Each text's fingerprint as a signed long."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return F.pandas_udf(of, "long")(text)


def segments(max_distance: int) -> list[tuple[int, int]]:
    """First and last-plus-one bits of the fewest segments of which one must differ in one bit at most."""
    n = max_distance // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return list(zip(edges, edges[1:]))


def kept_bits(bits: Column, low: int, high: int, wildcard: int | None = None) -> Column:
    """The bits from ``low`` to below ``high``, but for the wildcard."""
    mask = (1 << high) - (1 << low) - (0 if wildcard is None else 1 << wildcard)
    signed = mask - (1 << BITS) if mask >> 63 else mask
    return F.shiftrightunsigned(bits.bitwiseAND(F.lit(signed).cast("long")), low)


def variants(bits: Column, low: int, high: int) -> list[Column]:
    """Index keys of one segment: each of its bits in turn left out."""
    return [
        F.struct(F.lit(bit).cast("byte").alias("wildcard"), kept_bits(bits, low, high, bit).alias("rest"))
        for bit in range(low, high)
    ]


def crowded_buckets(prints: DataFrame, max_distance: int) -> DataFrame:
    """Index keys that over ``BLOCK`` fingerprints share, and into how many ``blocks`` to cut each.

    A bucket holds two values of a segment, so the counts of these are enough.
    """
    parts = []
    for low, high in segments(max_distance):
        often = prints.groupBy(kept_bits(F.col("bits"), low, high)).agg(F.count("*").alias("n"), F.min("bits").alias("bits"))
        parts.append(often.where(F.col("n") > BLOCK // 2).select("n", F.explode(F.array(*variants(F.col("bits"), low, high))).alias("key")))
    return reduce(DataFrame.union, parts).groupBy("key").agg((F.ceil(F.sum("n") / BLOCK) + 1).cast("int").alias("blocks"))


def close_pairs(found: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the members of one bucket that connect all that are close, but not every pair.

    Each member reached looks only at those not yet reached, so a dense group
    costs little more than one look at each of its members.
    """
    left, a, b = np.arange(len(found)), [], []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(found[left] ^ found[at]) <= max_distance
            if near.any():
                a.append(np.full(near.sum(), found[at]))
                b.append(found[left[near]])
                front.extend(left[near])
                left = left[~near]
    none = np.empty(0, dtype=np.uint64)
    return np.concatenate(a or [none]), np.concatenate(b or [none])


def close_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` up to ``max_distance`` bits apart.

    Two fingerprints are linked, or connected through others, exactly if a
    chain of such small steps leads from one to the other. Buckets that hold
    over ``BLOCK`` fingerprints are cut into blocks, and each two blocks are
    compared by a task of their own.
    """
    keys = [k for low, high in segments(max_distance) for k in variants(F.col("bits"), low, high)]
    crowded = saved(crowded_buckets(prints, max_distance), "crowded-buckets")
    keyed = spread(prints).select("bits", F.explode(F.array(*keys)).alias("key"))
    if crowded.isEmpty():
        cells = keyed.select("bits", F.xxhash64("key").alias("cell"))
    else:
        blocks = F.coalesce("blocks", F.lit(1))
        cells = (
            keyed.join(crowded, "key", "left")
            .select("key", "bits", F.pmod(F.xxhash64("bits"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("bits", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
        )
    dealt = cells.repartition("cell").sortWithinPartitions("cell")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"bits": pd.Series(dtype="int64"), "cell": pd.Series(dtype="int64")})
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            whole = (rows["cell"] != rows["cell"].iloc[-1]).to_numpy()  # the last cell may go on in the next batch
            rest = rows[~whole]
            yield _links_by_cell(rows[whole], max_distance)
        yield _links_by_cell(rest, max_distance)

    return dealt.mapInPandas(links, "a long, b long").distinct()


def _links_by_cell(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Links within each run of equal ``cell``: pairs at once, larger cells one by one."""
    bits, cell = rows["bits"].to_numpy().view(np.uint64), rows["cell"].to_numpy()
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.empty(0, dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(cell)])
    two = starts[sizes == 2]
    near = np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_distance
    a, b = [bits[two[near]]], [bits[two[near] + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        x, y = close_pairs(bits[start : start + size], max_distance)
        a.append(x)
        b.append(y)
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to, the
    document's own included. ``fingerprint`` has 16 hexadecimal digits. Null
    and empty texts have fingerprint zero and are linked like any other. Rows
    with a null id take part; a component of such rows alone has a null
    ``component_id``. Repeated rows are returned as often as given. Other
    columns of ``docs`` are not read.
    """
    rows, members = _grouped(docs, shingle_words, max_distance, id_col, text_col)
    return rows.join(members, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with a single row from each group of near-duplicates: the one with the smallest id.

    Rows with a null id stay only if their group has no other. Groups are those
    of ``near_duplicates``; all columns stay.
    """
    rows, members = _grouped(docs, shingle_words, max_distance, id_col, text_col)
    order = F.struct(F.col("id").isNull().alias("nameless"), "id", "version")
    first = rows.join(members, "bits").groupBy("group").agg(F.min(order).alias("kept")).select("kept.id", "kept.version")
    own = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_version"))
    kept = own.join(first, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_version") == F.col("version")), "left_semi")
    return kept.dropDuplicates(["own_id", "own_version"]).select("row.*")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Each row's id, text hash and fingerprint; and the ``group`` and ``component_id`` of each distinct fingerprint."""
    rows = saved(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), fingerprint(F.col(text_col), shingle_words).alias("bits")),
        "fingerprints",
    )
    prints = saved(rows.groupBy("bits").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(close_links(prints.select("bits"), max_distance))
    named = prints.join(groups, prints["bits"] == groups["node"], "left").select(
        prints["bits"], "first", F.coalesce("component", prints["bits"]).alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows, named.join(smallest, "group").select("bits", "group", "component_id")
