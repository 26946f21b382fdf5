"""Line dedup and near-duplicates against brute force."""

import random
import re
from itertools import combinations

import xxhash

from taquilla.llm.line_dedup import drop_repeated_lines
from taquilla.llm.simhash import close_pairs, near_duplicates, one_of_each_group, text_fingerprint


def without_repeats(docs, least):
    """From each line on, the longest run that also starts at an earlier line goes if it has ``least`` words.

    If the two overlap, the earlier one's first ``least`` words stay.
    """
    texts = [(doc_id, text.split("\n")) for doc_id, text in sorted(docs)]
    full = [[(i, x.strip()) for i, x in enumerate(lines) if x.strip()] for _, lines in texts]
    starts, gone = {}, [set() for _ in texts]
    for d, lines in enumerate(full):
        for a, (_, line) in enumerate(lines):
            for e, b in starts.get(line, ()):
                n = 0
                while a + n < len(lines) and b + n < len(full[e]) and lines[a + n][1] == full[e][b + n][1]:
                    n += 1
                if sum(len(x.split()) for _, x in lines[a : a + n]) >= least:
                    kept, size = b if e == d else a, 0
                    while e == d and size < least:
                        size += len(lines[kept][1].split())
                        kept += 1
                    if max(a, kept) < a + n:
                        gone[d].update(range(lines[max(a, kept)][0], lines[a + n - 1][0] + 1))
            starts.setdefault(line, []).append((d, a))
    return [(doc_id, "\n".join(x for i, x in enumerate(lines) if i not in g)) for (doc_id, lines), g in zip(texts, gone)]


def test_repeated_runs_go_to_their_last_line(spark):
    long, short = "word " * 60, "ten more words that stand after the long line twice"
    docs = spark.createDataFrame([(1, f"a\n{long}\n{short}\nb"), (2, f"c\n{short}\n{long}\n{short}\nd")], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [f"a\n{long}\n{short}\nb", f"c\n{short}\nd"]


def test_first_copy_stays_where_copies_overlap(spark):
    line = "word " * 25
    docs = spark.createDataFrame([(1, "\n".join([line] * 3)), (2, f"{line}\nx"), (3, f"{line}\n{line}\ny")], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [f"{line}\n{line}", f"{line}\nx", "y"]


def test_repeated_lines_go_like_by_brute_force(spark):
    rng = random.Random(5)
    lines = ["one two three", "four", "five six", " five six", "seven eight nine ten", "", "x", "y z"]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for i in range(120)]
    docs.append((200, "\n".join(f"line {i}" for i in range(3000)) + "\n" + "one two three\nfour\nfive six"))
    df = spark.createDataFrame([(i, t, 1, "z") for i, t in docs], "doc_id long, text string, runs int, id string").repartition(5)
    got = drop_repeated_lines(df, min_words=6)
    assert got.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == without_repeats(docs, 6)


def test_odd_rows_keep_their_place(spark):
    long = "a b c d e f"
    docs = spark.createDataFrame([(1, None), (None, long), (2, long), (2, long), (3, ""), (4, f"q\n{long}\n\n{long}\nr")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs, min_words=6).where("text is not null").collect())
    assert rows == [(0, long), (2, ""), (2, ""), (3, ""), (4, "q\nr")] or rows == [(0, long), (2, ""), (2, ""), (3, ""), (4, "q\n\nr")]
    assert drop_repeated_lines(docs).count() == 6 and drop_repeated_lines(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_near_duplicates_like_by_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÀB", "a b"]
    texts = {}
    for i in range(0, 240, 8):
        base = rng.choices(words, k=rng.choice((2, 30, 200)))
        for j in range(8):  # copies with up to three words changed
            copy = list(base)
            for _ in range(j % 4):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[i + j] = " ".join(copy)
    texts |= {500: None, 501: "", 502: " \n", 503: "One", 504: "one", 505: "long " * 70_000}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumnRenamed("x", "y").selectExpr("*", "1 as bits", "2 as node")
    rows = near_duplicates(docs.repartition(7)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == components(prints, 4)
    kept = one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(prints, 4).values())) and kept.columns == docs.columns


def test_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "q r s t u v"), (7, "a b c d e"), (7, "a b c d e")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in near_duplicates(docs).collect()) == ["7", "7", "7", "None"]
    assert sorted(str(r.doc_id) for r in one_of_each_group(docs).collect()) == ["7", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0 and one_of_each_group(docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_chunks():
    text = " ".join(f"w{i % 977}" for i in range(150_000))
    assert text_fingerprint(text) == plain_fingerprint(text)


def test_links_within_a_large_bucket_connect_every_chain():
    import numpy as np

    rng = np.random.default_rng(1)
    found = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 24, (400, 9)).astype(np.uint64), axis=1))
    a, b = close_pairs(found, 2)
    assert len(a) < len(found) and (np.bitwise_count(a ^ b) <= 2).all()
    whole = components({i: int(x) for i, x in enumerate(found)}, 2)
    assert len(found) - len(a) == len(set(whole.values()))


def test_crowded_buckets_are_cut_into_blocks(spark, monkeypatch):
    from taquilla.llm import simhash

    rng = random.Random(9)
    prints = {i: rng.choice((0, 0, 7 << 40)) ^ sum({1 << rng.randrange(30, 64) for _ in range(4)}) for i in range(300)}
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in set(prints.values())], "bits long")
    whole = {(r.node, r.component) for r in simhash.connected_components(simhash.close_links(df)).collect()}
    monkeypatch.setattr(simhash, "BLOCK", 20)
    assert not simhash.crowded_buckets(df, 4).isEmpty()
    assert whole == {(r.node, r.component) for r in simhash.connected_components(simhash.close_links(df)).collect()}
