"""Packing and BPE against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taquilla.llm.bpe import decode, encode_texts, join_halves
from taquilla.llm.packing import Limits, fill_sequences, pack
from taquilla.llm.tokens import text_encoder

TEXTS = [
    None, "", " ", "a", "It's  fine,\tisn't it?\r\n\n  Yes.\n", "x <|endoftext|> y<|endoftext|>", "naïve Été 12,345 … ,.;", "a  b   c", "Σς ΟΔΟΣ.",
    "\x1c a\x1db", "漢字かな交じり文、テスト。", "é, é.", "🙂🙂 👩‍👩‍👧", "word, " * 3000, "ends in space  ", "I. a.b.c, d,,e..", "İstanbul, ǅ.",
    "THE the The\nthe\t\tTHE! (the) the's THE'S ÉTÉ$ été&% m², x_y_ don't. DON'T' e\u0301. E\u0301! ÀÉ ß ẞ SS", "a<|endoftext|>, b!<|endoftext|>",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_equal_the_library(spark):
    rng = random.Random(2)
    letters = "".join(rng.choices("abcdeéñ", k=3000))
    texts = [*TEXTS, letters, "one " + letters + "!\t\t" + letters[:900] + " two", "-" * 1500 + "x", " " * 700 + "y", "<|endoftext|>" + "ab" * 700, letters]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        known = text_encoder(path(name)).tokenizer
        rows = encode_texts(docs, path(name), leaf_chars=256, decoded_col="back").orderBy("doc_id").collect()
        wanted = [known.encode(t or "", add_special_tokens=False).ids for t in texts]
        for r, ids in zip(rows, wanted, strict=True):
            assert r.token_ids == ids, (name, r.text[:50])
            assert r.back == known.decode(ids, skip_special_tokens=False)
    assert [r.back for r in encode_texts(docs, path("byte_bpe_50k.json")).select("doc_id", decode(F.col("token_ids"), path("byte_bpe_50k.json")).alias("back")).orderBy("doc_id").collect()] == [t or "" for t in texts]
    assert encode_texts(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("alphabet", ["ab", "the", "0", "=-"])
def test_halves_join_at_every_cut(alphabet):
    known = text_encoder(path("byte_bpe_50k.json")).tokenizer
    ids = lambda s: [t.id for t in known.model.tokenize(s)]
    text = "".join(random.Random(4).choices(alphabet, k=160))
    for cut in range(len(text) + 1):
        assert join_halves(ids(text[:cut]), ids(text[cut:]), known, window=1) == ids(text)


def test_packing_keeps_every_token_once_without_padding(spark):
    docs = spark.createDataFrame([(i if i else None, t, "q: " if i % 2 else None) for i, t in enumerate(TEXTS * 6)], "doc_id long, text string, offset string")
    limits = Limits(tokens=64, segments=5, loss_tokens=50)
    file = path("word_bpe_49k.json")
    packed = pack(docs, file, 2, limits, prompt_col="offset")
    rows = packed.toPandas()
    known = text_encoder(file).tokenizer
    encode = lambda t: known.encode(t or "", add_special_tokens=False).ids
    wanted = sum(len(encode(r.text)) + len(encode(r.offset)) + 1 for r in docs.collect())
    assert rows["length"].sum() == wanted
    for doc, pieces in rows[rows["doc_id"].notna()].groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.sort_values("start")["ids"]), dtype="<u4").tolist()
        assert ids == encode("q: " if doc % 2 else None) + encode((TEXTS * 6)[int(doc)]) + [2]
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        total = sequence["length"].sum()
        assert total <= 64 and total & (total - 1) == 0 and len(sequence) <= 5 and sequence["loss_tokens"].sum() <= 50
    assert pack(docs.limit(0), file, 2).count() == 0


def test_sequences_fill_up_before_the_last():
    rng = random.Random(6)
    sizes = [rng.randint(1, 300) for _ in range(500)]
    totals = [sum(p.length for p in s) for s in fill_sequences(sizes, [0] * 500, Limits(512, 256, 512))]
    assert set(totals[:-1]) == {512} and sum(totals) == sum(sizes)
