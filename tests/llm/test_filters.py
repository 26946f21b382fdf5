"""URL filters, licence scans and tool calls on small tables."""

import json
import random
import re
from collections import Counter

from taquilla.llm.licence_texts import LICENCE_TEXTS
from taquilla.llm.licences import find_licences
from taquilla.llm.tool_calls import format_tool_use
from taquilla.llm.url_filters import DEFAULT_PATTERNS, Rule, judge_urls

RULES = [Rule("allow", "org/"), Rule("block", "a.org/es/"), Rule("block", "a.org/en/1"), Rule("block", "com/de/"), *DEFAULT_PATTERNS]


def judged(url):
    """A plain check of every rule against one address."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    sites, patterns = [], []
    for r in RULES:
        if r.is_pattern:
            if re.fullmatch("(?s)" + ".*".join(map(re.escape, r.rule.split("*"))), host + path):
                patterns.append(r)
        else:
            site, _, rest = r.rule.partition("/")
            if (host == site or host.endswith("." + site)) and path.startswith("/" + rest):
                sites.append(r)
    best = max(sites or patterns, key=lambda r: (len(r.rule), r.rule), default=None)
    return host, path, best.rule if sites else None, best.verdict if best else "allow"


def test_urls_are_judged_like_by_trying_every_rule(spark):
    urls = [
        "http://A.org/es/1", "https://www.a.org/en/12?x=/es/", "https://ba.org/es/", "http://x.com/de/5#a", "http://x.com/fr/de/", "http://org",
        "http://org/", "http://b.org?q", "no address", "", None, None, "://", "http://x.net/login/a", "http://my.adult-x.net/", "http://x.com/DE/",
        "http://a.org/en/1" + "0" * 5000, "http://a.org/es/1?http://b.com/de/", "http://a.org/\n/cart/x", "http://x.net/\n/cart/x", "http://a.org/es/1",
    ]
    pages = spark.createDataFrame([(i, u, "kept", 1) for i, u in enumerate(urls)], "page_id long, url string, verdict string, token int")
    rows = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [judged(u) for u in urls]
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_unwanted_hosts_need_no_subdomain(spark):
    urls = ["http://casino-win.example.com/", "http://www.casino-win.example.com/", "https://Adult-x.net", "http://spam-farm.net/a", "http://nospam-farm.net/", "http://x.net/casino-win"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, DEFAULT_PATTERNS).orderBy("page_id").collect()] == ["block"] * 4 + ["allow"] * 2


def dice(a, b):
    pairs = [Counter(zip(w, w[1:])) for w in (re.findall(r"\w+", x.lower()) for x in (a, b))]
    return 2 * (pairs[0] & pairs[1]).total() / (pairs[0].total() + pairs[1].total())


def test_licences(spark):
    texts = [
        "A text.\nLicensed under the apache license -- version 2.0\nMore words", "Released under the MIT License. And so on, at some length.",
        "all rights reserved", None, "", "word " * 50_000, "All rights reserved.\nAll rights reserved.", "All rights reserved.\nAll rights reserved.",
        # a licence broken into lines and blocks
        "This program is free software: you can redistribute it and/or modify it under the terms\nof the GNU General Public License as published"
        " by the Free Software Foundation, either version 3\nof the License, or (at your option) any later version.\n\nThis program is distributed in"
        " the hope that it will be useful, but WITHOUT ANY WARRANTY; without\neven the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR"
        " PURPOSE. See the GNU General\nPublic License for more details.",
    ]
    docs = spark.createDataFrame([(min(i, 7) if i != 8 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.licence, round(r.dice, 2)) for r in find_licences(docs).collect())
    notice = dict(LICENCE_TEXTS[i] for i in range(len(LICENCE_TEXTS)) if "redistribute it and" in LICENCE_TEXTS[i][1])["GPL-3.0"]
    assert found == [(-1, "GPL-3.0", round(dice(texts[8], notice), 2)), (0, "Apache-2.0", 1.0), (1, "MIT", 1.0), (2, "all rights reserved", 1.0), (6, "all rights reserved", 1.0), (7, "all rights reserved", 1.0)]
    assert find_licences(docs.limit(0)).count() == 0


def test_licences_within_longer_documents(spark):
    around = "\n\n".join(f"Paragraph {i} says something else, of no licence at all." for i in range(200))
    texts = [(name, text) for name, text in LICENCE_TEXTS if len(text) > 300] + [("all rights reserved", "Copyright 2020 X. All rights reserved. Printed in Y.")]
    docs = spark.createDataFrame([(i, f"{around}\n{text}\n{around}") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.licence): r.dice for r in find_licences(docs).collect()}
    assert {name for name, _ in texts} >= {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"}
    assert [found.get((i, name)) for i, (name, _) in enumerate(texts)] == [1.0] * len(texts)


def test_runs_are_compared_like_by_brute_force(spark):
    rng = random.Random(7)
    licence = "a b a b c d a b e f c d"
    texts = [" ".join(rng.choices("abcdefgh", k=6) + [w for w in licence.split() if rng.random() < 0.9] + rng.choices("abcdefgh", k=6)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    best = {}
    for i, words in enumerate(t.split() for t in texts):
        best[i] = max(dice(" ".join(words[a:b]), licence) for a in range(len(words)) for b in range(a + 2, len(words) + 1))
    found = {r.doc_id: round(r.dice, 9) for r in find_licences(docs, [("L", licence)]).collect()}
    assert found and found == {i: round(d, 9) for i, d in best.items() if d >= 0.8}


def call(name, arguments, id="c1", after=None):
    return json.dumps({"tool_calls": [{"id": id, "name": name, "arguments": arguments, "after": after}]})


def answer(id, content="done"):
    return json.dumps({"tool_call_id": id, "content": content})


def test_words_beside_calls_stay(spark):
    # made up for the test
    said = json.dumps(json.loads(call("search", "{}")) | {"content": "Let me look."})
    silent = json.dumps(json.loads(call("search", "{}", "c2")) | {"content": ""})
    messages = spark.createDataFrame([(1, 1, "assistant", said), (1, 2, "assistant", silent)], "conv_id long, turn long, role string, text string")
    schemas = spark.createDataFrame([], "tool string, parameter string, type string, required boolean")
    rows = [(r.turn, r.call_id, r.message_json) for r in format_tool_use(messages, schemas).collect()]
    assert sorted(rows, key=str) == [(1, "c1", None), (1, None, '{"content":"Let me look.","role":"assistant"}'), (2, "c2", None)]


def test_tool_use(spark):
    # chats made up for the test
    rows = [
        (1, 1, "assistant", call("search", '{"limit": 5, "query": "x"}')), (1, 2, "tool", answer("c1")), (1, 3, "tool", answer("c1", "again")),
        (1, 4, "assistant", call("search", '{"query": "y"}', "c0", "c1")), (1, 5, "tool", answer("c0")), (1, 6, "tool", answer("c9")),
        (1, 7, "assistant", "plain words"), (1, 8, "user", None), (None, None, None, None),
        (2, 1, "assistant", call("search", '{"limit": "five", "query": "x"}')), (2, 2, "assistant", call("search", "{}", "c2")),
        (2, 3, "assistant", call("search", "oh", "c3")), (2, 4, "assistant", call("fly", "{}", "c4")), (2, 5, "assistant", call("search", '{"query": "", "to": 1}', "c5")),
        (2, 6, "assistant", call("search", '{"query": "x"}', "c6")), (2, 7, "assistant", call("search", '{"query": "x"}', None)),
        (3, 1, "assistant", call("search", '{"query": "x"}', "a", "b")), (3, 2, "assistant", call("search", '{"query": "x"}', "b", "a")),
        (3, 3, "assistant", call("search", '{"query": "x"}', "c", "c")), (3, 4, "assistant", call("search", '{"query": "x"}', "d", "gone")),
    ] + [(4, i, "assistant", call("search", '{"query": "x"}', f"c{i}", f"c{i - 1}" if i else None)) for i in range(20)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    schemas = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False)], "tool string, parameter string, type string, required boolean")
    formatted = format_tool_use(messages, schemas).collect()
    assert [(r.conv_id, r.turn, r.message_json) for r in formatted if r.message_json] == [
        (None, None, "{}"), (1, 7, '{"content":"plain words","role":"assistant"}'), (1, 8, '{"role":"user"}'),
    ]
    assert [(r.call_id, r.result_turn, r.result_json) for r in formatted if r.fault == "answered before"] == [("c1", 3, '{"content":"again","tool_call_id":"c1"}')]
    found = {(r.conv_id, r.call_id): r for r in formatted if not r.message_json and r.fault != "answered before"}
    assert found[1, "c1"].call_json == '{"arguments":{"limit":5,"query":"x"},"id":"c1","name":"search"}'
    assert found[1, "c1"].result_json == '{"content":"done","tool_call_id":"c1"}'
    assert {k[1]: r.fault for k, r in found.items() if k[0] == 1} == {"c1": None, "c0": None, "c9": "no call"}
    assert {k[1]: r.fault for k, r in found.items() if k[0] == 2} == {
        "c1": "wrong type: limit", "c2": "missing argument: query", "c3": "arguments are not a JSON object", "c4": "unknown tool",
        "c5": "unknown argument: to", "c6": "no result", None: "no identifier",
    }
    assert {k[1]: r.fault for k, r in found.items() if k[0] == 3} == {**dict.fromkeys("abc", "calls wait in a circle"), "d": "no result"}
    assert found[1, "c0"].depth == 1 and [found[4, f"c{i}"].depth for i in range(20)] == list(range(20))
    assert format_tool_use(messages.limit(0), schemas).count() == 0


def test_identifiers_used_again(spark):
    # a chat made up for the test
    rows = [
        (1, 1, "assistant", call("search", '{"query": "x"}')), (1, 2, "tool", answer("c1", "of x")),
        (1, 3, "assistant", call("search", '{"query": "y"}', after="c1")), (1, 4, "tool", answer("c1", "of y")),
        (1, 5, "assistant", call("search", '{"query": "z"}', after="c1")), (1, 6, "user", "Stop."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    schemas = spark.createDataFrame([("search", "query", "string", True)], "tool string, parameter string, type string, required boolean")
    found = [(r.turn, r.result_turn, r.depth, r.fault) for r in format_tool_use(messages, schemas).collect()]
    assert found == [(1, 2, 0, None), (3, 4, 1, None), (5, None, 2, "no result"), (6, None, None, None)]
