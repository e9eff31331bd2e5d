"""The trie of conversations equals one built in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from catchwise.llm import conversation_trie as T

SCHEMA = "conv_id long, turn long, role string, text string, node string, stretch long"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children, total = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [total[c] for c in children[node]]
        total[node] = ((len(members[node]) - 1) * words + sum(b[0] for b in below), sum(b[1] for b in below) or 1)
    rows = Counter()
    for node, passing in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in passing if len(conversations[c]) == len(node)))
        rows[(min(passing), len(node), min(members[node[:-1]]) if node else None, len(passing), len(children[node]),
              total[node][1], total[node][0], hashlib.sha256(ends.encode()).hexdigest())] += 1
    return rows


@pytest.mark.parametrize("band,stretch,ids", [(8, 1024, 1 << 16), (2, 3, 2)])
def test_equals_plain_trie(spark, documents, monkeypatch, band, stretch, ids):
    # Made-up turns: shared openings, one conversation inside another, copies, a long one and one without turns.
    monkeypatch.setattr(T, "BAND", band)
    monkeypatch.setattr(T, "STRETCH", stretch)
    monkeypatch.setattr(T, "IDS", ids)
    say = lambda *words: [("user" if i % 2 == 0 else "bot", f"{w} {w}") for i, w in enumerate(words)]
    talks = {1: say(*"abcdefghij"), 2: say(*"abcdefghik"), 3: say(*"abc"), 4: say(*"abc"), 7: say("b"), 9: say(*"abd"), 10: say(*"b" * 40),
             11: say(*"b" * 39), 12: [("", ""), ("", " \n")], 20: []}
    rows = [(c, t, r, x, "n", 5) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    got = T.trie_report(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert Counter(tuple(r) for r in got.collect()) == _plain(talks)


def test_odd_rows(spark, documents):
    # Made-up turns: nulls in every column, a repeated row and equal turn numbers.
    rows = [(1, None, "user", "first", "n", 1), (1, 0, None, None, "n", 1), (1, 0, None, None, "n", 1), (2, 3, "user", "first", "n", 1),
            (2, 5, "", "", "n", 1), (None, 0, "user", "nobody", "n", 1)]
    got = T.trie_report(spark.createDataFrame(rows, SCHEMA))
    assert Counter(tuple(r) for r in got.collect()) == _plain({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")]})


def test_empty_table(spark, documents):
    assert T.trie_report(spark.createDataFrame([], SCHEMA)).count() == 0
