"""Repeated passages against a count of all byte strings.  All texts are made up for the test."""

from collections import Counter

import numpy as np

from brisa.llm import repeats

WORDS = "amber birch cedar delta ember frost grove haven inlet jolly kayak lunar maple noble ocean piano quilt river sölar tülip 😀".split()
SCHEMA = "doc_id long, text string, k string, parts int"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def plain(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        out.append(list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return out


def check(spark, texts, length=200):
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    found = repeats.without_parts(repeats.find_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length=length)).collect()
    data = [(t or "").encode() for t in texts]
    expected = plain(data, length)
    assert len(found) == len(texts)
    for row in found:
        parts = expected[row.doc_id]
        assert [tuple(p) for p in row.repeats] == parts, row.doc_id
        assert bytes(row.kept) == b"".join(data[row.doc_id][a:b] for a, b in zip([0, *(p[1] for p in parts)], [*(p[0] for p in parts), None]))


def corpus():
    random, passage, line = np.random.default_rng(8), prose(1, 70), prose(2, 12)
    texts = [None, "", "short", prose(3, 60), prose(3, 60), "a" * 450, "ab" * 300, prose(4, 4000), prose(4, 4000)[9000:9700], passage]
    texts += [f"{prose(100 + i, 25)} {passage} {prose(200 + i, 25)}" for i in range(12)]
    texts += [f"{prose(300 + i, 25)} {line} {prose(400 + i, 25)}" for i in range(12)]
    for i in range(40):  # altered copies
        words = prose(5 + i % 3, 150).split()
        for at in random.integers(0, 150, 3):
            words[at] = "changed%d" % random.integers(3)
        texts.append(" ".join(words))
    once = prose(9, 80)
    return [*texts, f"{once} {prose(10, 30)} {once}"]


def test_equals_count_of_all_strings(spark, monkeypatch):
    check(spark, corpus())
    monkeypatch.setattr(repeats, "MANY", 3)  # most anchors count as frequent
    monkeypatch.setattr(repeats, "PART", 5000)
    check(spark, corpus())


def test_empty_table_and_repeated_rows(spark):
    assert repeats.find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, prose(1, 90), "", 0)] * 2 + [(None, prose(2, 90), "", 0)]
    found = repeats.find_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(len(r.repeats) for r in found) == [0, 1, 1]


def test_lying_hashes(monkeypatch):
    texts = [prose(i % 5, 60).encode()[:210] for i in range(9)]  # all but the last of the five come twice
    data = np.frombuffer(b"".join(texts), np.uint8)
    start = (np.arange(9)[:, None] * 210 + np.arange(10)).ravel()
    monkeypatch.setattr(repeats, "BYTE_CODES", np.ones(256, np.uint64))  # all strings of one length look alike
    assert repeats.repeated(data, start, np.tile(np.arange(10), 9), 200).tolist() == [i // 10 != 4 for i in range(90)]
