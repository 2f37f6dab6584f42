"""Shared passages, periodic runs and conversation trees against plain versions, on small invented rows."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tickwise.llm.conversation_tree import conversation_tree
from tickwise.llm.periodic_runs import collapse_runs, run_summary, runs_of_words
from tickwise.llm.radix_tree import Branch, bottom_up, insert
from tickwise.llm.substring_dedup import COVERS, remove_repeated_passages
from tickwise.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# columns whose names the operators use themselves must do no harm
SCHEMA = "doc_id long, text string, part string, entries string, runs string"


def _documents():
    """Random words (made up) with passages, repetitions and copies put in, and odd texts."""
    rng = random.Random(3)

    def say(n):
        return [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)]

    passages = [say(n) for n in (12, 13, 14, 40)]
    texts = []
    for i in range(70):
        words = say(rng.randint(0, 60))
        words[len(words) // 2 : len(words) // 2] = passages[i % 4] if i % 3 else say(3) * rng.randint(2, 9)
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += [texts[5], texts[6].upper(), None, "", " \t\n", "one", "é ü  x " * 20, "long text " * 20_000, "a " * 13]
    rows = [(i * 5 - 40, text, "1", "x", None) for i, text in enumerate(texts)]
    return [*rows, rows[4], (rows[4][0], texts[9], None, None, None), (None, texts[5], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(5)


def _without_passages(rows, width):
    first = {}
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - width + 1 if key is not None else 0):
            stretch = tuple(words[i : i + width])
            first[stretch] = min(first.get(stretch, key), key)
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - width + 1 if key is not None else 0):
            if first[tuple(words[i : i + width])] < key:
                gone.update(range(i, i + width))
        yield key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("width", [1, 4, 13, 30])
def test_repeated_passages_go(docs, width):
    got = [tuple(row) for row in remove_repeated_passages(docs, width).collect()]
    want = list(_without_passages(_documents(), width))
    assert sum(row[2] for row in want) > 0
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("period", COVERS)
def test_positions_meet_in_the_cover(period):
    for a, b in itertools.product(range(period), repeat=2):
        assert any({(a + k) % period, (b + k) % period} <= set(COVERS[period]) for k in range(period))


def _runs(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_words, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters,size", [(2, 12), (3, 7)])
def test_finds_all_runs_of_all_short_texts(letters, size):
    texts = list(itertools.product(range(letters), repeat=size))
    hashes = mix(np.array(texts, np.uint64).ravel() + np.uint64(9))
    got = defaultdict(list)
    for text, *run in runs_of_words(hashes, np.full(len(texts), size), 1).tolist():
        got[text].append(tuple(run))
    assert all(got[i] == _runs(text, 1) for i, text in enumerate(texts))


def test_runs_collapse_to_one_period(docs):
    got = collapse_runs(docs).collect()
    want = []
    for key, text, *_ in _documents():
        words = WORD.findall(text or "")
        runs = _runs(words, 12) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((key, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sum(bool(runs) for _, runs, _ in want) > 10
    assert sorted(((k, [tuple(r) for r in runs], text) for k, runs, text in got), key=str) == sorted(want, key=str)


def test_summary_names_the_longest_run(spark):
    # made-up repetitions: two runs of twelve words, the first of period 1
    rows = [(1, "a " * 12 + "b " + "c d " * 6), (2, "nothing here"), (3, None)]
    got = {row.doc_id: row for row in run_summary(collapse_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 12, 1, 12_000)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,12,1\n13,12,2\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_radix_tree_keeps_every_key():
    rng = random.Random(1)
    keys = {bytes(rng.choices(range(256), k=rng.randint(0, 4))) for _ in range(3000)} | {b"\x07" * n for n in range(50)}
    root = Branch(b"")
    for key in keys:
        insert(root, key, key)
    found = [(node.value, depth) for node, depth in bottom_up(root) if node.value is not None]
    assert sorted(found) == sorted((key, len(key)) for key in keys)
    assert {len(node.children) for node, _ in bottom_up(root)} >= {0, 2, 256}


def _tree(conversations):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        listed = ",".join(map(str, sorted(ends[node]))).encode()
        parent = min(members[node[:-1]]) if node else None
        yield min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(listed).hexdigest()


@pytest.mark.parametrize("ranges", [1, 40])
def test_tree_of_conversations(spark, ranges):
    # made-up turns; many conversations are equal, or begin others
    rng = random.Random(ranges)
    said = [("user", "hi"), ("bot", "hi"), ("bot", ""), ("", "so ünd so")]
    conversations = {i * 7 - 100: tuple(rng.choices(said, [5, 3, 2, 1], k=rng.randint(0, 5))) for i in range(400)}
    conversations |= {5000 + i: (said[0],) * i for i in range(30)}
    rows = [(c, t, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows = [(c, t or None, r, x, y) for c, t, r, x, y in rows] + [(None, 1, "user", "no id", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, chain string")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = [tuple(row) for row in conversation_tree(turns, members).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert sorted(got, key=str) == sorted(_tree(conversations), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == 0
    assert run_summary(collapse_runs(none)).count() == 0
    assert conversation_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
