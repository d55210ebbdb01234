"""Repeated passages, shared conversation openings and frequent phrases against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import conversation_trie, phrases, repeated_passages

SYLLABLES = ["ba", "ce", "Di", "fo", "gu", "hé"]


def words(rnd: random.Random, n: int) -> list[str]:
    return ["".join(rnd.choices(SYLLABLES, k=3)) for _ in range(n)]


def left_after_brute_force(docs, window):
    """(doc_id, kept words joined, words, removed) by comparing every window with those of all lower documents."""
    seen, want = {}, []
    for doc_id, text in sorted(((i, t) for i, t in docs if i is not None), key=lambda d: d[0]):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[at:at + window]) for at in range(len(found) - window + 1)]
        gone = {at + i for at, w in enumerate(windows) if seen.get(w, doc_id) < doc_id for i in range(window)}
        for w in windows:
            seen.setdefault(w, doc_id)
        want.append((doc_id, " ".join(w for i, w in enumerate(found) if i not in gone), len(found), len(gone)))
    return want


@pytest.mark.parametrize("part_blocks", [repeated_passages.PART_BLOCKS, 20])
def test_passages_go_wherever_a_lower_document_has_them(spark, monkeypatch, part_blocks):
    monkeypatch.setattr(repeated_passages, "PART_BLOCKS", part_blocks)
    rnd = random.Random(5)
    passages = [words(rnd, n) for n in (49, 50, 51, 75, 120, 300)]
    docs = []
    for i in range(60):
        parts = [words(rnd, rnd.randint(0, 40))]
        for passage in rnd.sample(passages, rnd.randint(0, 3)):
            start = rnd.randint(0, 10)
            parts += [passage[start:] if rnd.random() < 0.5 else passage, words(rnd, rnd.randint(0, 5))]
        docs.append((i * 7 % 60, rnd.choice([" ", "\n", " \t "]).join(w for part in parts for w in part)))
    same = " ".join(words(rnd, 60))
    docs += [(60, same), (61, same), (61, same), (62, same.upper()), (63, None), (64, ""), (65, "again " * 200), (None, same)]
    rows = repeated_passages.drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in rows if r.doc_id is not None) == left_after_brute_force(docs, 50)
    assert [r.text for r in rows if r.doc_id is None] == [same]


def test_texts_without_repeats_are_not_shuffled(spark):
    docs = spark.range(5000).selectExpr("nullif(id, 4999) as doc_id", "'made up' as text")
    likely, others = repeated_passages._split(docs, spark.createDataFrame([(3,), (700,), (4998,)], "doc_id long"))
    found, rest = ([r.doc_id for r in part.collect()] for part in (likely, others))
    assert {3, 700, 4998} <= set(found) and len(found) < 10
    assert sorted(found + rest, key=str) == sorted([*range(4999), None], key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = repeated_passages.drop_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftAnti" in plan and plan.count("SortMergeJoin") == 1


def trie_by_brute_force(conversations: dict) -> list[tuple]:
    members: dict[tuple, list] = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    totals: dict[tuple, list] = {opening: [0, 0, 0] for opening in members}
    for opening in sorted(members, key=len, reverse=True):
        own = totals[opening]
        own[1] = own[1] or 1
        own[2] += (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        if opening:
            above = totals[opening[:-1]]
            above[:] = above[0] + 1, above[1] + own[1], above[2] + own[2]
    ended = {o: ",".join(str(c) for c in sorted(m) if conversations[c] == o) for o, m in members.items()}
    return [(min(m), len(o), min(members[o[:-1]]) if o else None, len(m), *totals[o], hashlib.sha256(ended[o].encode()).hexdigest())
            for o, m in members.items()]


def test_trie_equals_brute_force(spark):
    rnd = random.Random(3)
    conversations = {c: tuple((rnd.choice(["user", "assistant", ""]), rnd.choice(["", "yes", "né"])) for _ in range(rnd.randint(1, 7)))
                     for c in range(1, 300)}
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no id", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.range(-1, 300).toDF("conv_id")
    conversations |= {-1: (), 0: ()}
    got = [tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()]
    assert sorted(got, key=str) == sorted(trie_by_brute_force(conversations), key=str)
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0


def test_queue_returns_spilled_messages_in_order():
    rnd = random.Random(1)
    messages = [(rnd.randint(0, 50), i) for i in range(5000)]
    queue = conversation_trie.SpillingQueue(most=300)
    for message in messages:
        queue.push(message)
    assert [sorted(queue.pop_all((n,))) for n in range(51)] == [sorted(m for m in messages if m[0] == n) for n in range(51)]
    assert not queue.held and not queue.runs


def collocations_by_brute_force(docs, least, top):
    counts: dict[str, Counter] = {}
    total = Counter()
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            for n in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    want = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:i + n]) for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= 80 * f[p[i:i + n]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(want)


def test_texts_read_together_stay_apart():
    texts = phrases.Texts(pa.array(["", "Été  à\tPARIS", "", "one", "two, Three four"]))
    assert texts.rows.tolist() == [1, 1, 1, 3, 4, 4, 4]
    _, whole = texts.phrases(np.zeros(5, np.uint64), 3)
    assert [np.flatnonzero(w).tolist() for w in whole] == [[*range(7)], [0, 1, 5], [0]]
    assert texts.spelled(np.array([0, 5]), np.array([2, 6])).to_pylist() == ["Été à paris", "three four"]


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_collocations_equal_brute_force(spark, partitions):
    rnd = random.Random(8)
    common = ["new york", "New York City", "as soon as possible", "ça va bien", "on the", "a", "the", "city"]
    docs = [(rnd.choice(["en", "fr", None]), rnd.choice([" ", "  ", ", "]).join(rnd.choices([*common, *words(rnd, 4), "end.", "x\ty"], k=30)))
            for _ in range(300)] + [("en", None), ("xx", ""), (None, "on the " * 500)]
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n long").repartition(partitions)
    got = phrases.collocations(table, top=40).collect()
    assert sorted(map(tuple, got)) == collocations_by_brute_force(docs, 30, 40)
    assert phrases.collocations(table.limit(0)).count() == 0
