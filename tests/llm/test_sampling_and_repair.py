"""Resampling, source mixing and conversation repair against plain code, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from basketry.llm import conversation_repair as repair
from basketry.llm import importance_resampling as resampling
from basketry.llm import source_mixture as mixture

DOCUMENT = "doc_id long, text string, source string, weight long, score long, shard long, size string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use for themselves."""
    return spark.createDataFrame([(i, text, source, 1, 1, 1, "x") for i, text, source in rows], DOCUMENT)


@pytest.fixture(scope="module")
def odd_documents():
    rnd = random.Random(3)
    texts = [None, "", " \n", "Ünïcode 😀 WORD", "a" * 500 + " b", "one two", "one two"]
    texts += [" ".join(f"w{int(rnd.paretovariate(1)) % 300}" for _ in range(rnd.randint(5, 120))) for _ in range(120)]
    return [(i, t, rnd.choice([None, "b", "a", "a", "a", "a", "Z", "é"])) for i, t in enumerate(texts)]


def test_span_checksums_equal_those_of_zlib():
    rnd = random.Random(1)
    text = bytes(rnd.randrange(256) for _ in range(3000))
    starts = np.array([rnd.randrange(2000) for _ in range(300)])
    ends = starts + np.array([rnd.choice([1, 2, 9, 63, 64, 65, 128, 129, 900]) for _ in starts])
    got = resampling.span_crcs(np.frombuffer(text, np.uint8), starts, ends)
    assert got.tolist() == [zlib.crc32(text[a:b]) for a, b in zip(starts, ends)]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_matches_plain_code(spark, odd_documents):
    target = [(0, "w1 w2 w1 w3 w5 " * 9, None), (1, None, None)]
    got = {r.doc_id: r for r in resampling.ranked_draw(documents(spark, odd_documents), documents(spark, target), 10).collect()}
    corpus = Counter(b for _, t, _ in odd_documents for b in runs(t)[1])
    wanted = Counter(b for _, t, _ in target for b in runs(t)[1])
    rows = []
    for i, text, _ in odd_documents:
        n_words, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10000)
                                                / ((corpus[b] + 1) * (wanted.total() + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        assert (got[i].n_words, got[i].n_features, got[i].weight, got[i].score) == (n_words, len(buckets), weight, score)
        if n_words >= 20:
            rows.append((-score, i))
    drawn = [i for _, i in sorted(rows)[:len(rows) // 10]]
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: place + 1 for place, i in enumerate(drawn)}


def test_resampling_of_repeated_and_missing_rows(spark):
    rows = [(1, "a b " * 10, None)] * 40 + [(None, "a b " * 10, None)]
    got = resampling.ranked_draw(documents(spark, rows), documents(spark, [])).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2]
    assert resampling.ranked_draw(documents(spark, []), documents(spark, rows)).count() == 0
    assert resampling.resample(documents(spark, rows), documents(spark, [])).columns == documents(spark, []).columns


def test_highest_quotients_get_the_seats(spark):
    rnd = random.Random(5)
    votes = {(shard, party): rnd.choice([0.2, 0.5, 1.0, rnd.random() * 40]) for shard in range(12) for party in "abcdefg"[:1 + shard % 7]}
    got = {(r.shard, r.party): r.seats for r in mixture.apportioned(
        spark.createDataFrame([(s, p, v) for (s, p), v in votes.items()], "shard int, party string, votes double"),
        "shard", "party", "votes").collect()}
    for shard in range(12):
        own = {p: v for (s, p), v in votes.items() if s == shard}
        seats = dict.fromkeys(own, 0)
        for _ in range(math.floor(sum(own.values()) + 0.5)):
            seats[min(own, key=lambda p: (-own[p] / (2 * seats[p] + 1), p))] += 1
        assert seats == {p: got.get((shard, p), 0) for p in own}


def test_mix_meets_its_targets(spark, odd_documents):
    rows = mixture.source_mix(documents(spark, odd_documents)).collect()
    sizes = Counter()
    for i, text, source in odd_documents:
        sizes[source] += len((text or "").split())
    # Weights 1, 2, 3, 1, 2 of Z, a, b, é and no source; those that would pass three times their size stop there.
    order = {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}
    unit, full = sizes.total() / 9, set()
    while more := {s for s in order if s not in full and order[s] * unit > 3 * sizes[s]}:
        full |= more
        unit = (sizes.total() - sum(3 * sizes[s] for s in full)) / sum(w for s, w in order.items() if s not in full)
    taken = Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(3 * sizes[r.source] if r.source in full else order[r.source] * unit)
        taken[r.source] += r.taken
    assert len(rows) == len(odd_documents)
    assert all(abs(taken[r.source] - r.target) <= mixture.BLOCK_WORDS for r in rows)
    again = mixture.source_mix(documents(spark, odd_documents[::-1]).repartition(3)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mix_of_odd_tables(spark):
    assert mixture.source_mix(documents(spark, [])).count() == 0
    assert [r.taken for r in mixture.source_mix(documents(spark, [(1, None, None), (2, "", "a")])).collect()] == [0, 0]
    copies = mixture.source_mix(documents(spark, [(1, "a b c d " * 20, "a")] * 30)).collect()
    assert sum(r.taken for r in copies) == 2400


def every_repair(turns):
    """The cheapest repair among all, by trying every list of edits."""
    best = (3 * len(turns), "D" * len(turns))

    def go(i, roles, cost, edits):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        for role in "ua":
            go(i, roles + role, cost + 2, edits + "I")
        if i < len(turns):
            go(i + 1, roles, cost + 3, edits + "D")
            if turns[i] != "x":
                cut = turns[i].isupper() or turns[i] == "!"
                go(i + 1, roles + turns[i].lower(), cost + cut, edits + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + 2 + cut, edits + "R")

    go(0, "", 0, "")
    return best


def test_cheapest_edits_match_trying_all():
    rnd = random.Random(2)
    short = ["".join(t) for n in range(3) for t in itertools.product("suaxSUA?!", repeat=n)]
    for turns in short + ["".join(rnd.choices("suaxUA?", k=4)) for _ in range(60)]:
        assert repair.cheapest_path(turns, repair.START, repair.COMPLETE) == every_repair(turns)


def test_long_conversations_are_repaired_by_segments(monkeypatch):
    rnd = random.Random(4)
    for _ in range(60):
        turns = "".join(rnd.choices("suuaaaxUA?", k=rnd.randint(8, 40)))
        monkeypatch.setattr(repair, "SEGMENT", 512)
        whole = repair.cheapest_edits(turns)
        monkeypatch.setattr(repair, "SEGMENT", 7)
        assert repair.cheapest_edits(turns) == whole


# Chat turns made up for the test.
CHAT = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "user", " \n"), (1, 4, "assistant", "Hello"),
    (2, None, None, "Who?"), (2, 0, "user", "What?"), (2, 0, "user", "What?"), (2, 1, "assistant", "That.  "),
    (3, 5, "user", None), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
]


def test_repaired_conversations(spark):
    chat = spark.createDataFrame([(*row, 1, "x") for row in CHAT],
                                 "conv_id long, turn long, role string, text string, mark int, edit string")
    turns = [(r.conv_id, r.edit, r.fault, r.role, r.text) for r in repair.repaired_turns(chat).collect()]
    assert [t[1:] for t in turns if t[0] == 1] == [
        ("K", None, "system", "Be kind."), ("K", None, "user", "Hi!"), ("D", "blank", None, None), ("K", "truncated", "assistant", "Hello")]
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_summary(chat).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (1, 1, 0, 1, 1, 4, "KKDK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello")),
        2: (0, 0, 1, 0, 2, 6, "DKDK", digest("user:What?\nassistant:That.  ")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Lost.\nassistant:Found.")),
    }
    assert repair.repair_summary(chat.limit(0)).count() == 0
