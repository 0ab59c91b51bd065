"""The text-corpus operators against brute force on small documents made up for these tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import json
import os
import random
import re
import textwrap
import time
import zlib
from collections import defaultdict
from urllib.parse import quote

import numpy as np
import pytest

from basketry.llm import (bpe, decontamination, exact_dedup, passage_dedup, personal_data, quality, secrets, simhash,
                          toxicity, vector_search)

TEXT = "doc_id long, text string, lang string, spans string, row long"


def documents(spark, texts, first=0):
    """Documents with extra columns whose names operators use for themselves."""
    return spark.createDataFrame([(first + i, t, "en", "x", 0) for i, t in enumerate(texts)], TEXT)


def prose(random_, n, words=400):
    return " ".join(f"w{int(random_.paretovariate(1)) % words}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rnd = random.Random(1)
    passage = prose(rnd, 60)
    texts = [None, "", " \n\t", "one", "ÄÖ ü 😀", "a" * 3000, "ab " * 900, passage, passage]
    texts += [f"{prose(rnd, rnd.randint(0, 80))} {passage[rnd.randint(0, 50):]} {prose(rnd, 20)}" for _ in range(20)]
    return texts + [prose(rnd, rnd.randint(1, 300)) for _ in range(30)]


def without_earlier(texts, units, length):
    """Each text's units, and which stand in a window that an earlier text has."""
    seen, out = defaultdict(lambda: 10 ** 9), []
    split = [units((t or "").encode()) for t in texts]
    for i, u in enumerate(split):
        for k in range(len(u) - length + 1):
            seen[tuple(u[k:k + length])] = min(i, seen[tuple(u[k:k + length])])
    for i, u in enumerate(split):
        gone = [False] * len(u)
        for k in range(len(u) - length + 1):
            if seen[tuple(u[k:k + length])] < i:
                gone[k:k + length] = [True] * length
        out.append((u, gone))
    return out


def test_repeated_strings(spark, odd_texts):
    got = {r.doc_id: r for r in exact_dedup.without_repeated_strings(documents(spark, odd_texts)).collect()}
    for i, (units, gone) in enumerate(without_earlier(odd_texts, list, 50)):
        assert bytes(got[i].kept) == bytes(u for u, g in zip(units, gone) if not g)
        assert got[i].n_spans == len(re.findall("1+", "".join("01"[g] for g in gone)))


def test_repeated_passages(spark, odd_texts):
    got = {r.doc_id: r for r in passage_dedup.without_repeated_passages(documents(spark, odd_texts)).collect()}
    for i, (units, gone) in enumerate(without_earlier(odd_texts, bytes.split, 13)):
        assert bytes(got[i].kept) == b" ".join(u for u, g in zip(units, gone) if not g)
        assert (got[i].n_units, got[i].n_removed) == (len(units), sum(gone))


def test_rows_without_id_are_kept_whole(spark, odd_texts):
    docs = spark.createDataFrame([(None, "x" * 80), (3, "x" * 80), (3, "x" * 80), (7, "x" * 80)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in exact_dedup.without_repeated_strings(docs).collect())
    assert removed == [(0, 0), (3, 0), (3, 0), (7, 80)]


def test_near_duplicate_groups(spark, odd_texts):
    rows = simhash.near_duplicate_groups(documents(spark, odd_texts)).collect()
    prints = {r.doc_id: r.fingerprint % 2 ** 64 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    left = {r.doc_id for r in simhash.keep_one_per_group(documents(spark, odd_texts)).collect()}
    assert left == set(group.values())


def test_close_pairs_matches_brute_force():
    base = np.random.default_rng(2).integers(0, 2 ** 64, 40, np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << a | 1 << b) for a in range(0, 64, 9) for b in (3, 40)]))
    left, right = simhash.close_pairs(prints, 2)
    want = {(i, j) for i in range(len(prints)) for j in range(i) if np.bitwise_count(prints[i] ^ prints[j]) <= 2}
    assert {(max(a, b), min(a, b)) for a, b in zip(left.tolist(), right.tolist())} == want


def test_contamination(spark):
    item = "The quick brown fox jumps over the lazy dog near É river banks"
    docs = documents(spark, [None, "", f"So: {item.upper().replace('É', 'É')}!", item[4:40], "tiny item", "x Tiny, item y"])
    bench = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "..."), (2, "tiny item")], "item_id long, text string")
    got = [(r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, bench).orderBy("doc_id").collect()]
    assert got == [(0, 0, []), (0, 0, []), (14, 13, ["1"]), (7, 0, []), (2, 2, ["2"]), (4, 2, ["2"])]
    clean = decontamination.without_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 1, 3}


def test_large_benchmarks_are_searched_alike(spark, monkeypatch):
    rnd = random.Random(8)
    items = [prose(rnd, 14) for _ in range(6)] + ["tiny item"]
    docs = documents(spark, [None, "", "nothing here", "tiny item", *[f"so {a} and {b}" for a, b in zip(items, items[1:])]])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def results():
        return (sorted(map(str, decontamination.contamination(docs, bench).collect())),
                sorted(map(str, decontamination.without_contaminated(docs, bench).collect())))

    whole = results()
    # Marks that let nearly every window through, and a join by a shuffle.
    monkeypatch.setattr(decontamination, "MOST_SLOTS", 6)
    monkeypatch.setattr(decontamination, "MOST_SENT", 0)
    assert results() == whole and len(whole[0]) == 10 and len(whole[1]) == 3


def test_secrets_in_layers():
    # Made-up credentials.
    plain = 'token = "abcdef123456"'
    packed = base64.b64encode(gzip.compress(b"password: hunter2222")).decode()
    assert secrets.find_secrets(f"x {plain}")[0] == [(2, 2 + len(plain) - 1, 0)]
    for hidden in (quote(plain, safe=""), packed, base64.b64encode(f"see {packed}".encode()).decode(), "\\u0074oken=abcdefgh"):
        base, more = secrets.find_secrets(f"é {hidden} z")
        assert not base and len(more) == 1 and more[0][0] == 2
        assert "[secret]" in secrets.redacted(f"é {hidden} z")
    assert secrets.find_secrets("a plain text") == ([], []) and secrets.redacted("") == ""


def test_secrets_in_equal_layers():
    # A made-up credential, encoded twice and written at two places.
    hidden = base64.b64encode(base64.b64encode(b"password: hunter2222")).decode()
    n = len(hidden)
    assert secrets.find_secrets(f"{hidden} and {hidden}")[1] == [(0, n, 0), (n + 5, 2 * n + 5, 0)]


def test_secrets_in_wrapped_and_escaped_bytes():
    # Made-up credentials and filling.
    rnd = random.Random(2)
    filling = " ".join(f"{rnd.random()}," for _ in range(40))
    text = f"{filling} password: hunter2222 {filling}".encode()
    for data in (text, gzip.compress(text), zlib.compress(text), bz2.compress(text)):
        for width in (64, 76, 50):
            wrapped = "\n".join(textwrap.wrap(base64.b64encode(data).decode().rstrip("="), width))
            base, more = secrets.find_secrets(f"see\n{wrapped}\n\nthen")
            assert not base and more and "hunter" not in secrets.redacted(wrapped)
            assert data == text or more == [(4, 4 + len(wrapped), 0)]
    # A secret that goes over a line break is reported at both lines.
    lines = textwrap.wrap(base64.b64encode(b"z" * 40 + b" password: hunter2222").decode(), 64)
    assert secrets.find_secrets("\n".join(lines))[1] == [(0, 65 + len(lines[1]), 0)]
    for data in (gzip.compress(text), zlib.compress(text), bz2.compress(text)):
        escaped = "".join(f"\\u{b:04x}" for b in data)
        for hidden in (quote(data, safe=""), escaped, repr(data)[2:-1], json.dumps(data.decode("latin-1"))[1:-1]):
            assert secrets.find_secrets(f"é {hidden}\"")[1] == [(2, 2 + len(hidden), 0)]


def test_secrets_deep_in_compressed_data():
    # Made-up credentials behind more than 64 MB of filling, and in a later member.
    filling = "é, lorem " * 7_500_000
    late = gzip.compress(f"{filling}password: hunter2222".encode(), 1)
    members = gzip.compress(b"nothing here, ") + bz2.compress(b"nor here, ") + gzip.compress(b"password: hunter2222")
    for data in (late, members):
        hidden = base64.b64encode(data).decode().rstrip("=")
        assert secrets.find_secrets(hidden)[1] == [(0, len(hidden), 0)]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "é mail a.b@c.example.org now", "ip 10.0.0.1 not 999.1.1.1", "card 4111 1111 1111 1111, 4111 1111 1111 1112",
             "call +1 (487) 555-7209", "1 " * 5000]
    got = [[(s.kind, s.start, s.stop) for s in r.spans if s.base]
           for r in personal_data.personal_spans(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[], [], [("email", 7, 24)], [("ip", 3, 11)], [("card", 5, 24)], [("phone", 5, 22)], []]


def test_label_reliability_trusts_the_majority():
    real = personal_data.label_reliability([((True, True, True), 50), ((True, True, False), 10), ((False, False, False), 50),
                                            ((False, False, True), 10)])
    assert real[True, True, True] > 0.9 > 0.1 > real[False, False, False]


def test_vector_search(spark):
    rnd = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rnd.integers(-20, 20, 8) / 64]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (None, [1.0] * 8)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                                          "vec_id", "embedding", 64)
    got = {(r.query_id, r.rank): (r.vec_id, r.score)
           for r in vector_search.top_k(vectors.where("id % 50 = 0"), vectors, 7).collect()}
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, -s) for s, i in best]


def test_vector_search_over_several_tasks(spark):
    # Many copies of few vectors, made up for the test; merging small partitions would hide where blocks are sent.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        rows = [(i, [i % 7 / 64, 1.0]) for i in range(400)] + [(400, [])]
        vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                              "vec_id", "embedding", 64)
        got = vector_search.top_k(vectors.where("id % 100 = 0"), vectors, 5).orderBy("query_id", "rank").collect()
    finally:
        spark.conf.set(merge, before)
    want = []
    for q in range(0, 500, 100):
        scores = [(0 if 400 in (i, q) else -(q % 7) * (i % 7) - 64 * 64, i) for i in range(401) if i != q]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert [tuple(r) for r in got] == want


def test_vector_search_with_repeated_ids(spark):
    rows = [(i, [i, 1]) for i in range(1, 9)] * 2 + [(0, [1, 0])] * 3 + [(0, [-2, 0]), (5, [50, 0]), (5, [49, 0])]
    vectors = spark.createDataFrame(rows, "id long, v array<long>")
    got = vector_search.top_k(vectors.where("id = 0"), vectors, 4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 5, 50), (2, 8, 8), (3, 7, 7), (4, 6, 6)]


def nearest_by_hand(rows, queries, k):
    """(query id, rank, id, score) by brute force from (id, vector) rows."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = []
    for q in sorted(set(queries)):
        scores = (vectors[ids == q] @ vectors.T).max(axis=0)
        best = {}
        for i, s in zip(ids.tolist(), scores.tolist()):
            if i != q:
                best[i] = max(s, best.get(i, s))
        out += [(q, n, i, s) for n, (i, s) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k], 1)]
    return out


def test_vector_search_over_a_grid_of_tasks(spark, monkeypatch):
    # Clustered vectors with copies and repeated ids, made up for the test; small bounds give several blocks and cells.
    for name, value in (("PAIRS", 2000), ("NUMBERS", 300), ("CELL", 16), ("TOGETHER", 8)):
        monkeypatch.setattr(vector_search, name, value)
    rnd = np.random.default_rng(4)
    centres = rnd.integers(-60, 60, (6, 5))
    rows = [(int(i), (centres[i % 6] + rnd.integers(-2, 3, 5) * (i % 4 > 0)).tolist()) for i in rnd.integers(0, 500, 900)]
    queries = [r for r in rows if r[0] % 9 == 0]
    assert min(vector_search._grid(len(queries), len(rows), 5, 7, 40)) > 1
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        vectors = spark.createDataFrame(rows, "id long, v array<long>")
        got = vector_search.top_k(vectors.where("id % 9 = 0"), vectors, 7).orderBy("query_id", "rank").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [tuple(r) for r in got] == nearest_by_hand(rows, [i for i, _ in queries], 7)


def test_vector_search_takes_little_more_time_than_the_products():
    # Random directions, of which the bounds exclude hardly any.
    vectors = np.random.default_rng(5).normal(0, 8, (20_000, 64)).round().astype(np.float32)
    ids, queries = np.arange(20_000), vectors[::20]
    began = time.perf_counter()
    best = vector_search.NearestSoFar(ids[::20], queries, vectors[:16].astype(float), 20)
    for start in range(0, len(ids), 5000):
        best.add(ids[start:start + 5000], vectors[start:start + 5000])
    searched = time.perf_counter()
    for row, query in enumerate(queries):
        scores = vectors @ query
        scores[20 * row] = -np.inf
        if row % 50 == 0:
            assert best.found[row].tolist() == np.lexsort((ids, -scores))[:20].tolist()
    assert searched - began < 10 * (time.perf_counter() - searched) + 2


def test_tokens_match_the_tokenizers_library(spark, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts + ["a  b \n\n c\x1c\x85 'll I'll", "x<|endoftext|> y", " ", "½² ०१ 中文" * 50]
    rows = bpe.decode(bpe.encode(documents(spark, texts), path), path).orderBy("doc_id").collect()
    want = tokenizers.Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [r.token_ids for r in rows] == [w.ids for w in want]
    assert [r.decoded for r in rows] == [t or "" for t in texts]


def test_models_tell_labelled_documents_apart(spark):
    rnd = random.Random(5)
    texts = [prose(rnd, 60) + (" *** vile" if i % 4 == 0 else " and so") * (1 + i % 3) + " " + prose(rnd, 9) for i in range(400)]
    docs = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(0, 300)] + [(301, None, 7)],
                                   "doc_id long, quality int, toxic int")
    for scores, bad in ((quality.quality_scores(docs, labels), False), (toxicity.toxicity_scores(docs, labels), True)):
        held = {r.doc_id: r.score for r in scores.collect()}
        assert len(held) == 402 and all(0 <= s <= 1 for s in held.values())
        assert sum((held[i] > 0.5) == ((i % 4 == 0) == bad) for i in range(300, 400)) >= 90


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (exact_dedup.without_repeated_strings(docs), passage_dedup.without_repeated_passages(docs),
                   simhash.near_duplicate_groups(docs), decontamination.contamination(docs, bench),
                   secrets.secret_spans(docs), personal_data.personal_spans(docs), bpe.encode(docs, path),
                   quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "id long, v array<long>")
    assert vector_search.top_k(vectors, vectors, 3).count() == 0


def test_word_evidence_matches_plain_kneser_ney(spark):
    rnd = random.Random(8)
    texts = [" ".join(rnd.choices("abcdef" if i % 3 else "abcxyz", k=60)) for i in range(12)]
    labels = [int(i % 3 == 0) for i in range(10)]
    sample = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    evidence = toxicity.learn_evidence(documents(spark, texts), sample)

    before, after, shared = [defaultdict(set), defaultdict(set)], [defaultdict(set), defaultdict(set)], defaultdict(float)
    for i, text in enumerate(texts):
        words = ["", "", *text.split()]
        for w in set(words[2:]):
            shared[w] += len({v for v, x in zip(words[1:], words[2:]) if x == w})
        if i < len(labels):
            for u, v, w in zip(words, words[1:], words[2:]):
                before[labels[i]][v, w].add(u)
                after[labels[i]][w].add(v)
    every_word = {w for c in after for w in c}

    def likelihood(c, v, w):
        contexts = {x: len(after[c].get(x, ())) for x in every_word}
        kept = {x: max(n - toxicity.WORD_DISCOUNT, 0) for x, n in contexts.items()}
        total = sum(contexts.values())
        smooth = (shared[w] + 0.5) / sum(shared[x] + 0.5 for x in every_word | {""})
        single = kept[w] / total + (1 - sum(kept.values()) / total) * smooth
        pairs = {x: len(u) for (first, x), u in before[c].items() if first == v}
        if not pairs:
            return single
        own = {x: max(n - toxicity.PAIR_DISCOUNT, 0) for x, n in pairs.items()}
        return (own.get(w, 0) + (sum(pairs.values()) - sum(own.values())) * single) / sum(pairs.values())

    for text in texts:
        codes, previous, _ = toxicity.words_with_previous(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        words = ["", *text.split()]
        want = [np.log(likelihood(1, v, w) / likelihood(0, v, w)) for v, w in zip(words, words[1:])]
        assert evidence.of(codes, previous) == pytest.approx(want, abs=1e-4)


def plain_personal_data(text):
    """Spans of strict form, found by regular expressions alone."""
    def digits(value):
        return re.sub("[^0-9]", "", value)

    def luhn(value):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits(value)))]
        return 16 <= len(doubled) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", luhn),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text or "") if good(m[0])]


def test_strict_personal_data_matches_plain_expressions(spark):
    # Addresses and numbers are made up.
    rnd = random.Random(6)
    parts = ["a.b@c.org", "x@y", "é@é.de", "10.0.0.1", "1.2.3.4.5", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (487) 555-7209",
             "+12", "12 34", "word", "@", "..", "\n", "a@b.c@d.e", "5555555555554444"]
    texts = [None, ""] + ["".join(rnd.choice(parts) + rnd.choice([" ", "", ", "]) for _ in range(rnd.choice([3, 20, 700]))) for _ in range(60)]
    for row in personal_data.personal_spans(documents(spark, texts)).collect():
        assert [(s.kind, s.start, s.stop) for s in row.spans if s.base] == plain_personal_data(texts[row.doc_id])


def test_a_text_of_very_many_addresses(spark):
    text = "".join(f"user{i}@example.org, " for i in range(100_000))
    spans = personal_data.personal_spans(documents(spark, [text])).select("spans").first()[0]
    assert len(spans) == 100_000 and text[spans[-1].start:spans[-1].stop] == "user99999@example.org"


@pytest.mark.parametrize("hidden", [
    "﻿password: hunter2222".encode(), "now: password: hunter2222".encode(), "👩‍💻 password: hunter2222".encode(),
    b"\x1b[31mpassword: hunter2222\x1b[0m", b"password: hunter2222\0", "password: hunter2222".encode("utf-16"),
    "für: password: hunter2222".encode("latin-1"), bytes(range(128, 220)) + b"password: hunter2222"])
def test_secrets_among_unusual_signs(hidden):
    # A made-up credential.
    coded = base64.b64encode(hidden).decode()
    packed = base64.b64encode(gzip.compress(hidden)).decode()
    for layer in (coded, packed):
        _, found = secrets.find_secrets(f"see {layer} there")
        assert [(a, b) for a, b, kind in found if kind == 0] == [(4, 4 + len(layer))]


def test_escapes_escaped_many_times():
    # A made-up credential, one letter of which is escaped over and over.
    for escape in ("%" + "25" * 50_000 + "70", "\\" + "u005c" * 20_000 + "u0070", "\\" + "x5c" * 30_000 + "x70"):
        text = f"{escape}assword: hunter2222"
        started = time.monotonic()
        assert secrets.find_secrets(text)[1] == [(0, len(text), 0)]
        assert time.monotonic() - started < 2


def test_open_secrets_match_plain_expressions():
    # Keys and passwords are made up.
    rnd = random.Random(7)
    parts = ["password: hunter22", "API_KEY = 'ab/cd+ef=='", "token=abc", "secret", "aPiKey\":\"zzzzzz", "AKIA" + "Z9" * 8, "AKIA12", "deadbeef" * 3,
             "abc123", ": ", " = ", "\n", "é", "x"]
    rules = ((0, r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             (1, "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (2, "[0-9a-f]+", lambda m: len(m[0]) >= 24))
    for _ in range(400):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 30)))
        want = [(m.start(), m.end(), kind) for kind, pattern, good in rules for m in re.finditer(pattern, text) if good(m)]
        assert secrets.find_secrets(text)[0] == sorted(want)
