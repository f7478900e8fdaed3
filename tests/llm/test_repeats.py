import random

import numpy as np
import pytest

from tests.llm.texts import ODD_TEXTS, documents
from wardline.llm import repeats
from wardline.llm.repeats import common_prefix_intervals, maximal_repeats, remove_repeats


def brute_force(texts, size):
    """Kept bytes and removed spans by id."""
    first = {}
    bodies = {i: (t or "").encode() for i, t in texts}
    for i, body in sorted(bodies.items(), reverse=True):
        for at in range(len(body) - size + 1):
            first[body[at:at + size]] = i
    out = {}
    for i, body in bodies.items():
        gone = np.zeros(len(body) + 2, bool)
        for at in range(len(body) - size + 1):
            if first[body[at:at + size]] < i:
                gone[at + 1:at + size + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        out[i] = (bytes(b for b, g in zip(body, gone[1:], strict=False) if not g), list(zip(edges[::2], edges[1::2], strict=True)))
    return out


def corpus(seed, count=80):
    rng = random.Random(seed)
    shared = ["".join(rng.choices("abcdé", k=rng.choice([15, 16, 17, 30, 90, 400]))) for _ in range(12)]
    texts = []
    for _ in range(count):
        parts = [rng.choice(shared) if rng.random() < 0.6 else "".join(rng.choices("abcdé \0", k=rng.randrange(40))) for _ in range(rng.randrange(6))]
        part = "".join(parts)
        if part and rng.random() < 0.3:
            at = rng.randrange(len(part))
            part = part[:at] + "x" + part[at + 1:]
        texts.append(part)
    texts += ["ab" * 300, "ba" * 200, "\0" * 100, "\0" * 40, *[t if t is None else t[:3000] for t in ODD_TEXTS]]
    texts += rng.choices(texts, k=10)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("hot", [4096, 3])
def test_equals_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_CONTEXTS", hot)
    texts = corpus(hot)
    want = brute_force(texts, 16)
    assert sum(bool(spans) for _, spans in want.values()) > 30
    rows = remove_repeats(documents(spark, texts), 16).collect()
    assert {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in rows} == want
    assert all(r.n_bytes == len((texts[r.doc_id][1] or "").encode()) for r in rows)


def test_repeats_of_the_production_length(spark):
    texts = corpus(9, 150)
    rows = remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in rows} == brute_force(texts, 50)


def test_maximal_repeats_have_all_occurrences():
    rng = random.Random(2)
    size = 6
    strings = sorted({"".join(rng.choices("ab", k=rng.randrange(size, 25))) for _ in range(60)})
    text = np.frombuffer("".join(strings).encode(), np.uint8)
    found = set(zip(*maximal_repeats(text, np.array([len(s) for s in strings]), np.arange(len(strings)), size), strict=True))
    places = {}
    for i, s in enumerate(strings):
        for a in range(len(s)):
            for b in range(a + size, len(s) + 1):
                places.setdefault(s[a:b], []).append((i, a, b))
    want = set()
    for at in places.values():
        before = {strings[i][a - 1] if a else (i, a) for i, a, _ in at}
        after = {strings[i][b] if b < len(strings[i]) else (i, b) for i, _, b in at}
        if len(at) > 1 and len(before) > 1 and len(after) > 1:
            want |= {(*p, min(i for i, _, _ in at)) for p in at}
    assert found == want


def test_copies_make_whole_strings_repeats():
    """Each copy counts as an occurrence, as if all copies were in the array."""
    strings = ["abcdefgh", "xxabcdefyy", "qrstuvwx", "lonelystring"]
    text, lengths = np.frombuffer("".join(strings).encode(), np.uint8), np.array([len(s) for s in strings])
    found = set(zip(*(x.tolist() for x in maximal_repeats(text, lengths, np.array([5, 3, 7, 1]), 6, np.array([1, 0, 1, 0], bool))), strict=True))
    assert found == {(0, 0, 6, 3), (1, 2, 8, 3), (0, 0, 8, 5), (2, 0, 8, 7)}


def test_nothing_is_removed_without_maximal_repeats(spark, monkeypatch):
    texts = corpus(5, 30)
    assert any(r.removed for r in remove_repeats(documents(spark, texts), 16).collect())
    monkeypatch.setattr(repeats, "common_prefix_intervals", lambda common, least: np.empty((0, 3), np.int64))
    assert not any(r.removed for r in remove_repeats(documents(spark, texts), 16).collect())


def test_intervals_of_a_known_array():
    """Common prefixes of the sorted suffixes of "acaaacatat"."""
    intervals = common_prefix_intervals(np.array([2, 1, 3, 1, 2, 0, 2, 0, 1]), 1)
    assert sorted(map(tuple, intervals.tolist())) == [(0, 1, 2), (0, 5, 1), (2, 3, 3), (4, 5, 2), (6, 7, 2), (8, 9, 1)]
    assert len(common_prefix_intervals(np.empty(0, np.int64), 1)) == 0


def test_repeated_and_null_ids_empty_table_and_clashing_columns(spark):
    text = "0123456789" * 2
    docs = documents(spark, [(3, text), (3, text), (None, text + "x"), (4, "y" + text), (None, None)]).selectExpr("*", "1 AS shard", "2 AS body")
    rows = remove_repeats(docs, 20).collect()
    assert sorted((r.doc_id or 9, bytes(r.kept)) for r in rows) == [(3, text.encode()), (3, text.encode()), (4, b"y"), (9, b""), (9, b"x")]
    assert remove_repeats(docs.limit(0)).count() == 0
