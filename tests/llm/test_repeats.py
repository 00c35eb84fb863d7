"""Repeated byte strings against a search of every window."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np

from riskframe.llm import suffixes

WIDTH = suffixes.MATCH_BYTES


def plain_report(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + WIDTH] for d in data for i in range(len(d) - WIDTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - WIDTH + 1):
            if seen[d[i : i + WIDTH]] > 1:
                gone[i : i + WIDTH] = True
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), int(gone.sum()), int(np.diff(np.concatenate(([0], gone.astype(int)))).clip(0).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeats_match_a_search_of_every_window(docs):
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, whole = prose(700), prose(900)
    texts = [None, "", "short", whole, whole, whole[:450] + "X" + whole[450:], prose(399), "a" * 399, "a" * 400, "a" * 1500, "ab" * 600, "b" + "ab" * 190]
    for n in (380, 399, 400, 401, 430, 700):  # parts of one passage in different surroundings
        cut = rng.randrange(0, 701 - n)
        texts.append(prose(rng.randrange(300)) + passage[cut : cut + n] + prose(rng.randrange(300)))
    texts += [prose(50) + passage[:420] + passage[100:560] + prose(9), passage * 2]
    for _ in range(12):
        words = list(whole)
        words[rng.randrange(900)] = "#"
        texts.append("".join(words))
    rows = list(enumerate(texts))
    got = suffixes.repeat_report(docs(rows)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(plain_report(texts)))
    assert suffixes.repeat_report(docs([])).count() == 0


def test_a_repeated_row_is_another_document(docs):
    text = "xyz" * 200 + "end"
    got = suffixes.repeat_report(docs([(1, text + "1"), (1, text + "1"), (None, "unique " * 3)])).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(21, 0), (604, 604), (604, 604)]


def test_texts_cut_into_pieces_give_the_same(docs, monkeypatch):
    monkeypatch.setattr(suffixes, "SLICE_BYTES", 300)
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage = prose(1500)
    texts = [prose(200) + passage + prose(700), passage[100:] + prose(90), prose(77) + passage[400:900] + prose(5) + passage[:850], "a" * 2000]
    got = suffixes.repeat_report(docs(list(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(plain_report(texts)))


def test_memory_does_not_grow_with_the_length_of_a_text():
    data = np.random.default_rng(1).integers(97, 123, 12_000_000).astype(np.uint8)
    hasher = suffixes.ByteHasher()
    tracemalloc.start()
    for _, part, bounds in suffixes.pieces(data, np.array([0, len(data)])):
        hasher.load(part)
        suffixes.window_runs(hasher, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
