"""Tokenizer alignment against a direct walk over the tokens. The texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from loanbook.llm import alignment

TEXTS = [None, "", " ", "\n", "x ", "a  b", "<s> </s><|endoftext|>", "naïve 漢字 😀 text\n\n  more", "a\x00b", "Same text here", "Same text here", "x y  \t z " * 40]


def direct(pair, text):
    """Groups and overlapping id pairs of one text."""
    a = pair.a.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = pair.b.encode(text) if text else []
    if b"".join(pair.bytes_a[i] for i in a) != f" {text}".encode() or b"".join(pair.bytes_b[i] for i in b) != f" {text}".encode():
        return [], [], [], []
    at_a, at_b = ([i for i in ids for _ in table[i]] for ids, table in ((range(len(a)), [pair.bytes_a[i] for i in a]), (range(len(b)), [pair.bytes_b[i] for i in b])))
    links = [(a[i], b[j]) for i, j in sorted(set(zip(at_a, at_b, strict=True)))]
    groups, left, right = [], [], []
    for k, (i, j) in enumerate(zip(at_a, at_b, strict=True)):
        ends_a, ends_b = (k + 1 == len(at) or at[k + 1] != at[k] for at in (at_a, at_b))
        left += [str(a[i])] * ends_a
        right += [str(b[j])] * ends_b
        if ends_a and ends_b:
            groups.append(f"{','.join(left)}|{','.join(right)}")
            left, right = [], []
    return a, b, groups, links


def test_alignment_matches_a_direct_walk(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(["a", "the", " ", "  ", "\n", "12", "é", "漢", "'s", "!?", " thing"], k=rng.randint(0, 80))) for _ in range(150)]
    vocabularies = alignment.read_vocabularies()
    pair = alignment.Pair(*vocabularies)
    want = {i: direct(pair, t) for i, t in enumerate(texts)}
    counts = Counter(x for *_, links in want.values() for x in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame([(i, i, t, "kept") for i, t in enumerate(texts)], "doc_id long, _row long, text string, GROUPS string").repartition(3)
    aligned = alignment.align(docs, *vocabularies).checkpoint()
    assert "GROUPS" not in aligned.columns
    pairs = alignment.pair_counts(aligned, len(pair.bytes_b)).checkpoint()
    for sent in (0, 50, 10**6):  # all pairs joined, some, or none
        got = {r.doc_id: r for r in alignment.with_pair_counts(aligned, pairs, sent).collect()}
        for i, (a, b, groups, links) in want.items():
            r = got[i]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (len(a), len(b), len(groups), len(links), ";".join(groups)), texts[i]
            assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))
    assert alignment.with_pair_counts(aligned.limit(0), pairs.limit(0)).count() == 0


def test_recurring_stretches_are_aligned_once(monkeypatch):
    rng = random.Random(5)
    pair = alignment.Pair(*alignment.read_vocabularies())
    texts = TEXTS + ["".join(rng.choices(["a", "the", " ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", "\u3000", "▁", "漢", "'s", " thing"], k=rng.randint(0, 40))) for _ in range(400)]
    first = alignment._aligned_texts(pair, texts)
    for i, text in enumerate(texts):
        a, b, groups, links = direct(pair, text)
        assert [c[i].as_py() for c in first[:5]] == [len(a), len(b), len(groups), len(links), ";".join(groups)], text
    monkeypatch.setattr(pair, "encode", None)  # nothing is left to encode
    again = alignment._aligned_texts(pair, texts[::-1])
    assert [c.to_pylist()[::-1] for c in again] == [c.to_pylist() for c in first]


def test_pieces_of_a_merge_do_not_change_it():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(np.append(rng.integers(1, 60, rng.integers(1, 40)), 60)) for _ in range(2))
        whole = alignment.overlaps(a, b, 1000)
        for piece in (1, 2, 7):
            cut = alignment.overlaps(a, b, piece)
            assert sorted(zip(*cut[:2], strict=True)) == sorted(zip(*whole[:2], strict=True))
            assert all((x == y).all() for x, y in zip(cut[2:], whole[2:], strict=True))
