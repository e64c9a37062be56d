"""Queries over whole tables of documents, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loanbook.llm import decontaminate, lm_score

LOWER = {i: i + 32 for i in range(65, 91)}


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_likelihood_counts_and_base_score(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    texts = {d["doc_id"]: (d["text"] or "").translate(LOWER).encode().split() + [None] for d in rows(root, "documents")}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, words in texts.items() if not held[i] for w in words)
    total = sum(counts.values())
    got = lm_score.document_likelihood(spark, root).collect()
    assert {r.doc_id for r in got} == set(texts) and len(got) == len(texts)
    for r in got:
        words = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_contamination_equals_a_search_of_every_window(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows: dict[tuple, set] = {}
    for item in rows(root, "benchmark"):
        w = words(item["text"])
        for a in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[a:a + 10]), set()).add(item["item_id"])
    sizes = {len(w) for w in windows}
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate.contaminated_documents(spark, root).collect()}
    documents = rows(root, "documents")
    assert len(got) == len(documents)
    for d in documents:
        w = words(d["text"])
        hit, items = set(), set()
        for n in sizes:
            for a in range(len(w) - n + 1):
                if found := windows.get(tuple(w[a:a + n])):
                    hit.update(range(a, a + n))
                    items |= found
        names = ",".join(sorted(str(i) for i in items if i is not None))
        digest = hashlib.sha256(names.encode()).hexdigest()
        assert got[d["doc_id"]] == (len(w), len(hit), len(items - {None}), digest, bool(hit)), d["doc_id"]
