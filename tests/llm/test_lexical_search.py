import math
import re
from collections import Counter

import numpy as np
import pytest

from monthend.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_terms
            score = 0
            for t in terms_of(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -minus) for rank, (minus, doc) in enumerate(sorted(scored)[:k], 1)}
    return rows


def ranked(spark, docs, items, k):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item long").repartition(3)
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id long")
    return [tuple(r) for r in lexical_search.rank_documents(docs, items, k).collect()]


def made_up(seed, n):
    """Texts of invented words with skewed frequencies; short ones give many ties."""
    rng = np.random.default_rng(seed)
    return [(i, " ".join(f"w{int(x)}" for x in rng.zipf(1.4, int(rng.integers(1, 30))) % 60)) for i in range(n)]


@pytest.mark.parametrize("small", [False, True])
def test_best_documents_equal_those_of_full_scores(spark, monkeypatch, small):
    if small:  # many shards, steps and parts
        monkeypatch.setattr(lexical_search, "SHARD_ENTRIES", 100)
        monkeypatch.setattr(lexical_search, "FIRST_STEP", 1)
        monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 90)
    docs, items = made_up(1, 400), made_up(2, 15)
    found = ranked(spark, docs, items, 5)
    assert len(found) == len(set(found))
    assert set(found) == brute_force(docs, items, 5)


def test_odd_texts(spark):
    docs = [
        (1, "Größe GRÖSSE x-ray X_RAY"), (2, None), (3, ""), (4, "... !!"), (5, "größe 数据 x"), (6, "x x x x ray"), (7, "x x x x ray"),
        (8, "long " * 50_000 + "x"),
    ]
    items = [(1, "GrÖße x ray"), (2, None), (3, "?"), (4, "数据 数据"), (5, "absent"), (None, "ray")]
    assert set(ranked(spark, docs, items, 3)) == brute_force(docs, items, 3)


def test_reading_stops_before_the_end_of_the_lists():
    """One document holds all terms often; the others hold one each, so the bound soon falls below it."""
    n = 5000
    owner = np.concatenate([np.zeros(3, int), np.arange(1, n)])
    terms = np.concatenate([np.arange(3), np.arange(1, n) % 3])
    times = np.concatenate([np.full(3, 50), np.ones(n - 1, int)])
    queries = lexical_search.Queries(np.array([900, 900, 900]), n, 2 * n, [])
    shard = lexical_search.Shard(queries, np.arange(n), np.full(n, 2), owner, terms, times)
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                reads.append(key.stop - key.start)
            return super().__getitem__(key)

    shard.ranked = shard.ranked.view(Watched)
    ids, _ = shard.best(np.arange(3), np.ones(3, int), 1)
    assert ids.tolist() == [0] and sum(reads) <= 3 * lexical_search.FIRST_STEP


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")], 3) == []
    assert ranked(spark, [(1, "a")], [], 3) == []
