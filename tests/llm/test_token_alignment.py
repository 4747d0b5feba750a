import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from monthend.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
#: Invented texts with odd characters, special strings and long runs.
TEXTS = [
    "The quick brown fox doesn't jump over thirty-two lazy dogs.", "the the the cat", "", None, " ", "\n\n  tabs\tand   spaces ",
    "Größe, naïve café, señor ñandú — ünïcödé", "数据处理 と 日本語", "emoji 🙂🙃 and ▁ blocks", "a <|endoftext|> b <s> </s> <unk>",
    "0123456789 3.14159e-10 x86_64", "aba" * 50, "supercalifragilistic antidisestablishmentarianism", "A\x00B\x7f", "the the the cat",
    "xyzzy" * 3000, " " * 300 + "end",
]


def brute_force(texts):
    """The result by plain loops over tokens and bytes."""
    both = token_alignment.Tokenizers(FOLDER)
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    docs, held = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        a = plain.encode(whole, add_special_tokens=False).ids
        b = both.pieces.encode(text or "")
        groups, links = [], Counter()
        if text and b"".join(both.bytes_b[i] for i in b) == whole.encode():
            ga, gb, end_a, end_b, rest = [], [], 0, 0, list(b)
            for i in a:
                ga.append(i)
                end_a += len(both.bytes_a[i])
                while end_b < end_a:
                    gb.append(rest.pop(0))
                    end_b += len(both.bytes_b[gb[-1]])
                if end_a == end_b:
                    groups.append((ga, gb))
                    ga, gb = [], []
            for ga, gb in groups:
                links.update((i, j) for i in ga for j in gb)
        held.update(set(links))
        docs.append((groups, links))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    rows = []
    for groups, links in docs:
        text = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        rows.append((
            sum(len(ga) for ga, _ in groups), sum(len(gb) for _, gb in groups), len(groups), sum(links.values()),
            sum(n for p, n in links.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in links.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


@pytest.mark.parametrize("common", [1 << 18, 20, 0])
def test_alignment_equals_plain_loops(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, a string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.token_links(df).collect()}
    for i, expected in enumerate(brute_force(TEXTS)):
        assert found[i] == expected, TEXTS[i]


def test_wide_groups_count_every_link():
    import numpy as np

    a, b = np.array([5, 5, 6] * 100), np.array([7, 8] * 60)
    zero_a, zero_b = np.zeros(len(a), int), np.zeros(len(b), int)
    group, pair, times = token_alignment.group_links(a, b, zero_a, zero_b)
    expected = Counter((i, j) for i in a.tolist() for j in b.tolist())
    assert {(p // token_alignment.SHIFT, p % token_alignment.SHIFT): t for p, t in zip(pair.tolist(), times.tolist(), strict=True)} == expected
    assert set(group) == {0}


def test_repeated_and_missing_ids(spark):
    rows = [(1, "same words here"), (1, "same words here"), (None, "same words here"), (None, None)]
    found = token_alignment.token_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4
    assert sorted(r.count_sum for r in found) == [0] + [3 * r.n_links for r in found if r.n_links]


def test_empty_table(spark):
    assert token_alignment.token_links(spark.createDataFrame([], "doc_id long, text string")).collect() == []
