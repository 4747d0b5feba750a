import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from monthend.llm.packing import cut_points, pack_documents, plan_packing


def test_plan_holds_every_piece_and_no_sequence_overflows():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.choice([7, 20, 100])
        counts = Counter(rng.choices(range(1, capacity + 1), k=rng.randint(0, 120)))
        plan = plan_packing(counts, capacity)
        held = Counter()
        for content, times in plan:
            assert sum(content) <= capacity and times > 0
            for n in content:
                held[n] += times
        assert held == +counts
        bins, least = sum(t for _, t in plan), -(-sum(n * c for n, c in counts.items()) // capacity)
        assert least <= bins <= 1.25 * least + 1


def fewest(pieces, capacity):
    """The least number of sequences for a few pieces, by trying every place for each."""
    best = [len(pieces)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(pieces):
            best[0] = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= pieces[i]}.values():
            place(i + 1, [*rooms[:k], rooms[k] - pieces[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best[0]


def test_few_pieces_are_packed_nearly_as_well_as_possible():
    rng = random.Random(8)
    more = []
    for _ in range(200):
        pieces = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 8))), reverse=True)
        more.append(sum(t for _, t in plan_packing(Counter(pieces), 20)) - fewest(pieces, 20))
    assert min(more) == 0 and max(more) <= 1 and sum(more) <= 2


def test_first_piece_takes_the_remainder():
    assert cut_points(5, 4) == [(0, 1), (1, 4)]
    assert cut_points(8, 4) == [(0, 4), (4, 4)]
    assert cut_points(1, 4) == [(0, 1)]


def test_round_trip_with_odd_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "a", "a", "a <|endoftext|> b", " " * 1_000_000 + "a", "\n" * 200_000 + "<|endoftext|>", "naïve\n\n  café 12345", "word " * 300, "x" * 2000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
