from monthend.llm.decontaminate import find_leaks


def grams(text, n=5):
    w = (text or "").lower().split()
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}


def test_leaks_equal_brute_force(spark):
    item = [f"q{i}" for i in range(40)]
    items = [(0, " ".join(item)), (1, "a b c d e"), (2, "too short"), (3, None), (4, " ".join(item)), (5, " ".join(item[:9])), (None, "q39 f0"), (6, " "), (7, "Q7 q8\tq9"), (8, "数据处理")]
    filler = " ".join(f"f{i}" for i in range(5000))
    texts = [None, "", "too short", f"{filler} {' '.join(item)}\n{filler}", " ".join(item[:30]), " ".join(item[:33]),
             "A b\tC d  e", "a b c d", " ".join(item[:20] + ["new"] + item[21:]), "x 数据处理 y"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, item_id long")
    found = {(r.doc_id, r.item_id): r.containment for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, passage in items:
            n = min(5, len((passage or "").split()))
            g = grams(passage, n) if n else set()
            if g and len(g & grams(text, n)) / len(g) >= 0.75:
                expected[d, i] = len(g & grams(text, n)) / len(g)
    assert found == expected and {(3, 0), (3, None), (3, 7), (9, 8)} <= set(found)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert find_leaks(docs, items).count() == 0
