import os
import random

import numpy as np

from monthend.llm.language import build_filters, document_languages, identify_language, learn_filters


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 200


def test_odd_texts(spark):
    docs = [(1, "the cat and the dog sat on the mat", "en"), (2, "der Hund und die Katze auf der Matte", "de"), (3, None, "en"), (4, "", "en"), (5, "12 34!", "de"), (6, "THE DOG", None), (7, "x" * 3_000_000, None)]
    df = spark.createDataFrame([(i, t, lang, 0.5) for i, t, lang in docs], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in identify_language(df, learn_filters(df)).collect()}
    assert (found[6].lang_pred, found[2].lang_pred) == ("en", "de")
    assert all(found[i].lang_pred == "und" for i in (3, 4, 5)) and all(0 <= r.score <= 1 for r in found.values())
    assert identify_language(df, learn_filters(df.where("false"))).count() == len(docs)


def test_many_languages_learned_from_the_end_of_long_texts(spark):
    """Seventy made-up languages of a few words each, after a long beginning that all share."""
    rng = random.Random(4)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for _ in range(70)]

    def text(i):
        return " ".join(rng.choices(words[i], k=40))

    rows = [(i, "same " * 1000 + text(i % 70), f"l{i % 70}") for i in range(210)]
    filters = learn_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(filters.languages) == 70
    assert [filters.decide(text(i))[0] for i in range(70)] == [f"l{i}" for i in range(70)]


def test_filters_find_all_languages_of_each_gram():
    """Bit-sliced filters against exact sets: every member is found, few others are."""
    rng = np.random.default_rng(2)
    kept = {f"l{i}": rng.integers(0, 1 << 60, 500, dtype=np.uint64) for i in range(66)}
    filters = build_filters(kept)
    for i, name in enumerate(filters.languages):
        shares = filters.scores(kept[name])
        assert shares[i] > 0.999 and np.delete(shares, i).max() < 0.02
