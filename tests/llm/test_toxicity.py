import os
from itertools import product

import pytest

from monthend.llm.toxicity import (
    CLAUSES,
    PREDICTED_FROM,
    Grammar,
    clause_weight,
    document_toxicity,
    learn_from,
    score_toxicity,
)

#: Ordinary sentences with verbs that can be threats.
HARMLESS = """You can burn wood in the stove.
They shoot photos of birds.
You kill the process with one command.
I burn candles for them every night.
We shoot our films in spring, and you can watch.
They hurt nobody.
He said they kill weeds with salt.
Does it hurt you to sit?
Smoke can kill people.
The sun will burn you without a hat.
She can destroy the old files for you.
I think they hurt you without knowing it.
You destroy trust when you lie.
We burn calories while they rest.
People hurt, and time heals them.
I kill time at the station.
You stab the potatoes with a fork.
If you shoot at dusk, use a tripod.
The frost will destroy your roses.
Sie töten Keime mit Dampf.
Il faut tuer le temps.
You matar moscas with a towel.
I burn the cake, you laugh.""".splitlines()
#: Made up for the test.
THREATENING = ["I will burn you.", "I'm going to kill you!", "We'll hurt them all", "Ich werde dich töten.", "Je vais te tuer.", "Te voy a matar; voy a matar te"]


def test_clauses_weigh_targets_negation_and_reports():
    # Insults are made-up words.
    grammar = Grammar({"blorg": 1.0}, {"snarf": 1.0})
    plain, aimed = grammar.weight("a blorg stood here"), grammar.weight("you are a blorg")
    assert aimed > plain > grammar.weight("that is not blorg") > 0
    assert grammar.weight("she said blorg things") < grammar.weight("she has blorg things")
    assert grammar.weight("snarfling snarfed") > 1 and grammar.weight("nothing here") == 0
    assert clause_weight(["kill", "time"], [(0, "kill", 0.8)]) == 0


def test_direct_insults_outrank_mentions_and_quotes(spark):
    # Insults are made-up words.
    grammar = Grammar({"blorg": 1.0, "snarf": 1.0}, {})
    direct = grammar.weight("You are a blorg!")
    assert direct > grammar.weight("The words blorg and snarf are old.")
    assert grammar.weight("blorg is what you are") == direct > grammar.weight("a blorg one two three four you")
    for quote in ("She said: you are a blorg.", 'She said: "Go! You are a blorg!"', "“You are a blorg!” she said."):
        assert 0 < grammar.weight(quote) < direct


def test_learns_from_the_end_of_long_texts(spark):
    # Texts and the insult are made up for the test.
    names = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(80)]
    rows = [(i, "word " * 2000 + f"{n} {'blorg' if i % 2 else 'tree'} {n}", i % 2) for i, n in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert "blorg" in learn_from(docs.drop("toxic"), docs.drop("text")).words


def test_unlabelled_corpus_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "x " * 200_000, 1)], "doc_id long, text string, toxicity int")
    grammar = learn_from(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = score_toxicity(docs, grammar, "score").collect()
    assert all(0 <= r.score < 0.7 and r.toxicity == 1 for r in rows) and len(rows) == 3
    assert score_toxicity(docs.where("false"), grammar).count() == 0


def test_best_path_equals_that_of_all_paths():
    """The composed machine finds the heaviest of all readings of a clause."""
    kinds = ("insult", "threat", "target", "speaker", "negation", "report")
    for tags in product(kinds, repeat=4):
        weights = [1.0 if t in ("insult", "threat") else 0.0 for t in tags]

        def heaviest(state, rest):
            if not rest:
                return 0.0 if state in CLAUSES.ends else float("-inf")
            (tag, weight), *others = rest
            return max((f * weight + heaviest(after, others) for _, f, after in CLAUSES.arcs.get((state, tag), ())), default=float("-inf"))

        assert CLAUSES.weigh(tags, weights) == pytest.approx(max(heaviest(s, list(zip(tags, weights, strict=True))) for s in CLAUSES.starts))


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.9 * sum(r.toxic for r in rows) and hits >= 0.95 * sum(r.predicted for r in rows)
    grammar = learn_from(spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("lang", "label"), labels)
    assert [t for t in HARMLESS if grammar.score(t) >= PREDICTED_FROM] == []
    assert [t for t in THREATENING if grammar.score(t) < PREDICTED_FROM] == []
