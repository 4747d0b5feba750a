"""Recognises licences in texts by a positional index of rare licence words.

The rarest words of each licence template are stored as postings: word, template
and place.  A text's licence words are looked up there, its rarest first; words
that keep the same distance to the text as to the template vote for one relative
position.  A template counts where enough of its weight agrees on a position and
its key phrase is in the text.  All of it is Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthend.llm.components import written

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: A licence to recognise: label, key phrase that must be there, and text.
Template = tuple[str, str, str]
#: Common licence notices.
TEMPLATES = (
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("gpl-3.0", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-2.0", "gnu general public license version 2", "this work is licensed under the gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    ("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("mit-notice", "mit license", "released under the mit license"),
    ("mit-text", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
#: Share of a template's weight that must agree on one relative position.
AGREEING = 0.6
#: How many of its rarest words a text looks up for each template.
RAREST = 8
#: How many different words of a template are indexed, its rarest; a long licence's common words would meet every text.
INDEXED = 64

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, each followed by one space; a NULL text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.ltrim(F.regexp_replace(F.concat(lower, F.lit(" ")), SEPARATORS, " "))


def word_count(spaced: Column) -> Column:
    """Words in a spaced text, or before a place in it."""
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(spaced: Column, phrase: str) -> Column:
    """Word positions at which the phrase begins; overlapping places count too."""
    words = phrase.split()
    # One piece for each place: what stands between phrases, cut before each of them.
    pieces = F.split(F.concat(F.lit(" "), spaced), f" (?={phrase} )", -1)
    counts = F.transform(pieces, lambda p: word_count(F.concat(F.ltrim(p), F.when(F.ltrim(p) == "", "").otherwise(" "))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<bigint>)").alias("places"))
    begin = F.slice(counts, F.lit(1), F.size(counts) - 1)
    places = F.aggregate(
        begin, start,
        lambda s, n: F.struct((s["at"] + n).alias("at"), F.concat(s["places"], F.array(s["at"] + n)).alias("places")),
        lambda s: s["places"],
    )
    return F.when(F.contains(F.concat(F.lit(" "), spaced), F.lit(f" {' '.join(words)} ")), places).otherwise(
        F.expr("cast(array() as array<bigint>)")
    )


def template_words(text: str) -> list[str]:
    """The words of a licence text, cut as those of documents are."""
    return [w for w in re.split(SEPARATORS, text.translate(str.maketrans(UPPER, LOWER))) if w]


def scanned_texts(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """What one pass over the texts finds.

    Columns: doc_id, n_words, places of each phrase, keys (templates whose key phrase
    is there), present (template words that are there) and words (all, if any key is there).
    """
    vocabulary = F.array(*map(F.lit, sorted({w for _, _, text in templates for w in template_words(text)}))).cast("array<string>")
    spaced = F.col("spaced")
    padded = F.concat(F.lit(" "), spaced)
    keys = [F.when(F.contains(padded, F.lit(f" {' '.join(template_words(key))} ")), F.lit(label)) for label, key, _ in templates]
    places = F.struct(*(phrase_places(spaced, p).alias(label) for p, label in PHRASES.items()))
    return (
        docs.select("doc_id", spaced_words(F.col("text")).alias("spaced"))
        .select(
            "doc_id", word_count(spaced).alias("n_words"), places.alias("places"),
            F.array_compact(F.array(*keys)).cast("array<string>").alias("keys"), F.split(F.rtrim("spaced"), " ").alias("words"),
        )
        .select(
            "doc_id", "n_words", "places", "keys", F.array_intersect("words", vocabulary).alias("present"),
            F.when(F.size("keys") > 0, F.col("words")).alias("words"),
        )
    )


def rare_word_index(texts: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """(word, template, place, n, idf) of each template's rarest words, with ``n`` documents that hold the word.

    Half a document is added, so that words in no document or in all of them have a weight.
    """
    rows = [(w, label, i) for label, _, text in templates for i, w in enumerate(template_words(text))]
    postings = texts.sparkSession.createDataFrame(rows, "word string, template string, place int")
    documents = texts.count()
    frequency = texts.select(F.explode("present").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.dense_rank().over(Window.partitionBy("template").orderBy("n", "word"))
    return (
        postings.join(frequency, "word", "left").na.fill(0, ["n"])
        .withColumn("idf", F.log(F.lit(documents + 1.0) / (F.col("n") + 0.5)))
        .withColumn("rarity", rarity).where(F.col("rarity") <= INDEXED).drop("rarity")
    )


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Licence findings of every document.

    ``docs`` has doc_id (unique) and text.  ``templates`` are licences of any length as
    (label, key phrase, text), with different labels; one without words is never found.
    Returns doc_id, n_words, places (word positions of each listed phrase, one array per
    phrase), base_labels, templates (labels of the licences found by position) and score
    (0 to 1: the best template's agreeing weight, 1 where a phrase names the licence).  A
    NULL or empty text has no words and no labels.
    """
    templates = [t for t in templates if template_words(t[1]) and template_words(t[2])]
    texts = written(scanned_texts(docs, templates), "license-words")
    index = written(rare_word_index(texts, templates), "license-index")
    rarest_first = ("n", "word", "place")
    rarity = F.row_number().over(Window.partitionBy("template").orderBy(*rarest_first))
    weight = index.withColumn("rarity", rarity).where(F.col("rarity") <= RAREST).groupBy("template").agg(F.sum("idf").alias("whole"))
    # Of each template's words, those that are the rarest in this text; equal ranks are places of one posting.
    looked_up = F.dense_rank().over(Window.partitionBy("doc_id", "template").orderBy(*rarest_first))
    # One vote for each posting whose distance to the text is the same.
    votes = (
        texts.where(F.size("keys") > 0).select("doc_id", "keys", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(index), "word")
        .where(F.array_contains("keys", F.col("template")))
        .withColumn("rarity", looked_up)
        .where(F.col("rarity") <= RAREST)
        .groupBy("doc_id", "template", (F.col("at") - F.col("place")).alias("position"))
        .agg(F.sum("idf").alias("agreeing"))
        .join(F.broadcast(weight), "template")
        .groupBy("doc_id", "template")
        .agg(F.max(F.col("agreeing") / F.col("whole")).alias("share"))
        .where(F.col("share") >= AGREEING)
    )
    by_document = votes.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("template")).alias("templates"), F.max("share").alias("share")
    )
    named = F.array_compact(F.array(*(F.when(F.size(F.col("places")[label]) > 0, F.lit(label)) for label in PHRASES.values())))
    return (
        texts.select("doc_id", "n_words", "places", named.alias("base_labels"))
        .join(by_document, "doc_id", "left")
        .select(
            "doc_id", "n_words", "places", "base_labels",
            F.coalesce("templates", F.expr("cast(array() as array<string>)")).alias("templates"),
            F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences of every document: phrase places and the sorted labels of phrases and notices."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    places = F.flatten(F.array(*(F.col("places")[label] for label in PHRASES.values())))
    labels = F.array_sort(F.array_distinct(F.concat("base_labels", "templates")))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), F.least(F.col("score"), F.lit(1.0)).alias("score"),
    )
