import re

from monthend.llm.licenses import PHRASES, scan_licenses

TEXTS = [
    None, "", " .,! ", "CC BY", "cc by cc by CC-BY", "x Licensed under CC BY-NC 4.0. y", "über Apache License",
    "apache licenses", "apache licence MIT  License\nmit license", "The GNU General Public\nLicense, version 3",
    "This work is licensed under the GNU General Public License, version 3.", "word " * 9000 + "mit license",
    "...mit license mit license", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
]


def places(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    key = phrase.split()
    return len(words), [i for i in range(len(words)) if words[i : i + len(key)] == key]


def test_places_equal_brute_force_and_notices_are_named(spark):
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(TEXTS)], "doc_id long, text string, word string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        for phrase, label in PHRASES.items():
            assert (rows[i].n_words, rows[i].places[label]) == places(text, phrase), (i, label)
    assert rows[5].templates == ["cc-by-nc-4.0"] and rows[5].base_labels == ["cc-by"]
    assert rows[10].templates == ["gpl-3.0"] and rows[13].templates == ["mit-text"] and rows[0].templates == []


def test_template_words_missing_from_the_table_still_weigh(spark):
    for text, templates in (("an MIT license", []), ("Released under the MIT license", ["mit-notice"])):
        assert scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().templates == templates


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_own_templates_of_any_length(spark):
    body = " ".join(f"Clause {i}: party{i} grants, to holder{i}, the right{i}." for i in range(300))
    templates = [("house", "House License", f"The House License.\n{body}"), ("none", "...", "no key"), ("empty", "key", " ")]
    texts = {1: f"intro words. THE house  license. {body} more", 2: "a house license is named here", 3: body, 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.templates for r in scan_licenses(docs, templates).collect()} == {1: ["house"], 2: [], 3: [], 4: []}
    assert [r.templates for r in scan_licenses(docs, []).collect()] == [[]] * 4
