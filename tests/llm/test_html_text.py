import os
import random
import re
from html import unescape
from itertools import pairwise, product

from monthend.llm.html_text import Block, BlockField, composed_pages, extract_text, page_texts, train_field


def test_held_out_blocks():
    trained = train_field(composed_pages())
    right = total = 0
    for blocks, labels in composed_pages(300, seed=99):
        right += sum(a == b for a, b in zip(trained.decode(blocks, {}), labels, strict=True))
        total += len(labels)
    assert right >= 0.98 * total


def test_pages_give_their_article_element(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in page_texts(spark, folder).collect():
        article = re.search("(?s)<article>(.*?)</article>", html[r.page_id])[1]
        blocks = re.sub(r"</?(p|h1|br)>", " ", article)
        assert r.text == " ".join(unescape(re.sub("<[^>]+>", "", blocks)).split())
        assert r.n_chars == len(r.text)


def test_odd_pages(spark):
    pages = [
        None, "", "   ", "<html>", "<nav><a>menu</a></nav>",
        "<body><article><p>One &lt;b&gt; &amp&copy;\n two<p>Three<div class='ad'>Buy now</div><section class=comments><p>Nice!</section></article>",
        "<article><p>" + "long text. " * 100_000 + "</p></article><footer>end</footer>",
    ]
    df = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(df).collect()}
    assert [found[i] for i in range(5)] == [""] * 5
    assert found[5] == "One <b> &© two Three"
    assert found[6] == ("long text. " * 100_000).strip()


#: An invented article of three paragraphs.
STORY = "".join(f"<p>{t}</p>" for t in (
    "The old bridge over the river was closed on Monday after heavy rain.",
    "Engineers will look at its pillars this week, the town said.",
    "Until then, buses take the longer way through the valley.",
))
TEXT = " ".join(re.findall("<p>(.*?)</p>", STORY))


def test_common_page_forms_keep_their_article(spark):
    menu = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(5))
    pages = [
        f"<html><head><title>News</title><meta charset=utf-8><article>{STORY}</article>",
        f"<body><form action='/'><nav><ul>{menu}</ul></nav><article>{STORY}</article><footer>© 2024 News</footer></form></body>",
        f"<body><div>{menu}</div><div class='story'>{STORY}</div></body>",
        f"<body><article><button class=share>Share{STORY}</article></body>",
        f"<body><article>{STORY}</article><form><p>Subscribe now</p><input name=mail><button>Send</button></form></body>",
    ]
    df = spark.createDataFrame([(i, None, h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(df).collect()} == dict.fromkeys(range(5), TEXT)


def test_viterbi_equals_all_labellings():
    rng = random.Random(6)
    for _ in range(30):
        moves = tuple(tuple(rng.uniform(-2, 2) for _ in range(2)) for _ in range(2))
        blocks = [(Block((f"n{i}",)), "x") for i in range(rng.randint(1, 7))]
        values = [rng.uniform(-2, 2) for _ in blocks]
        trained = BlockField({f"n{i}": v for i, v in enumerate(values)}, moves)

        def weight(labels, values=values, moves=moves):
            return sum(v for v, x in zip(values, labels, strict=True) if x) + sum(moves[a][b] for a, b in pairwise(labels))

        best = max(product((0, 1), repeat=len(blocks)), key=weight)
        assert trained.decode(blocks, {}) == [bool(x) for x in best]


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
