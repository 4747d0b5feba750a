import pytest

from monthend.llm.urls import judge_urls, template_verdicts

CASES = {  # url: (host, path, rule, verdict)
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/en/1": ("", "", None, "allow"),
    "http://COM/": ("com", "/", "com/", "allow"),
    "http://a.com": ("a.com", "", None, None),
    "https://m.Example.com/en/1?x=/a#b": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://x.www.example.com/en/": ("x.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://a.net/es/://b.com/": ("a.net", "/es/://b.com/", "net/es/", "block"),
    "http://a.org?q=/": ("a.org", "", None, "allow"),
}


def test_rules_and_parts(spark):
    rows = [(i, u, "clash") for i, u in enumerate(CASES)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    for i, (host, path, rule, verdict) in enumerate(CASES.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None


def test_tree_rejects_what_labelled_neighbours_show(spark):
    urls = [f"http://a.net/shop/{i}" for i in range(20)] + ["http://a.net/shop/new"] + [f"http://a.net/news/{i}" for i in range(20)]
    rules = [("block", "a.net", f"/shop/{i}") for i in range(1, 10)] + [("allow", "a.net", "/news/1")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r.verdict for r in judge_urls(pages, rules).collect()}
    assert found["http://a.net/shop/0"] == "block" and found["http://a.net/news/0"] == "allow"


def test_only_labelled_urls_of_a_template_reject_it(spark):
    kinds = {"es": "block", "fr": "block", "en": "allow", "de": "allow"}
    urls = {f"http://a.net/{kind}/{i}": verdict for kind, verdict in kinds.items() for i in range(30)}
    urls |= {"http://a.net/": "allow", "http://a.net/es": "allow", "http://a.net/it/1": "allow", "http://a.net/it/2": "allow"}
    rules = [("block", "net", "/es/"), ("block", "net", "/fr/"), ("allow", "a.net", "/it/1")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())


def test_labelled_pages_beyond_the_rules_teach_the_tree(spark):
    urls = [f"http://a.org/{kind}/{i}" for kind in ("spam", "news") for i in range(20)] + ["http://a.net/es/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = [(i, True) for i in range(10)] + [(i, False) for i in range(20, 30)] + [(3, False), (3, None), (None, True), (99, True), (40, False)]
    found = {r.page_id: r.verdict for r in judge_urls(pages, labels=spark.createDataFrame(labels, "page_id long, blocked boolean")).collect()}
    assert [found[i] for i in range(41)] == ["block"] * 20 + ["allow"] * 20 + ["block"]
    assert {r.verdict for r in judge_urls(pages.where("page_id < 40")).collect()} == {"allow"}


def test_purities_equal_those_counted_by_hand(spark):
    # Host h has the templates /a/* (4 of 5 blocked), /b/* (none of 5) and /c/* (nothing labelled).
    rows = [("h", ["a", "*"], 50, 5, 4), ("h", ["b", "*"], 50, 5, 0), ("h", ["c", "*"], 50, 0, 0)]
    templates = spark.createDataFrame(rows, "host string, template array<string>, n long, labelled long, blocked long")
    found = {r.template[0]: r.purity for r in template_verdicts(templates).collect()}
    # The siblings' share is 0.4, with an error of 0.219 for five labels: both are within two errors, so they are merged.
    host = (4 + 4 * 0.3) / (10 + 4)
    merged = (4 + 4 * host) / (10 + 4)
    # The leaves under /a and /b have no siblings and keep their own counts.
    assert found == {"a": pytest.approx((4 + 4 * merged) / 9), "b": 0.0, "c": None}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
