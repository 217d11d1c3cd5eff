"""URL rules on hand-written cases, and the model's accuracy on URLs it has not seen."""

from __future__ import annotations

import random

from marquee.llm import url_filter as uf

CASES = {  # made up for this test: url -> host, path, rule
    "http://a.com/x?y#z": ("a.com", "/x", "com/"),
    "HTTP://WWW.Example.COM/en/A": ("www.example.com", "/en/A", "www.example.com/en/"),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "http://a.net/fr/1://b": ("a.net", "/fr/1://b", "net/fr/"),
    "http://a.com": ("a.com", "", None),
    "http://a.com#/x": ("a.com", "", None),
    "http://É.net/es": ("É.net", "/es", None),
    "a.com/x": ("", "", None),
    "://": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_hosts_paths_and_rules(spark):
    urls = list(CASES)
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    verdicts = {rule: verdict for verdict, rule in uf.RULES}
    for r in uf.judge(df).collect():
        assert (r.host, r.path, r.rule) == CASES[urls[r.page_id]]
        assert r.verdict == verdicts[r.rule] if r.rule else r.verdict in ("allow", "block")


def made_up_urls(rng, n):
    """URLs invented for this test: articles are accepted, adverts and trackers rejected."""
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8)))
    good = lambda: f"https://{word()}.org/{rng.choice(['news', 'article', 'wiki'])}/{word()}-{word()}"
    bad = lambda: f"http://{word()}.biz/{rng.choice(['click', 'promo', 'win'])}?id={rng.randrange(10**6)}&ref={word()}"
    return [(u, k) for k in (True, False) for u in ((good if k else bad)() for _ in range(n))]


def test_unseen_urls(spark):
    rng = random.Random(1)
    model = uf.fit(spark.createDataFrame(made_up_urls(rng, 800) + [("x", None), (None, True)], "url string, accepted boolean"))
    unseen = made_up_urls(rng, 500)
    right = [(s > model.threshold) == k for s, (_, k) in zip(model.scores([u for u, _ in unseen]), unseen)]
    assert sum(right) > 0.97 * len(unseen)


def test_one_class_only_and_no_rows(spark):
    urls = spark.createDataFrame([("http://a.org/", True), (None, True)], "url string, accepted boolean")
    assert uf.fit(urls).threshold == float("-inf")
    assert uf.judge(spark.createDataFrame([], "page_id int, url string")).count() == 0
