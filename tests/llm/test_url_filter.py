"""URL rules on hand-picked addresses, and the learned verdict on held-out ones."""

from __future__ import annotations

import random

from martlake.llm.url_filter import Rule, judged, labelled_by_rules, trained

RULES = [Rule("allow", "org", "/"), Rule("block", "shop.org", "/ads/"), Rule("block", "shop.org", "/ads/top")]
# made-up addresses with what is expected of them: host, path, rule
CASES = [
    ("https://Shop.ORG/ads/x?q=/a", "shop.org", "/ads/x", "shop.org/ads/"),
    ("http://www.shop.org/ads/top#a/b", "www.shop.org", "/ads/top", "shop.org/ads/top"),
    ("http://myshop.org/ads/x", "myshop.org", "/ads/x", "org/"),
    ("http://a.org", "a.org", "", None), ("http://a.org?x=/", "a.org", "", None),
    ("a://b://c.org/x", "b:", "//c.org/x", None), ("no address", "", "", None), ("", "", "", None), (None, "", "", None),
    ("http://ÉA.org/É", "Éa.org", "/É", "org/"), ("http://x.com/" + "long/" * 20_000, "x.com", "/" + "long/" * 20_000, None),
]


def test_parts_and_longest_rule(spark):
    rows = [(i, url, "extra") for i, (url, *_) in enumerate(CASES)]
    found = judged(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES, None).collect()
    assert [tuple(r)[1:4] for r in sorted(found)] == [case[1:] for case in CASES]
    verdicts = {rule: verdict for verdict, rule in ((r.verdict, r.host + r.path) for r in RULES)}
    assert all(r.verdict == verdicts.get(r.rule, "allow") for r in found)


def test_learned_verdicts_hold_for_other_addresses(spark):
    chance = random.Random(2)
    urls = [(i, f"http://{chance.choice(['news', 'blog', 'm'])}{i}.net/{chance.choice(['casino/win', 'bets/free', 'science/text', 'school/book'])}{i}")
            for i in range(400)]
    labelled = [(url, "block" if "casino" in url or "bets" in url else "allow") for i, url in urls if i % 2]
    model = trained(spark.createDataFrame(labelled, "url string, verdict string"))
    pages = spark.createDataFrame([u for u in urls if not u[0] % 2], "page_id long, url string")
    right = [r.verdict == ("block" if "casino" in r.path or "bets" in r.path else "allow") for r in judged(pages, RULES, model).collect()]
    assert sum(right) > 0.95 * len(right)


def test_labels_of_rules_and_no_labels(spark):
    urls = spark.createDataFrame([(url,) for url, *_ in CASES], "url string")
    assert labelled_by_rules(urls, RULES).count() == sum(case[3] is not None for case in CASES)
    assert trained(labelled_by_rules(urls.limit(0), RULES)) is None
