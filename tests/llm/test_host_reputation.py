"""Rules decide first, then what is known of the host."""

import pytest
from starweave.llm.host_reputation import DEFAULT_RULES, Rule, host_bounds, judge

PAGES = "page_id long, url string"


def test_rules_and_parts_of_urls(spark):
    urls = {
        "http://WWW.Example.ORG/es/1?x=/#y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://a.com/fr/#/de/": ("a.com", "/fr/", "com/fr/", "allow"),
        "https://É.com": ("É.com", "", None, "allow"),
        "x://y://z/w": ("y:", "//z/w", None, "allow"),
        "no scheme/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), PAGES)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, DEFAULT_RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge(pages.limit(0), DEFAULT_RULES).count() == 0


def test_bad_hosts_are_blocked_and_little_evidence_is_not_enough(spark):
    rules = [Rule("com", "/bad", "block"), Rule("com", "/good", "allow")]
    urls = [f"http://spam.example.com/bad{i}" for i in range(40)] + [f"http://fine.other.com/good{i}" for i in range(60)]
    urls += ["http://once.third.com/bad", "http://once.third.com/x", "http://spam.example.com/x", "http://fine.other.com/x"]
    verdicts = {r.page_id: r.verdict for r in judge(spark.createDataFrame(list(enumerate(urls)), PAGES), rules).collect()}
    assert [verdicts[i] for i in (101, 102, 103)] == ["allow", "block", "allow"]


def test_shares_shrink_towards_the_domain(spark):
    outcomes = [("a.x.com", True)] * 30 + [("b.x.com", None)] + [("c.y.com", False)] * 30 + [("d.y.com", None)]
    found = {r.host: r.blocked_share for r in host_bounds(spark.createDataFrame(outcomes, "host string, blocked boolean")).collect()}
    assert found["a.x.com"] >= found["b.x.com"] > 0.5 > found["d.y.com"] >= found["c.y.com"]


@pytest.mark.parametrize("host", ["shop.firm.co.uk", "firm.co.uk:8080"])
def test_registered_names_under_two_labels(spark, host):
    from pyspark.sql import functions as F
    from starweave.llm.host_reputation import _parents

    domain, suffix = _parents(F.lit(host))
    assert tuple(spark.range(1).select(domain, suffix).first()) == ("firm.co.uk", "co.uk")
