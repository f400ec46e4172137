"""Allow or block web pages by rules and by the reputation of their hosts.

Pages that a rule decides are the labelled outcomes.  A host's blocked share is
estimated from its own outcomes, shrunk through a beta prior towards its
registered domain, which is shrunk towards its suffix, and that towards all
pages.  A page without a rule is blocked when even the lower posterior bound of
its host's blocked share reaches the threshold, so hosts with little evidence
are not blocked on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.tables import stored


@dataclass(frozen=True)
class Rule:
    """``host`` and all its subdomains, where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]

# Suffixes of two labels under which names are registered; other hosts end in one label.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za", "com.cn"]

PRIOR_PAGES = 4.0  # weight of the parent's blocked share, in pages, where the data show no spread to estimate it from
LEAST_PRIOR_PAGES = 2.0  # so that a single page never decides
LARGEST_PRIOR_PAGES = 1000.0
BLOCK_FROM = 0.5
BOUND_DEVIATIONS = 1.645  # lower end of a one-sided 95 % interval


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict, or null."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        own = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        fit = F.when(own, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fit)
    return fit


def _parents(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host name without its port."""
    name = F.regexp_replace(host, r":\d*$", "")
    two = F.substring_index(name, ".", -2)
    long = two.isin(TWO_LABEL_SUFFIXES)
    return (
        F.when(long, F.substring_index(name, ".", -3)).otherwise(two),
        F.when(long, two).otherwise(F.substring_index(name, ".", -1)),
    )


def _prior_pages(groups: DataFrame) -> float:
    """Beta-binomial prior weight by moments: how little children differ from their parents.

    ``groups`` has ``n`` and ``bad`` of each child and the parent's share ``prior``.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    got = groups.filter("n > 1 AND prior > 0 AND prior < 1").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * spread).alias("over"),
        F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("most"),
    ).first()
    if not got["most"]:
        return PRIOR_PAGES
    rho = got["over"] / got["most"]  # 0: children equal their parent; 1: each child is all good or all bad
    return min(LARGEST_PRIOR_PAGES, max(LEAST_PRIOR_PAGES, 1 / rho - 1)) if rho > 0 else LARGEST_PRIOR_PAGES


def host_bounds(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's blocked share from ``outcomes`` (host, blocked or null).

    Returns host, labelled_pages, blocked_share and blocked_at_least, one row per
    host, also for hosts without a labelled page.
    """
    domain, suffix = _parents(F.col("host"))
    counts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad"))
    hosts = stored(counts.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"), "host-counts")  # every level starts from these
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    def shrink(children: DataFrame, parents: DataFrame, on: list[str]) -> DataFrame:
        """Share of each child, and ``evidence``: the pages behind it, its parent's up to the prior's weight."""
        known = parents.select(*on, F.col("share").alias("prior"), F.col("evidence").alias("lent"))
        children = children.join(known, on) if on else children.crossJoin(known)  # without a key, one row of parents
        pages = _prior_pages(children)
        return children.select(
            *[c for c in children.columns if c not in ("prior", "lent")],
            ((F.col("bad") + F.col("prior") * pages) / (F.col("n") + pages)).alias("share"),
            (F.col("n") + F.least("lent", F.lit(pages))).alias("evidence"),
        )

    top = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("evidence"), ((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1)).alias("share"))
    suffixes = shrink(suffixes, top, [])
    domains = shrink(domains, suffixes, ["suffix"])
    hosts = shrink(hosts, domains, ["domain", "suffix"])
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("evidence") + 1))
    return hosts.select(
        "host",
        F.col("n").alias("labelled_pages"),
        F.col("share").alias("blocked_share"),
        F.greatest(F.lit(0.0), F.col("share") - BOUND_DEVIATIONS * deviation).alias("blocked_at_least"),
    )


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null where none fits), verdict, and the
    host's reputation.  A null url or one without ``://`` has an empty host and
    path; all such pages share one reputation.  Repeated rows are judged alike.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.select("*", best_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    bounds = host_bounds(ruled.select("host", (F.col("fit.verdict") == "block").alias("blocked")))
    verdict = F.when(F.col("blocked_at_least") >= BLOCK_FROM, "block").otherwise("allow")
    return ruled.join(bounds, "host").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", verdict).alias("verdict"),
        "labelled_pages", "blocked_share", "blocked_at_least",
    )
