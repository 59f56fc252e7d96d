"""URL verdicts from rules and from trust that spreads over the link graph.

Rules judge the urls they fit. For all others the host decides: personalised
PageRank carries trust from the hosts of allowed pages along links, and
distrust from the hosts of blocked pages against them; a host where distrust
prevails is blocked. Pages that no rule fits weigh against the distrust of
their own host, so a few blocked pages don't block a large host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import ascii_lower
from churnscope.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 1e-6  # of the total score moved in a round
DISTRUST = 0.5  # share of distrust in a host's score from which it is blocked
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Fits a host with all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty without ``://`` or for null."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        out = F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of ``seeds`` (``host``, ``seed``) over ``links`` (``source``, ``target``, ``share``), as ``host``, ``score``.

    Ends when scores hardly move and no new host is reached.
    """
    base = seeds.where("seed > 0").select("host", (F.col("seed") * (1 - DAMPING)).alias("score")).checkpoint()
    now, reached = base, base.count()
    while True:
        passed = now.join(links, F.col("host") == F.col("source")).select(F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        after = base.union(passed).groupBy("host").agg(F.sum("score").alias("score")).checkpoint()
        moved = after.select("host", "score").union(now.select("host", -F.col("score"))).groupBy("host").agg(F.sum("score").alias("change")).agg(F.sum(F.abs("change")), F.sum("change"))
        change = moved.first()[0] or 0
        total, hosts = after.agg(F.sum("score"), F.count("*")).first()
        if change <= TOLERANCE * (total or 0) and hosts == reached:
            return after
        now, reached = after, hosts


def shares(links: DataFrame) -> DataFrame:
    """Each source divides its score among its targets by the number of pages that link them."""
    total = links.groupBy("source").agg(F.sum("pages").alias("all"))
    return links.join(total, "source").select("source", "target", (F.col("pages") / F.col("all")).alias("share"))


def host_distrust(judged: DataFrame) -> DataFrame:
    """``host`` and its share of ``distrust``, for every host that a seed reaches.

    ``judged`` has ``host``, the ``rule_verdict`` of a page (or null) and the hosts its page links to in ``linked``.
    """
    hosts = judged.where("host != ''")
    links = hosts.select(F.col("host").alias("source"), F.explode("linked").alias("target")).where("source != target and target != ''")
    links = links.groupBy("source", "target").agg(F.count("*").alias("pages")).checkpoint()
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "pages")
    share = lambda verdict: F.avg(F.when(F.col("rule_verdict") == verdict, 1.0).otherwise(0.0))
    seeds = hosts.groupBy("host").agg(share(ALLOW).alias("good"), share(BLOCK).alias("blocked"))
    open_pages = 1 - F.col("good") - F.col("blocked")
    seeds = seeds.select("host", "good", F.greatest(F.col("blocked") - open_pages, F.lit(0.0)).alias("bad")).where("good + bad > 0").checkpoint()
    trust = spread(seeds.select("host", F.col("good").alias("seed")), shares(links))
    distrust = spread(seeds.select("host", F.col("bad").alias("seed")), shares(back))
    both = trust.select("host", "score", F.lit(0.0).alias("against")).union(distrust.select("host", F.lit(0.0), "score"))
    return both.groupBy("host").agg((F.sum("against") / (F.sum("score") + F.sum("against"))).alias("distrust"))


def judge_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    The longest rule that fits decides and is named in ``rule``. Without one,
    the host's share of distrust does; hosts that no seed reaches, and urls
    without a host, are allowed. Repeated rows get the same verdict.
    """
    host, path = host_and_path(F.col(url_col))
    named = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    matched = named.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    linked = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)), ascii_lower))
    known = host_distrust(matched.select("host", F.col("match.verdict").alias("rule_verdict"), linked.alias("linked")))
    bad = known.where(F.col("distrust") >= DISTRUST).select("host", F.lit(BLOCK).alias("by_host"))
    ruled = matched.select("id", "host", "path", "match.rule", F.col("match.verdict").alias("by_rule"))
    out = ruled.join(bad, "host", "left")
    return out.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("by_rule", "by_host", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages"))
