"""URL filter: explicit rules first, then trust and distrust spread over the link graph.

Rules allow or block a host, with its subdomains, below a path.  Pages without a rule are
judged by their host.  Trust starts at hosts with allowed pages and follows links, as in
personalised PageRank.  Distrust starts at hosts with blocked pages and follows links
backwards, to the hosts that link to them.  Both are counted in pages, so a host is blocked if
its distrust less its trust exceeds a given share of its own pages.

Everything runs on host tables, which are far smaller than the pages.  Links between pages are
summed by pair of hosts before they are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

#: Host, path and verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Share of trust and distrust that moves along links in each step.
DAMPING = 0.85
#: Steps end when less than this share of all trust and distrust still moves.
TOLERANCE = 1e-4
MAX_STEPS = 60
#: Share of a host's pages that distrust must outweigh.
BLOCKED_SHARE = 0.5

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _host(column):
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a NULL url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": _host(F.regexp_extract(url, URL, 1)), "path": F.regexp_extract(url, URL, 2)})


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and number of links between different hosts."""
    found = F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), found.alias("target")).withColumn("target", _host("target"))
    return links.filter("source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and its fitting ``rules``, the longest first.  Hosts without any are left out."""
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    named = hosts.select("host", F.explode(endings).alias("ending"))
    fitting = named.join(rules.withColumnsRenamed({"host": "ending", "path": "below"}), "ending")
    rule = F.struct((-F.length("ending") - F.length("below")).alias("order"), F.concat("ending", "below").alias("rule"), "below", "verdict")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("rules"))


def spread(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """Spread ``trust`` along the links and ``distrust`` against them until both settle.

    What a host without links in a direction would pass on, it keeps.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("total"))
    back = links.groupBy("target").agg(F.sum("links").alias("total"))
    none, share = F.lit(0.0), F.col("links") / F.col("total")
    forward = links.join(out, "source").select("source", "target", share.alias("forward"), none.alias("backward"))
    backward = links.join(back, "target").select("target", "source", none, share)
    ends = hosts.join(out, hosts["host"] == out["source"], "left_anti").select("host", "host", F.lit(1.0), none)
    starts = hosts.join(back, hosts["host"] == back["target"], "left_anti").select("host", "host", none, F.lit(1.0))
    flows = stored(forward.unionAll(backward).unionAll(ends).unionAll(starts), "host-flows")
    state = hosts.select("host", "trust", "distrust")
    for _ in range(MAX_STEPS):
        moving = flows.join(state, flows["source"] == state["host"])
        arrived = moving.groupBy("target").agg(
            F.sum(F.col("trust") * F.col("forward")).alias("trust_in"),
            F.sum(F.col("distrust") * F.col("backward")).alias("distrust_in"),
        )
        joined = hosts.join(arrived, hosts["host"] == arrived["target"], "left").select(
            "host",
            *[((1 - DAMPING) * F.col(c) + DAMPING * F.coalesce(f"{c}_in", none)).alias(c) for c in ("trust", "distrust")],
        )
        old = state.select("host", F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust"))
        state = stored(joined.join(old, "host"), "host-trust")
        moved = F.abs(F.col("trust") - F.col("old_trust")) + F.abs(F.col("distrust") - F.col("old_distrust"))
        change, total = state.agg(F.sum(moved), F.sum(F.col("trust") + F.col("distrust"))).first()
        state = state.select("host", "trust", "distrust")
        if (change or 0.0) <= TOLERANCE * (total or 0.0):
            break
    return state


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of several rules that fit, the longest
    wins.  ``rule`` is NULL where the host's trust decided.  Pages without a host count as one
    host.  Repeated rows are pages of their own.
    """
    pages = split_url(pages.select("page_id", "url", "html"))
    paths = stored(pages.select("page_id", "host", "path"), "page-paths")
    fitting = stored(host_rules(paths.select("host").distinct(), rules), "host-rules")
    first = F.get(F.filter("rules", lambda rule: F.col("path").startswith(rule["below"])), F.lit(0))
    ruled = paths.join(fitting, "host", "left")
    ruled = ruled.select("page_id", "host", "path", first["rule"].alias("rule"), first["verdict"].alias("ruled"))
    links = stored(host_links(pages), "host-links")
    counts = ruled.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("ruled") == "allow").alias("trust"),
        F.count_if(F.col("ruled") == "block").alias("distrust"),
    )
    linked = links.select(F.col("target").alias("host"), F.lit(0).alias("pages"), F.lit(0).alias("trust"), F.lit(0).alias("distrust"))
    hosts = counts.unionByName(linked).groupBy("host").agg(*[F.sum(c).cast("double").alias(c) for c in ("pages", "trust", "distrust")])
    hosts = stored(hosts, "hosts")
    blocked = F.col("settled.distrust") - F.col("settled.trust") > BLOCKED_SHARE * F.col("pages")
    settled = spread(hosts, links).alias("settled").join(hosts.select("host", "pages"), "host")
    verdicts = stored(settled.select("host", F.when(blocked, "block").otherwise("allow").alias("by_host")), "host-verdicts")
    return ruled.join(verdicts, "host").select("page_id", "host", "path", "rule", F.coalesce("ruled", "by_host").alias("verdict"))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    rows = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(("host", "path", "verdict"), rule)]) for rule in rules])
    return spark.range(1).select(F.inline(rows))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page."""
    return judge_pages(read_table(spark, folder, "pages"), rule_table(spark))
