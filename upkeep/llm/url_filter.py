"""URL verdicts from rules and from trust that spreads over the link graph.

Two walks run over the same graph.  Personalised PageRank carries trust along
links from the hosts whose pages the rules allow; distrust starts at the hosts
whose pages the rules block and runs against the links, since a host that links to
bad hosts is suspect.  Each seed weighs as much as the share of its pages that the
rules allow or block.  Both walks carry the same total, and a host is blocked when
its distrust outweighs its trust by ``MARGIN``.

Links to other hosts are edges between hosts.  A site-relative link leads to its
path as a node of its own, from which the walk returns to all hosts that link to
the same path: sites built from one template are neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.sources.scratch import Scratch

STEPS_PER_JOB = 4
TOLERANCE = 1e-4
DAMPING = 0.85
MARGIN = 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: str | Column) -> Column:
    """The lower-cased host after the first ``://``; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """The path after the host, without query and fragment; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (``host/path``, ``allow`` or ``block``) in the form that :func:`judge_urls` takes."""
    rows = [(r[: r.index("/")], r[r.index("/") :], v) for r, v in rules]
    return spark.createDataFrame(rows, "rule_host string, rule_path string, rule_verdict string")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: the rules for each host or a parent domain, longest first."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = hosts.select("host", F.explode(parents).alias("rule_host")).join(rules, "rule_host")
    rule = F.concat("rule_host", "rule_path")
    entry = F.struct(F.length(rule).alias("size"), rule.alias("rule"), F.col("rule_path").alias("path"), F.col("rule_verdict").alias("verdict"))
    return fitting.groupBy("host").agg(F.sort_array(F.collect_set(entry), asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """``a, b, n``: links from hosts to hosts and shared paths, and from those paths back to the hosts."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(HREF), 1)).alias("href"))
    full = F.when(F.col("href").startswith("//"), F.concat(F.lit("http:"), "href")).otherwise(F.col("href"))
    target = F.when(full.contains("://"), url_host(full)).when(F.col("href").startswith("/"), F.regexp_extract("href", r"^[^?#]*", 0))
    links = links.select(F.col("host").alias("a"), target.alias("b")).where("b IS NOT NULL AND b != '' AND a != b")
    links = links.groupBy("a", "b").agg(F.count("*").cast("double").alias("n"))
    return links.union(links.where(F.col("b").startswith("/")).select("b", "a", "n"))


def spread(links: DataFrame, seeds: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, trust, distrust`` spread from the seeds' shares of either.

    The walks end when they reach no further node and ``STEPS_PER_JOB`` steps
    change all values together by less than ``TOLERANCE``.
    """
    leaving = links.groupBy("a").agg(F.sum("n").alias("leaving"))
    entering = links.groupBy("b").agg(F.sum("n").alias("entering"))
    shares = links.join(leaving, "a").join(entering, "b")
    none = F.lit(0.0)
    along = shares.select(F.col("a").alias("node"), F.col("b").alias("to"), (F.col("n") / F.col("leaving")).alias("good"), none.alias("bad"))
    against = shares.select(F.col("b").alias("node"), F.col("a").alias("to"), none.alias("good"), (F.col("n") / F.col("entering")).alias("bad"))
    edges = along.union(against).groupBy("node", "to").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    edges, start = scratch.save(edges, "edges"), scratch.save(seeds, "seeds")
    again = start.select("node", ((1 - DAMPING) * F.col("trust")).alias("trust"), ((1 - DAMPING) * F.col("distrust")).alias("distrust"))
    # From this start trust and distrust only grow, so the growth of their sum is the summed change.
    state, saved, before = again, None, None
    while True:
        for _ in range(STEPS_PER_JOB):
            moved = edges.join(state, "node").select(
                F.col("to").alias("node"), (DAMPING * F.col("trust") * F.col("good")).alias("trust"), (DAMPING * F.col("distrust") * F.col("bad")).alias("distrust")
            )
            state = moved.union(again).groupBy("node").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        state = scratch.save(state, "state")
        now = state.agg(F.count_if(F.col("trust") > 0), F.count_if(F.col("distrust") > 0), F.coalesce(F.sum(F.col("trust") + F.col("distrust")), F.lit(0.0))).first()
        if saved is not None:
            scratch.drop(saved)
        if before and now[:2] == before[:2] and now[2] - before[2] < TOLERANCE:
            return state
        saved, before = state, now


def fitting_rule() -> Column:
    """The first of a host's ``rules`` whose path starts the url's ``path``; null without one."""
    return F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), 0)


def rule_seeds(pages: DataFrame, hosts: DataFrame, fitting: DataFrame) -> DataFrame:
    """``node, trust, distrust``: each host's share of pages that the rules allow and block, scaled to 1 over all hosts.

    A host without pages counts as one page at its root.
    """
    roots = hosts.join(pages.select("host"), "host", "left_anti").select("host", F.lit("/").alias("path"))
    judged = pages.select("host", "path").union(roots).join(fitting, "host").withColumn("_verdict", fitting_rule()["verdict"])
    share = {name: F.avg(F.coalesce(F.col("_verdict") == verdict, F.lit(False)).cast("double")) for name, verdict in (("t", "allow"), ("d", "block"))}
    shares = judged.groupBy(F.col("host").alias("node")).agg(share["t"].alias("t"), share["d"].alias("d"))
    total = shares.agg(F.sum("t"), F.sum("d")).first()
    return shares.select("node", (F.col("t") / (total[0] or 1.0)).alias("trust"), (F.col("d") / (total[1] or 1.0)).alias("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    The longest rule whose host is the url's host or a parent domain and whose
    path starts the url's path decides; ties go to the greater rule text.  Other
    urls get their host's verdict from the link graph, which starts from the
    pages that the rules judge; hosts that are only linked to and have no page
    count too.  Null urls and urls without ``://`` have an empty host, which no
    rule fits and nothing links to: they pass unless their links lead to bad
    hosts.  Null pages have no links.  Every row of ``pages`` gives one row.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    pages = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), "html")
    links = scratch.save(host_links(pages.select("host", "html")), "links")
    linked = links.where("NOT startswith(b, '/')").select(F.col("b").alias("host"))
    hosts = scratch.save(pages.select("host").union(linked).distinct(), "hosts")
    fitting = scratch.save(host_rules(hosts, rules), "rules")
    state = spread(links, scratch.save(rule_seeds(pages, hosts, fitting), "shares"), scratch)

    known = hosts.join(fitting, "host", "left").join(state.withColumnRenamed("node", "host"), "host", "left")
    known = scratch.save(known.na.fill(0.0, ["trust", "distrust"]), "verdicts")
    found = pages.select("page_id", "host", "path").join(known, "host", "left").withColumn("_rule", fitting_rule())
    by_graph = F.when(F.col("distrust") > MARGIN * F.col("trust"), "block").otherwise("allow")
    return found.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_graph).alias("verdict"), "trust", "distrust"
    )
