"""URL verdicts from rules, and from trust and distrust that spread over links between hosts.

Hosts whose pages the rules allow are trusted, hosts whose pages they block are not.
Trust follows links, as in a personalised PageRank that restarts at the trusted hosts:
what they link to is likely good. Distrust follows links backwards: who links to
blocked hosts is suspect. It is passed on by the share of a host's links that lead there,
so neither many links nor many hosts with the same link change what a link means. Pages
without a rule of their own get their host's verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.sizing import broadcast_if_small
from aerolake.sources.storage import cut_lineage
from aerolake.sources.tables import read_table

#: ``host/path`` with its verdict. A rule holds for the host, its subdomains, and all paths that begin as it does.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
#: Share of a score that a host hands on over its links; the rest comes from the rules.
DAMPING = 0.85
ROUNDS = 12
#: Distrust, from 0 to 1, from which a host without trust is blocked, and what full trust adds to that.
THRESHOLD, TRUST_BONUS = 0.4, 0.4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\b(?:href|src|action)\s{0,3}=\s{0,3}["']?(?:https?:)?//([^/?#"'\s>]{1,255})"""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that holds for a page, null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target``: distinct links between different hosts, for pages with ``host`` and ``html``.

    Besides the links in the pages, a subdomain and its parent host link to each other:
    they share an owner.
    """
    written = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target")).select(
        F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target")
    )
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = hosts.select("host", parent.alias("parent")).join(hosts.select(F.col("host").alias("parent")), "parent")
    own = family.select(F.explode(F.array(F.struct(F.col("host").alias("source"), F.col("parent").alias("target")),
                                          F.struct(F.col("parent").alias("source"), F.col("host").alias("target")))).alias("l"))
    return written.union(own.select("l.source", "l.target")).where("source != target and source != '' and target != ''").distinct()


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``host, trust, distrust`` for every host in ``links`` or ``seeds``.

    ``seeds`` gives each host's own ``trusted`` and ``blocked`` share, 0 to 1. In each
    round a host hands its trust in equal parts to the hosts it links to, and its distrust
    to the hosts that link to it, to each by the share of that host's links. What arrives
    counts for the part of a host that is not blocked itself, so distrust stays between
    0 and 1.
    """
    out_links = links.groupBy(F.col("source").alias("host")).agg((1 / F.count(F.lit(1))).alias("part"))
    counted = links.join(out_links, F.col("source") == F.col("host"))
    none = F.lit(0.0)
    forward = counted.select(
        F.col("source").alias("giver"), F.col("target").alias("taker"), F.col("part").alias("trust_part"), none.alias("distrust_part")
    )
    backward = counted.select(F.col("target"), F.col("source"), none, "part")
    flows = cut_lineage(forward.union(backward))
    linked = links.select(F.explode(F.array("source", "target")).alias("host"), none.alias("trusted"), none.alias("blocked"))
    own = cut_lineage(
        seeds.select("host", "trusted", "blocked")
        .union(linked)
        .groupBy("host")
        .agg(((1 - DAMPING) * F.max("trusted")).alias("trust"), F.max("blocked").alias("blocked"))
    )
    scores = own.withColumnRenamed("blocked", "distrust")
    for number in range(1, rounds + 1):
        handed = (
            flows.join(scores, F.col("giver") == F.col("host"))
            .groupBy(F.col("taker").alias("host"))
            .agg(
                (DAMPING * F.sum(F.col("trust") * F.col("trust_part"))).alias("trust"),
                none.alias("blocked"),
                (DAMPING * F.sum(F.col("distrust") * F.col("distrust_part"))).alias("arrived"),
            )
        )
        scores = own.withColumn("arrived", none).union(handed).groupBy("host").agg(
            F.sum("trust").alias("trust"),
            (F.max("blocked") + (1 - F.max("blocked")) * F.sum("arrived")).alias("distrust"),
        )
        if number % 4 == 0 or number == rounds:
            scores = cut_lineage(scores)
    return scores


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages`` (``page_id, url, html``).

    The verdict, allow or block, is that of the longest rule that holds for the page. If
    none does, it is block where the host's distrust reaches a threshold that rises with its
    trust, else allow. A null url, or one without ``://``, has neither host nor path and is
    allowed. Repeated rows are judged alike; an empty table gives no rows.
    """
    rules = RULES if rules is None else rules
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    known = (
        pages.select("page_id", host.alias("host"), path.alias("path"), "html")
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("ruled", verdicts[F.col("rule")])
    )
    seeds = known.where("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("trusted"),
        F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("blocked"),
    )
    scores = spread_trust(cut_lineage(host_links(known)), seeds)
    trusted = F.least(F.col("trust") / (1 - DAMPING), F.lit(1.0))
    distrusted = F.coalesce(F.col("distrust") >= THRESHOLD + TRUST_BONUS * trusted, F.lit(False))
    return known.join(broadcast_if_small(scores), "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(distrusted, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, root, "pages"))
