"""URL filtering by hand-written rules and by an empirical-Bayes reputation of hosts.

Labelled pages of a host count towards its bad rate.  The rate is shrunk to that of its registered
domain, the domain's to that of its suffix, and the suffix's to the overall rate.  Each level's
shrinkage comes from the data: it is the precision of the beta prior under which the children's
counts vary as much as they do.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.session import materialize

# Common public suffixes of two labels, under which anyone can register a domain.
LONG_SUFFIXES = tuple(
    f"{kind}.{country}"
    for country, kinds in {
        "ar": "com edu gob gov net org", "au": "asn com edu gov id net org", "br": "adv art blog com edu eng gov ind inf jus leg med mil net org tv",
        "cn": "ac com edu gov net org", "co": "com edu gov net org", "hk": "com edu gov idv net org", "id": "ac co go or sch web",
        "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net org res", "jp": "ac ad co ed go gr lg ne or",
        "ke": "ac co go ne or sc", "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov net org",
        "ng": "com edu gov net org", "nz": "ac co geek gen govt net org school", "pe": "com edu gob net org", "ph": "com edu gov net org",
        "pk": "com edu gov net org", "pl": "com edu gov net org", "pt": "com edu gov org", "sg": "com edu gov net org", "th": "ac co go in net or",
        "tr": "av bel com edu gen gov k12 net org web", "tw": "com edu gov idv net org", "ua": "com edu gov in kiev net org",
        "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub net org", "ve": "co com edu gob net org", "vn": "com edu gov net org",
        "za": "ac co edu gov net org web",
    }.items()
    for kind in kinds.split()
)
_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty when there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` that fits, or null.

    A rule fits its host and all subdomains when the page's path starts with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        same_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(same_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _parents(host: Column, long_suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and suffix.  ``long_suffixes`` lists suffixes of two labels, like ``co.uk``."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:\d*$|\.$", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - (n - 1)), F.lit(n)), ".")
    is_long = last(2).isin(list(long_suffixes)) if long_suffixes else F.lit(False)
    return F.when(is_long, last(3)).otherwise(last(2)), F.when(is_long, last(2)).otherwise(last(1))


def _precision(level: DataFrame, *parent: str) -> float:
    """Precision (a + b) of the beta prior that rows of ``level(n, bad)`` with the same parent share.

    It follows from the rows' intra-class correlation, estimated by analysis of variance inside each
    parent and pooled over all parents."""
    families = level.where("n > 0").groupBy(*parent).agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum("bad").alias("bad"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("spread"),
    )
    rate = (F.col("bad") + 0.5) / (F.col("n") + 1)
    chance = rate * (1 - rate)
    between, scale = families.agg(
        F.sum(F.col("spread") - F.col("bad") * F.col("bad") / F.col("n") - (F.col("k") - 1) * chance),
        F.sum(chance * (F.col("n") - F.col("squares") / F.col("n") - (F.col("k") - 1))),
    ).first()
    correlation = min(0.5, max(0.001, between / scale)) if scale else 0.5
    return 1 / correlation - 1


def host_reputation(hosts: DataFrame, z: float = 1.64, long_suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior of the bad rate of each row of ``hosts(host, n, bad)``.

    ``n`` labelled pages of the host are known, ``bad`` of them bad; a host without any gets its
    domain's rate.  Adds ``bad_rate`` and ``at_least``, the posterior's lower bound at ``z`` standard
    deviations.  Without any labelled page the rate is 0.5 with a wide spread.
    """
    domain, suffix = _parents(F.col("host"), long_suffixes)
    hosts = materialize(hosts.withColumns({"_domain": domain, "_suffix": suffix}))
    counts = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    domains, suffixes = hosts.groupBy("_suffix", "_domain").agg(*counts), hosts.groupBy("_suffix").agg(*counts)
    n, bad = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    overall = (bad + 0.5) / (n + 1)
    among_suffixes, among_domains = _precision(suffixes), _precision(domains, "_suffix")
    among_hosts = _precision(hosts, "_suffix", "_domain")

    def shrunk(prior: Column, precision: float) -> Column:
        return (F.col("bad") + prior * precision) / (F.col("n") + precision)

    suffixes = suffixes.select("_suffix", shrunk(F.lit(overall), among_suffixes).alias("_suffix_rate"))
    domains = domains.join(suffixes, "_suffix").select(
        "_suffix", "_domain", shrunk(F.col("_suffix_rate"), among_domains).alias("_domain_rate")
    )
    rate = shrunk(F.col("_domain_rate"), among_hosts)
    deviation = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + among_hosts + 1))
    return (
        hosts.join(domains, ["_suffix", "_domain"])
        .withColumn("bad_rate", rate)
        .withColumn("at_least", F.greatest(F.lit(0.0), F.col("bad_rate") - z * deviation))
        .drop("_suffix", "_domain", "_domain_rate")
    )


def filter_urls(
    pages: DataFrame, outcomes: DataFrame, allow: Sequence[str], block: Sequence[str], tolerance: float = 0.5,
    long_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Judge every row of ``pages(page_id, url)``.

    A page that a rule fits gets the rule's verdict.  Any other page is blocked when the bad rate of
    its host is above ``tolerance`` even at the lower bound of its posterior.  ``outcomes(url, bad)``
    are labelled pages, ``bad`` 0 or 1; rows with a null are ignored.  ``long_suffixes`` lists suffixes
    of two labels, like ``co.uk``, under which domains are registered.

    Returns ``page_id, host, path, rule, verdict, bad_rate``.  Null or malformed urls have the empty
    host, which has a reputation like any other; repeated rows are judged each.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = outcomes.where("url is not null and bad is not null").select(url_host(F.col("url")).alias("host"), "bad")
    seen = judged.select("host", F.lit(0).alias("n"), F.lit(0).alias("bad"))
    hosts = seen.unionByName(labelled.select("host", F.lit(1).alias("n"), F.col("bad").cast("int").alias("bad")))
    hosts = hosts.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    by_host = F.when(F.col("at_least") > tolerance, "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
    return (
        judged.withColumn("rule", rule)
        .join(host_reputation(hosts, long_suffixes=long_suffixes).drop("n", "bad"), "host")
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "bad_rate")
    )
