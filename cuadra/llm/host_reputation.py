"""URL filter: fixed rules first, then the reputation of the page's host."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.session import checkpoint

# Public suffixes of two labels under which names are registered; all other
# suffixes are taken to be one label.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp",
                      "or.jp", "co.kr", "com.br", "com.mx", "com.ar", "com.co", "com.pe", "com.tr", "com.cn",
                      "com.tw", "com.hk", "com.sg", "co.in", "co.za", "co.il"]


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def visible_text(html: Column) -> Column:
    """What a reader sees of a page, roughly: no tags, comments, scripts, styles or character references."""
    return F.regexp_replace(html, r"(?s)<!--.*?-->|<(script|style)\b.*?</\1>|<[^>]*>|&#?\w+;", " ")


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of ``name`` and ``verdict`` of the longest rule that fits, else null."""
    best = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def with_domain(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` of ``host``; a port doesn't count."""
    labels = F.split(F.regexp_replace("host", r":[0-9]*$", ""), r"\.")
    two = F.array_join(F.slice(F.reverse(labels), 1, 2), ".")
    reversed_suffixes = [".".join(reversed(s.split("."))) for s in TWO_LABEL_SUFFIXES]
    size = F.when(two.isin(reversed_suffixes), 2).otherwise(1)
    return (hosts.withColumn("suffix", F.array_join(F.reverse(F.slice(F.reverse(labels), F.lit(1), size)), "."))
            .withColumn("domain", F.array_join(F.reverse(F.slice(F.reverse(labels), F.lit(1), size + 1)), ".")))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """How likely pages of each host are bad, from labelled ``outcomes(host, bad)``.

    Returns ``host``, ``n``, ``n_bad``, the posterior mean ``bad_share`` and its
    standard deviation ``spread``. Each level is a beta-binomial whose prior
    has the mean of the level above it: hosts shrink towards their registered
    domain, domains towards their public suffix, suffixes towards all pages.
    How strongly is read from the data, from how much the level's shares vary.
    Outcomes with a null count for nothing. Pages are counted per host before
    any shuffle, so a host with very many of them is no burden.
    """
    hosts = checkpoint(with_domain(outcomes.dropna(subset=["host", "bad"]).groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("n_bad"))))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
    everything = suffixes.agg(F.coalesce(F.expr("(sum(n_bad) + 1) / (sum(n) + 2)"), F.lit(0.5))).first()[0]
    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(float(everything))))
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("bad_share").alias("prior")), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("suffix", "domain", F.col("bad_share").alias("prior")),
                               ["suffix", "domain"]))
    return hosts.select("host", "n", "n_bad", "bad_share", "spread")


def _shrunk(groups: DataFrame) -> DataFrame:
    """Posterior of each group's share under a beta prior with mean ``prior``."""
    # Method of moments: squared distance from the prior beyond what chance
    # gives groups of this size, relative to the largest variance possible.
    chance = F.col("prior") * (1 - F.col("prior"))
    beyond, possible = groups.agg(
        F.sum(F.col("n") * (F.pow(F.col("n_bad") / F.col("n") - F.col("prior"), 2) - chance / F.col("n"))),
        F.sum(F.col("n") * chance * (1 - 1 / F.col("n")))).first()
    alike = min(max((beyond or 0.0) / possible if possible else 0.0, 0.001), 0.5)
    strength = 1 / alike - 1
    total = F.col("n") + strength
    share = (F.col("n_bad") + strength * F.col("prior")) / total
    return (groups.withColumn("bad_share", share)
            .withColumn("spread", F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (total + 1))))


def judge_urls(pages: DataFrame, reputations: DataFrame, rules: list[UrlRule], url_col: str = "url",
               most_bad: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (its name, else null), ``bad_share`` and ``verdict``.

    Where no rule fits, a page is blocked if its host's share of bad pages is
    above ``most_bad`` even at the lower end of what its posterior allows, and
    allowed otherwise; unknown hosts are allowed.
    """
    parsed = pages.withColumn("host", host_of(F.col(url_col))).withColumn("path", path_of(F.col(url_col)))
    ruled = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = reputations.select(F.col("host").alias("_known"), F.col("bad_share").alias("_share"),
                               (F.col("bad_share") - deviations * F.col("spread")).alias("_least"))
    by_host = F.when(F.col("_least") > most_bad, "block").otherwise("allow")
    return (ruled.join(known, F.col("host") == F.col("_known"), "left")
            .withColumn("rule", F.col("_rule")["name"]).withColumn("bad_share", F.col("_share"))
            .withColumn("verdict", F.coalesce(F.col("_rule")["verdict"], by_host))
            .drop("_rule", "_known", "_share", "_least"))
