"""URL filter: explicit rules first, then what is known of a page's host.

A rule names a host and a path; it holds for the host's subdomains too, and the
longest one wins. Where no rule fits, the host decides, by what its pages turned out to
hold; a rule against one path says nothing about the rest of a host. Its share of bad pages is
shrunk: labelled pages of a suffix, a registered domain and a host are counted, and
each level's rate is drawn towards the level above it as strongly as the rates of
that level agree with each other (a beta-binomial prior by moments). A page is
blocked when even the lower bound of its host's bad share is high. All of it is
column expressions.

A null address, or one without ``://``, has an empty host and path; no rule fits it
and nothing is held against it. Repeated pages count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.native import bind, lower_ascii
from strata.llm.quality_rules import SPACE, repeated_words
from strata.workspace import materialize


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for pages below ``place``, a host and the beginning of a path."""

    verdict: str
    place: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return self.place[len(self.host):]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    known = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.substring(url, F.locate("://", url) + 3, F.length(url))
    part = lambda group: F.when(known, F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group)).otherwise("")
    return lower_ascii(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The place of the longest rule that fits, or null. The rules become part of the expression."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.place)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.place)).otherwise(found)
    return found


def _shrunk(counts: DataFrame, parent: str, low: float = 1.0, high: float = 1000.0) -> tuple[Column, Column]:
    """Prior mean (the parent's rate) and strength, the latter by the moments of the level's own rates."""
    rate = F.col("bad") / F.col("labelled")
    moments = counts.where("labelled > 1").agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).first()
    mean, variance = moments["mean"] or 0.0, moments["variance"] or 0.0
    strength = mean * (1 - mean) / variance - 1 if variance else high
    return F.col(parent), F.lit(min(max(strength, low), high))


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return F.regexp_replace(html, hidden, " ")


def thin_page(html: Column) -> Column:
    """True for a page with too little or too repetitive text to be of use; null without any page."""
    words = F.filter(F.split(visible_text(html), SPACE), lambda word: word != "")
    return F.when(html.isNotNull(), bind(words, lambda words: F.coalesce(
        (F.size(words) < 50) | (100 * repeated_words(words) > 50 * F.size(words)), F.lit(True)
    )))


def host_suffix(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The longest of ``suffixes`` that a host ends in (such as ``co.uk``), else its last name."""
    found = F.substring_index(host, ".", -1)
    for suffix in sorted(suffixes, key=len):
        found = F.when(host.endswith(f".{suffix}"), F.lit(suffix)).otherwise(found)
    return found


def host_reputation(pages: DataFrame, bad: str = "bad", suffixes: Sequence[str] = ()) -> DataFrame:
    """Per ``host``: labelled pages, and mean and lower bound of the share of bad ones.

    ``pages`` has a ``host`` and a boolean ``bad`` that is null where a page has no label.
    The registered domain is the suffix (see ``host_suffix``) and the name before it.
    """
    count = lambda df, *by: df.groupBy(*by).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    flags = pages.select("host", F.col(bad).isNotNull().cast("bigint").alias("labelled"),
                         F.coalesce(F.col(bad).cast("bigint"), F.lit(0)).alias("bad"))
    suffix = host_suffix(F.col("host"), suffixes)
    names = F.size(F.split(suffix, r"\.")) + 1
    # Kept, as each level's rates are needed before the next: the pages are judged once.
    hosts = materialize(count(flags, "host")).withColumns({
        "domain": F.array_join(F.reverse(F.slice(F.reverse(F.split("host", r"\.")), F.lit(1), names)), "."), "suffix": suffix,
    })
    domains = count(hosts, "domain", "suffix")
    suffixes = count(domains, "suffix")
    overall = suffixes.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    rate = (overall["bad"] or 0) / max(overall["labelled"] or 0, 1)

    def level(counts: DataFrame, parent: str) -> Column:
        mean, strength = _shrunk(counts, parent)
        return (F.col("bad") + strength * mean) / (F.col("labelled") + strength)

    suffixes = suffixes.withColumn("all_rate", F.lit(rate))
    suffix_rates = suffixes.select("suffix", level(suffixes, "all_rate").alias("suffix_rate"))
    domain_rates = domains.join(suffix_rates, "suffix").select("domain", level(domains, "suffix_rate").alias("domain_rate"))
    mean, strength = _shrunk(hosts, "domain_rate")
    alpha, weight = F.col("bad") + strength * mean, F.col("labelled") + strength
    share = alpha / weight
    deviation = F.sqrt(share * (1 - share) / (weight + 1))
    return hosts.join(domain_rates, "domain").select(
        "host", "labelled", share.alias("bad_share"), F.greatest(share - 1.64 * deviation, F.lit(0.0)).alias("bad_at_least")
    )


def judge_pages(pages: DataFrame, rules: list[UrlRule], bad: Column | None = None, most_bad: float = 0.5,
                suffixes: Sequence[str] = ()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_at_least`` for every page.

    ``bad`` tells how a page turned out (null: unknown). Pages without a rule are blocked
    where at least ``most_bad`` of their host's pages are surely bad.
    """
    host, path = split_url(F.col("url"))
    outcome = F.lit(None).cast("boolean") if bad is None else bad
    split = pages.select("page_id", host.alias("host"), path.alias("path"), outcome.alias("bad"))
    known = host_reputation(split, suffixes=suffixes)
    ruled = split.drop("bad").withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([rule.place for rule in rules if rule.verdict == "block"])
    surely_bad = (F.col("host") != "") & (F.col("bad_at_least") > most_bad)
    return ruled.join(known.select("host", "bad_at_least"), "host", "left").select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce(blocked, surely_bad), "block").otherwise("allow").alias("verdict"), "bad_at_least",
    )
