"""URL filtering: host and path rules first, then a block list of hosts in a Bloom filter cascade.

The first filter of the cascade encodes the listed hosts, the second the hosts of the corpus
that the first one wrongly reports, the third the listed hosts that the second one wrongly
reports, and so on until a filter makes no mistake. Over the hosts it was built for, all of
the corpus, the cascade is exact, and a page is judged from its own row without a join.

The hosts are dealt by hash into as many cascades as it takes for each to stay small. The
pages of each are judged in a pass of their own, so no task ever holds more than one cascade.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.bits import WORD, bit_set, has_bit
from salesdeck.llm.common import stored

BITS_PER_KEY = 12
HASHES = 6
# Expected size of one cascade, which goes to every task that judges pages by it.
CASCADE_BYTES = 8 << 20
# Parts of host names that stand for adult, gambling, drug-selling, spam and advertising sites.
BLOCKED_WORDS = "adult porn sex xxx casino poker bet bets betting pills pharma viagra spam ads adserver track tracker".split()


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower()), F.regexp_extract(text, pattern, 2)


def compile_rules(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def cascades_needed(n_listed: int, n_others: int) -> int:
    """How many cascades keep each at about ``CASCADE_BYTES``, counting the errors that further levels encode."""
    errors = (1 - math.exp(-HASHES / BITS_PER_KEY)) ** HASHES
    encoded = (n_listed + errors * n_others) / (1 - errors)
    return max(1, math.ceil(encoded * BITS_PER_KEY / 8 / CASCADE_BYTES))


class BloomCascade:
    """Exact membership of the hosts ``keys`` (key: string, unique; listed: boolean)."""

    def __init__(self, keys: DataFrame):
        self.filters: list[tuple[DataFrame, int]] = []
        inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
        size = inside.count()
        while size:
            n_words = -(-size * BITS_PER_KEY // WORD)
            level = len(self.filters)
            places = inside.select(F.explode(F.array(*self._places(F.col("key"), level, n_words))).alias("place"))
            self.filters.append((stored(bit_set(places, n_words), "url-filter"), n_words))
            wrong = stored(outside.where(self._reports(F.col("key"), level)), "url-filter-errors")
            inside, outside, size = wrong, inside, wrong.count()

    @staticmethod
    def _places(key: Column, level: int, n_words: int) -> list[Column]:
        first, second = F.xxhash64(F.lit(2 * level), key), F.xxhash64(F.lit(2 * level + 1), key)
        return [F.pmod(F.xxhash64(first, second, F.lit(i)), F.lit(n_words * WORD)) for i in range(HASHES)]

    def _reports(self, key: Column, level: int) -> Column:
        table, n_words = self.filters[level]
        bits, reported = table.select("bits").scalar(), F.lit(True)
        for place in self._places(key, level, n_words):
            reported = reported & has_bit(bits, place)
        return reported

    def contains(self, key: Column) -> Column:
        """Whether ``key``, one of the keys that the cascade was built for, is listed."""
        # A key that every filter reports belongs to what the last one encodes.
        listed = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            listed = F.when(~self._reports(key, level), F.lit(level % 2 == 1)).otherwise(listed)
        return listed


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest
    wins. Pages that no rule fits are blocked when their host is in ``listed`` (host: string)
    and allowed otherwise. Repeated pages are judged each; null hosts in the list are ignored.
    An empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    keys = stored(
        parts.select(F.col("host").alias("key"), F.lit(False).alias("listed"))
        .unionByName(listed.where("host is not null").select(F.col("host").alias("key"), F.lit(True).alias("listed")))
        .groupBy("key").agg(F.max("listed").alias("listed")),
        "url-keys",
    )
    size = keys.agg(F.count_if("listed").alias("listed"), F.count_if(~F.col("listed")).alias("others")).first()
    n = cascades_needed(size["listed"], size["others"])
    passes = []
    for i in range(n):
        dealt = lambda host, i=i: F.pmod(F.xxhash64(F.lit("cascade"), host), F.lit(n)) == i
        cascade = BloomCascade(keys.where(dealt("key")) if n > 1 else keys)
        mine = parts.where(dealt("host")) if n > 1 else parts
        passes.append(mine.withColumn("listed", cascade.contains(F.col("host"))))
    judged = reduce(DataFrame.unionByName, passes)
    chosen = compile_rules(rules, F.col("host"), F.col("path"))
    judged = judged.withColumn("chosen", chosen)
    verdict = F.coalesce("chosen.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("chosen.rule").alias("rule"), verdict.alias("verdict"))


def hosts_with_words(pages: DataFrame, words: list[str] = BLOCKED_WORDS, url_col: str = "url") -> DataFrame:
    """(host): hosts of ``pages`` of whose name a part between dots and hyphens is one of ``words``."""
    host, _ = url_parts(F.col(url_col))
    return pages.select(host.alias("host")).distinct().where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))
