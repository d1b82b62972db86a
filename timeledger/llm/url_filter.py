"""URL filter: allow and block rules, and a Bloom filter cascade for long host lists.

A Bloom filter of the listed hosts also passes some others. But all hosts that will be
asked for are known: those of the corpus. So a second filter holds the corpus hosts that the
first one passes wrongly, a third the listed hosts that the second one passes wrongly,
and so on until none is left. A host belongs to the list if the first filter that does
not pass it is an even one. That is exact for every host of the corpus, and looking a
host up is an expression over its own row: no join, no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from timeledger.llm.expressions import free_name, let
from timeledger.llm.tables import read_table
from timeledger.operators.distribute import shared_root

HASHES = 8  # per key; with 12 bits per key one key in 300 passes wrongly
BITS_PER_KEY = 12
BITS_PER_BYTE = 7  # so that every byte is a character and can be read as a number
MAX_KEYS = 2_000_000  # listed keys that may travel with the query, about 3.5 MB

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Verdict for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: Example rules of a web crawl.
RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
#: Site names on the example block list, at any level of a host name.
BLOCKED_NAMES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


class Filter(NamedTuple):
    """One Bloom filter: its bits, seven to a byte."""

    bits: bytes
    size: int


def positions(key: Column, level: int, size: int) -> list[Column]:
    """The bits of a key in the filter of a level, by double hashing."""
    first, step = F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)
    return [F.pmod(F.shiftright(first, 2) + F.shiftright(step, 6) * k, F.lit(size)) for k in range(HASHES)]


def build_filter(keys: DataFrame, count: int, level: int) -> Filter:
    """The filter of a table's ``key`` column. Only its bytes reach the driver, at most MAX_KEYS * 12 / 7."""
    size = max(64, math.ceil(count * BITS_PER_KEY))
    bit = F.explode(F.array(*positions(F.col("key"), level, size))).alias("bit")
    set_bits = (keys.select(bit).groupBy(F.floor(F.col("bit") / BITS_PER_BYTE).alias("at"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod("bit", F.lit(BITS_PER_BYTE)).cast("int"))).alias("value")))
    bits = bytearray(size // BITS_PER_BYTE + 1)
    for at, value in set_bits.collect():
        bits[at] = value
    return Filter(bytes(bits), size)


def passes(key: Column, bloom: Filter, level: int) -> Column:
    """Whether the filter has all bits of the key."""
    def has_all(bits: Column) -> Column:
        found = F.lit(True)
        for position in positions(key, level, bloom.size):
            byte = F.substr(bits, (F.floor(position / BITS_PER_BYTE) + 1).cast("int"), F.lit(1))
            found = found & (F.getbit(F.ascii(byte.cast("string")), F.pmod(position, F.lit(BITS_PER_BYTE)).cast("int")) == 1)
        return found

    return let(F.lit(bloom.bits), has_all)  # the filter stands in the plan once


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter] | None:
    """Filters that tell the listed keys from all others of the universe; None for more than MAX_KEYS.

    Both tables have one column ``key``; nulls and repeated keys do no harm.
    """
    shared_root(universe.sparkSession)
    listed = listed.where("key is not null").distinct().join(universe.where("key is not null").distinct(), "key", "left_semi").checkpoint()
    others = universe.where("key is not null").distinct().join(listed, "key", "left_anti").checkpoint()
    cascade, inside, outside = [], listed, others
    while count := inside.count():
        if count > MAX_KEYS:
            return None
        level = len(cascade)
        cascade.append(build_filter(inside, count, level))
        # The next filter holds what this one passes wrongly, and has to tell it from what this one holds.
        inside, outside = outside.where(passes(F.col("key"), cascade[-1], level)).checkpoint(), inside
    return cascade


def in_cascade(key: Column, cascade: Sequence[Filter]) -> Column:
    """Whether a key of the universe is listed."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        answer = F.when(~passes(key, cascade[level], level), F.lit(level % 2 == 1)).otherwise(answer)
    return F.coalesce(answer, F.lit(False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` and for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, blocked_hosts: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to rows with a column ``url``.

    The longest rule that fits decides; without one, a host in ``blocked_hosts`` (column ``key``) is blocked.
    Columns of these names are replaced. A block list of more than MAX_KEYS hosts of the corpus is too
    large to travel with the query and is joined instead, with the same result.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    joined = free_name("listed_host", parsed.columns)
    cascade = build_cascade(blocked_hosts, parsed.select(F.col("host").alias("key")))
    if cascade is None:
        listed = blocked_hosts.where("key is not null").select(F.col("key").alias(joined)).distinct()
        parsed = parsed.join(listed, F.col("host") == F.col(joined), "left")
        blocked = F.col(joined).isNotNull()
    else:
        blocked = in_cascade(F.col("host"), cascade)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(rule["verdict"], F.when(blocked, "block").otherwise("allow"))
    return parsed.withColumns({"rule": rule["rule"], "verdict": verdict}).drop(joined)


def hosts_with_names(pages: DataFrame, names: Sequence[str]) -> DataFrame:
    """The hosts of the pages that have one of the names between their dots."""
    hosts = pages.select(host_and_path(F.col("url"))[0].alias("key")).distinct()
    return hosts.where(F.arrays_overlap(F.split("key", r"\."), F.array(*map(F.lit, names))))


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = read_table(spark, folder, "pages", "page_id", "url")
    return filter_urls(pages, hosts_with_names(pages, BLOCKED_NAMES)).select("page_id", "host", "path", "rule", "verdict")
