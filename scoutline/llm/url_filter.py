"""Block and allow lists for page addresses, tested through a cascade of Bloom filters.

A Bloom filter of the listed keys also accepts a few keys that are not listed. The cascade
removes them exactly for one corpus: its second level encodes those false positives, found
by testing every key of the corpus; its third the listed keys that the second level accepts
wrongly, and so on until a level accepts nothing wrongly. A key is listed if the first level
that rejects it has an even number (counting from one), or if it passes an odd number of
levels in all. The filters are small enough to be literals in the plan, so pages are judged
in one pass, with no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.common import lower_ascii, read
from scoutline.sources.storage import written

#: Default rules: (host, path prefix, verdict). A rule covers its host and all subdomains.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Listed keys for one cascade, about; longer lists are split by hash into several.
CASCADE_KEYS = 1_000_000


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``words`` of 64 bits, tested at ``hashes`` positions with its own seed."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def accepts(self, key: Column) -> Column:
        bits = F.array(*[F.lit(w) for w in self.words]) if len(self.words) < 64 else F.expr(
            f"from_json('{list(self.words)}', 'array<bigint>')"
        )
        tests = [
            F.getbit(F.element_at(bits, (F.shiftright(at, 6) + 1).cast("int")), (at % 64).cast("int")) == 1
            for at in _positions(key, len(self.words) * 64, self.hashes, self.seed)
        ]
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out


def _positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 100 + i)), F.lit(bits)) for i in range(hashes)]


def build_level(keys: DataFrame, n_keys: int, rate: float, seed: int) -> Level:
    """A Bloom filter of the ``key`` column with the false-positive ``rate``."""
    bits = max(64, -(-math.ceil(n_keys * -math.log(rate) / math.log(2) ** 2) // 64) * 64)
    hashes = max(1, round(bits / n_keys * math.log(2))) if n_keys else 1
    hashes = min(hashes, max(1, math.ceil(-math.log2(rate))))
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, hashes, seed))).alias("at"))
    rows = at.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 AS int))")).alias("bits")
    ).collect()  # at most bits / 64 rows
    filled = {r["word"]: r["bits"] for r in rows}
    return Level(tuple(filled.get(i, 0) for i in range(bits // 64)), hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that decide membership in ``listed`` exactly for every key of ``universe``.

    Both have one column ``key`` of distinct strings. The first level's rate is the ratio of
    listed to other keys, so about as many false positives as listed keys remain for the
    second; later levels halve what is left.
    """
    others = written(universe.join(listed, "key", "left_anti"), "unlisted-keys")
    n_in, n_out = listed.count(), others.count()
    levels: list[Level] = []
    inside, outside, rate = listed, others, min(0.5, n_in / max(1, n_out))
    while n_in:
        levels.append(build_level(inside, n_in, rate, len(levels) + 1))
        wrong = written(outside.filter(levels[-1].accepts(F.col("key"))), "false-positives")
        inside, outside, n_in, n_out, rate = wrong, inside, wrong.count(), n_in, 0.5
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """True if ``key`` was listed when ``levels`` were built, for keys of their universe."""
    out = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        out = F.when(levels[i].accepts(key), out).otherwise(F.lit(i % 2 == 1))
    return out


def _group(key: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(0)), F.lit(groups))


def build_cascades(listed: DataFrame, universe: DataFrame) -> list[list[Level]]:
    """Cascades that together decide membership in ``listed``, each for the keys of one hash group."""
    groups = 1 + listed.count() // CASCADE_KEYS
    mine = lambda keys, g: keys.filter(_group(F.col("key"), groups) == g) if groups > 1 else keys
    return [build_cascade(mine(listed, g), mine(universe, g)) for g in range(groups)]


def is_in_lists(key: Column, cascades: list[list[Level]]) -> Column:
    """True if ``key`` was listed when ``cascades`` were built, for keys of their universe."""
    out = is_listed(key, cascades[0])
    for g, levels in enumerate(cascades[1:], 1):
        out = F.when(_group(key, len(cascades)) == g, is_listed(key, levels)).otherwise(out)
    return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both '' for NULL or without '://'."""
    host = lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1))
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def candidate_rules(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could cover an address, longest first, as host + path-prefix strings.

    These are the host and its parent domains, each with the path's prefixes of the lengths
    that occur among the rules.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]), lambda p: p.isNotNull()
    )
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    return F.array_sort(F.array_distinct(pairs), lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule that covers each page's address, and its verdict.

    The longest rule (host and path together) wins; an address that no rule covers gets
    ``default``. Returns ``page_id, host, path, rule, verdict`` for every row, repeated ones
    too; a NULL address has an empty host and path and no rule.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    lengths = sorted({len(p) for _, p, _ in rules})
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "candidates", candidate_rules(F.col("host"), F.col("path"), lengths)
    )
    universe = parts.select(F.explode("candidates").alias("key")).distinct()
    cascades = {}
    for verdict in ("block", "allow"):
        keys = [(h + p,) for h, p, v in rules if v == verdict]
        cascades[verdict] = build_cascades(spark.createDataFrame(keys, "key string").distinct(), universe)
    blocked = lambda key: is_in_lists(key, cascades["block"])
    allowed = lambda key: is_in_lists(key, cascades["allow"])
    rule = F.get(F.filter("candidates", lambda k: blocked(k) | allowed(k)), F.lit(0))
    return parts.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNull(), default).when(blocked(F.col("rule")), "block").otherwise("allow").alias("verdict"),
    )


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Judge the address of every page of ``pages`` by the default rules."""
    return judge_urls(read(spark, base, "pages"))
