"""URL rules looked up in a cascade of Bloom filters.

A Bloom filter never misses a listed key but also accepts some others. The first level holds the
listed keys; the second holds the keys of the collection that the first accepts by mistake; the
third holds the listed keys that the second accepts, and so on until a level makes no mistake. All
keys that the collection can ask for are known, so the cascade answers exactly for each of them,
without a join, from a few bits for each listed key.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.common import packed, saved, table

#: (host, path start, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Verdict for URLs that no rule fits.
DEFAULT_VERDICT = "allow"
#: Bits of one level at most: the filters travel to the tasks inside the plan.
MAX_BITS = 1 << 27
HASHES = 4
BITS_PER_KEY = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def candidate_rules(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule text that could fit a URL, longest first: each domain above the host, joined
    with the path's start in each length that the rule list uses."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keys = F.flatten(F.transform(domains, lambda d: F.array(*[F.when(F.char_length(path) >= n, F.concat(d, F.substring(path, 1, n))) for n in path_lengths])))
    ranked = F.transform(F.filter(keys, lambda k: k.isNotNull()), lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key")))
    return F.when(host != "", F.transform(F.array_sort(F.array_distinct(ranked)), lambda x: x["key"])).otherwise(F.array().cast("array<string>"))


def bit_positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)]


def build_level(keys: DataFrame, level: int, n_keys: int) -> tuple[int, str]:
    """One filter over the column ``key``: its size in bits, and its 64-bit words as text."""
    bits = 64 * math.ceil(max(1, n_keys) * BITS_PER_KEY / 64)
    if bits > MAX_BITS:
        raise ValueError(f"a filter of {n_keys} keys needs {bits} bits; the most is {MAX_BITS}")
    at = keys.select(F.explode(F.array(*bit_positions(F.col("key"), level, bits))).alias("at"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits"))
    filled = {r["word"]: r["bits"] for r in words.collect()}
    return bits, ",".join(str(filled.get(i, 0)) for i in range(bits // 64))


def accepts(key: Column, level: int, built: tuple[int, str]) -> Column:
    """Whether a level may hold the key. The filter is a constant that is parsed once per plan."""
    bits, text = built
    held = F.split(F.lit(text), ",").cast("array<bigint>")
    tests = [F.getbit(F.get(held, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in bit_positions(key, level, bits)]
    return reduce(lambda a, b: a & b, tests)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[tuple[int, str]]:
    """Levels that tell the keys in ``listed`` from all others in ``universe``.

    Both have one column ``key`` and may repeat keys. Each level is built from what the level
    before wrongly accepts, so the sets shrink by the filters' error rate every time.
    """
    inside = saved(listed.filter("key is not null").distinct(), "url-filter")
    outside = universe.filter("key is not null")
    levels: list[tuple[int, str]] = []
    n = inside.count()
    while n:
        levels.append(build_level(inside, len(levels), n))
        wrong = outside.filter(accepts(F.col("key"), len(levels) - 1, levels[-1])).distinct()
        if len(levels) == 1:
            wrong = wrong.join(inside, "key", "left_anti")
        inside, outside = saved(wrong, "url-filter"), inside
        n = inside.count()
    return levels


def listed_in(key: Column, levels: list[tuple[int, str]]) -> Column:
    """Exact membership for keys of the universe: the first level that refuses a key decides."""
    out = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        out = F.when(~accepts(key, i, levels[i]), F.lit(i % 2 == 1)).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``row``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains if the path starts with the rule's path; the longest rule wins, and a rule listed
    with both verdicts blocks. URLs that are null or hold no ``://`` have an empty host and fit
    no rule.
    """
    lengths = sorted(r[0] for r in rules.select(F.char_length("path")).distinct().collect() if r[0] is not None)
    parsed = packed(pages, host=host_of(F.col(url)), path=path_of(F.col(url)))
    parsed = parsed.withColumn("candidates", candidate_rules(F.col("host"), F.col("path"), lengths))
    key = lambda verdict, rule: F.concat(verdict, F.lit(" "), rule)
    listed = rules.select(key(F.col("verdict"), F.concat("host", "path")).alias("key"))
    asked = parsed.select(F.explode("candidates").alias("rule")).distinct()
    universe = asked.select(F.explode(F.array(key(F.lit("block"), F.col("rule")), key(F.lit("allow"), F.col("rule")))).alias("key"))
    levels = build_cascade(listed, universe)
    blocks = lambda r: listed_in(key(F.lit("block"), r), levels)
    hit = F.get(F.filter("candidates", lambda r: blocks(r) | listed_in(key(F.lit("allow"), r), levels)), F.lit(0))
    out = parsed.withColumn("rule", hit)
    verdict = F.when(F.col("rule").isNull(), DEFAULT_VERDICT).when(blocks(F.col("rule")), "block").otherwise("allow")
    return out.withColumn("verdict", verdict).drop("candidates")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
