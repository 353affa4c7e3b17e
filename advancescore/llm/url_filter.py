"""URL filters: path rules and a list of blocked keys, both held in Bloom filter cascades.

A Bloom filter alone lets some unlisted keys through.  The cascade knows all
keys that the corpus has: its second level holds the unlisted keys that pass
the first one, the third the listed keys that pass the second, and so on
until no error is left.  Membership is then exact for the whole corpus and is
decided by an expression on each row, without a join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advancescore.llm.literals import literal_table
from advancescore.session import staged

ALLOW, BLOCK = "allow", "block"
#: Listed keys of one cascade.  Its filters, about two bytes a key, pass through Spark's driver into the query;
#: longer lists are dealt to several cascades that are asked one after another.
CASCADE_KEYS = 1_000_000


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its 64-bit words as a constant array, its size in bits and its number of hashes."""

    words: Column
    bits: int
    hashes: int
    number: int


def _positions(key: Column, bits: int, hashes: int, number: int) -> Column:
    """The key's bits in a level, from the two halves of one hash that is the level's own."""
    h = F.xxhash64(F.lit(number), key)
    low, high = h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32).bitwiseOR(F.lit(1))
    return F.array(*[F.pmod(low + k * high, F.lit(bits)) for k in range(hashes)])


def bloom_level(keys: DataFrame, n_keys: int, false_share: float, number: int) -> Level:
    """A filter of the column ``key`` that lets about ``false_share`` of other keys through.

    Its words are set in parallel and become a constant of the query: about
    1.44 bits per key and halving of the false share, so the list bounds them.
    """
    hashes = max(1, round(-math.log2(false_share)))
    bits = 64 * math.ceil(n_keys * hashes / math.log(2) / 64)
    places = keys.select(F.explode(_positions(F.col("key"), bits, hashes, number)).alias("bit"))
    found = places.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("mask"))
    words = [0] * (bits // 64)
    for row in found.collect():
        words[row["word"]] = row["mask"]
    return Level(F.from_json(F.lit(json.dumps(words)), "array<bigint>"), bits, hashes, number)


def passes(level: Level, key: Column) -> Column:
    def is_set(bit: Column) -> Column:
        return F.getbit(F.get(level.words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1

    return F.forall(_positions(key, level.bits, level.hashes, level.number), is_set)


def cascade(universe: DataFrame, listed: DataFrame) -> list[Level]:
    """Levels that tell the keys of ``universe`` in ``listed`` from all its others; both have one column ``key``.

    The first level is sized so that about as many unlisted keys pass it as
    are listed; each later one halves the errors, so the number of levels
    grows with the logarithm of the list.  NULL keys are never listed.
    """
    both = universe.select("key", F.lit(1).alias("here"), F.lit(0).alias("listed")).unionByName(listed.select("key", F.lit(0).alias("here"), F.lit(1).alias("listed")))
    known = staged(both.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("here").alias("here"), F.max("listed").alias("listed")).where("here = 1").select("key", "listed"))
    inside, outside = known.where("listed = 1").select("key"), known.where("listed = 0").select("key")
    n_inside, n_outside = inside.count(), outside.count()
    levels: list[Level] = []
    while n_inside:
        share = min(0.5, n_inside / n_outside) if n_outside and not levels else 0.5
        levels.append(bloom_level(inside, n_inside, share, len(levels)))
        errors = staged(outside.where(passes(levels[-1], F.col("key"))))
        inside, outside, n_inside = errors, inside, errors.count()
    return levels


def is_listed(levels: Sequence[Level], key: Column) -> Column:
    """Whether a key of the corpus is in the list that the levels were built from."""
    found = F.lit(False)
    for level in reversed(levels):
        found = passes(level, key) & ~found
    return F.coalesce(found, F.lit(False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    has = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(has, F.translate(rest[0], upper, lower)).otherwise(""), F.when(has, rest[1]).otherwise("")


def url_keys(host: Column, path: Column, labels: Sequence[int], begins: Sequence[int]) -> Column:
    """Keys that stand for a page: its host cut to its last ``labels`` labels, each with the path's first ``begins`` characters."""
    hosts = F.array_distinct(F.array(*[F.substring_index(host, ".", -n) for n in labels]))
    paths = F.filter(F.array(*[F.substring(path, 1, n) for n in begins]), lambda start: F.length(start) > 0)
    paths = F.array_distinct(paths)
    return F.flatten(F.transform(paths, lambda start: F.transform(hosts, lambda name: F.concat(name, start))))


def with_rules(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", kept: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule and the rule's verdict, both NULL without one, and the columns ``kept``.

    Two cascades answer: is a key a rule, and does that rule allow.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), *[column.alias(name) for name, column in (kept or {}).items()])
    # only keys of a shape that rules have can be found, so a page has few keys however long its URL is
    shapes = {(rule.partition("/")[0].count(".") + 1, len(rule) - rule.index("/")) for rule, _ in rules}
    keys = url_keys(F.col("host"), F.col("path"), sorted({n for n, _ in shapes}), sorted({n for _, n in shapes}))
    known = literal_table(pages.sparkSession, [{"key": rule, "allows": verdict == ALLOW} for rule, verdict in dict(rules).items()], "key string, allows boolean")
    is_rule = cascade(parsed.select(F.explode(keys).alias("key")).distinct(), known.select("key"))
    allows = cascade(known.select("key"), known.where("allows").select("key"))
    fitting = F.filter(keys, lambda key: is_listed(is_rule, key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))))["key"]
    by_rule = F.when(is_listed(allows, F.col("rule")), ALLOW).when(F.col("rule").isNotNull(), BLOCK)
    return parsed.withColumn("rule", longest).withColumn("verdict", by_rule)


def block_listed(judged: DataFrame, listed: DataFrame, cascade_keys: int = CASCADE_KEYS) -> DataFrame:
    """``judged``, from ``with_rules``, with a verdict for pages without a rule: whether ``listed`` has one of their keys.

    A page's keys are its host, the parent domains and host and path.
    """
    size = listed.agg(F.count("key"), F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\.")))).first()
    parents = url_keys(F.col("host"), F.lit("/"), range(1, (size[1] or 1) + 1), [1])
    keys = F.array_distinct(F.array_append(parents, F.concat("host", "path")))
    cascades = max(1, -(-size[0] // cascade_keys))

    def share(number: int, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit("cascade")), F.lit(cascades)) == number

    def has_listed(number: int, levels: Sequence[Level]) -> Column:
        return F.exists(keys, lambda key: share(number, key) & is_listed(levels, key))

    asked = judged.withColumn("__listed", F.lit(False))
    for number in range(cascades):
        universe = judged.where("rule IS NULL").select(F.explode(keys).alias("key")).distinct()
        levels = cascade(universe.where(share(number, F.col("key"))), listed.where(share(number, F.col("key"))))
        asked = asked.withColumn("__listed", F.col("__listed") | (F.col("rule").isNull() & has_listed(number, levels)))
        if cascades > 1:
            asked = staged(asked)  # so no query holds the filters of two cascades
    return asked.withColumn("verdict", F.coalesce("verdict", F.when(F.col("__listed"), BLOCK).otherwise(ALLOW))).drop("__listed")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], listed: DataFrame, id_col: str = "page_id", url_col: str = "url", cascade_keys: int = CASCADE_KEYS) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    A rule is a host with the beginning of a path, like ``example.org/a``, and
    its verdict; it fits the host and its subdomains.  The longest fitting one
    decides, of equally long ones the last in the alphabet.  Pages without a rule are blocked if their
    host, a parent domain or host and path are in ``listed`` (column ``key``,
    like ``example.org/`` or ``example.org/a/b``), else allowed.  All
    questions are answered by Bloom filter cascades.  A NULL or malformed URL has an empty
    host and path and is allowed; repeated pages are judged alike; other
    columns are ignored.
    """
    return block_listed(with_rules(pages, rules, id_col, url_col), listed, cascade_keys)


def copying_addresses(articles: DataFrame, least_share: float = 0.5, least_addresses: int = 5) -> DataFrame:
    """(key): a list entry for every address that has only articles which another address has too, and for hosts that mostly copy.

    ``articles`` has columns article, host and path.  Of the addresses with
    the same article the shortest keeps it, of equally long ones the first in
    the alphabet, so no article loses all of its addresses.  A host is listed
    as a whole if it has ``least_addresses`` and at least ``least_share`` of
    them only copy.  Rows without a host or an article are ignored.
    """
    placed = articles.where("host != '' AND article IS NOT NULL").select("article", "host", F.concat("host", "path").alias("key"))
    first = placed.groupBy("article").agg(F.min(F.struct(F.length("key").alias("length"), "key")).alias("first"))
    keeping = first.select("first.key").distinct().withColumn("keeps", F.lit(1))
    addresses = staged(placed.select("host", "key").distinct().join(keeping, "key", "left").select("host", "key", F.col("keeps").isNull().alias("copies")))
    hosts = addresses.groupBy("host").agg(F.count("*").alias("addresses"), F.avg(F.col("copies").cast("int")).alias("share"))
    copiers = hosts.where((F.col("addresses") >= least_addresses) & (F.col("share") >= least_share))
    return addresses.where("copies").select("key").unionByName(copiers.select(F.concat("host", F.lit("/")).alias("key"))).distinct()


def article_hash(html: Column) -> Column:
    """MD5 of a page's ``<article>``, or of the whole page where it has none; NULL for a blank page."""
    article = F.regexp_extract(html, r"(?s)<article\b.*</article>", 0)
    return F.when(html.rlike(r"\S"), F.md5(F.when(article != "", article).otherwise(html).cast("binary")))
