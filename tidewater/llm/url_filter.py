"""URL filtering with an exact cascade of Bloom filters.

A Bloom filter of the listed keys also accepts some unlisted keys. Since every key that the
corpus can ask for is known beforehand, those false positives can be listed and put into a
second filter, its own false positives into a third, and so on until none are left. Walking
the levels then answers membership exactly for the whole corpus, with filters of a few bits a
key and without joining the corpus to the list.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import bound
from tidewater.llm.store import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY, PROBES = 10, 5
#: Words in host names that point to gambling, pharmacy, adult, advertising and link spam.
SPAM_WORDS = ("casino", "casinos", "bet", "bets", "betting", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
              "cialis", "pill", "pills", "viagra", "adult", "cams", "escort", "escorts", "hentai", "nude", "porn", "porno", "sex", "xxx",
              "ad", "ads", "adserver", "adware", "popup", "popups", "track", "tracker", "tracking", "malware", "phishing", "spam", "spammer", "warez")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case.

    Empty when the URL is NULL or has no ``://``.
    """
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty like the host."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key under which a URL may be listed, longest first.

    A key is the host or one of its parent domains, followed by the first characters of the
    path; ``path_lengths`` names the prefix lengths that occur in the list.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.lit(path_lengths), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(lengths, lambda n: F.concat(d, F.substring(path, F.lit(1), n)))))
    ranked = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("k"))), asc=False)
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(ranked, lambda r: r.k))


@dataclass
class BloomCascade:
    """Filter words of each level; odd levels hold listed keys, even levels false positives."""

    levels: list[list[int]]

    def contains(self, key: Column) -> Column:
        """Whether ``key``, which must belong to the corpus's keys, is listed."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels), 0, -1):
            listed = F.when(~_accepts(self.levels[depth - 1], key, depth), F.lit(depth % 2 == 0)).otherwise(listed)
        return listed


def _places(key: Column, depth: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(depth), F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def _accepts(words: list[int], key: Column, depth: int) -> Column:
    filled = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")  # folded to one constant
    hit = F.lit(True)
    for place in _places(key, depth, 64 * len(words)):
        word = F.element_at(filled, (F.floor(place / 64) + 1).cast("int"))
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
        hit = hit & (word.bitwiseAND(bit) != 0)
    return hit


def _filter_words(keys: DataFrame, count: int, depth: int) -> list[int]:
    size = max(1, ceil(count * BITS_PER_KEY / 64))
    place = keys.select(F.explode(F.array(*_places(F.col("key"), depth, 64 * size))).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    rows = place.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    words = [0] * size
    for row in rows:
        words[row.word] = row.bits
    return words


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Cascade for the keys of ``listed``, exact for every key of ``universe`` (both: column ``key``).

    Only filter words reach the driver: ``BITS_PER_KEY`` bits for each listed key, and fewer on
    each further level. An empty list gives a cascade that contains nothing.
    """
    inside = stored(listed.select("key").distinct(), "listed_keys")
    count, levels, outside = inside.count(), [], None
    while count:
        depth = len(levels) + 1
        levels.append(_filter_words(inside, count, depth))
        accepted = _accepts(levels[-1], F.col("key"), depth)
        if outside is None:
            passed = universe.filter(accepted).select("key").distinct().join(inside, "key", "left_anti")
        else:
            passed = outside.filter(accepted)
        inside, outside = stored(passed, "false_positives"), inside
        count = inside.count()
    return BloomCascade(levels or [[0]])


def suspicious_hosts(pages: DataFrame, words: tuple[str, ...] = SPAM_WORDS, url: str = "url") -> DataFrame:
    """Hosts (column host) of ``pages`` with one of ``words`` between dots, hyphens or digits."""
    host = url_host(F.col(url))
    return pages.select(host.alias("host")).distinct().filter(F.arrays_overlap(F.split("host", r"[^a-z]+"), F.lit(list(words))))


def filter_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame, url: str = "url",
                max_filter_bytes: int = 64 << 20) -> DataFrame:
    """Judge each page's URL by the longest rule that fits it, or else by a list of blocked hosts.

    ``rules`` has host, path (empty or starting with ``/``) and action (``allow`` or
    ``block``). A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. ``blocked_hosts`` (host) also holds for subdomains. Adds host, path, rule (NULL
    when none fits) and verdict. A key listed with both actions is blocked. Columns of
    ``pages`` with those names are replaced; NULL and malformed URLs fit nothing and are
    allowed; equal pages get equal rows.

    The filters travel with every task. Where the lists are so long that they would exceed
    ``max_filter_bytes``, the keys are joined with them instead, with the same result.
    """
    listed = (rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "action")
              .unionByName(blocked_hosts.select("host", F.lit("").alias("path"), F.lit("listed").alias("action"))))
    keys = stored(listed.select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), F.length("path").alias("length"), "action")
                  .distinct(), "url_rules")
    lengths = sorted(r.length for r in keys.select("length").distinct().collect()) or [0]  # one for each path length
    judged = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    candidates = candidate_keys(F.col("host"), F.col("path"), lengths)
    if keys.count() * BITS_PER_KEY / 8 > max_filter_bytes:
        return _join_rules(judged, keys, candidates)
    universe = stored(judged.select("host", "path").distinct().select(F.explode(candidates).alias("key")).distinct(), "url_keys")
    allowed, blocked, spam = (build_cascade(keys.filter(F.col("action") == a), universe) for a in ("allow", "block", "listed"))

    def judge(asked: Column) -> Column:
        rule = F.get(F.filter(asked, lambda k: blocked.contains(k) | allowed.contains(k)), F.lit(0))
        return bound(rule, lambda r: F.struct(r.alias("rule"), F.when(F.when(r.isNull(), F.exists(asked, spam.contains)).otherwise(blocked.contains(r)), "block")
                                              .otherwise("allow").alias("verdict")))

    return judged.withColumn("__judged", bound(candidates, judge)).select("*", "__judged.rule", "__judged.verdict").drop("__judged")


def _join_rules(judged: DataFrame, keys: DataFrame, candidates: Column) -> DataFrame:
    """The same judgement by a join of the distinct (host, path) pairs with the lists."""
    asked = judged.select("host", "path").distinct().select("host", "path", F.explode(candidates).alias("key"))
    rule = F.when(F.col("action") != "listed", F.struct(F.length("key").alias("n"), "key", "action"))
    best = asked.join(keys, "key").groupBy("host", "path").agg(F.max(rule).alias("best"))  # of one key, block comes after allow
    return (judged.join(best.withColumn("hit", F.lit(True)), ["host", "path"], "left")
            .withColumns({"rule": F.col("best.key"), "verdict": F.coalesce("best.action", F.when(F.col("hit"), "block").otherwise("allow"))})
            .drop("best", "hit"))
