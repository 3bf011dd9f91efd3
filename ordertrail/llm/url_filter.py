"""URL filter lists, looked up exactly in cascades of Bloom filters.

A list entry ``host/path`` fits its host and all subdomains, for paths that
start with the entry's path. A page therefore has a few candidate keys: its
host's last labels, joined with the start of its path. A cascade answers
whether such a key is listed, without a join: its first Bloom filter holds the
listed keys, the next one the keys of the corpus that the first takes by
mistake, the next one the listed keys that the second takes, and so on until a
level has nothing left to hold. As the levels are built against every key that
occurs in the corpus, the answers for those keys are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Listed keys that one cascade holds at most. Its filters then have a few megabytes, in a corpus of any size.
KEYS_PER_CASCADE = 1_000_000
# Bits of a filter that are put together in one row.
_CHUNK = 1 << 15


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


@dataclass(frozen=True)
class Rule:
    """A list entry: ``verdict`` is ``allow`` or ``block``, ``key`` is host and path, like ``example.org/fr/``."""

    verdict: str
    key: str

    @property
    def shape(self) -> tuple[int, int]:
        """Labels of the host and characters of the path."""
        host, slash, path = self.key.partition("/")
        return host.count(".") + 1, len(slash + path)


def candidate_keys(host: Column, path: Column, rules: list[Rule]) -> list[Column]:
    """The keys of a page that an entry could equal, one for each shape that entries have."""
    return [F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, chars)) for labels, chars in sorted({r.shape for r in rules})]


def _places(key: Column, level: int, bits: int, hashes: int) -> Column:
    """The bits of a filter that stand for ``key``."""
    first, step = F.xxhash64(F.lit(2 * level), key), F.xxhash64(F.lit(2 * level + 1), key)
    # 31 bits of each, so the sums stay within a long.
    first, step = F.pmod(first, F.lit(1 << 31)), F.pmod(step, F.lit(1 << 31))
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: F.pmod(first + i * step, F.lit(bits)))


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade; ``data`` holds 8 bits a byte, the lowest first."""

    level: int
    bits: int
    hashes: int
    data: bytes

    @classmethod
    def build(cls, keys: DataFrame, n: int, level: int, share: float) -> BloomFilter:
        """Hold the ``n`` rows of ``keys``; about ``share`` of other keys are taken by mistake."""
        hashes = max(1, round(-log2(share)))
        bits = _CHUNK * ceil(n * -log(share) / log(2) ** 2 / _CHUNK)
        places = keys.select(F.explode(_places(F.col("key"), level, bits, hashes)).alias("at"))
        filled = places.groupBy(F.floor(F.col("at") / _CHUNK).alias("chunk")).agg(F.bitmap_construct_agg(F.col("at") % _CHUNK).alias("bits"))
        found = {x.chunk: bytes(x.bits) for x in filled.collect()}
        return cls(level, bits, hashes, b"".join(found.get(k, bytes(_CHUNK // 8)) for k in range(bits // _CHUNK)))

    def takes(self, key: Column) -> Column:
        data = F.lit(self.data)
        byte = lambda at: F.conv(F.hex(F.substring(data, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.forall(_places(key, self.level, self.bits, self.hashes), lambda at: F.bit_get(byte(at), (at % 8).cast("int")) == 1)


@dataclass(frozen=True)
class Cascade:
    """Bloom filters that together tell listed keys from all other keys of a universe."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """Both tables have distinct, non-null values in ``key``."""
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        n, others, levels = inside.count(), outside.count(), []
        share = min(0.5, n / (sqrt(2) * others)) if n and others else 0.5
        while n:
            levels.append(BloomFilter.build(inside, n, len(levels), share))
            inside, outside = outside.where(levels[-1].takes(F.col("key"))), inside
            n, share = inside.count(), 0.5
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """True for listed keys: the first level that refuses a key tells its side."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.takes(key), answer).otherwise(F.lit(level.level % 2 == 1))
        return answer


@dataclass(frozen=True)
class KeyList:
    """A list of any length: its keys are dealt by hash to as many cascades as keep each filter small."""

    cascades: tuple[Cascade, ...]

    @classmethod
    def build(cls, keys: list[str], universe: DataFrame, per_cascade: int = KEYS_PER_CASCADE) -> KeyList:
        """``universe`` has the distinct, non-null keys that will be asked for, in ``key``."""
        parts = max(1, ceil(len(keys) / per_cascade))
        listed = universe.sparkSession.createDataFrame([(k,) for k in keys], "key string")
        own = lambda table, part: table.where(cls._part(F.col("key"), parts) == part)
        return cls(tuple(Cascade.build(own(listed, k), own(universe, k)) for k in range(parts)))

    @staticmethod
    def _part(key: Column, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts))

    def contains(self, key: Column) -> Column:
        answer = self.cascades[-1].contains(key)
        for k, cascade in enumerate(self.cascades[:-1]):
            answer = F.when(self._part(key, len(self.cascades)) == k, cascade.contains(key)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", keys_per_cascade: int = KEYS_PER_CASCADE, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, the rule that decides and its verdict for each page.

    The longest fitting rule wins; at equal length, the one with the longer
    host. Pages that no rule fits get ``default`` and a null rule; so do null
    URLs and those without ``://``. Repeated rows each get their own result.
    """
    host, path = url_parts(F.col(url_col))
    split = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), rules)
    if not keys:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keyed = split.withColumn("keys", F.array(*keys))
    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    fits = []
    for verdict in sorted({r.verdict for r in rules}):
        listed = KeyList.build(sorted({r.key for r in rules if r.verdict == verdict}), universe, keys_per_cascade)
        found = lambda k: F.struct(F.length(k).alias("chars"), F.instr(k, "/").alias("host_chars"), k.alias("key"), F.lit(verdict).alias("verdict"))
        fits.append(F.transform(F.filter("keys", listed.contains), found))
    return keyed.withColumn("best", F.array_max(F.concat(*fits))).select(
        id_col, "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
