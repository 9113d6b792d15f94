"""Judge web addresses by a list of host and path rules, with a cascade of Bloom filters.

A rule fits an address if the host is the rule's or below it and the path starts with
the rule's; of several, the longest counts, and of equally long ones that with the longer host. An address can only fit the few keys that its
own host endings and path beginnings make, so judging it means asking which of these keys
are listed. A cascade answers that exactly without a join: the first filter holds the
listed keys, the second those other keys of the corpus that pass the first by
accident, the third the listed keys that pass the second, and so on until nothing passes by
accident. The first filter on which a key fails tells the answer. It is exact for the keys
the cascade was built over, which are all keys that the addresses make.

Filters are built by grouped aggregation. What a task holds is the filters of one
part of the list, ``keys_per_part`` rules at most; longer lists take a pass per part.

Defined results: an address that is null or has no ``://`` has an empty host and path;
where no rule fits, rule is null and the verdict is to allow; a rule listed with both
verdicts blocks; rules that no address can fit (a host with ``/``, a path without one) are
left out; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import ascii_lower, stored

#: Share of foreign keys that pass a filter after the first.
PASSING = 1 / 8
ADDRESS = r"(?s)://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter over keys given as two hashes; ``size`` is prime and differs between the filters of a cascade."""

    size: int
    probes: int
    bits: np.ndarray | None = None

    @staticmethod
    def sized(keys: int, passing: float, others: list[Bloom]) -> Bloom:
        probes = max(1, round(-math.log2(passing)))
        size = max(64, math.ceil(keys * probes / math.log(2)))
        taken = {o.size for o in others}
        while size in taken or any(size % d == 0 for d in range(2, math.isqrt(size) + 1)):
            size += 1
        return Bloom(size, probes)

    def filled(self, keys: DataFrame) -> Bloom:
        """The filter with all rows of ``keys`` (a, b) in it."""
        a, b = (F.pmod(c, F.lit(self.size)) for c in "ab")
        at = keys.select(a.alias("a"), b.alias("b"), F.explode(F.sequence(F.lit(0), F.lit(self.probes - 1))).alias("i"))
        at = at.select(((F.col("a") + F.col("i") * F.col("b")) % F.lit(self.size) + 1).alias("at"))  # bitmaps count from 1
        chunks = at.groupBy(F.bitmap_bucket_number("at").alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
        bits = np.zeros(-(-self.size // 32768) * 4096, np.uint8)
        for n, chunk in chunks.collect():  # the size of the filter
            bits[(n - 1) * 4096 : n * 4096] = np.frombuffer(chunk, np.uint8)
        return Bloom(self.size, self.probes, bits)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = a % self.size, b % self.size
        found = np.ones(len(a), bool)
        for i in range(self.probes):
            at = (a + i * b) % self.size
            found &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found


def listed(cascade: list[Bloom], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each key is in the list that the cascade was built for."""
    answer = np.zeros(len(a), bool)
    left = np.arange(len(a))
    for i, level in enumerate(cascade):
        passed = level.holds(a[left], b[left])
        answer[left[~passed]] = i % 2 == 1
        left = left[passed]
    answer[left] = len(cascade) % 2 == 1
    return answer


def _passing(keys: DataFrame, level: Bloom) -> DataFrame:
    @F.arrow_udf("boolean")
    def passes(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(level.holds(a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False)))

    return keys.where(passes("a", "b"))


def build_cascade(wanted: DataFrame, others: DataFrame) -> list[Bloom]:
    """Filters that tell the keys of ``wanted`` (a, b) from all others in ``others``, which may hold wanted ones too."""
    inside, outside = wanted.distinct(), others.distinct()
    n, rest = inside.count(), outside.count()
    if not n:
        return []
    # about as many foreign keys should pass the first filter as there are wanted ones
    levels = [Bloom.sized(n, min(PASSING, n / max(rest, 1)), []).filled(inside)]
    outside = stored(_passing(outside, levels[0]).join(inside, ["a", "b"], "left_anti"), "passing")
    while n := outside.count():
        levels.append(Bloom.sized(n, PASSING, levels).filled(outside))
        inside, outside = outside, stored(_passing(inside, levels[-1]), "passing")
    return levels


def _hashed(key: Column | str) -> tuple[Column, Column]:
    return F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")


def _length(key: Column) -> Column:
    """Orders keys by length, those of equal length by that of their host."""
    return F.char_length(key).cast("long") * F.lit(1 << 32) + F.char_length(F.substring_index(key, "/", 1))


def _keys(hosts: list[int], paths: list[int]) -> Column:
    """All keys of an address whose host and path parts have lengths that rules have."""
    length = F.char_length("host")

    def ending(n: Column) -> Column:
        return (n == length) | (n < length) & (F.substring("host", length - n, F.lit(1)) == ".")

    ends = F.transform(F.filter(F.lit(hosts), ending), lambda n: F.substring("host", length - n + 1, n))
    starts = F.transform(F.filter(F.lit(paths), lambda n: n <= F.char_length("path")), lambda n: F.substring("path", F.lit(1), n))
    return F.flatten(F.transform(ends, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_addresses(pages: DataFrame, rules: DataFrame, keys_per_part: int = 20_000_000) -> DataFrame:
    """``pages`` (url, ...) with host, path, rule and verdict, by ``rules`` (host, path, verdict: allow or block)."""
    rules = rules.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("host", "path")], "verdict")
    rules = rules.where(~F.col("host").rlike("[/?#]") & (F.col("path").rlike("^/[^?#]*$") | (F.col("path") == "")))
    rules = rules.select(F.char_length("host").alias("h"), F.char_length("path").alias("p"), F.concat(ascii_lower("host"), "path").alias("key"), "verdict")
    rules = stored(rules.groupBy("key", "h", "p").agg(F.min(F.col("verdict") == "allow").alias("allow")), "rules")
    hosts, paths = ([r[0] for r in rules.select(c).distinct().collect()] for c in "hp")  # lengths, not rules
    names = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    part = lambda i: F.coalesce(F.regexp_extract("url", ADDRESS, i), F.lit(""))
    judged = pages.select(*names, ascii_lower(part(1)).alias("host"), part(2).alias("path"), F.lit(None).cast("string").alias("rule"), F.lit(False).alias("_allowed"))
    parts = -(-rules.count() // keys_per_part)
    if parts:
        universe = judged.select("host", "path").distinct().select(F.explode(_keys(hosts, paths)).alias("key"))
        universe = stored(universe.select(*_hashed("key")).distinct(), "address-keys")
    for i in range(parts):
        some = rules.where(F.pmod(F.hash("key"), F.lit(parts)) == i).select(*_hashed("key"), "allow")
        judged = _judge(judged, _keys(hosts, paths), build_cascade(some.select("a", "b"), universe), build_cascade(some.where("allow").select("a", "b"), some.select("a", "b")))
        if i + 1 < parts:
            judged = stored(judged, "judged")  # the next part's filters replace these
    verdict = F.when(F.col("rule").isNotNull() & ~F.col("_allowed"), "block").otherwise("allow")
    return judged.select(*names, "host", "path", "rule", verdict.alias("verdict"))


def _judge(judged: DataFrame, keys: Column, rules: list[Bloom], allowed: list[Bloom]) -> DataFrame:
    """Put the longest listed key into ``rule`` where it is longer than the one found before."""

    @F.arrow_udf("struct<at int, allow boolean>")
    def longest(a: pa.Array, b: pa.Array, size: pa.Array) -> pa.Array:
        starts = a.offsets.to_numpy()
        a, b, size = (x.flatten().to_numpy(zero_copy_only=False) for x in (a, b, size))
        hits = np.flatnonzero(listed(rules, a, b))
        row = np.searchsorted(starts - starts[0], hits, "right") - 1
        order = np.lexsort((size[hits], row))
        hits, row = hits[order], row[order]
        last = np.append(row[1:] != row[:-1], True)[: len(row)]
        hits, row = hits[last], row[last]
        at, allow = np.zeros(len(starts) - 1, np.int32), np.zeros(len(starts) - 1, bool)
        at[row] = hits - (starts[row] - starts[0]) + 1
        allow[row] = listed(allowed, a[hits], b[hits])
        return pa.StructArray.from_arrays([pa.array(at), pa.array(allow)], ["at", "allow"])

    judged = judged.withColumn("_keys", keys)
    hashes = [F.transform("_keys", lambda k: _hashed(k)[i]) for i in (0, 1)]
    judged = judged.withColumn("_best", longest(*hashes, F.transform("_keys", _length)))
    found = F.try_element_at("_keys", F.nullif(F.col("_best.at"), F.lit(0)))
    longer = F.coalesce(_length(found) > F.coalesce(_length(F.col("rule")), F.lit(-1)), F.lit(False))
    return judged.withColumns({"rule": F.when(longer, found).otherwise(F.col("rule")), "_allowed": F.when(longer, F.col("_best.allow")).otherwise(F.col("_allowed"))}).drop("_keys", "_best")
