"""Order-sensitive document fingerprints (order MinHash), built from SQL functions only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.rows import keyed_text

K, TUPLE, LOG_BUCKETS = 2, 2, 6
PLACE_BITS = 26  # low bits of a packed value hold a word position, the rest a hash
BLOCK_BYTES = 16_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _pack(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def _hash_of(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _indices(array: Column) -> Column:
    return F.when(F.size(array) > 0, F.sequence(F.lit(0), F.size(array) - 1)).otherwise(F.array().cast("array<int>"))


def _firsts(array: Column, part: Callable[[Column], Column]) -> Column:
    """Positions of a sorted array at which ``part`` of the value changes."""
    return F.filter(_indices(array), lambda i: (i == 0) | (part(array[i]) != part(array[F.greatest(i - 1, F.lit(0))])))


def _numbered(grams: Column) -> Column:
    """Packed hashes of (k-mer, occurrence number), sorted; equal k-mers lie together in text order."""
    def occurrences(firsts: Column) -> Column:
        return F.flatten(F.transform(firsts, lambda first, i: F.transform(
            F.sequence(F.lit(0), F.coalesce(F.get(firsts, i + 1), F.size(grams)) - first - 1),
            lambda n: _pack(F.xxhash64(_hash_of(grams[first + n]), n), grams[first + n].bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))))
    return F.sort_array(_let(_firsts(grams, _hash_of), occurrences))


def _signatures(numbered: Column, length: int, log_buckets: int) -> Column:
    """One 32-bit hash per bucket: its ``length`` smallest k-mers, put back into text order."""
    def bucket(packed: Column) -> Column:
        return F.shiftright(packed, 64 - log_buckets)

    def tuples(small: Column) -> Column:
        def one(first: Column) -> Column:
            own = F.filter(F.slice(small, first + 1, length), lambda x: bucket(x) == bucket(small[first]))
            in_order = F.sort_array(F.transform(own, lambda x: F.struct(
                x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place"), _hash_of(x).alias("gram"))))
            return F.hash(F.transform(in_order, lambda x: x.gram))
        return F.array_distinct(F.transform(_firsts(small, bucket), one))

    smallest = F.filter(numbered, lambda x, i: (i < length) | (bucket(numbered[F.greatest(i - length, F.lit(0))]) != bucket(x)))
    return _let(smallest, tuples)


def order_minhash(text: Column, k: int = K, length: int = TUPLE, log_buckets: int = LOG_BUCKETS) -> Column:
    """Signatures of a text as array<int>, at most 2^log_buckets of them.

    Items are runs of ``k`` words (one run if the text is shorter) with their occurrence number, so
    repeats count. Hashes deal the items into buckets; each bucket keeps its ``length`` smallest, in text
    order, and hashes that tuple. Moved, inserted and deleted words all change signatures, which makes
    the share of equal ones follow the edit distance. A null or blank text has none.
    """
    def grams(words: Column) -> Column:
        starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(starts, lambda i: _pack(F.xxhash64(*[F.get(words, i + j) for j in range(k)]), i)))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    return _let(_let(_let(words, grams), _numbered), lambda x: _signatures(x, length, log_buckets))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal signatures, 0 to 1; two texts without words are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(signatures: Column) -> Column:
    """Signatures as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(docs: DataFrame, columns: dict[str, Callable[[Column], Column]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, next): each document with its successor in descending key order, the first after the last.

    ``columns`` are computed once from every text and come along on both sides; ``next`` is a struct of
    the successor's text and columns. Keys are cut into blocks of similar size at approximate quantiles;
    each block also receives the first document of the block below, so no window spans the table.
    Rows with equal keys follow in text order; null keys come last.
    """
    rows = keyed_text(docs, key, text).withColumn("text", F.coalesce("text", F.lit("")))
    blocks = math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BLOCK_BYTES)
    cuts = rows.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5])).first()[0] or []
    rows = rows.withColumn("block", F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>"), lambda c: c <= F.col("doc_id"))))
    order = Window.orderBy("block")  # over one row per block
    heads = (rows.groupBy("block").agg(F.max("doc_id").alias("doc_id"))
             .select("doc_id", F.coalesce(F.lead("block").over(order), F.first("block").over(order)).alias("block")))
    guests = rows.drop("block").join(F.broadcast(heads), "doc_id").select("doc_id", "text", "block", F.lit(True).alias("guest"))
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests)
    both = both.withColumns({name: make(F.col("text")) for name, make in columns.items()})
    within = Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return both.withColumn("next", F.lead(F.struct("text", *columns)).over(within)).where("not guest").drop("guest", "block")
