"""Link near-duplicate documents by the Jaccard similarity of their word n-grams, with a prefix-tree join."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm import seen_twice
from tickvault.llm.components import components
from tickvault.llm.hashing import FOLD_CASE, NOT_SPACE, WORD_BASE, mix, run_hashes, text_slices, words
from tickvault.llm.prefix_tree import PrefixTree
from tickvault.llm.rows import keyed_text, stored

SHINGLE = 5
PERCENT = 80
LEVELS = (2, 32)
GROUP_SHINGLES = 2_000_000  # shingles that one join task holds
SIGNATURE_BITS = 64, 1024
WHOLE = -2  # the one zone of a group that is joined at once
PAIRED = 256  # sets under one shingle that are compared pair by pair
COMPARED_ROWS = 100_000  # rows of shared shingles that one task compares at a time
FIRST_ROWS = 10_000  # of them, those that stay together because their shingles have the same first set


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text; fewer than ``n`` words make one shingle."""
    for part in words(column, NOT_SPACE, FOLD_CASE):
        at, grams = part.ngrams(n)
        edges = np.searchsorted(at, part.bounds)
        for row, (first, last) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
            begin, end = part.bounds[row:row + 2]
            if first == last and begin < end:
                yield part.first_row + row, run_hashes(part.hashes[begin:end], np.array([0]), np.array([end - begin]), WORD_BASE)
            else:
                yield part.first_row + row, np.unique(grams[first:last])


def set_id(keys: np.ndarray) -> int:
    """A 64-bit name for a set, alike for equal sets only."""
    return int(mix(np.array([np.sum(mix(keys ^ np.uint64(0x5851F42D4C957F2D)))], np.uint64)).view(np.int64)[0])


def signature(keys: np.ndarray) -> bytes:
    """One bit per cell of a small table: whether an odd number of shingles falls there.

    Two signatures differ in no more bits than their sets do in shingles. The table grows with the set.
    """
    least, most = SIGNATURE_BITS
    width = min(most, max(least, 1 << len(keys).bit_length()))
    odd = np.bincount((keys >> np.uint64(20) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """False only for pairs whose signatures (rows of bytes, of one width) differ too much for sets of these sizes to link."""
    return (100 + percent) * np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) <= (100 - percent) * (size_a + size_b)


def _connect(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both members of each pair one group. A group is its smallest member, and ``group`` holds every member's."""
    while len(a):
        x, y = group[a], group[b]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group[:] = group[group]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]


def _candidates(shared: pd.DataFrame, percent: int) -> pd.DataFrame:
    """What connects sets that share a shingle of their prefixes and may link by size and signature.

    Only their groups matter, so each set is paired with the first of its group: a group of copies gives
    a row per set, not one per pair.
    """
    shared = shared.sort_values("token")
    token, name, size = (shared[c].to_numpy() for c in ("token", "set_id", "n_shingles"))
    width = shared["signature"].str.len().to_numpy()
    tables = {}  # per width the signatures that are so wide or, folded once, twice so wide
    for w in np.unique(width).tolist():
        at = np.flatnonzero((width == w) | (width == 2 * w))
        rows = np.zeros((len(at), w), np.uint8)
        for wide in (w, 2 * w):
            own = width[at] == wide
            bits = np.frombuffer(b"".join(shared["signature"].iloc[at[own]]), np.uint8).reshape(-1, wide)
            rows[own] = bits if wide == w else bits[:, :w] ^ bits[:, w:]
        place = np.zeros(len(token), np.int64)
        place[at] = np.arange(len(at))
        tables[w] = rows, place
    names, member = np.unique(name, return_inverse=True)
    group, apart = np.arange(len(names)), 1
    left = np.arange(len(token))
    while len(left):
        left = left[left + apart < len(token)]
        left = left[token[left] == token[left + apart]]
        loose = left[group[member[left]] != group[member[left + apart]]]
        sized = loose[(100 + percent) * np.abs(size[loose] - size[loose + apart]) <= (100 - percent) * (size[loose] + size[loose + apart])]
        narrow, wide = np.minimum(width[sized], width[sized + apart]), np.maximum(width[sized], width[sized + apart])
        for w, (rows, place) in tables.items():
            a = sized[(narrow == w) & (wide <= 2 * w)]
            b = a + apart
            near = may_link(rows[place[a]], rows[place[b]], size[a], size[b], percent)
            _connect(group, member[a[near]], member[b[near]])
        far = sized[wide > 2 * narrow]  # sets of such different sizes link at low percentages only
        _connect(group, member[far], member[far + apart])
        apart += 1
    later = np.flatnonzero(group != np.arange(len(group)))
    return pd.DataFrame({"a": names[later], "b": names[group[later]]})


def _sizes(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(keys), set_id(keys), signature(keys)) if len(keys) else (0, None, None) for _, keys in shingle_sets(batch.column("text"), n)]
        size, name, bits = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(name, pa.int64()), pa.array(bits, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "signature"])


def _counted(keys: np.ndarray) -> np.ndarray:
    """Half of all shingles are counted: enough to fill the prefix of even a short text."""
    return keys & np.uint64(1) == 0


def _first_texts(batches: Iterable[pa.RecordBatch], log_firsts: int, firsts) -> Iterator[pa.Array]:
    """Texts of one document of each set, in slices; exact copies would make a rare shingle look common.

    The flags name the one document of each set that must be there. A wrong flag takes a copy once more, but
    no set is ever left out, so a count below two is certain.
    """
    for batch in batches:
        once = seen_twice.maybe_repeated(batch.column("key").to_numpy().view(np.uint64), firsts.value, log_firsts)
        yield from text_slices(batch.column("text").filter(pa.array(once)))


def _sketch(texts: Iterable[pa.Array], n: int, log_size: int) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[np.ndarray]:
        for part in texts:
            every = np.concatenate([keys[_counted(keys)] for _, keys in shingle_sets(part, n)])
            yield seen_twice.cells(every, log_size, 1)

    return seen_twice.filed(found(), LEVELS[-1])


def _prefixes(slices: Iterable[pa.Array], n: int, percent: int, log_size: int, bits) -> Iterator[pa.RecordBatch]:
    """The shingles of each set's prefix in order of rarity, without those that no other set has."""
    for texts in slices:
        sets = [keys for _, keys in shingle_sets(texts, n) if len(keys)]
        if not sets:
            continue
        every = np.concatenate(sets)
        counted = _counted(every)
        rank = np.where(counted, 0, len(LEVELS) + 1).astype(np.uint64)
        for level in range(len(LEVELS)):
            rank[counted] += seen_twice.maybe_repeated(every[counted], bits.value, log_size, level, 1)
        order, edges = rank << np.uint64(61) | every >> np.uint64(3), np.cumsum([0, *map(len, sets)])
        picked, names = [], []
        for keys, first, end in zip(sets, edges[:-1].tolist(), edges[1:].tolist()):
            length = len(keys) - -(-percent * len(keys) // 100) + 1
            prefix = first + np.argpartition(order[first:end], length - 1)[:length]
            prefix = prefix[rank[prefix] > 0]
            picked.append(prefix)
            names.append(np.full(len(prefix), set_id(keys)))
        tokens = order[np.concatenate(picked)].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(tokens)], ["set_id", "token"])


def _members(batches: Iterable[pa.RecordBatch], n: int, log_size: int, bits) -> Iterator[pa.RecordBatch]:
    """Whole sets of the documents that may have been picked for the join."""
    for batch in batches:
        wanted = seen_twice.maybe_repeated(batch.column("key").to_numpy().view(np.uint64), bits.value, log_size)
        column = batch.column("text").filter(pa.array(wanted))
        for row, keys in shingle_sets(column, n):
            if len(keys):
                yield pa.RecordBatch.from_arrays([pa.array([set_id(keys)]), pa.array([keys.tobytes()], pa.binary())], ["set_id", "shingles"])


def candidate_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number per set; sets that may link are in one group.

    Within one task every shingle's frequency is known exactly, so prefixes in order of rarity are at
    their best: sets that only share common phrases part here.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((token, count[token], owner))
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = order[place < np.repeat(sizes + 1 + -percent * sizes // 100, sizes)]
    order = order[count[token[order]] > 1]
    owner, token = owner[order], token[order]
    group, before = np.arange(len(sets)), None
    while before is None or (group != before).any():
        before, least = group.copy(), np.full(len(count), len(sets))
        np.minimum.at(least, token, group[owner])
        np.minimum.at(group, owner, least[token])
        group = group[group]
    return group


def _join(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links inside one group as a forest: each set with the first set of its class."""
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    names, near = group["set_id"].to_numpy(), candidate_groups(sets, percent)
    order = np.lexsort(([len(s) for s in sets], near))
    a, b = [], []
    for own in np.split(order, np.flatnonzero(np.diff(near[order])) + 1):
        tree = PrefixTree(percent)
        for i in own if len(own) > 1 else ():
            tree.add(sets[i])
        for i in range(len(tree.parent)):
            if tree.find(i) != i:
                a.append(names[own[i]])
                b.append(names[own[tree.find(i)]])
    return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})


def _flag(docs: DataFrame) -> tuple[int, Broadcast]:
    """Bits, of bounded size, that are set for every key in ``docs`` and for few others."""
    log_size = seen_twice.log_cells(docs.count())
    found = docs.select(F.xxhash64("doc_id").alias("key")).mapInArrow(lambda batches: seen_twice.filed(
        (seen_twice.cells(b.column("key").to_numpy().view(np.uint64), log_size) for b in batches), 1), seen_twice.FILED)
    return log_size, docs.sparkSession.sparkContext.broadcast(seen_twice.repeated_bits(found, log_size, (1,)))


def near_duplicates(docs: DataFrame, n: int = SHINGLE, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Classes of near-duplicate documents: (doc_id, n_shingles, component_id).

    Texts are split at ASCII white space with A-Z in lower case; a document's set holds its distinct
    ``n``-word shingles, or its whole word sequence if that is shorter. Documents link when
    intersection / union >= ``percent`` / 100, and a class is everything that links reach, named by its
    smallest key.

    Equal sets are joined first, by name. Each distinct set is filed under the rarest shingles of its
    prefix; linked sets share one. Of the sets under one shingle, pairs whose sizes or signatures show that too many
    shingles differ fall out, and classes never cross the groups that the other pairs connect. Under a shingle of very
    many sets all of them count as connected. A radix tree per group and range of sizes finds the links. Where that is too much for one task, it is
    dealt into blocks, and every pair of blocks joined, so memory is bounded and no link is lost. Frequencies come from a
    sketch of fixed size that may count too much but never too little: they order the shingles and drop only those that no
    other set has, so no result depends on the sketch's errors.

    Null, empty and blank texts have no shingles and stay alone. A row with a null key gets a null class.
    """
    rows = keyed_text(docs, key, text)
    spark = docs.sparkSession
    kind = rows.schema["doc_id"]
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = T.StructType([kind, T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()), T.StructField("signature", T.BinaryType())])
    sizes = stored(rows.mapInArrow(lambda b: _sizes(b, n), schema), "shingle-sets")

    distinct = sizes.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    log_firsts, firsts = _flag(distinct)
    log_size = seen_twice.log_cells(size // 12, 2)
    texts = rows.select("text", F.xxhash64("doc_id").alias("key"))
    counted = texts.mapInArrow(lambda b: _sketch(_first_texts(b, log_firsts, firsts), n, log_size), seen_twice.FILED)
    bits = spark.sparkContext.broadcast(seen_twice.repeated_bits(counted, log_size, LEVELS, 1))
    prefixes = texts.mapInArrow(lambda b: _prefixes(_first_texts(b, log_firsts, firsts), n, percent, log_size, bits), "set_id long, token long")
    alike = Window.partitionBy("token")
    shared = stored(prefixes.select("*", F.min("set_id").over(alike).alias("first"), F.max("set_id").over(alike).alias("last"),
                                    F.count(F.lit(1)).over(alike).alias("sets")).where("first < last").drop("last"), "prefixes")
    bits.unpersist()
    signed = sizes.where("set_id is not null").groupBy("set_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("signature"))
    bins = shared.count() // COMPARED_ROWS + 1
    compared = shared.where(F.col("sets") <= PAIRED)
    # near copies share most shingles, and those have the same first set: dealt by it, a set comes up in few tasks
    parts = compared.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / FIRST_ROWS).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("token"), F.coalesce("parts", F.lit(1)))
    pairs = (compared.join(parts, "first", "left").select("set_id", "token", F.pmod(F.xxhash64("first", part), F.lit(bins)).alias("bin"))
             .join(signed, "set_id").groupBy("bin").applyInPandas(lambda g: _candidates(g, percent), "a long, b long"))
    groups = components(pairs.union(shared.where(F.col("sets") > PAIRED).select("set_id", "first")))

    picked = stored(distinct.join(groups.withColumnRenamed("node", "set_id"), "set_id")
                    .select("set_id", "doc_id", "n_shingles", F.col("component").alias("group")), "picked")
    # sets link only if their sizes are within a factor, so a zone holds two neighbouring bands of sizes
    band = F.floor(F.log("n_shingles") / math.log(100 / (percent - 1)))
    whole = picked.groupBy("group").agg((F.sum("n_shingles") <= GROUP_SHINGLES).alias("whole"))  # for one task: no zones needed
    zones = F.when(F.col("whole"), F.array(F.lit(WHOLE))).otherwise(F.array(F.col("band") - 1, F.col("band")))
    zoned = picked.join(whole, "group").withColumn("band", band).withColumn("zone", F.explode(zones)).drop("whole")
    blocks = zoned.groupBy("group", "zone").agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks"), F.min("band").alias("band"), F.count("*").alias("sets")
    ).where(((F.col("band") == F.col("zone")) | (F.col("zone") == WHOLE)) & (F.col("sets") > 1)).drop("band", "sets")
    dealt = zoned.drop("doc_id").join(blocks, ["group", "zone"]).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))

    log_picked, flags = _flag(picked)
    members = (rows.select("text", F.xxhash64("doc_id").alias("key"))
               .mapInArrow(lambda b: _members(b, n, log_picked, flags), "set_id long, shingles binary"))
    tasks = (dealt.join(members, "set_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", "zone", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_id", "shingles"))
    links = tasks.groupBy("group", "zone", "i", "j").applyInPandas(lambda g: _join(g, percent), "a long, b long")
    classes = components(links).withColumnRenamed("node", "set_id")

    named = sizes.drop("signature").join(classes, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = stored(named, "classes")
    first = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(first, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))

