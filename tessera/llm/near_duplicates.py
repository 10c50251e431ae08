"""Near-duplicate documents by ProbMinHash.

Each distinct shingle of five words sends arrivals of a Poisson process to
random registers, all at the same rate, however often it occurs. A register
keeps its earliest arrival, and a shingle stops once its arrivals come later
than all that are kept. Two documents agree on a register with a probability
equal to the Jaccard similarity of their shingle sets. Bands of registers
gather candidates, and the same similarity decides.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.rolling import Parts, mix, word_hashes
from tessera.llm.texts import append_columns, table
from tessera.operators.storage import new_location

SHINGLE = 5
SIMILARITY = 0.8
#: Registers are cut into bands; texts of similarity 0.8 miss each other once in 1,000 times.
BANDS, BAND_ROWS = 24, 6
#: Texts, and bytes of text, in a block of a large bucket. Two blocks are compared at a time.
BLOCK, BLOCK_BYTES = 512, 4_000_000

#: Bits that tell which texts are wanted, in groups of 64: at most 262,144 rows, however many texts there are.
_SLOTS = 1 << 24
#: Shingles that are counted at once when the texts of a block are compared.
_COLUMNS = 2048


def shingles(text: str | None) -> np.ndarray:
    """Hash of each run of five words, or of all words where there are fewer."""
    words = word_hashes(np.frombuffer((text or "").encode(), np.uint8))
    return Parts(words).windows(min(SHINGLE, len(words))) if len(words) else words


def similarity(a: str | None, b: str | None) -> float:
    """Jaccard similarity of the shingle sets of two texts; 0 where one has no words."""
    x, y = np.unique(shingles(a)), np.unique(shingles(b))
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / max(1, len(x) + len(y) - shared)


def registers(texts: list[str | None]) -> np.ndarray:
    """The shingle that each register of each text keeps; 0 where a text has no words."""
    count = BANDS * BAND_ROWS
    found = [np.unique(shingles(t)) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    item = np.concatenate(found)
    earliest = np.full(len(texts) * count, np.inf)
    kept = np.zeros(len(texts) * count, np.uint64)
    time, arrival = np.zeros(len(item)), 0
    while len(item):
        arrival += 1
        draw = mix(item + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) / 2.0**53)
        register = owner * count + (mix(draw) % np.uint64(count)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        first = earliest[register] == time
        kept[register[first]] = item[first]
        going = time < earliest.reshape(-1, count).max(1)[owner]
        owner, item, time = owner[going], item[going], time[going]
    return kept.reshape(-1, count)


def _bands() -> Callable[[pa.Array], list[pa.Array]]:
    def sign(texts: pa.Array) -> list[pa.Array]:
        kept = registers(texts.to_pylist()).reshape(-1, BAND_ROWS)
        keys = Parts(kept.ravel()).hash(np.arange(len(kept)) * BAND_ROWS, np.arange(1, len(kept) + 1) * BAND_ROWS)
        ends = pa.array(np.arange(0, len(keys) + 1, BANDS), pa.int32())
        bands = pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))
        # texts without words have nothing to meet by
        return [pc.if_else(pa.array(kept.reshape(len(texts), -1).any(1)), bands, None)]

    return sign


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similarity(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())


def _links(least: float) -> Callable[[pa.Table], pa.Table]:
    """Finds links (u, v) between texts of one block that join their groups."""

    def link(block: pa.Table) -> pa.Table:
        first, group, texts = (block[c].to_pylist() for c in ("first", "group", "text"))
        sets = [np.unique(shingles(t)) for t in texts]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # only shingles of several texts count as shared
        number = np.cumsum(count > 1) - 1
        owner, item = owner[count[item] > 1], number[item[count[item] > 1]]
        order = np.argsort(item, kind="stable")
        owner, item = owner[order], item[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(number[-1]) + 1, _COLUMNS):
            a, b = np.searchsorted(item, [at, at + _COLUMNS])
            holds = np.zeros((len(sets), _COLUMNS), np.float32)
            holds[owner[a:b], item[a:b] - at] = 1
            shared += holds @ holds.T
        alike = shared.astype(np.float64) / (sizes[:, None] + sizes - shared) >= least
        label, found = np.unique(group, return_inverse=True)[1], []
        for i in range(len(sets)):
            near = np.flatnonzero(alike[i] & (label != label[i]))
            joined, at = np.unique(label[near], return_index=True)
            found += [(first[i], first[j]) for j in near[at].tolist()]
            label[np.isin(label, joined)] = label[i]
        u, v = zip(*found, strict=True) if found else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return link


def _blocks(members: DataFrame) -> DataFrame:
    """`members` of buckets, once for each pair of blocks that they are compared in.

    A bucket's main group, that of its leader, is linked already. So blocks of the
    others meet one another and the main group's blocks, which never meet themselves.
    """
    main = F.col("group") == F.col("leader.group")
    members = members.withColumn("main", main)
    parts = [
        F.ceil(F.greatest(F.sum(F.when(side, F.col("bytes"))) / BLOCK_BYTES, F.count_if(side) / BLOCK)).alias(name)
        for side, name in ((~F.col("main"), "others"), (F.col("main"), "mains"))
    ]
    members = members.join(members.groupBy("band", "key").agg(*parts), ["band", "key"])
    spread = F.xxhash64("first", F.lit("block"))
    own = F.when(F.col("main"), F.col("others") + F.pmod(spread, "mains")).otherwise(F.pmod(spread, "others"))
    last = F.col("others") - 1 + F.when(F.col("main"), 0).otherwise(F.col("mains"))
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    pair = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    return met.filter("own != other").select("band", "key", *pair, "first", "group")


def _wanted(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `texts` whose `first` is among `ids`, a single column, and few others.

    A bitmap of fixed size tells them before a shuffle, so that a join moves little more than the texts it needs.
    Equal rows count as one.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(_SLOTS))
    place = ids.select(slot(ids.columns[0]).alias("slot"))
    bits = place.groupBy(F.floor(F.col("slot") / 64).alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    )
    found = texts.withColumn("slot", slot("first")).withColumn("part", F.floor(F.col("slot") / 64))
    found = found.join(F.broadcast(bits), "part").filter(F.getbit("bits", F.col("slot") % 64) == 1)
    return found.select(*texts.columns).distinct()


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """`doc_id` and `group` for every document: the least doc_id that similar texts lead to.

    docs: doc_id, text. Equal texts stand for one another. First, the members of
    each bucket are compared with one leader, which joins most of a large group of
    copies. Buckets that still hold several groups are then compared whole, block by
    block, so that no link between groups is missed. Texts
    without words are alike only if equal; null texts are in no group but their own.
    """
    spark, folder = docs.sparkSession, new_location(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select("doc_id", "text")
    digest = F.coalesce(F.md5(F.col("text").cast("binary")), F.concat(F.lit("null "), F.col("doc_id")))
    signed = append_columns(docs.withColumn("digest", digest), "bands array<bigint>", _bands)
    signed = stored(signed.withColumn("bytes", F.octet_length("text")).drop("text"), "signed")
    copies = signed.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("bytes").alias("bytes")
    )
    copies = stored(copies, "copies")
    buckets = copies.select("first", "bytes", F.posexplode("bands").alias("band", "key"))
    # most buckets hold one text and can link nothing; buckets of much the same texts choose the same leader
    leader = F.min(F.struct(F.xxhash64("first"), "first")).getField("first")
    sizes = buckets.groupBy("band", "key").agg(F.count("*").alias("size"), leader.alias("leader"))
    buckets = stored(buckets.join(sizes.filter("size > 1"), ["band", "key"]), "buckets")

    texts = docs.withColumnRenamed("doc_id", "first")
    ends = F.least("first", "leader").alias("u"), F.greatest("first", "leader").alias("v")
    # stored, since they are read three times
    pairs = stored(buckets.filter("first != leader").select(*ends).distinct(), "pairs")
    first, second = (_wanted(texts, pairs.select(c)).toDF(c, name) for c, name in (("u", "a"), ("v", "b")))
    compared = pairs.join(first, "u").join(second, "v")
    similar = F.arrow_udf(_similar, "double")("a", "b")
    links = stored(compared.filter(similar >= least).select("u", "v"), "links")

    groups = components(links)
    grouped = buckets.filter("size > 2").join(groups, F.col("first") == F.col("node"), "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "first")).drop("node", "component", "size")
    of_leader = F.max(F.when(F.col("first") == F.col("leader"), F.col("group"))).alias("group")
    several = grouped.groupBy("band", "key").agg(
        F.struct(of_leader).alias("leader"), F.min("group").alias("a"), F.max("group").alias("b")
    )
    open_buckets = grouped.drop("leader").join(several.filter("a < b").drop("a", "b"), ["band", "key"])
    blocks = stored(_blocks(open_buckets), "blocks")
    blocks = blocks.join(_wanted(texts, blocks.select("first")), "first")
    rest = blocks.groupBy("band", "key", "low", "high").applyInArrow(_links(least), "u bigint, v bigint")
    groups = components(links.union(stored(rest, "rest")))

    whole = signed.select("doc_id", "digest").join(copies.select("digest", "first"), "digest")
    whole = whole.join(groups, F.col("first") == F.col("node"), "left")
    return whole.select("doc_id", F.coalesce("component", "first").alias("group"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of near duplicates: that with the least doc_id.

    Rows are compared by their text, whatever their doc_id: different texts that share
    one all stay, and so do those without any, unless they are copies. Rows with a
    null text are copies only if they share a doc_id.
    """
    text = F.col("text").cast("binary")
    empty = F.col("doc_id").isNull() & F.col("text").isNull()
    # a hash of both names a row and its copies, so that no numbered copy of the documents has to be stored
    rows = docs.filter(~empty).withColumn("_row", F.xxhash64("doc_id", text))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).distinct().toDF("_row", "group")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.md5(text), "_row")
    least = rows.select("_row", order.alias("order")).join(groups, "_row").groupBy("group").agg(F.min("order").alias("least"))
    kept = rows.join(least.select("least._row"), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
    return kept.union(docs.filter(empty))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, sf_dir, "documents"))
