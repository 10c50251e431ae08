"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of
SAMPLES numbers, every word draws two gamma values and a uniform one from
its hash; they yield a quantised weight and a rank, and the word of least
rank is the sample. Two texts agree on a sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones. All of it is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import table

SAMPLES = 64
#: Bits of a fingerprint for each sample: six hexadecimal digits.
_BITS = 24
#: A bucket of neighbouring documents holds about this share of a shuffle partition.
_BUCKETS_EACH = 4


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """`width` bits of a hash as a number between 0 and 1, both excluded."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) / float(1 << width)


def _sample(term: Column, log_weight: Column, k: int) -> Column:
    """Rank of a weighted term for sample k, with the mark of its quantised weight below."""
    first = F.xxhash64(term, F.lit(k))
    second = F.xxhash64(first)
    r = -F.log(_uniform(first, 0, 20) * _uniform(first, 20, 20))
    shift = _uniform(first, 40, 24)
    c = -F.log(_uniform(second, 0, 32) * _uniform(second, 32, 32))
    level = F.floor(log_weight / r + shift)
    rank = F.log(c) - r * (level - shift + 1)
    mark = F.xxhash64(second, level).bitwiseAND(F.lit((1 << _BITS) - 1))
    return F.shiftleft((rank * float(1 << 28)).cast("bigint"), _BITS).bitwiseOR(mark)


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """`keys` with the fingerprint of a text column; one row for each of their values.

    Texts that share the same keys count as one. Words are parted by white
    space; an empty text has one empty word. Null texts count as empty.
    """
    words = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"))
    terms = texts.select(*keys, words.alias("word")).select(*keys, F.xxhash64("word").alias("term"))
    weighted = terms.groupBy(*keys, "term").agg(F.log(F.count("*").cast("double")).alias("log_weight"))
    least = [F.min(_sample(F.col("term"), F.col("log_weight"), k)).alias(f"s{k}") for k in range(SAMPLES)]
    mark = F.lit((1 << _BITS) - 1)
    digits = [F.lpad(F.hex(F.col(f"s{k}").bitwiseAND(mark)), _BITS // 4, "0") for k in range(SAMPLES)]
    return weighted.groupBy(*keys).agg(*least).select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprint columns, from 0 to 1."""
    width = _BITS // 4
    same = [
        (F.substring(a, 1 + k * width, width) == F.substring(b, 1 + k * width, width)).cast("int")
        for k in range(SAMPLES)
    ]
    return sum(same[1:], same[0]) / float(SAMPLES)


def with_next(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) in buckets of neighbours, each with the text that follows.

    Order is by descending doc_id, and the first document follows the last.
    Returns bucket, row (the place in the bucket), guest, doc_id, text and
    next_text. A guest is the first document of the next bucket; it ends a
    bucket so that all others find what follows them there.
    """
    buckets = _BUCKETS_EACH * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / buckets for k in range(1, buckets + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * buckets), F.max("doc_id")).first()
    tops = sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])})
    bounds = F.lit(tops).cast("array<bigint>") if tops else F.array().cast("array<bigint>")
    bucket = F.size(F.filter(bounds, lambda top: top < F.col("doc_id")))
    home = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"))
    away = F.struct(((bucket + 1) % max(1, len(tops))).alias("bucket"), F.lit(True).alias("guest"))
    places = F.when(F.array_contains(bounds, F.col("doc_id")), F.array(home, away))
    placed = docs.select(
        F.explode(places.otherwise(F.array(home))).alias("at"),
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
    ).select("at.*", "doc_id", "text")
    order = Window.partitionBy("bucket").orderBy("guest", F.desc("doc_id"), "text")
    spread = placed.repartition(max(1, len(tops)), "bucket")
    return spread.withColumns(
        {"row": F.row_number().over(order), "next_text": F.lead("text").over(order)}
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all texts, and how far they tell an edited text from another one.

    The edited text of a document has the beginning of the next document in
    place of its second half.
    """
    docs = with_next(table(spark, sf_dir, "documents").select("doc_id", "text"))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    first, then = F.col("text").substr(F.lit(1), size - half), F.col("next_text").substr(F.lit(1), half)
    docs = docs.withColumn("edited", F.concat(first, F.coalesce(then, F.lit(""))))
    own = F.struct(F.lit(0).alias("version"), F.col("text").alias("text"))
    edited = F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))
    versions = F.when(F.col("guest"), F.array(own)).otherwise(F.array(own, edited))
    texts = docs.select("bucket", "row", F.explode(versions).alias("v")).select("bucket", "row", "v.*")
    prints = fingerprint(texts, ["bucket", "row", "version"])
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("fingerprint")))
    both = prints.groupBy("bucket", "row").agg(
        of(0).alias("fingerprint"), of(1).alias("edited_fingerprint")
    )
    after = Window.partitionBy("bucket").orderBy("row")
    both = both.withColumn("next_fingerprint", F.lead("fingerprint").over(after))
    about = docs.filter(~F.col("guest")).select(
        "bucket",
        "row",
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
    )
    return about.join(both, ["bucket", "row"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
