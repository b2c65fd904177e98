"""An exact similarity join on the trigrams of short texts.

When each text's trigrams are sorted by ascending frequency within its block, two similar texts must
share a trigram in their prefixes (prefix and position filtering; Xiao et al., 2008). Only prefix
trigrams serve as join signatures, so common ones, such as those of "road", generate no candidates.
In a very large block even rare trigrams become hot keys. Such a signature is split by extending it
with the next trigram that a similar text would also have to share. No step causes false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from drawlake.operators.joins import skew_join, repartition_across_cores
from drawlake.operators.projection import with_computed
from drawlake.storage import materialize

# Texts that share this many rare trigrams are mostly similar, so signatures are not split further.
MAX_SIGNATURE_LENGTH = 4

# Number of 64-bit words in each text's trigram bitmap.
_BITMAP_WORDS = 4

# Tolerance that stops floating-point error from filtering out valid pairs.
_EPSILON = 1e-9


def trigrams(text: Column) -> Column:
    """Return the distinct substrings of three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(.{3}))."), 1))


def similar_pairs(
    texts: DataFrame, threshold: float, max_bucket_size: int = 2000
) -> DataFrame:
    """Find pairs of distinct ``text`` values per ``block`` with trigram Jaccard similarity >= ``threshold``.

    The result has the block, the two texts in ascending order, and the similarity. Signatures shared
    by more than ``max_bucket_size`` texts are split further.
    """
    signatures = _signatures(
        materialize(_rank_trigrams(texts), "ranked"),
        threshold - _EPSILON,
        max_bucket_size,
    )
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    total_size = col("a.size") + col("b.size")
    # Each bit that differs between the bitmaps implies a trigram found in only one of the texts.
    hamming_distance = sum(
        expr(f"bit_count(a.bits{word} ^ b.bits{word})") for word in range(_BITMAP_WORDS)
    )
    is_candidate = (
        least("a.reach", "b.reach", (total_size - hamming_distance) / 2)
        >= min_overlap_ratio * total_size
    )
    # The smaller text of a pair needs more overlap relative to its size, so fewer of its signatures can match.
    smaller_side = signatures.filter(
        col("reach") >= min_overlap_ratio * 2 * col("size")
    )
    candidates = (
        repartition_across_cores(signatures, "text")
        .alias("a")
        .join(smaller_side.alias("b"), ["signature", "block"])
        .filter(
            is_candidate
            & expr("b.size < a.size OR b.size = a.size AND b.text < a.text")
        )
        .select(
            "block",
            least("a.text", "b.text").alias("text_a"),
            greatest("a.text", "b.text").alias("text_b"),
            total_size.alias("sizes"),
        )
    )
    overlap = size(array_intersect(trigrams(col("text_a")), trigrams(col("text_b"))))
    return (
        with_computed(candidates.distinct(), overlap=overlap)
        .selectExpr(
            "block", "text_a", "text_b", "overlap / (sizes - overlap) AS similarity"
        )
        .filter(col("similarity") >= threshold)
    )


def _rank_trigrams(texts: DataFrame) -> DataFrame:
    """Return each text's trigram count and its shared trigrams, as a bitmap and a rarest-first array."""
    grams = with_computed(
        repartition_across_cores(texts.dropna().distinct(), "text"),
        grams=trigrams(col("text")),
    ).select(
        "block", "text", size("grams").alias("size"), explode("grams").alias("gram")
    )
    hashed_grams = grams.withColumn("code", xxhash64("block", "gram"))
    frequencies = hashed_grams.groupBy("code").count().filter(col("count") > 1)
    word = pmod(shiftright("code", 6), _BITMAP_WORDS)
    bit_mask = expr("shiftleft(1L, int(code & 63))")
    return (
        skew_join(hashed_grams, frequencies, ["code"])
        .groupBy("text", "block", "size")
        .agg(
            *[
                bit_or(when(word == n, bit_mask).otherwise(0)).alias(f"bits{n}")
                for n in range(_BITMAP_WORDS)
            ],
            sort_array(collect_list(struct("count", "code")))["code"].alias("rest"),
        )
    )


def _signatures(ranked: DataFrame, threshold: float, max_bucket_size: int) -> DataFrame:
    """Return one row per text and ``signature``, with ``reach`` as an upper bound on a match's overlap."""
    min_overlap = threshold * col("size")
    is_hot_key = col("count") > max_bucket_size
    pending = ranked.withColumn("signature", lit(0))
    finalized = []
    for length in range(1, MAX_SIGNATURE_LENGTH + 1):
        extended = (
            pending.select("*", posexplode("rest").alias("index", "code"))
            .withColumn("reach", length + size("rest") - col("index") - 1)
            .filter(col("reach") >= min_overlap)
            .withColumn("signature", xxhash64("signature", "code"))
            .withColumn("rest", F.slice("rest", col("index") + 2, size("rest")))
            .select(*ranked.columns, "signature", "reach")
        )
        bucket_sizes = extended.groupBy("signature").count().filter(col("count") > 1)
        shared = materialize(
            skew_join(extended, bucket_sizes, ["signature"]), "signatures"
        )
        if length == MAX_SIGNATURE_LENGTH or shared.filter(is_hot_key).isEmpty():
            break
        # Very short texts keep their current signature, as they may match without sharing another trigram.
        finalized.append(shared.filter(~is_hot_key | (min_overlap <= length)))
        pending = shared.filter(is_hot_key)
    return reduce(DataFrame.union, finalized, shared).drop("rest", "count")
