"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.operators.components import connected_components
from cuadra.session import checkpoint

HASH_SEED = 42
MAX_DISTANCE = 4
# Members of a bucket beyond which comparing them with each other costs more
# than listing every fingerprint within two bits (1 + 64 + 64*63/2 of them).
DENSE_BUCKET = 2081
_BLOCK = 1 << 16


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text: each bit is the majority of that bit over its shingle hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e - 1], HASH_SEED)
                       for s, e in zip(starts, ends[width - 1:])], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """64-bit SimHash (signed long) of a text column over shingles of ``shingle_words`` words.

    Words are separated by ASCII white space, A-Z are lower-cased. A shorter
    text is one shingle; a null or blank text has fingerprint zero.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t, shingle_words) for t in texts.to_pylist()), pa.int64())

    return simhash(text.cast("binary"))


def fingerprint_links(prints: DataFrame, dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints(fp)`` at most four bits apart.

    Two fingerprints within four bits are within two bits in their upper half
    or within one bit in their lower half. Each half is filed under every
    32-bit value at most one bit away, so such a pair meets in the bucket of a
    value between them; the complete distance is then verified, and a pair
    that meets in several buckets is kept in one. Buckets above
    ``dense_bucket`` members (a very large family of near copies) are linked
    through the 64-bit values at most two bits from their members instead:
    any two members within four bits share one, and each member links only to
    the smallest fingerprint there. Both ways are exact.
    """
    halves = F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF))
    ball = F.array(*[F.lit(0).cast("long")] + [F.lit(1 << i).cast("long") for i in range(32)])
    filed = (prints.select("fp", F.posexplode(halves).alias("half", "part"))
             .select("fp", "half", "part", F.explode(ball).alias("flip"))
             .select("fp", (F.col("part").bitwiseXOR(F.col("flip")) * 2 + F.col("half")).alias("bucket")))
    members = F.count("*").over(Window.partitionBy("bucket"))
    shared = checkpoint(filed.withColumn("members", members).filter("members > 1"))
    few = shared.filter(F.col("members") <= dense_bucket).select("fp", "bucket")
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), "bucket")
             .filter("a < b AND bit_count(a ^ b) <= 4").filter(_first_meeting()).select("a", "b"))
    crowded = shared.filter(F.col("members") > dense_bucket).select("fp").distinct()
    return pairs.unionByName(_links_through_centres(crowded))


def _first_meeting() -> Column:
    """True in exactly one of the buckets in which fingerprints ``a`` and ``b`` meet."""
    return F.expr("""
        CASE WHEN bucket % 2 = 0 THEN
            CASE bit_count(shiftrightunsigned(a ^ b, 32))
                WHEN 0 THEN shiftright(bucket, 1) = shiftrightunsigned(a, 32)
                WHEN 1 THEN shiftright(bucket, 1) = least(shiftrightunsigned(a, 32), shiftrightunsigned(b, 32))
                ELSE shiftright(bucket, 1) < (shiftright(bucket, 1) ^ shiftrightunsigned(a ^ b, 32)) END
        ELSE bit_count(shiftrightunsigned(a ^ b, 32)) > 2 AND
            shiftright(bucket, 1) = least(a & 4294967295, b & 4294967295) END""")


def _links_through_centres(prints: DataFrame) -> DataFrame:
    """Link each fingerprint to the smallest one that shares a value two bits away or nearer."""
    flips = F.expr("concat(array(0L), flatten(transform(sequence(0, 63), i -> transform("
                   "sequence(0, i), j -> shiftleft(1L, i) | shiftleft(1L, j)))))")
    near = prints.select("fp", F.explode(flips).alias("flip")).select(
        F.col("fp").alias("a"), F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"))
    return (near.select("a", F.min("a").over(Window.partitionBy("centre")).alias("b"))
            .filter("a <> b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most four bits.

    Returns one row per input row: ``id``, ``fp`` (signed long) and
    ``component``, the smallest id reachable over links, the row's own group
    of equal fingerprints included. Equal texts share a fingerprint and are
    reduced to one before any comparison. Rows with a null id are grouped too
    but never name a component unless all ids of it are null; an empty table
    gives an empty result.
    """
    prints = checkpoint(docs.select(F.col(id_col).alias("id"),
                                    fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fp"), dense_bucket))
    hung = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    smallest = hung.groupBy("root").agg(F.min("first_id").alias("component"))
    named = hung.join(smallest, "root").select("fp", "component")
    return prints.join(named, "fp").select("id", "fp", "component")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    All columns stay as they are. Of several rows with that same id, one
    remains; documents without an id are kept, as they can't be told apart.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    kept = groups.filter("id = component").select(F.col("id").alias("_kept_id")).distinct()
    named = docs.filter(F.col(id_col).isNotNull())
    return (named.join(kept, named[id_col] == F.col("_kept_id"), "left_semi")
            .dropDuplicates([id_col]).unionByName(docs.filter(F.col(id_col).isNull())))
