"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift.llm.components import connected_components
from chainsift.llm.storage import stored
from chainsift.session import ship_package

HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z count as a-z and words are runs without white space.  A bit is set when more than
    half of the shingles (repeats included) have it set in their XXH64.  A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int = 3) -> Column:
    """``simhash`` of a text column."""
    ship_package()

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _segment(fingerprint: Column, part: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 32 * part).bitwiseAND(F.lit(0xFFFFFFFF))


def _with_flips(value: Column, bits: int) -> Column:
    """The value and every value that sets one more of its low ``bits`` bits.

    Of two values that differ in one bit, exactly one reaches the other by setting a bit.
    """
    one_more = F.transform(F.sequence(F.lit(0), F.lit(bits - 1)), lambda i: value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    return F.concat(F.array(value), F.filter(one_more, lambda x: x != value))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2, crowded: int = 128) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits`` (0 to 2) bits.

    Multi-index hashing: a table holds every fingerprint under each of its two 32-bit halves.
    Two fingerprints within two bits either agree in the upper half or differ by at most one
    bit in the lower one, so each looks up its upper half and the Hamming ball of radius one
    around its lower half, and the whole distance of every match is then checked.

    A table entry with more than ``crowded`` fingerprints would match all its members with
    each other.  Fingerprints that look such an entry up enumerate the ball of radius one over
    both halves instead and are linked to the smallest fingerprint that shares a value: two
    fingerprints share one exactly when they differ in at most two bits, and at most 65 share
    any.  This gives fewer links than pairs and the same components.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    fp = F.col("fingerprint")
    distinct = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    if max_bits == 0:
        return distinct.limit(0).select(fp.alias("a"), fp.alias("b"))
    table = distinct.select(fp, F.posexplode(F.array(_segment(fp, 0), _segment(fp, 1))).alias("half", "value"))
    lookups = distinct.select(fp, F.explode(_with_flips(_segment(fp, 0), 32)).alias("value")).select(fp, F.lit(0).alias("half"), "value")
    lookups = lookups.union(distinct.select(fp, F.lit(1), _segment(fp, 1)))

    key = ["half", "value"]
    crowds = table.groupBy(key).count().where(F.col("count") > crowded).select(key)
    bits = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    matches = (
        lookups.withColumnRenamed("fingerprint", "a")
        .join(table.join(crowds, key, "left_anti").withColumnRenamed("fingerprint", "b"), key)
        .where((F.col("a") != F.col("b")) & (bits <= max_bits))
        .select("a", "b")
    )

    ball = F.concat(F.array(fp), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: fp.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    in_crowds = lookups.join(crowds, key, "left_semi").select("fingerprint").distinct()
    near = in_crowds.select(fp.alias("a"), F.explode(ball).alias("shared"))
    if max_bits == 1:
        # Sharing the fingerprint itself is what tells one bit from two.
        stars = near.join(in_crowds.select(fp.alias("b")), F.col("shared") == F.col("b")).select("a", "b")
    else:
        stars = near.select("a", F.min("a").over(Window.partitionBy("shared")).alias("b"))
    return matches.union(stars.where((F.col("a") != F.col("b")) & (bits <= max_bits)))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, component_text)`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked and links are
    followed to the end.  ``component_id`` is the smallest ``doc_id`` reachable and
    ``component_text`` the hash of one text under that id, so the pair names one document of the
    group even where ids repeat.  Null ids rank last; a group of null ids has a null
    ``component_id``.  Null texts count as empty, and repeated rows stay repeated.
    """
    text = F.coalesce("text", F.lit(""))
    marked = stored(
        documents.select("doc_id", F.xxhash64(text).alias("text_hash"), simhash_column(text, shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    classes = stored(marked.groupBy("fingerprint").agg(first), "fingerprint-classes")
    roots = connected_components(fingerprint_links(classes, max_bits))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("fingerprint", "root").join(groups, "root")
    return marked.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("component_text")
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one row left of each near-duplicate group, all columns kept.

    The row that stays has the group's smallest ``doc_id``; of repeated rows one stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    stay = groups.select(
        F.coalesce("component_id", F.lit(0)).alias("id"), F.col("component_id").isNull().alias("no_id"), F.col("component_text").alias("text_hash")
    ).distinct()
    rows = documents.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.col("doc_id").isNull().alias("no_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    )
    key = ["id", "no_id", "text_hash"]
    one = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return rows.join(stay, key, "left_semi").withColumn("copy", one).where("copy = 1").select("row.*")
