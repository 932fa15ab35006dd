"""Quality rules: shape measures and a hashed n-gram likelihood ratio, all in Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Runs of letters and digits, and runs of other signs.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
BUCKETS = 1 << 14
WINDOW = 8


def with_shape(documents: DataFrame, text: Column) -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text.

    Words are runs without white space, ``word_chars`` their code points.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts the words that lie in
    an eight-word window found at least twice in the text.  Null text has no words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    df = documents.select(
        "*",
        F.split(text, r"[\x20\x09-\x0D]+").alias("parts"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    df = df.select(
        *[c for c in df.columns if c != "parts"],
        F.transform(F.filter("parts", lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words"),
        F.length(F.array_join("parts", "")).cast("long").alias("word_chars"),
    )
    df = df.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "windows": F.transform(
                F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
                lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, WINDOW))),
            ),
        }
    ).drop("lines", "words")
    # Only texts with a repeated window are sorted; equal windows are then neighbours.
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    df = df.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")
    repeated = F.filter(
        "placed",
        lambda p, i: (p["window"] == F.get("placed", i + 1)["window"]) | (p["window"] == F.get("placed", i - 1)["window"]),
    )
    df = df.withColumn("starts", F.sort_array(F.transform(repeated, lambda p: p["at"]))).drop("placed")
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("starts")


def token_hashes(text: Column) -> Column:
    """Hashes of a text's tokens, letters in lower case."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    return F.transform(tokens, lambda t: F.xxhash64(t))


def bucket(*hashes: Column) -> Column:
    """The bucket of an n-gram of tokens."""
    return F.pmod(F.xxhash64(*hashes), F.lit(BUCKETS)).cast("int")


def likelihood_ratios(documents: DataFrame, labels: DataFrame, trusted_rows: int = 50_000) -> list[float]:
    """Per n-gram bucket, the log of its share in trusted text over its share in the whole corpus.

    The corpus counts cover every document.  Trusted are documents labelled as good, at most
    ``trusted_rows`` of them by a hash of the id.  Counts start from one.  Without trusted text
    every ratio is zero.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    trusted = trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows).withColumn("trusted", F.lit(1))
    tokens = documents.select("doc_id", token_hashes(F.col("text")).alias("tokens")).join(F.broadcast(trusted), "doc_id", "left")
    pairs = F.transform("tokens", lambda t, i: bucket(t, F.get("tokens", i + 1)))
    grams = tokens.select("trusted", F.explode(F.concat(F.transform("tokens", lambda t: bucket(t)), pairs)).alias("bucket"))
    counts = {r["bucket"]: (r["good"], r["all"]) for r in grams.groupBy("bucket").agg(F.count("trusted").alias("good"), F.count("*").alias("all")).collect()}
    good, whole = (sum(c[k] for c in counts.values()) + BUCKETS for k in (0, 1))
    if good == BUCKETS:
        return [0.0] * BUCKETS
    both = (counts.get(b, (0, 0)) for b in range(BUCKETS))
    return [math.log((g + 1) / good) - math.log((a + 1) / whole) for g, a in both]


def with_score(documents: DataFrame, text: Column, ratios: list[float]) -> DataFrame:
    """Adds ``score``, the mean log-ratio of a text's tokens and token pairs; zero for a text without any."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    parts = F.transform("tokens", lambda t, i: F.get(table, bucket(t)) + F.get(table, bucket(t, F.get("tokens", i + 1))))
    total = F.aggregate(parts, F.lit(0.0), lambda sum_, x: sum_ + x)
    return (
        documents.withColumn("tokens", token_hashes(text)).withColumn("score", total / F.greatest(2 * F.size("tokens"), F.lit(1))).drop("tokens")
    )


def judge_quality(documents: DataFrame, labels: DataFrame, least_score: float = -0.3, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept``.

    ``row`` holds the document with all its columns.  A text fails the base rules with fewer than
    ``least_words`` words or more than ``most_repeated`` percent repeated ones.  It is kept if it
    passes them and the mean log-ratio of its n-grams
    is at least ``least_score``.
    """
    ratios = likelihood_ratios(documents, labels)
    rows = documents.select(F.struct("*").alias("row"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        with_score(with_shape(rows, F.col("row.text")), F.col("row.text"), ratios)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("score") >= least_score))
    )


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns."""
    judged = judge_quality(documents, labels)
    # Spark moves no filter below a value that depends on the partition; moved, this one would
    # repeat the measures' expressions inside each other many times over.
    here = F.spark_partition_id() >= 0
    return judged.select("row", (F.col("kept") & here).alias("kept")).where("kept").select("row.*")
