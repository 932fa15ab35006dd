"""Toxicity over tables: what it learns from, and odd rows.  All texts and insults are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainsift.llm.toxicity import fit_toxicity, toxicity_column

DDL = "doc_id long, text string, toxic int, score double, quality string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(21)
    plain, bad = [f"word{i}" for i in range(80)], ["grobnik", "vlurpish", "snazzelhead"]
    rows, labels = [], []
    for i in range(400):
        words = rng.choices(plain, k=rng.randint(20, 60))
        if i % 4 == 0:
            words[5:5] = rng.choices(bad, k=4)
        rows.append((i, " ".join(words), 0, 0.5, "x"))
        labels.append((i, int(i % 4 == 0)))
    rows += [rows[0], (None, "grobnik", 0, 0.5, "x"), (900, None, 0, 0.5, "x"), (901, "", 0, 0.5, "x"), (902, "word1 " * 20_000 + "grobnik vlurpish " * 20, 0, 0.5, "x")]
    labels += [labels[0], (None, 1), (900, 1), (7, None), (5000, 1)]
    return spark.createDataFrame(rows, DDL), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_scores_tell_toxic_documents_apart(tables):
    documents, labels = tables
    model = fit_toxicity(documents, labels, F.col("doc_id") % 5 != 1)
    scored = documents.select("doc_id", "text", toxicity_column(F.col("text"), model).alias("s")).collect()
    assert len(scored) == documents.count() and all(0 <= r["s"] <= 1 for r in scored)
    held_out = [(r["s"] >= 0.3, r["doc_id"] % 4 == 0) for r in scored if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 5 == 1]
    assert np.mean([a == b for a, b in held_out]) > 0.95
    by_id = {r["doc_id"]: r["s"] for r in scored}
    assert by_id[902] >= 0.3 and by_id[901] == by_id[900] < 0.3


def test_labels_that_are_held_out_change_nothing(tables):
    documents, labels = tables
    learn = F.col("doc_id") % 5 != 1
    turned = labels.withColumn("toxic", F.when(F.col("doc_id") % 5 == 1, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    one, other = (fit_toxicity(documents, given, learn) for given in (labels, turned))
    assert np.array_equal(one.logits(), other.logits()) and np.array_equal(one.bias, other.bias)


def test_nothing_to_learn_from_or_to_score(tables):
    documents, labels = tables
    for docs, given in ((documents.limit(0), labels), (documents, labels.limit(0))):
        model = fit_toxicity(docs, given, F.lit(True))
        scores = [r[0] for r in docs.select(toxicity_column(F.col("text"), model)).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
