"""Importance weights against plain counts, and the draw against its weights, on texts made up for the test."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from silverbook.llm import quality
from silverbook.llm.wordhash import TextSlice
from tests.llm.test_operators import prose


def test_weight_is_the_log_ratio_of_both_models(spark):
    texts = [prose(i, 30 + i) + " buy now" * (i % 3 * 10) for i in range(60)] + [None, "", "one", prose(99, 20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    halves = dict(docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))).collect())
    model = quality.fit_quality(docs, labels)
    assert model.share == 1 / 3
    grams = [quality._grams(TextSlice(pa.array([t], pa.string()), fold_case=True))[0].tolist() for t in texts]
    raw = Counter(g for found in grams for g in found)
    target = Counter(g for i in range(0, 60, 3) if halves[i] == 0 for g in grams[i])
    scale, a = target.total() / raw.total(), quality.PSEUDO_COUNT
    expected = [sum(math.log((target[g] + a) / (raw[g] * scale + a)) for g in found) for found in grams]
    rows = docs.select("doc_id", model.judged(F.col("text")).alias("found")).select("doc_id", "found.*").collect()
    assert all(math.isclose(r.log_weight, expected[r.doc_id], abs_tol=1e-9) and not r.toxic for r in rows)


def test_texts_are_drawn_in_proportion_to_their_weights(spark):
    n, weights = 30_000, (1, 2, 4)
    keyed = spark.range(3 * n).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("id") % 3 + 1).cast("int")))
    keyed = keyed.withColumn("key", quality.selection_key(F.log("weight"), "id"))
    first = keyed.groupBy(F.floor(F.col("id") / 3)).agg(F.max_by("weight", "key").alias("drawn"))
    drawn = dict(first.groupBy("drawn").count().collect())
    assert all(abs(drawn[w] / n - w / sum(weights)) < 0.015 for w in weights)


def test_rows_with_nulls_repeats_and_clashing_names(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (None, prose(2, 50)), (None, None), (3, ""), (4, None)]
    docs = spark.createDataFrame([(*r, "x", 0.5, False, None) for r in rows], "doc_id long, text string, row string, log_weight double, toxic boolean, found int")
    labels = spark.createDataFrame([(1, None, 1), (None, 1, 0), (3, 1, None)], "doc_id long, quality int, toxic int")
    left = quality.clean_documents(docs, labels.where("doc_id = 3"))
    assert left.columns == docs.columns and left.count() == len(rows)
    kept = quality.clean_documents(docs, labels).where("doc_id = 1").count()
    assert kept in (0, 2)
