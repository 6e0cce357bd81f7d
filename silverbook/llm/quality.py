"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted, one over the texts labelled
clean (the target) and one over all texts (the raw corpus). The importance weight
of a text is the ratio of its probabilities under the two. Both models get the
same pseudo-counts, so n-grams that are rare in the target hardly count.

A toxicity filter goes first. Offensive texts differ from clean ones in few words,
which a ratio over all words hides, so words that labelled toxic texts have far
more often than clean ones are weighed on their own.

Of the texts left, as large a share is drawn as the labels call good, by the
largest sums of log weight and Gumbel noise. That is sampling without replacement
in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.storage import written
from silverbook.llm.wordhash import TextSlice, mix, ngrams, slices
from silverbook.session import ship_package
from silverbook.sources.landed import read_table

LABELLED_ROWS = 20_000  # labelled texts that the models are fitted on, at most
BUCKETS = 1 << 16
PSEUDO_COUNT = 100  # added to each n-gram bucket of both models, at the size of the target
LEAST_DEVIATION, LEAST_LOG_RATIO = 4, 3  # of a toxic word: standard deviations above its expected count, and log ratio


def _grams(body: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the word 1- and 2-grams, and the text of each."""
    starts, ends, before = body.words()
    words = body.range_hashes(starts, ends)
    pairs, first = ngrams(words, before, 2)
    buckets = np.concatenate([words, mix(pairs + np.uint64(1))]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([_owners(before), _owners(first)])


def _marks(body: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words and word beginnings of each text, and the text of each."""
    starts, ends, before = body.words()
    stems = [mix(body.range_hashes(starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in (4, 5)]
    found = np.concatenate([body.range_hashes(starts, ends), *stems]).view(np.int64)
    owner = np.tile(_owners(before), 3)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


def _owners(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(_grams(TextSlice(batch.column("text"), fold_case=True))[0], minlength=BUCKETS)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["bucket", "n"])

    out = np.zeros(BUCKETS)
    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def _toxic_marks(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings that toxic texts have far more often than clean ones, with their log ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, owner = _marks(TextSlice(batch.column("text"), fold_case=True))
            mark, at = np.unique(found, return_inverse=True)
            sums = [np.bincount(at, batch.column(c).to_numpy(zero_copy_only=False)[owner], len(mark)).astype(np.int64) for c in ("clean", "toxic")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (mark, *sums)], names=["mark", "clean", "toxic"])

    clean, toxic = labelled.agg(F.count_if("clean"), F.count_if("toxic")).first()
    share = toxic / max(clean + toxic, 1)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 1)) - F.log((F.col("clean") + 1) / (clean + 1))
    expected = (F.col("toxic") + F.col("clean")) * share
    certain = (F.col("toxic") - expected > LEAST_DEVIATION * F.sqrt(expected + 1)) & (ratio > LEAST_LOG_RATIO)
    rows = labelled.mapInArrow(count, "mark long, clean long, toxic long").groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = rows.where(certain).select("mark", ratio.alias("ratio")).orderBy("mark").toArrow()
    return found.column("mark").to_numpy(), found.column("ratio").to_numpy()


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of each n-gram bucket, the toxic words with theirs, the odds of toxicity, and the share of good texts."""

    ratio: np.ndarray
    marks: tuple[np.ndarray, np.ndarray]
    odds: np.ndarray
    share: float

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        """Log ratio of each text's probabilities as a target text and as a raw one; 0 without words."""
        grams, owner = _grams(TextSlice(texts, fold_case=True))
        return np.bincount(owner, self.ratio[grams], len(texts))

    def toxic_evidence(self, texts: pa.Array) -> np.ndarray:
        """One row per text: 1, and the summed log ratios of its toxic words, up to a bound."""
        marks, owner = _marks(TextSlice(texts, fold_case=True))
        known, ratio = self.marks
        hit = np.isin(marks, known)
        found = np.bincount(owner[hit], ratio[np.searchsorted(known, marks[hit])], len(texts))
        return np.stack([np.ones(len(texts)), np.minimum(found, 30) / 5], axis=1)

    def judged(self, text: Column) -> Column:
        """``log_weight`` and ``toxic`` of each text."""
        log_weights, toxic_evidence, odds = self.log_weights, self.toxic_evidence, self.odds

        @F.arrow_udf("log_weight double, toxic boolean")
        def judge(texts: pa.Array) -> pa.Array:
            parts = [p.column("text") for p in slices([pa.RecordBatch.from_arrays([texts], names=["text"])])]
            weights = np.concatenate([np.empty(0), *map(log_weights, parts)])
            toxic = np.concatenate([np.empty(0, dtype=bool), *(toxic_evidence(p) @ odds > 0 for p in parts)])
            return pa.StructArray.from_arrays([pa.array(weights), pa.array(toxic)], names=["log_weight", "toxic"])

        return judge(text)


def _calibrated(x: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 0.05
        w += np.linalg.solve(curve, x.T @ (clean - p) - 0.05 * w)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``docs (doc_id, text)`` and ``labels (doc_id, quality, toxic)``.

    Raw counts cover all texts. At most ``LABELLED_ROWS`` labelled texts, drawn
    by a hash of the id, are used: one half for the words of both models, the other
    for the odds that these words make a text toxic. Labels with nulls are ignored,
    and repeated ids count once. Without labelled texts every weight is 0, no text is
    toxic, and all are good.
    """
    ship_package(docs.sparkSession)
    good, toxic = F.col("quality") == 1, F.col("toxic") == 1
    known = labels.select("doc_id", (good & ~toxic).alias("clean"), toxic.alias("toxic")).dropna().dropDuplicates(["doc_id"])
    n_clean, n_left = known.agg(F.count_if("clean"), F.count_if(~F.col("toxic"))).first()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    labelled = written(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["text"]), "labelled")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    raw, target = _gram_counts(docs), _gram_counts(labelled.where(half & F.col("clean")))
    ratio = np.log((target + PSEUDO_COUNT) / (raw * target.sum() / max(raw.sum(), 1) + PSEUDO_COUNT))
    model = QualityModel(ratio, _toxic_marks(labelled.where(half)), np.zeros(2), n_clean / n_left if n_left else 1.0)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.toxic_evidence(batch.column("text"))[:, 1]
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("toxic")], names=["found", "toxic"])

    seen = labelled.where(~half).select("text", "toxic").mapInArrow(measured, "found double, toxic boolean").toPandas()
    evidence = np.stack([np.ones(len(seen)), seen["found"]], axis=1)
    return replace(model, odds=_calibrated(evidence, seen["toxic"].to_numpy(dtype=float))) if len(seen) else model


def selection_key(log_weight: Column, *seed: str) -> Column:
    """The log weight with Gumbel noise that depends only on the columns ``seed``."""
    uniform = (F.pmod(F.xxhash64(*seed), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return log_weight - F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, found by counting in ever finer bins; every value if ``k`` reaches the row count."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    left = k
    while high - low > 1e-9 * max(1.0, abs(high)):
        width = (high - low) / 1000
        bins = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        counts = dict(df.where(F.col(column).between(low, high)).groupBy(bins.alias("bin")).count().collect())
        chosen = None
        for b in sorted(counts, reverse=True):
            chosen = b
            if counts[b] >= left:
                break
            left -= counts[b]
        if chosen is None or len(counts) == 1 and width < 1e-9:
            break
        low, high = low + chosen * width, low + (chosen + 1) * width
    return low


def resampled(docs: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """The sample: ``row, log_weight, selection_key``, where ``row`` holds the named columns of ``docs``, or all.

    Toxic texts take no part. Rows that tie with the last one drawn stay too.
    Repeated rows have the same key and share one decision. Null and empty
    texts have a log weight of 0. An empty table gives an empty sample.
    """
    model = fit_quality(docs, labels)
    judged = docs.select(F.struct(*(columns or ["*"])).alias("row"), "doc_id", model.judged(F.col("text")).alias("found"))
    keyed = judged.select("row", "found.*", selection_key(F.col("found.log_weight"), "doc_id").alias("selection_key"))
    # A filter before the write would judge every text twice.
    keyed = written(keyed, "weighed").where("NOT toxic").drop("toxic")
    return keyed.where(F.col("selection_key") >= kth_largest(keyed, "selection_key", round(model.share * keyed.count())))


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` in the sample, with all their columns."""
    return resampled(docs, labels).select("row.*")


def document_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean part of ``documents``, as a sample by importance: ``doc_id, log_weight, selection_key``."""
    sample = resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), "doc_id")
    return sample.select("row.doc_id", "log_weight", "selection_key")
