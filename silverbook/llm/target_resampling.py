"""Resampling texts towards a target distribution by hashed n-gram counts.

The runs of one to three words of all raw texts and of all target texts are
counted in hash buckets. A bucket's gain is the log ratio of the two smoothed
shares, so the sum of a text's gains tells how much more likely it is under the
target than in the raw corpus. Texts are drawn without replacement in
proportion to that likelihood ratio, by the largest sums of gain and Gumbel
noise (Gumbel top-k).

Words are cut and numbered by Arrow's own kernels. The numbers, shifted against
each other, form pairs of a shorter run and its next word, and only distinct
pairs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.storage import written
from silverbook.llm.wordhash import slices
from silverbook.operators.keys import ordered_surrogate_key
from silverbook.session import ship_package
from silverbook.sources.landed import read_table

BUCKETS = 10_000
LONGEST_RUN = 3  # words
SCALE = 1000  # gains and noise are whole thousandths
SEED = "42"
LEAST_WORDS = 20  # shorter texts are never drawn
PERCENT = 5  # of the texts that are long enough
#: ASCII characters other than letters and digits. All others belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def run_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words, the text of each run, and the number of words of each text.

    Runs stand by length, then in the order of the texts.
    """
    texts = pc.if_else(pc.is_valid(texts), texts.cast(pa.large_string()), "")  # a copy: ascii_lower misreads slices of arrays
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(flat), 0)  # a text may begin or end between words
    owner = pc.filter(owner, filled).to_numpy()
    words = pc.dictionary_encode(pc.filter(flat, filled))
    following = [b" " + w for w in words.dictionary.cast(pa.large_binary()).to_pylist()]
    word = words.indices.to_numpy().astype(np.int64)
    crc = np.fromiter((zlib.crc32(w[1:]) for w in following), np.int64, len(following))
    run, found, owners = word, [crc[word]], [owner]
    for n in range(2, LONGEST_RUN + 1):
        inside = owner[n - 1 :] == owner[: len(owner) - n + 1]
        # A pair is a run of n - 1 words and the word behind it. Runs that cross texts stay as fillers.
        pairs = pc.dictionary_encode(pa.array(run[: len(inside)] * len(following) + word[n - 1 :]))
        before, last = np.divmod(pairs.dictionary.to_numpy(), max(len(following), 1))
        crc = np.fromiter((zlib.crc32(following[w], c) for w, c in zip(last.tolist(), crc[before].tolist())), np.int64, len(last))
        run = pairs.indices.to_numpy().astype(np.int64)
        found.append(crc[run][inside])
        owners.append(owner[: len(inside)][inside])
    return np.concatenate(found) % BUCKETS, np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts (text)`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(run_buckets(batch.column("text"))[0], minlength=BUCKETS)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], names=["bucket", "n"])

    ship_package(texts.sparkSession)
    out = np.zeros(BUCKETS, dtype=np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target and in the raw texts, in thousandths."""
    s_all, t_all = float(raw.sum()), float(target.sum())
    ratios = ((t + 1.0) * (s_all + BUCKETS) / ((s + 1.0) * (t_all + BUCKETS)) for s, t in zip(raw.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], dtype=np.int64)


def importance(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row.

    ``weight`` is the sum of gains over all runs of a text, and ``score`` adds
    Gumbel noise that depends on the id alone. A null or empty text has no runs
    and the weight 0. A null id counts as an empty one in the noise.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, owner, n_words = run_buckets(batch.column("text"))
            order = np.argsort(owner, kind="stable")
            total = np.concatenate([[0], np.cumsum(np.take(gains, buckets[order]))])
            ends = np.searchsorted(owner[order], np.arange(batch.num_rows + 1))
            columns = [n_words, np.diff(ends), np.diff(total[ends])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    weighed = chosen.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(uniform))))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the long enough rows of ``docs`` towards the texts of ``target (text)``.

    Returns the columns of ``importance`` with ``rank``: 1, 2, 3 ... from the
    highest score on for drawn rows, ties to the smaller id, and null for all
    others. Rows that repeat an id share their noise and are drawn each on their
    own. An empty target leaves equal shares to all buckets. An empty table
    gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs.select(F.col(text).alias("text"))), bucket_counts(target))
    scored = written(importance(docs, gains, doc_id, text), "importance")
    long_enough = F.col("n_words") >= LEAST_WORDS
    size = scored.where(long_enough).count() * percent // 100
    placed = ordered_surrogate_key(scored.where(long_enough).withColumn("_order", -F.col("score")), ["_order", "doc_id"], "rank").drop("_order")
    drawn = placed.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    return drawn.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of ``documents`` that resembles the texts of ``benchmark``, marked by rank."""
    drawn = resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
