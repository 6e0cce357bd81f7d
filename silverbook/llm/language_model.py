"""Language-model scores of texts from a hashed maximum-entropy model.

The probability of a word is that of its class, given the words before it,
times that of the word within its class. A class is made of words with the same
ending. Class probabilities are a softmax over the weights of hashed features
of the history: the last word, the last two, and the second and third last
alone (skips). Within a class, words follow their smoothed counts; a word never
seen in training takes one share of its class, so all probabilities add up to 1.

Training sums the gradient over all training texts in parallel, a few rounds
over, and steps each weight by its gradient over its curvature. Only the
weights, which have a fixed size, pass through the driver. Word counts stay
distributed: those of the most frequent words, a fixed number, are sent to the
tasks, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.storage import written
from silverbook.llm.wordhash import TextSlice, mix, slices
from silverbook.session import ship_package
from silverbook.sources.landed import read_table

CLASSES = 32
BUCKETS = 1 << 14
FEATURES = 4
ROUNDS = 2
FREQUENT = 1 << 17  # words whose counts are sent to every task, at most
CACHED = 4096  # tokens whose classes are weighed at once
_PARTS = 64  # of the gradient, summed in parallel
_END = np.uint64(0x5DEECE66D << 6)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, with the class in the low bits, and where each text begins."""
    body = TextSlice(texts, fold_case=True)
    starts, ends, before = body.words()
    classes = body.range_hashes(np.maximum(starts, ends - 2), ends) % np.uint64(CLASSES)
    words = body.range_hashes(starts, ends) & ~np.uint64(CLASSES - 1) | classes
    count = np.diff(before)
    tokens = np.full(len(words) + len(count), _END, dtype=np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(count)), count)] = words
    return tokens, before + np.arange(len(before))


def _history(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Feature buckets of the words before each token, one row per feature."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    last = [np.where(place >= n, np.roll(tokens, n), np.uint64(n)) for n in (1, 2, 3)]
    features = (last[0], last[0] * np.uint64(3) + mix(last[1]), last[1], last[2])
    return np.stack([(mix(f + np.uint64(i + 1)) % np.uint64(BUCKETS)).astype(np.int64) for i, f in enumerate(features)])


def _class_shares(weights: np.ndarray, prior: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each token, in blocks that stay in the processor's cache.

    Each step moves a weight by ``3 / FEATURES`` at most, so no exponential overflows.
    """
    shares = np.empty((history.shape[1], CLASSES), dtype=np.float32)
    for start in range(0, len(shares), CACHED):
        block, places = shares[start : start + CACHED], history[:, start : start + CACHED]
        block[:] = prior
        for row in places:
            block += np.take(weights, row, axis=0)
        np.exp(block, out=block)
        block /= (block @ np.ones(CLASSES, dtype=np.float32))[:, None]
    return shares


def _trained(texts: DataFrame, prior: np.ndarray) -> np.ndarray:
    """Weights by bucket and class after ``ROUNDS`` distributed gradient steps."""
    weights = np.zeros((BUCKETS, CLASSES), dtype=np.float32)
    for _ in range(ROUNDS):

        def gradient(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            seen, expected = np.zeros((BUCKETS, CLASSES)), np.zeros((CLASSES, BUCKETS))
            for batch in slices(batches):
                tokens, first = _tokens(batch.column("text"))
                history = _history(tokens, first)
                classes = (tokens % np.uint64(CLASSES)).astype(np.int64)
                shares = np.ascontiguousarray(_class_shares(weights, prior, history).T)
                for row in history:
                    seen += np.bincount(row * CLASSES + classes, minlength=BUCKETS * CLASSES).reshape(seen.shape)
                    for k in range(CLASSES):
                        expected[k] += np.bincount(row, shares[k], BUCKETS)
            parts = np.stack([seen, expected.T]).astype(np.float32).reshape(2, _PARTS, -1).transpose(1, 0, 2)
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "sums"])

        def added(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in tables:
                for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums")):
                    total[part] = total.get(part, 0) + np.frombuffer(sums.as_buffer(), dtype=np.float32).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], names=["part", "sums"])

        shape = "part int, sums binary"
        rows = texts.mapInArrow(gradient, shape).repartition(_PARTS, "part").mapInArrow(added, shape).collect()
        sums = np.zeros((_PARTS, 2, BUCKETS * CLASSES // _PARTS))
        for part, found in rows:
            sums[part] = np.frombuffer(found).reshape(2, -1)
        seen, expected = sums.transpose(1, 0, 2).reshape(2, BUCKETS, CLASSES)
        step = (seen - expected) / (np.sqrt(seen * expected) + 2)
        weights = weights + (np.clip(step, -3, 3) / FEATURES).astype(np.float32)
    return weights


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The words above the lowest count that at most ``FREQUENT`` words reach, to an eighth of a power of two."""
    size = F.floor(8 * F.log2("n"))
    left, least = FREQUENT, float("inf")
    for at, words in sorted(counts.groupBy(size).count().collect(), reverse=True):
        left -= words
        if left < 0:
            break
        least = at
    return counts.where(size >= least)


def language_scores(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from ``training``, which has the same columns. ``score`` is
    the base-10 log probability of the text under it, ``base_score`` that under
    smoothed word counts alone. A-Z are lower-cased, words are separated by
    ASCII white space, and each text ends with one more token, so null and empty
    texts have one. Words are told apart by 59 bits of hash. Repeated rows are each scored. Without training texts all
    words are unknown.
    """
    ship_package(docs.sparkSession)
    learned = training.select(F.col(text).alias("text"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, n = np.unique(_tokens(batch.column("text"))[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

    counts = written(learned.mapInArrow(occurrences, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    mass = np.ones(CLASSES)
    total = vocabulary = 0
    for k, n, v in counts.groupBy(F.pmod("word", F.lit(CLASSES))).agg(F.sum("n"), F.count("*")).collect():
        mass[k], total, vocabulary = n + v + 1, total + n, vocabulary + v
    prior = np.log(mass / mass.sum()).astype(np.float32)
    weights = _trained(learned, prior)
    frequent = _most_frequent(counts).toPandas().sort_values("word")
    words, logs = frequent["word"].to_numpy(dtype=np.int64), np.log10(frequent["n"].to_numpy(dtype=float) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, first = _tokens(batch.column("text"))
            classes = (tokens % np.uint64(CLASSES)).astype(np.int64)
            shares = _class_shares(weights, prior, _history(tokens, first))[np.arange(len(tokens)), classes]
            chance = np.log10(np.maximum(shares, 1e-30)) - np.log10(mass)[classes]
            signed = tokens.view(np.int64)
            at = np.minimum(np.searchsorted(words, signed), max(len(words) - 1, 0))
            common = words[at] == signed if len(words) else np.zeros(len(tokens), dtype=bool)
            known = np.zeros(len(tokens))
            known[common] = logs[at[common]]
            rare = np.concatenate([[0], np.cumsum(~common)])[first]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(first)),
                    pa.array(np.add.reduceat(common.astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(known, first[:-1])),
                    pa.array(np.add.reduceat(chance.astype(float), first[:-1])),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(signed[~common])),
                ],
                names=["doc_id", "n_tokens", "n_common", "common", "chance", "rare"],
            )

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    scored = chosen.mapInArrow(score, f"doc_id {kind}, n_tokens long, n_common long, common double, chance double, rare array<long>")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("uncommon"))
    )
    known = F.col("common") + F.coalesce("uncommon", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (known - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        (known + F.col("chance")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` by a model of six sevenths of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_scores(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
