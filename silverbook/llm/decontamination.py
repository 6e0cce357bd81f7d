"""Benchmark passages in training texts, found by spaced seeds.

A seed is a fixed mask over consecutive words: words under a ``1`` are hashed
together, words under a ``0`` are ignored. Test items and documents that share
a passage share seed hashes even where single words were replaced. A hit names
a diagonal: the shift between document and item. All words of the two are then
compared at that shift, and a passage counts when enough of them are equal,
densely enough, whatever else lies on its diagonal.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverbook.llm.storage import written
from silverbook.operators.ranking import broadcast_if_small
from silverbook.sources.landed import read_table

MASKS = ("11011011", "10110111")
SPAN = 8
LEAST_WORDS = 12
LEAST_DENSITY = 0.7


def _named(rows: DataFrame, key: str) -> DataFrame:
    """``id, text``, where the id tells apart different texts with the same key."""
    return rows.select(F.struct(F.col(key).alias("key"), F.xxhash64("text").alias("digest")).alias("id"), "text")


def _hashed(texts: DataFrame) -> DataFrame:
    """``id, w``: the hashes of all words of the texts ``id, text``, in order."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+", -1)
    return texts.select("id", F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)).alias("w"))


def _seeds(hashed: DataFrame) -> DataFrame:
    """``id, place, mask, hash`` of every seed of the word hashes ``id, w``."""
    shifted = F.arrays_zip(*(F.slice("w", i + 1, 2**31 - 1).alias(f"w{i}") for i in range(SPAN)))
    placed = hashed.select("id", F.posexplode(shifted).alias("place", "at")).where(f"at.w{SPAN - 1} IS NOT NULL")
    one = lambda k, mask: F.struct(F.lit(k).alias("mask"), F.xxhash64(F.lit(k), *(f"at.w{i}" for i in range(SPAN) if mask[i] == "1")).alias("hash"))
    return placed.select("id", "place", F.explode(F.array(*(one(k, m) for k, m in enumerate(MASKS)))).alias("seed")).select("id", "place", "seed.*")


def _equal_words(shifts: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    """``id, item, shift, word``: the places in the document whose word equals that of the item at the same shift."""
    hit = texts.join(broadcast_if_small(shifts.select("id").distinct()), "id", "left_semi")
    pairs = _hashed(hit).join(shifts, "id").join(broadcast_if_small(items.select(F.col("id").alias("item"), F.col("w").alias("item_w"))), "item")
    start, item_start = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    length = F.size("item_w")
    same = F.zip_with(F.slice("w", start + 1, length), F.slice("item_w", item_start + 1, length), lambda a, b: a == b)
    places = F.array_compact(F.transform(same, lambda equal, i: F.when(equal, i + start)))
    found = pairs.select("id", "item", "shift", places.alias("places")).where(F.size("places") >= LEAST_WORDS)
    return found.groupBy("id", "item", "shift").agg(F.first("places").alias("places")).select("id", "item", "shift", F.explode("places").alias("word"))


def _passages(agreeing: DataFrame) -> DataFrame:
    """The passages among the equal words ``id, item, shift, word``.

    A diagonal can hold several passages with other words between them. The
    level at a word is the number of equal words so far, less the number that the
    least density asks for. For each equal word, the start tried is the earlier
    one with the lowest level: if that one gives no passage, none does. Ends with
    one start are one passage.
    """
    diagonal = Window.partitionBy("id", "item", "shift").orderBy("word")
    earlier = diagonal.rowsBetween(Window.unboundedPreceding, 1 - LEAST_WORDS)
    level = F.expr(f"nth - {LEAST_DENSITY} * word")
    ends = agreeing.withColumn("nth", F.row_number().over(diagonal)).withColumn("level", level)
    ends = ends.withColumn("first", F.min(F.struct("level", "word", "nth")).over(earlier))
    return (
        ends.where(f"nth - first.nth + 1 >= {LEAST_DENSITY} * (word - first.word + 1)")
        .groupBy("id", "item", "shift", F.col("first.word").alias("start_word"))
        .agg((F.max("word") - F.min("first.word") + 1).alias("words"), (F.max("nth") - F.min("first.nth") + 1).cast("long").alias("agreeing"))
    )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that documents share with benchmark items.

    Returns ``doc_id, item_id, start_word, words, agreeing``: where the passage
    begins in the document, how many words it spans and how many of them are
    equal. A passage needs ``LEAST_WORDS`` equal words and a share of
    ``LEAST_DENSITY``; one item can have several in a document. Case and
    punctuation are ignored. Null or short texts have no passages, repeated rows
    are reported once, and an empty benchmark gives an empty result. The
    benchmark's seeds are broadcast only after a count; a larger set is joined
    by hash.
    """
    texts, items = _named(docs, "doc_id"), _hashed(_named(benchmark, "item_id").dropDuplicates(["id"]))
    seeds = _seeds(items).withColumnsRenamed({"id": "item", "place": "item_place"})
    hits = _seeds(_hashed(texts)).join(broadcast_if_small(seeds), ["mask", "hash"])
    shifts = written(hits.select("id", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "benchmark-hits")
    passages = _passages(_equal_words(shifts, texts, items))
    return passages.select(F.col("id.key").alias("doc_id"), F.col("item.key").alias("item_id"), "start_word", "words", "agreeing").distinct()


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns."""
    leaked = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of ``benchmark`` in ``documents``."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
