"""From raw documents to training sequences, one written table per stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the one
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverbook.llm.decontamination import without_benchmark
from silverbook.llm.exact_dedup import without_copies
from silverbook.llm.near_dedup import one_of_each
from silverbook.llm.packing import default_tokenizer, packed, written_by_length
from silverbook.llm.quality import clean_documents
from silverbook.llm.storage import written
from silverbook.sources.landed import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble the ones labelled clean."""
    return clean_documents(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the documents that are left, as token ids."""
    return packed(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_clean),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the sequences are stored by length."""
    docs = read_table(spark, data_dir, "documents")
    *earlier, (_, last) = STAGES
    for name, stage in earlier:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return written_by_length(last(spark, docs, data_dir))
