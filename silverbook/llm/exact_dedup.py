"""Exact deduplication by progressive refinement.

Texts that differ in length or in their first characters can't be equal, so
the full text is hashed only where both agree with some other text:

1. Group the rows by length, then by a hash of the first characters.
2. Mark the groups of two or more rows in a bit table of fixed size, which is
   broadcast. A row that is marked by chance costs one more hash, no more.
3. Hash the whole text of the marked rows and group them by that hash.

Only keys are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.storage import written
from silverbook.sources.landed import read_table

PREFIX_CHARS = 128
SIEVE_WORDS = 1 << 18  # rows of the broadcast bit table, 64 bits each
SALTS = 32
_SLOT = f"pmod(xxhash64(key.chars, key.prefix), {SIEVE_WORDS * 64})"
_WORD, _BIT = f"{_SLOT} div 64", f"int({_SLOT} % 64)"


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """For each row: the row that stays of its group of equal texts, and the size of that group.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The smallest
    id of a group stays. ``text_sha256`` is null where length and prefix
    already show that a text is unique, unless ``digest_all`` asks for it
    everywhere. Null texts count as empty and equal each other. Rows that
    repeat an id each count in ``group_size``, and equal texts of one id share
    one decision. A null id comes after all others. An empty table gives an
    empty result.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("body")).select(
        "doc_id",
        "body",
        F.struct(F.length("body").alias("chars"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix")).alias("key"),
    )
    shared = keyed.groupBy("key.chars", "key.prefix").count().where("count > 1").select(F.struct("chars", "prefix").alias("key"))
    sieve = shared.groupBy(F.expr(_WORD).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {_BIT})")).alias("bits"))
    marked = F.expr(f"coalesce(shiftright(bits, {_BIT}) & 1L, 0L) = 1L")
    hashed = written(
        keyed.withColumn("word", F.expr(_WORD))
        .join(F.broadcast(sieve), "word", "left")
        .select("doc_id", marked.alias("marked"), "body")
        .select("doc_id", "marked", F.when(F.col("marked") | F.lit(digest_all), F.sha2("body", 256)).alias("text_sha256")),
        "exact-dedup",
    )
    groups = (
        hashed.where("marked").groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")  # spreads the rows of a large group
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return hashed.withColumn("salt", salt).join(salted, ["text_sha256", "salt"], "left").select(
        "doc_id",
        F.coalesce("first_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("copies").isNull() | F.col("first_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Of equal texts one row stays, also where rows repeat an id. Different texts
    that share an id are judged each on their own.
    """
    dropped = copy_groups(docs).where("NOT kept").select(F.col("doc_id").alias("of"), "text_sha256").distinct()
    digest = F.sha2(normalised(docs["text"]), 256)
    # Not an equality, so that only texts whose id has a dropped text are hashed.
    same = F.array_contains(F.array(dropped["text_sha256"]), digest)
    left = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["of"]) & same, "left_anti")
    repeated = docs.groupBy(F.col("doc_id").alias("of")).count().where("count > 1").select("of")
    once = left["doc_id"].eqNullSafe(repeated["of"])
    body = "_" * (1 + max(map(len, docs.columns)))  # clashes with no other column
    reduced = left.join(repeated, once, "left_semi").withColumn(body, normalised(F.col("text"))).dropDuplicates(["doc_id", body])
    return left.join(repeated, once, "left_anti").unionByName(reduced.drop(body))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``, with the digest of every text."""
    return copy_groups(read_table(spark, data_dir, "documents"), digest_all=True)
