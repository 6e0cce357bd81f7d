"""The three dimensions of the silver snowflake and the lookups that use them.

``dim_uf`` and ``dim_tempo`` are seeded (27 states, one row per year); they
are the only relations broadcast by hint, because their size is fixed by
the layout. ``dim_municipio`` is derived from the GDP sheet and can grow
with the data, so joins against it are left to the planner and AQE, which
broadcast it only when its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverbook.functions.columns import label_name, label_state_code
from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.keys import distinct_members, ordered_surrogate_key, positional_key
from silverbook.operators.reshape import municipality_rows

DIM_UF_SCHEMA = T.StructType(
    [
        T.StructField("uf_id", T.LongType(), False),
        T.StructField("sigla_uf", T.StringType(), False),
        T.StructField("nome_uf", T.StringType(), False),
    ]
)
DIM_TEMPO_SCHEMA = T.StructType(
    [T.StructField("ano_id", T.LongType(), False), T.StructField("ano", T.IntegerType(), False)]
)
DIM_MUNICIPIO_SCHEMA = T.StructType(
    [
        T.StructField("municipio_id", T.LongType(), False),
        T.StructField("nome_municipio", T.StringType(), True),
        T.StructField("uf_id", T.LongType(), True),
    ]
)


def dim_uf(spark: SparkSession, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """States keyed by their position in the code-ordered list (AC = 1 ... TO = 27)."""
    return spark.createDataFrame(positional_key(layout.states), DIM_UF_SCHEMA)


def dim_tempo(spark: SparkSession, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Years of the layout keyed from 1: ``ano_id = ano - first_year + 1``."""
    return spark.createDataFrame(positional_key([(y,) for y in layout.years]), DIM_TEMPO_SCHEMA)


def split_label(df: DataFrame, label: str = "localidade") -> DataFrame:
    """Add ``nome_municipio`` and ``sigla_uf`` cut out of the label by position."""
    return df.withColumn("nome_municipio", label_name(label)).withColumn(
        "sigla_uf", label_state_code(label)
    )


def lookup_state_key(df: DataFrame, states: DataFrame) -> DataFrame:
    """Attach ``uf_id`` by exact, case-sensitive state code; unknown codes drop out."""
    return df.join(F.broadcast(states.select("sigla_uf", "uf_id")), "sigla_uf", "inner")


def municipality_with_state(dim_municipio: DataFrame, states: DataFrame) -> DataFrame:
    """Flatten the snowflake: ``municipio_id, nome_municipio, sigla_uf``."""
    return dim_municipio.join(F.broadcast(states.select("uf_id", "sigla_uf")), "uf_id", "inner").select(
        "municipio_id", "nome_municipio", "sigla_uf"
    )


def member_rows(bronze_pib: DataFrame, states: DataFrame, label: str = "localidade") -> DataFrame:
    """Matched GDP-sheet rows with their cut name, code and state key."""
    return lookup_state_key(split_label(municipality_rows(bronze_pib, label), label), states)


def build_dim_municipio(
    bronze_pib: DataFrame, states: DataFrame, label: str = "localidade", num_partitions: int | None = None
) -> DataFrame:
    """The municipality dimension, from the GDP sheet alone.

    One member per distinct (name, state key); ``municipio_id`` ranks the
    members by name bytes, then state key, from 1 with no gaps. Labels found
    only in other sheets never become members.
    """
    members = distinct_members(member_rows(bronze_pib, states, label))
    keyed = ordered_surrogate_key(
        members, ["nome_municipio", "uf_id"], "municipio_id", num_partitions=num_partitions
    )
    return keyed.select("municipio_id", "nome_municipio", "uf_id")


def extend_dim_municipio(
    existing: DataFrame, bronze_pib: DataFrame, states: DataFrame, label: str = "localidade"
) -> DataFrame:
    """Merge the members of new rows into an existing dimension with stable keys.

    Existing members keep their ids; new members get ``max + 1, max + 2, ...``
    in order of name bytes, then state key; absent members stay.
    """
    found = distinct_members(member_rows(bronze_pib, states, label))
    new = found.join(existing.select("nome_municipio", "uf_id"), ["nome_municipio", "uf_id"], "left_anti")
    top = existing.agg(F.max("municipio_id")).first()[0] or 0  # one scalar
    numbered = ordered_surrogate_key(new, ["nome_municipio", "uf_id"], "_rank")
    added = numbered.select(
        (F.lit(top) + F.col("_rank")).cast("long").alias("municipio_id"), "nome_municipio", "uf_id"
    )
    return existing.select("municipio_id", "nome_municipio", "uf_id").unionByName(added)
