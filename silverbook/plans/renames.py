"""Municipalities that vanish under one name and appear under another, found by their equal GDP history.

Vanished and new members of a state are matched through an inverted index of
their (year, value) pairs instead of being compared with each other. Two
members with at least k equal pairs must share one that is not among the k - 1
most common pairs of either, so those are left out of the index. A value that
half of a state has, such as 0, then brings no members together on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.plans.edition_sql import ALL_EDITIONS_PRELUDE
from silverbook.plans.revisions import EDITION_VALUES_SQL, edition_series

LEAST_EQUAL = 5  # years with the same value
_COUNTERS = 1 << 16  # hashed counters of how common a pair is


def renamed_municipalities(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Pairs of a vanished and a new member of one state with the same value in ``LEAST_EQUAL`` years or more.

    Returns ``edition, sigla_uf, previous_name, name, equal_years, compared_years``,
    where ``edition`` is the first one with the new name.
    """
    editions = edition_series(rows.where(F.col("sheet_index") == 0), layout).groupBy("name", "sigla_uf").agg(F.collect_list(F.struct("release", "series")).alias("held"))

    def without_neighbour(step: int) -> F.Column:
        return F.filter("held", lambda e: ~F.exists("held", lambda o: o["release"] == e["release"] + step))

    gone = editions.select("name", "sigla_uf", F.lit(True).alias("gone"), F.inline(without_neighbour(1))).withColumn("release", F.col("release") + 1)
    new = editions.select("name", "sigla_uf", F.lit(False).alias("gone"), F.inline(without_neighbour(-1)))
    moved = gone.unionByName(new)

    pairs = moved.select("*", F.posexplode("series").alias("year", "value")).where(F.col("value").isNotNull())
    counter = F.pmod(F.xxhash64("release", "sigla_uf", "year", "value"), F.lit(_COUNTERS))
    common = pairs.groupBy(counter.alias("counter")).agg(F.count("*").alias("common"))
    counted = pairs.withColumn("counter", counter).join(F.broadcast(common), "counter")  # as many rows as counters, at most
    member = Window.partitionBy("gone", "release", "sigla_uf", "name")  # one row for each year
    rarest = counted.withColumn("place", F.row_number().over(member.orderBy("common", "year", "value"))).withColumn("pairs", F.count("*").over(member))
    index = rarest.where(F.col("place") <= F.col("pairs") - (LEAST_EQUAL - 1)).select("gone", "release", "sigla_uf", "name", "series", "year", "value")

    before = index.where("gone").drop("gone").withColumnsRenamed({"name": "previous_name", "series": "previous"})
    met = before.join(index.where("NOT gone").drop("gone"), ["release", "sigla_uf", "year", "value"])
    both = F.filter(F.arrays_zip("previous", "series"), lambda p: p["previous"].isNotNull() & p["series"].isNotNull())
    compared = met.select(
        F.col("release").alias("edition"), "sigla_uf", "previous_name", "name",
        F.size(F.filter(both, lambda p: p["previous"] == p["series"])).cast("long").alias("equal_years"),
        F.size(both).cast("long").alias("compared_years"),
    )
    return compared.where(F.col("equal_years") >= LEAST_EQUAL).distinct()


# -- plain-SQL statement (DuckDB dialect), for checking ----------------------------

RENAMED_MUNICIPALITIES_SQL = ALL_EDITIONS_PRELUDE + EDITION_VALUES_SQL + f"""
, members AS (SELECT DISTINCT release, nome AS name, sigla AS sigla_uf FROM known WHERE sheet_index = 0),
gone AS (
    SELECT release + 1 AS edition, name, sigla_uf FROM members m
    WHERE NOT EXISTS (SELECT 1 FROM members n WHERE n.release = m.release + 1 AND n.name = m.name AND n.sigla_uf = m.sigla_uf)
),
fresh AS (
    SELECT release AS edition, name, sigla_uf FROM members m
    WHERE NOT EXISTS (SELECT 1 FROM members n WHERE n.release = m.release - 1 AND n.name = m.name AND n.sigla_uf = m.sigla_uf)
)
SELECT CAST(g.edition AS INTEGER) AS edition, g.sigla_uf, g.name AS previous_name, f.name,
       count(*) FILTER (WHERE p.value = c.value) AS equal_years, count(*) AS compared_years
FROM gone g JOIN fresh f ON f.edition = g.edition AND f.sigla_uf = g.sigla_uf
JOIN vals p ON p.release = g.edition - 1 AND p.name = g.name AND p.sigla_uf = g.sigla_uf AND p.measure = 'pib'
JOIN vals c ON c.release = f.edition AND c.name = f.name AND c.sigla_uf = f.sigla_uf AND c.measure = 'pib' AND c.ano = p.ano
GROUP BY g.edition, g.sigla_uf, g.name, f.name
HAVING equal_years >= {LEAST_EQUAL}
"""
