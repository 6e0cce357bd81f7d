"""Past editions kept readable: the six silver tables of every edition as one version each.

Keys are ranks within an edition, so tables of different editions don't mix. An
:class:`EditionArchive` gives each edition a namespace of its own in one store.
Its six tables are written with a single commit: readers see a complete edition
or none, a failed load leaves what was there, and loading an edition again
replaces that edition alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverbook.layout import DEFAULT_LAYOUT, TAGGED_SCHEMA, Layout
from silverbook.operators.dimensions import build_dim_municipio, dim_tempo, dim_uf, municipality_with_state
from silverbook.operators.facts import build_fact
from silverbook.plans.edition_sql import ALL_EDITIONS_PRELUDE
from silverbook.plans.silver import SilverTables, bronze_by_measure, read_silver
from silverbook.sources.sinks import TableStore

LOADS_TABLE = "edition_loads"
LOADS_SCHEMA = T.StructType(
    [T.StructField("edition", T.IntegerType()), T.StructField("published", T.BooleanType()), T.StructField("reason", T.StringType())]
)
_BAD_CELL = re.compile(r"unparsable cell text: .*?(?= SQLSTATE: |$)", re.MULTILINE)


class EditionArchive:
    """Silver tables of many editions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT, register: bool = True):
        self.spark, self.root, self.layout, self.register = spark, root, layout, register
        self._log = TableStore(spark, root, "silver_editions", register)

    def _store(self, edition: int) -> TableStore:
        return TableStore(self.spark, self.root, f"silver_{edition}", self.register)

    def publish(self, edition: int, rows: DataFrame) -> None:
        """Write the six tables of an edition from its measure-sheet rows, all or none."""
        layout, bronze = self.layout, bronze_by_measure(rows, self.layout)

        def fact(measure: str):
            return lambda new: build_fact(
                bronze[measure], municipality_with_state(new["dim_municipio"], new["dim_uf"]), new["dim_tempo"], measure, layout
            )

        self._store(edition).replace_all(
            {
                "dim_uf": lambda _: dim_uf(self.spark, layout).coalesce(1),  # sizes fixed by the layout
                "dim_tempo": lambda _: dim_tempo(self.spark, layout).coalesce(1),
                "dim_municipio": lambda new: build_dim_municipio(bronze[layout.measures[0]], new["dim_uf"], layout.label_col),
            }
            | {layout.fact_table(m): fact(m) for m in layout.measures}
        )

    def load(self, editions: Iterable[int], rows: DataFrame) -> DataFrame:
        """Publish several editions in ascending order; returns the record of all loads.

        ``rows`` are measure-sheet rows with their ``release``. An edition with a
        cell that can't be read publishes nothing, is recorded with that cell's
        text as the reason, and the next edition follows. Any other error ends
        the load; running it again gives the same versions.
        """
        for edition in sorted(set(editions)):
            try:
                self.publish(edition, rows.where(F.col("release") == edition))
                reason = None
            except (PySparkException, Py4JError) as error:
                found = _BAD_CELL.search(str(error))
                if found is None:
                    raise
                reason = found[0]
            self._record(edition, reason)
        return self.loads()

    def _record(self, edition: int, reason: str | None) -> None:
        others = [tuple(r) for r in self.loads().where(F.col("edition") != edition).collect()]  # one row for each edition
        record = self.spark.createDataFrame([*others, (edition, reason is None, reason)], LOADS_SCHEMA)
        self._log.replace(record.coalesce(1), LOADS_TABLE)

    def loads(self) -> DataFrame:
        """``edition, published, reason``: how the last load of each edition ended."""
        return self._log.read(LOADS_TABLE) if self._log.exists(LOADS_TABLE) else self.spark.createDataFrame([], LOADS_SCHEMA)

    def editions(self) -> list[int]:
        """Editions that can be read, also if a later load of them failed."""
        recorded = [r.edition for r in self.loads().select("edition").collect()]
        return sorted(e for e in recorded if self._store(e).exists("dim_municipio"))

    def read(self, edition: int) -> SilverTables:
        """The six tables of one edition."""
        return read_silver(self._store(edition), self.layout)

    def tagged(self) -> DataFrame:
        """All readable editions in one DataFrame: ``edition``, then the columns of tagged silver tables."""
        out = self.spark.createDataFrame([], T.StructType([T.StructField("edition", T.IntegerType()), *TAGGED_SCHEMA.fields]))
        for edition in self.editions():
            out = out.unionByName(self.read(edition).tagged(self.layout).select(F.lit(edition).alias("edition"), "*"))
        return out


# -- plain-SQL statement (DuckDB dialect), for checking ----------------------------

SILVER_EDITION_ARCHIVE_SQL = ALL_EDITIONS_PRELUDE + """
, editions AS (SELECT DISTINCT CAST(release AS INTEGER) AS edition FROM edition)
SELECT edition, 'dim_uf' AS table_name, uf_id AS id, nome_uf AS name, sigla_uf, CAST(NULL AS BIGINT) AS uf_id,
       CAST(NULL AS INTEGER) AS ano, CAST(NULL AS BIGINT) AS ano_id, CAST(NULL AS DOUBLE) AS valor
FROM editions CROSS JOIN uf
UNION ALL
SELECT edition, 'dim_tempo', CAST(y - 2001 AS BIGINT), NULL, NULL, NULL, CAST(y AS INTEGER), NULL, NULL
FROM editions CROSS JOIN range(2002, 2024) t(y)
UNION ALL
SELECT CAST(release AS INTEGER), 'dim_municipio', CAST(municipio_id AS BIGINT), nome_municipio, NULL, uf_id, NULL, NULL, NULL FROM dim
UNION ALL
SELECT CAST(release AS INTEGER), CASE sheet_index WHEN 0 THEN 'fact_pib' WHEN 1 THEN 'fact_imp' ELSE 'fact_valor_add' END,
       CAST(municipio_id AS BIGINT), NULL, NULL, NULL, NULL, ano_id, valor
FROM facts
"""
