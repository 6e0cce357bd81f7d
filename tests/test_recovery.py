"""Loads that fail, files that are damaged, deliveries that tie: nothing wrong becomes visible."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from silverbook import jobs
from silverbook.layout import NUMBER_PATTERN
from silverbook.sources.sinks import TableStore
from silverbook.streaming.manifest import classify_lateness


def test_failed_load_leaves_all_tables_as_they_were(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), register=False)
    rows = lambda n: lambda _: spark.range(n)
    store.replace_all({"members": rows(1), "values": rows(1)})
    with pytest.raises(Exception, match="made to fail"):
        store.replace_all({"members": rows(2), "values": lambda new: new["members"].select(F.raise_error(F.lit("made to fail")).alias("id"))})
    assert (store.read("members").count(), store.read("values").count()) == (1, 1)
    store.replace_all({"members": rows(3), "values": lambda new: new["members"]})
    assert (store.read("members").count(), store.read("values").count()) == (3, 3)


def test_equal_landing_times_do_not_see_each_other_across_batches(spark):
    day = lambda n: datetime(2024, 1, 1 + n)
    batch = spark.createDataFrame([(2, 2024, day(0), day(20))], "delivery_id long, release int, published_at timestamp, landed_at timestamp")
    micros = batch.select(F.unix_micros("landed_at"), F.unix_micros("published_at")).first()
    later = micros[1] + 40 * 86_400_000_000
    status = lambda last: classify_lateness(batch, last, later, None).first().status
    assert status(micros[0]) == "on_time"
    assert status(micros[0] - 1) == "late"


def test_number_must_be_the_whole_text(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), (" 12",), ("-1.5e3",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(NUMBER_PATTERN)).collect()] == [True, False, False, True]


def test_job_without_a_store_leaves_the_catalog_alone(spark, small_dir):
    before = {t.name for t in spark.catalog.listTables("silver")} if spark.catalog.databaseExists("silver") else None
    jobs.dim_municipio(spark, small_dir).count()
    after = {t.name for t in spark.catalog.listTables("silver")} if spark.catalog.databaseExists("silver") else None
    assert before == after
