"""Scheduled refreshes in one warehouse, whole JSON bodies, and very large amounts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sample_tables import data_root
from eventmart.functions.columns import money_sum
from eventmart.plans import layers
from eventmart.session import new_run_dir
from eventmart.sources.topic import contract_rejects
from eventmart.sources.warehouse import Warehouse


def test_a_second_refresh_keeps_the_history_of_the_first(spark):
    root, out = data_root("sf0.001"), new_run_dir(spark, "two-refreshes")
    versions = []
    for as_of in ("2026-04-01 00:00:00", "2026-04-02 00:00:00"):
        layers.refresh(spark, root, as_of=as_of, gated=False, out=out)
        versions.append([sorted(map(str, layers.read_table(Warehouse(spark, out), name).collect())) for name in ("dim_user", "dim_products", "fact_events", "fact_purchases")])
    assert versions[0] == versions[1]
    assert layers.read_table(Warehouse(spark, out), "dim_user").where(F.col("valid_from") == F.lit("2026-04-01").cast("timestamp_ntz")).count() > 0


def test_text_after_the_json_object_is_malformed(spark):
    event = json.dumps({"event_id": "e", "event_timestamp": 1, "event_name": "page_view"})
    bodies = [event, event + " ", event + " junk", event + event, event + "]", event + "}", "[" + event + "]", event + ', {"a": 1}']
    rows = [(0, i, bytes([0, 0, 0, 0, 1]) + body.encode()) for i, body in enumerate(bodies)]
    records = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_value binary").withColumn("kafka_ts", F.lit("2026-03-02").cast("timestamp"))
    assert {r.kafka_offset: r.reason for r in contract_rejects(records).collect()} == {i: "malformed_json" for i in range(2, len(bodies))}


def test_very_large_amounts_stay_in_revenue(spark):
    carts = spark.createDataFrame([(3e17,), (0.25,), (None,)], "cart_total double")
    assert carts.select(money_sum("cart_total")).first()[0] == 3e17
