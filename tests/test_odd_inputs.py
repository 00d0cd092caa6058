"""Rare but valid inputs.  All rows here are made up for the tests."""

import json

from pyspark.sql import functions as F

from cardflow.functions.csv import csv_cells
from cardflow.functions.money import money_sum
from cardflow.functions.rates import rate_from_html, rate_from_json
from cardflow.plans.serving import replay_bronze
from cardflow.schemas import MESSAGE_SCHEMA
from cardflow.session import run_dir
from cardflow.streaming.feed import broker_messages, decoded_feed
from cardflow.streaming.medallion import MedallionPaths, layer_counts, read_gold, run_medallion


def test_long_quoted_cell(spark):
    long = "a" * 100_000 + '""b'
    cells = spark.createDataFrame([(f'1,"{long},x",3',)], "line string").select(csv_cells(F.col("line"))).first()[0]
    assert cells == ["1", long.replace('""', '"') + ",x", "3"]


def test_large_amounts_count(spark):
    assert spark.createDataFrame([(5e16,), (1.0,)], "a double").select(money_sum(F.col("a"))).first()[0] == 5e16 + 1


def test_only_whole_json_objects_give_a_rate(spark):
    good = '{"usd": {"vnd": 1.5}}'
    bodies = [good, good + " junk", "{'usd': {'vnd': 1}}", good + "}", f"[{good}]", good[:-1], "", None, f" {good}\n"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string").orderBy("i")
    assert [r[0] for r in df.select(rate_from_json(F.col("b"))).collect()] == [1.5] + [None] * 7 + [1.5]


def test_character_references_in_a_rate_page(spark):
    prices = {"24,900&#46;50": 24900.5, "24&#x2C;900": 24900.0, " 24,900 &nbsp;": 24900.0, "&#8211;": None}
    pages = [(i, f"<tr><td>USD</td><td>x</td><td>{p}</td><td>1</td><td>2</td></tr>") for i, p in enumerate(prices)]
    df = spark.createDataFrame(pages, "i int, html string").orderBy("i")
    assert [r[0] for r in df.select(rate_from_html(F.col("html"))).collect()] == list(prices.values())


def message(i, day, label):
    body = {"User": "1", "Card": "2", "Year": "2024", "Month": "3", "Day": str(day), "Time": "10:00", "Amount": "$2.50", "Is Fraud?": label}
    return i, 0, i, f"2024-03-{day:02d} 10:00:00", json.dumps(body)


def feed(spark, rows, folder):
    df = spark.createDataFrame(rows, "msg_id long, hub_partition int, seq_no long, enqueued_at string, body string")
    for i in range(max(1, len(rows))):  # one file and micro-batch for each message, in this order
        part = df.where(F.col("msg_id") == (rows[i][0] if rows else -1))
        part.select(*(F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA)).coalesce(1).write.mode("append").parquet(folder)


def test_chain_keeps_lagging_messages_and_runs_without_fraud(spark):
    rates = spark.createDataFrame([("USD", 25000.0)], "currency string, rate double").withColumn("updated_at", F.current_timestamp())
    cases = {"No": [message(1, 20, "No"), message(2, 3, "No"), message(3, 1, "No")], "none": []}
    for name, rows in cases.items():
        paths = MedallionPaths(run_dir(spark, "odd_feed"))
        feed(spark, rows, f"{paths.root}/feed")
        run_medallion(spark, f"{paths.root}/feed", rates, paths, max_files_per_trigger=1)
        assert read_gold(spark, paths).count() == 0, name
        if rows:
            assert {r.layer: r.rows for r in layer_counts(spark, paths).collect()} == {
                "bronze": 3, "silver_fraud": 0, "silver_safe": 3, "gold": 0}


def test_replay_without_fraud(spark):
    rates = spark.createDataFrame([("USD", 25000.0)], "currency string, rate double").withColumn("updated_at", F.current_timestamp())
    for rows in ([(message(1, 2, "No")[4],)], []):
        bronze = spark.createDataFrame(rows, "transaction_data string")
        assert replay_bronze(spark, bronze, rates, run_dir(spark, "odd_replay")).count() == 0


def test_broker_records_become_messages(spark):
    at = "2024-03-01 10:00:00"
    kafka = spark.createDataFrame([(None, "{}", "t", 3, 7, at, 0)], "key binary, value string, topic string, partition int, offset long, timestamp string, timestampType int")
    hubs = spark.createDataFrame([("{}", "3", "1200", 7, at, None)], "body string, partition string, offset string, sequenceNumber long, enqueuedTime string, publisher string")
    rows = []
    for records, fmt in ((kafka, "kafka"), (hubs, "eventhubs")):
        messages = broker_messages(records, fmt)
        assert [f.dataType for f in messages.schema] == [f.dataType for f in MESSAGE_SCHEMA]
        assert decoded_feed(messages).first().transaction_data == "{}"
        rows += messages.collect()
    assert rows[0] == rows[1] and (rows[0].msg_id, rows[0].seq_no) == ((3 << 48) + 7, 7)
