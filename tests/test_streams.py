"""Streaming jobs equal the same computation in one batch, and survive
restarts without loss or double count."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardflow.operators.reports import fraud_by_card, hourly_volume
from cardflow.operators.silver import fraud_rows, parse_silver, routed_rows, with_times
from cardflow.plans import streams
from cardflow.plans.common import feed_silver
from cardflow.schemas import BRONZE_SCHEMA
from cardflow.session import run_dir
from cardflow.sources.tables import message_bronze, read_messages
from cardflow.streaming.feed import read_feed_stream
from cardflow.streaming.landing import first_copies, start_landing
from cardflow.streaming.medallion import MedallionPaths, read_bronze, start_bronze
from cardflow.streaming.pricing import read_routes, start_refreshing_rate_join
from tests.compare import rows_of


def land_feed(messages, folder, files):
    """Deliver messages as so many files into a folder that a stream reads."""
    messages.repartition(files).write.mode("append").parquet(folder)


def same(a, b):
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


@pytest.fixture(scope="module")
def feed_bronze(spark, sf01):
    return message_bronze(read_messages(spark, sf01, "msg_id", "body"))


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_bronze_ingest_lands_each_message_once(spark, request, tables):
    root = request.getfixturevalue(tables)
    same(streams.bronze_ingest(spark, root), message_bronze(read_messages(spark, root, "msg_id", "body")))


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_stream_gold_equals_batch(spark, request, tables):
    root = request.getfixturevalue(tables)
    bronze = message_bronze(read_messages(spark, root, "msg_id", "body"))
    same(streams.stream_fraud_by_card(spark, root), fraud_by_card(fraud_rows(parse_silver(bronze))))


def test_stream_hourly_volume_equals_batch_on_odd_tables(spark, odd):
    bronze = message_bronze(read_messages(spark, odd, "msg_id", "body"))
    same(streams.stream_hourly_volume(spark, odd), hourly_volume(with_times(routed_rows(parse_silver(bronze)))))


def test_medallion_layers_add_up(spark, sf01, feed_bronze):
    counts = {r.layer: r.rows for r in streams.medallion_run(spark, sf01).collect()}
    silver = parse_silver(feed_bronze)
    assert counts["bronze"] == feed_bronze.count()
    assert counts["silver_fraud"] == fraud_rows(silver).count()
    assert counts["silver_safe"] == silver.where(F.col("is_fraud") == "No").count()
    assert counts["gold"] == fraud_by_card(fraud_rows(silver)).count()


def test_stream_hourly_volume_equals_batch(spark, sf01, feed_bronze):
    batch = hourly_volume(with_times(routed_rows(parse_silver(feed_bronze))))
    same(streams.stream_hourly_volume(spark, sf01), batch)


def _routed_feed_pd(spark, root):
    feed = with_times(routed_rows(feed_silver(spark, root, keep=("msg_id",))))
    rows = feed.where(F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("event_time").isNotNull())
    return rows.select("User", "Card", "event_time", "Amount_USD").toPandas()


def _cents(values):
    vals = [round(v + 1e-9 if v >= 0 else v - 1e-9, 2) for v in values if v == v and v is not None]
    return round(sum(vals), 2) if vals else None


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_card_sessions_equal_brute_force(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    pdf = _routed_feed_pd(spark, sf01).sort_values(["User", "Card", "event_time"])
    expected = []
    for (u, c), g in pdf.groupby(["User", "Card"]):
        start = prev = None
        amounts = []
        for t, a in zip(g.event_time, g.Amount_USD):
            if prev is not None and t - prev >= pd.Timedelta(minutes=30):
                expected.append((u, c, start, prev + pd.Timedelta(minutes=30), len(amounts), _cents(amounts)))
                start, amounts = None, []
            start = t if start is None else start
            amounts.append(a)
            prev = t
        expected.append((u, c, start, prev + pd.Timedelta(minutes=30), len(amounts), _cents(amounts)))
    got = streams.stream_card_sessions(spark, sf01).collect()
    norm = lambda r: (int(r[0]), int(r[1]), pd.Timestamp(r[2]), pd.Timestamp(r[3]), int(r[4]), r[5])
    assert sorted(map(norm, got)) == sorted(map(norm, expected))


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_card_velocity_equals_brute_force(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    pdf = _routed_feed_pd(spark, sf01)
    expected = {}
    for u, c, t, a in zip(pdf.User, pdf.Card, pdf.event_time, pdf.Amount_USD):
        base = t.floor("10min")
        for k in range(6):
            start = base - pd.Timedelta(minutes=10 * k)
            expected.setdefault((u, c, start), []).append(a)
    got = {(r.User, r.Card, pd.Timestamp(r.window_start)): (r.txn_count, r.total_usd)
           for r in streams.card_velocity_sliding(spark, sf01).collect()}
    assert got == {k: (len(v), _cents(v)) for k, v in expected.items()}


def test_approx_distinct_users_within_bounds(spark, sf01):
    feed = with_times(routed_rows(feed_silver(spark, sf01, keep=("msg_id",))))
    exact = feed.where(F.col("User").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("h")).agg(
        F.countDistinct("User").alias("n"), F.count(F.lit(1)).alias("rows"))
    exact = {r.h: (r.n, r.rows) for r in exact.collect()}
    got = {r.hour_start: (r.approx_users, r.txn_count) for r in streams.stream_approx_distinct_users_hourly(spark, sf01).collect()}
    assert set(got) == set(exact)
    for h, (n, rows) in exact.items():
        est, cnt = got[h]
        assert cnt == rows
        assert abs(est - n) <= max(1, round(0.1 * n))


def test_restart_with_and_without_new_input(spark, sf01, feed_bronze):
    paths = MedallionPaths(run_dir(spark, "restart_test"))
    landing = f"{paths.root}/landing"
    msgs = read_messages(spark, sf01)
    cut = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
    land_feed(msgs.where(F.col("enqueued_at") < cut), landing, 2)

    def run():
        start_bronze(spark, read_feed_stream(spark, landing, max_files_per_trigger=1), paths).awaitTermination()
        return read_bronze(spark, paths)

    first = rows_of(run())
    assert sorted(rows_of(run()), key=repr) == sorted(first, key=repr)
    land_feed(msgs.where(F.col("enqueued_at") >= cut), landing, 2)
    same(run(), feed_bronze)


def test_refreshing_rate_reprices_only_new_batches(spark):
    base = run_dir(spark, "refresh_test")
    rates_path = f"{base}/rates"
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    schema = "currency string, rate double, updated_at timestamp"
    spark.createDataFrame([("USD", 24000.0, t0)], schema).write.parquet(rates_path)
    # Made-up transactions for this test.
    body = '{{"User": "1", "Card": "0", "Amount": "$10.00", "Is Fraud?": "{0}"}}'
    spark.createDataFrame([(body.format("Yes"),), (body.format("No"),)], "transaction_data string") \
        .coalesce(1).write.parquet(f"{base}/bronze")
    bronze = spark.readStream.schema(BRONZE_SCHEMA).parquet(f"{base}/bronze")
    load = lambda: spark.read.parquet(rates_path)
    start_refreshing_rate_join(bronze, load, f"{base}/tables", f"{base}/ck").awaitTermination()
    spark.createDataFrame([("USD", 25000.0, t0 + dt.timedelta(hours=1))], schema).write.mode("append").parquet(rates_path)
    spark.createDataFrame([(body.format("No"),)], "transaction_data string").write.mode("append").parquet(f"{base}/bronze")
    bronze = spark.readStream.schema(BRONZE_SCHEMA).parquet(f"{base}/bronze")
    start_refreshing_rate_join(bronze, load, f"{base}/tables", f"{base}/ck").awaitTermination()
    got = sorted((r.batch_id, r.route, r.rate, r.Amount_VND) for r in read_routes(spark, f"{base}/tables").collect())
    assert got == [(0, "fraud", 24000.0, 240000.0), (0, "safe", 24000.0, 240000.0), (1, "safe", 25000.0, 250000.0)]


def test_silver_route_equals_batch_routes(spark, sf01, feed_bronze):
    got = streams.silver_route(spark, sf01).drop("Amount_VND")
    silver = parse_silver(feed_bronze)
    expected = silver.where(F.col("is_fraud").isin("Yes", "No")).withColumn(
        "route", F.when(F.col("is_fraud") == "Yes", "fraud").otherwise("safe"))
    same(got, expected.select(*got.columns))


def test_live_chain_stopped_mid_feed_resumes(spark, sf01, feed_bronze):
    from cardflow.operators.rates import EmptyRateTable
    from cardflow.sources.tables import read_rates
    from cardflow.streaming.medallion import read_gold, start_medallion, start_silver

    paths = MedallionPaths(run_dir(spark, "live_test"))
    landing = f"{paths.root}/landing"
    msgs = read_messages(spark, sf01)
    cut = dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc)
    land_feed(msgs.where(F.col("enqueued_at") < cut), landing, 2)
    rates = read_rates(spark, sf01)
    with pytest.raises(EmptyRateTable):
        start_silver(spark, rates.limit(0), paths)

    def run_once():
        queries = start_medallion(spark, landing, rates, paths, trigger={"processingTime": "1 second"},
                                  max_files_per_trigger=1)
        for q in queries:
            q.processAllAvailable()
        for q in queries:
            q.stop()

    run_once()
    land_feed(msgs.where(F.col("enqueued_at") >= cut), landing, 2)
    run_once()
    same(read_gold(spark, paths), fraud_by_card(fraud_rows(parse_silver(feed_bronze))))


def test_scoring_restart_neither_rescores_nor_skips(spark, sf01):
    from cardflow.plans.model import fraud_classifier_train, scoring_start_col, train_fraud_model
    from cardflow.streaming.scoring import start_fraud_scoring

    base = run_dir(spark, "score_test")
    train_fraud_model(spark, sf01, f"{base}/model")
    landing = f"{base}/landing"
    msgs = read_messages(spark, sf01)
    cut = dt.datetime(2024, 3, 28, tzinfo=dt.timezone.utc)

    def run():
        feed = read_feed_stream(spark, landing, max_files_per_trigger=1)
        start_landing(feed, f"{base}/landed", f"{base}/ids", f"{base}/landing_ck", ("msg_id", "enqueued_at")).awaitTermination()
        landed = spark.readStream.schema(streams.LANDED).parquet(f"{base}/landed")
        start_fraud_scoring(landed, f"{base}/model", f"{base}/table", f"{base}/ck",
                            since=scoring_start_col()).awaitTermination()

    land_feed(msgs.where(F.col("enqueued_at") < cut), landing, 2)
    run()
    run()
    land_feed(msgs.where(F.col("enqueued_at") >= cut), landing, 2)
    run()
    got = spark.read.parquet(f"{base}/table").toPandas()
    batch = fraud_classifier_train(spark, sf01).toPandas()
    assert got.msg_id.is_unique and set(got.msg_id) == set(batch.msg_id)
    merged = got.merge(batch, on="msg_id")
    assert ((merged.fraud_score_x - merged.fraud_score_y).abs() < 1e-9).all()


def test_live_chain_stopped_abruptly_loses_and_repeats_nothing(spark, sf01, feed_bronze):
    import time as _time

    from cardflow.sources.tables import read_rates
    from cardflow.streaming.medallion import read_gold, start_medallion

    paths = MedallionPaths(run_dir(spark, "abrupt_test"))
    landing = f"{paths.root}/landing"
    land_feed(read_messages(spark, sf01), landing, 4)
    rates = read_rates(spark, sf01)
    queries = start_medallion(spark, landing, rates, paths, trigger={"processingTime": "500 milliseconds"},
                              max_files_per_trigger=1)
    deadline = _time.monotonic() + 120
    while not queries[1].recentProgress and _time.monotonic() < deadline:
        _time.sleep(0.1)
    for q in queries:
        q.stop()
    queries = start_medallion(spark, landing, rates, paths, trigger={"processingTime": "500 milliseconds"},
                              max_files_per_trigger=1)
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
    same(read_gold(spark, paths), fraud_by_card(fraud_rows(parse_silver(feed_bronze))))


def test_exact_dedupe_in_any_arrival_order(spark, sf01, feed_bronze):
    from cardflow.sources.tables import read_rates
    from cardflow.streaming.medallion import read_gold, run_medallion

    paths = MedallionPaths(run_dir(spark, "reverse_test"))
    landing = f"{paths.root}/landing"
    msgs = read_messages(spark, sf01)
    cut = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
    land_feed(msgs.where(F.col("enqueued_at") >= cut), landing, 2)
    land_feed(msgs.where(F.col("enqueued_at") < cut), landing, 2)
    run_medallion(spark, landing, read_rates(spark, sf01), paths, max_files_per_trigger=1)
    bronze = read_bronze(spark, paths)
    same(bronze, feed_bronze)
    same(read_gold(spark, paths), fraud_by_card(fraud_rows(parse_silver(feed_bronze))))


def test_chain_silver_can_refresh_the_rate_per_batch(spark):
    from cardflow.streaming.medallion import read_silver, start_silver

    paths = MedallionPaths(run_dir(spark, "silver_refresh_test"))
    rates_path = f"{paths.root}/rates"
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    schema = "currency string, rate double, updated_at timestamp"
    spark.createDataFrame([("USD", 24000.0, t0)], schema).write.parquet(rates_path)
    # Made-up transactions for this test.
    body = '{{"User": "1", "Card": "0", "Amount": "$10.00", "Is Fraud?": "{0}"}}'
    spark.createDataFrame([(body.format("Yes"),)], "transaction_data string").coalesce(1) \
        .write.parquet(paths.table("bronze"))
    load = lambda: spark.read.parquet(rates_path)
    start_silver(spark, load(), paths, refresh_rate=load).awaitTermination()
    spark.createDataFrame([("USD", 25000.0, t0 + dt.timedelta(hours=1))], schema).write.mode("append").parquet(rates_path)
    spark.createDataFrame([(body.format("No"),)], "transaction_data string").coalesce(1) \
        .write.mode("append").parquet(paths.table("bronze"))
    start_silver(spark, load(), paths, refresh_rate=load).awaitTermination()
    assert [r.Amount_VND for r in read_silver(spark, paths, "fraud").collect()] == [240000.0]
    assert [r.Amount_VND for r in read_silver(spark, paths, "safe").collect()] == [250000.0]


def test_chain_restart_without_input_changes_no_table(spark, sf01):
    from cardflow.sources.tables import read_rates
    from cardflow.streaming.medallion import layer_counts, read_gold, read_silver, run_medallion

    paths = MedallionPaths(run_dir(spark, "noop_restart_test"))
    landing = f"{paths.root}/landing"
    land_feed(read_messages(spark, sf01), landing, 2)
    rates = read_rates(spark, sf01)

    def snapshot():
        bronze = rows_of(read_bronze(spark, paths))
        fraud = rows_of(read_silver(spark, paths, "fraud"))
        safe = rows_of(read_silver(spark, paths, "safe"))
        return [sorted(x, key=repr) for x in (bronze, fraud, safe, rows_of(read_gold(spark, paths)),
                                              rows_of(layer_counts(spark, paths)))]

    run_medallion(spark, landing, rates, paths, max_files_per_trigger=1)
    first = snapshot()
    run_medallion(spark, landing, rates, paths, max_files_per_trigger=1)
    assert snapshot() == first


def test_landing_without_state(spark):
    """Newest first, copies within and across batches, and a batch tried twice."""
    ids = f"{run_dir(spark, 'ids_test')}/ids"
    hour = lambda i: dt.datetime(2024, 3, 1 + i // 24, i % 24, 30, tzinfo=dt.timezone.utc)
    rows = lambda *numbers: spark.createDataFrame([(i, hour(i), bytearray(b"%d" % i)) for i in numbers], "msg_id long, enqueued_at timestamp, body binary")
    new = lambda batch, number: sorted(r.msg_id for r in first_copies(batch, ids, number).collect())
    assert new(rows(40, 41, 41, 60), 0) == [40, 41, 60]
    assert new(rows(40, 41, 41, 60), 0) == [40, 41, 60]  # its own ids don't count
    assert new(rows(3, 41, 60, 61, 3), 1) == [3, 61]
    assert new(rows(3, 40, 41), 2) == [] and new(rows(), 3) == []


def test_tables_in_another_format(spark, odd):
    from cardflow.__main__ import main
    from cardflow.sources import fs
    from cardflow.streaming.medallion import read_gold

    paths = MedallionPaths(run_dir(spark, "orc_test"), "orc")
    land_feed(read_messages(spark, odd), f"{paths.root}/landing", 2)
    main(["chain", "--source", f"{paths.root}/landing", "--rates", f"{odd}/exchange_rates.parquet", "--lake", paths.root, "--table-format", "orc"], spark)
    same(read_gold(spark, paths), streams.stream_fraud_by_card(spark, odd))
    assert fs.list_files(spark, f"{paths.table('bronze')}/batch_id=0", ".orc")
