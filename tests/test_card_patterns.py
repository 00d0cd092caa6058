"""Card-fraud patterns, restated losses and source agreement against brute force."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.__main__ import main
from cardflow.operators.joins import join_spread
from cardflow.operators.silver import routed_rows, with_times
from cardflow.plans import feed, investigation, rates
from cardflow.plans.common import feed_silver
from cardflow.session import run_dir
from cardflow.streaming.medallion import MedallionPaths, layer_counts
from tests.compare import rows_of


@pytest.fixture(params=["sf01", "odd", "made_up"])
def root(request, spark, sf01):
    if request.param != "made_up":
        return request.getfixturevalue(request.param)
    # Made-up transactions of one card for this test: a jump exactly an hour long, one a minute too long, two rows in
    # one minute, an online row, and test purchases on both edges of the day before a large one.
    rows = [("10:00", 1, "CA", 5.0), ("11:00", 1, "NY", 4.0), ("12:01", 1, "TX", 250.0), ("12:01", 1, "Italy", 0.0),
            ("12:30", 1, "", 1.0), ("12:01", 2, "TX", 200.0), ("12:02", 2, "TX", 900.0), ("12:02", 2, "TX", 3.0)]
    body = '{"User":"7","Card":"0","Year":"2024","Month":"3","Day":"%d","Time":"%s","Merchant State":"%s","Amount":"$%.2f","Is Fraud?":"Yes"}'
    arrived = dt.datetime(2024, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
    made = [(i, 0, i, arrived, bytearray((body % (day, time, state, usd)).encode())) for i, (time, day, state, usd) in enumerate(rows)]
    folder = run_dir(spark, "made_up")
    spark.createDataFrame(made, "msg_id long, hub_partition int, seq_no long, enqueued_at timestamp, body binary").write.parquet(f"{folder}/txn_messages.parquet")
    return folder


def by_card(spark, root):
    cards = defaultdict(list)
    for r in with_times(routed_rows(feed_silver(spark, root))).collect():
        if None not in (r.User, r.Card, r.event_time):
            cards[r.User, r.Card].append(r)
    return cards.values()


def test_state_jumps(spark, root):
    expected = {}
    for rows in by_card(spark, root):
        rows = [r for r in rows if r.merchant_state]
        for r in rows:
            others = {o.merchant_state for o in rows if dt.timedelta(0) <= r.event_time - o.event_time <= dt.timedelta(hours=1)}
            if len(others) > 1:
                expected[r.msg_id] = len(others) - 1
    assert {r.msg_id: r.other_states for r in investigation.card_state_jumps(spark, root).collect()} == expected


def test_testing_purchases(spark, root):
    expected = {}
    for rows in by_card(spark, root):
        tests = [r.event_time for r in rows if r.Amount_USD is not None and 0 < r.Amount_USD <= 5]
        for r in rows:
            if r.Amount_USD is not None and r.Amount_USD >= 200:
                n = sum(dt.timedelta(0) < r.event_time - t <= dt.timedelta(days=1) for t in tests)
                if n >= 2:
                    expected[r.msg_id] = n
    assert {r.msg_id: r.test_purchases for r in investigation.card_testing_purchases(spark, root).collect()} == expected


def test_restated_losses(spark, root):
    days = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    rows = with_times(feed_silver(spark, root, keep=("msg_id", "enqueued_at"))).withColumn("arrived", F.unix_seconds("enqueued_at"))
    for r in rows.where("is_fraud = 'Yes' and event_time is not null").collect():
        date = r.event_time.date()
        late = r.arrived >= (date - dt.date(1970, 1, 1)).days * 86400 + 86400
        days[date][2 * late] += 1
        days[date][2 * late + 1] += Decimal(str(r.Amount_USD or 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    expected = {d: (a, float(x), b, float(y), float(x + y)) for d, (a, x, b, y) in days.items()}
    assert {r[0]: tuple(r[1:]) for r in feed.fraud_loss_restatement(spark, root).collect()} == expected


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_source_agreement(spark, request, tables):
    root = request.getfixturevalue(tables)
    days = defaultdict(lambda: [0, 0])
    for r in rates.api_html_rate_spread(spark, root).withColumn("day", F.floor(F.unix_seconds("fetched_at") / 86400)).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r.day)
        days[day][0] += 1
        days[day][1] += abs(r.api_rate - r.html_rate) > 300
    got = rates.rate_json_html_agreement(spark, root).collect()
    assert {tuple(r) for r in got} == {(d, n, apart, apart / n) for d, (n, apart) in days.items()}


def test_future_dated_rows_are_listed_and_close_no_hour(spark):
    from cardflow.plans.streams import hourly_volume_watermarked

    # Made-up messages for this test: the first is dated 75 years ahead.
    body = '{"User":"1","Card":"0","Year":"%d","Month":"3","Day":"1","Time":"%02d:00","Amount":"$1.00","Is Fraud?":"No"}'
    made = [(i, 0, i, dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc), bytearray((body % (year, hour)).encode()))
            for i, (year, hour) in enumerate([(2099, 1), (2024, 1), (2024, 9)])]
    folder, schema = run_dir(spark, "future"), "msg_id long, hub_partition int, seq_no long, enqueued_at timestamp, body binary"
    for row in made:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/txn_messages.parquet")
    assert [r.msg_id for r in feed.future_dated_messages(spark, folder).collect()] == [0]
    assert 2099 not in {r.hour_start.year for r in hourly_volume_watermarked(spark, folder).collect()}
    assert hourly_volume_watermarked(spark, folder).count() >= 1


def test_spread_join_equals_a_plain_join(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, 0).otherwise(F.col("id") % 7).alias("k"))
    per_key = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    got = join_spread(rows, per_key, ["k"], ["id"])
    assert sorted(rows_of(got)) == sorted(rows_of(rows.join(per_key, "k")))


def test_chain_command_resumes(spark, sf01):
    lake = run_dir(spark, "chain_command")
    command = ["chain", "--source", sf01, "--option", "pathGlobFilter=txn_messages.parquet",
               "--rates", f"{sf01}/exchange_rates.parquet", "--lake", lake]
    assert main(command, spark=spark) == 0
    first = rows_of(layer_counts(spark, MedallionPaths(lake)))
    assert main(command, spark=spark) == 0
    assert sorted(rows_of(layer_counts(spark, MedallionPaths(lake)))) == sorted(first)
