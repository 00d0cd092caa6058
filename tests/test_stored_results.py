"""Changes between table versions, stored summaries and matched streams, against brute force."""

import datetime as dt
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.operators.changes import apply_changes, row_changes
from cardflow.operators.reports import fraud_loss_by
from cardflow.operators.silver import fraud_rows, routed_rows, with_event_time
from cardflow.plans import gold, serving, streams, volume
from cardflow.plans.common import feed_silver
from cardflow.sources.versioned import VersionedTable
from cardflow.streaming.reports import purchases_after_fraud_stream

BY_CARD = "User int, Card int, amount double, cases long"


@pytest.fixture(params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_changes_rebuild_the_new_version(spark):
    # Made-up totals.
    old = spark.createDataFrame([(1, 0, 5.0, 1), (1, None, None, 0), (2, 0, 1.0, 1), (None, None, 3.0, 2)], BY_CARD)
    new = spark.createDataFrame([(1, 0, 5.0, 1), (1, None, 0.0, 0), (None, None, 3.0, 3), (4, 1, None, 1)], BY_CARD)
    keys, values = ["User", "Card"], ["amount", "cases"]
    changes = row_changes(old, new, keys, values)
    assert {(r.User, r.Card): r.change for r in changes.collect()} == {
        (1, None): "update", (2, 0): "delete", (None, None): "update", (4, 1): "insert"}
    assert sorted(map(repr, apply_changes(old, changes, keys, values).collect())) == sorted(map(repr, new.collect()))
    assert row_changes(old, old, keys, values).count() == 0 and row_changes(old.limit(0), new, keys, values).count() == 4


def test_gold_version_changes(spark, root):
    feed = fraud_loss_by(fraud_rows(feed_silver(spark, root)), ["User", "Card"])
    old, new = ({(r[0], r[1]): (r[2], r[3]) for r in t.collect()} for t in (gold.fraud_by_user_card(spark, root), feed))
    expected = {k: (*old.get(k, (None, None)), *new.get(k, (None, None))) for k in old | new if old.get(k) != new.get(k)}
    got = serving.gold_version_changes(spark, root).collect()
    assert {(r.User, r.Card): (r.old_amount, r.old_cases, r.new_amount, r.new_cases) for r in got} == expected
    assert {r.change for r in got} == {"insert", "update", "delete"} and len(got) == len(expected)


def test_rolling_card_activity_is_within_its_bounds(spark, root):
    rows = with_event_time(routed_rows(feed_silver(spark, root))).where("event_time is not null").select(
        F.to_date("event_time"), "User", "Card", "Amount_USD").collect()
    by_day = defaultdict(list)
    for day, *rest in rows:
        by_day[day].append(rest)
    got = {r.txn_date: r for r in volume.rolling_card_activity(spark, root).collect()}
    assert set(got) == set(by_day)
    for day, r in got.items():
        period = [x for i in range(7) for x in by_day.get(day - dt.timedelta(days=i), [])]
        cards = len({(u, c) for u, c, _ in period if u is not None and c is not None})
        amounts = np.sort([a for *_, a in period if a is not None])
        assert r.txn_count == len(period) and abs(r.approx_cards - cards) <= max(1, cards * 0.1)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not len(amounts):
                assert value is None
                continue
            assert value in amounts
            assert np.searchsorted(amounts, value) <= (q + 0.02) * len(amounts)
            assert np.searchsorted(amounts, value, "right") >= (q - 0.02) * len(amounts)


def test_purchases_after_fraud(spark, root):
    rows = routed_rows(feed_silver(spark, root, keep=("msg_id", "enqueued_at"))).where("User is not null and Card is not null").select(
        "msg_id", "User", "Card", F.unix_micros("enqueued_at").alias("at"), "is_fraud", "Amount_USD").collect()
    frauds = defaultdict(list)
    for r in rows:
        if r.is_fraud == "Yes":
            frauds[r.User, r.Card].append(r)
    expected = {(f.msg_id, r.msg_id): ((r.at - f.at) / 1e6, r.Amount_USD) for r in rows if r.is_fraud == "No"
                for f in frauds[r.User, r.Card] if 0 < r.at - f.at <= 86_400_000_000}
    got = streams.purchases_after_fraud(spark, root).collect()
    assert expected and len(got) == len(expected)
    assert {(r.fraud_msg_id, r.safe_msg_id): (r.seconds_after, r.Amount_USD) for r in got} == expected


def test_exactly_a_day_after(spark):
    at = dt.datetime(2024, 3, 1, 23, 59, tzinfo=dt.timezone.utc)
    # Made-up messages.
    one = lambda i, seconds: spark.createDataFrame([(i, 7, 0, at + dt.timedelta(seconds=seconds), 1.0)], "msg_id long, User int, Card int, enqueued_at timestamp, Amount_USD double")
    safe = one(2, 86_400).union(one(3, 86_401)).union(one(4, 0)).union(one(5, -1)).union(one(6, 1))
    assert sorted((r.safe_msg_id, r.seconds_after) for r in purchases_after_fraud_stream(one(1, 0), safe).collect()) == [(2, 86_400.0), (6, 1.0)]


def test_a_key_lookup_reads_few_files_of_a_sorted_table(spark, tmp_path):
    """Made-up cards: neither column's range tells which file holds a card."""
    cards = spark.range(100_000).select((F.col("id") % 1000).alias("User"), F.xxhash64("id").alias("Card"))
    path = VersionedTable(spark, str(tmp_path)).commit(cards, files=5, sort_by=["User", "Card"])
    files = sorted(tmp_path.glob("v*/*.parquet"))
    wanted = cards.where("User = 77").first().Card
    without = [duckdb.sql(f"SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe('{f}', 'Card', {wanted})").fetchall()[0][0] for f in files]
    assert len(files) == 5 and sum(not w for w in without) <= 2
    holds = [spark.read.parquet(str(f)).where(F.col("Card") == wanted).count() for f in files]
    assert sum(holds) == 1 and not without[holds.index(1)]
    assert spark.read.parquet(path).count() == 100_000
