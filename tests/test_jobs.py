"""Jobs without a SQL statement of their result, checked against brute-force
versions, exact round trips, error bounds or held-out accuracy."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardflow.operators.rates import EmptyRateTable, attach_rate_asof, rate_points
from cardflow.operators.reports import fraud_by_card
from cardflow.operators.silver import parse_silver, routed_rows, with_times
from cardflow.plans import export, feed, gold, investigation, model, quality, rates, serving, streams, volume
from cardflow.plans.common import bronze_routed, bronze_silver, feed_silver
from cardflow.session import run_dir
from cardflow.sources.tables import message_bronze, read_messages, read_rates
from tests.compare import rows_of


def test_amount_totals_agree_across_reports(spark, sf01):
    totals = [
        round(sum(r.total_fraud_amount or 0 for r in f(spark, sf01).collect()), 2)
        for f in (gold.fraud_by_card, gold.fraud_by_mcc, gold.fraud_by_card_mcc, gold.fraud_by_user_card)
    ]
    assert len(set(totals)) == 1
    recon = {r.outcome: r.rows for r in quality.layer_reconciliation(spark, sf01).collect()}
    assert sum(recon.values()) == spark.read.parquet(f"{sf01}/bronze_txn.parquet").count()


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    got = {r.MCC: r for r in volume.approx_amount_quantiles_by_mcc(spark, sf01).collect()}
    pdf = bronze_routed(spark, sf01).where(F.col("MCC").isNotNull() & F.col("Amount_USD").isNotNull()) \
        .select("MCC", "Amount_USD").toPandas()
    for mcc, g in pdf.groupby("MCC"):
        vals = sorted(g.Amount_USD)
        n = len(vals)
        r = got[mcc]
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(v <= est for v in vals)
            assert est in vals and abs(rank - math.ceil(q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_approx_distinct_cards_within_bounds(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    got = {r.merchant_name: r for r in volume.approx_distinct_cards_by_merchant(spark, sf01).collect()}
    rows = bronze_routed(spark, sf01).where(F.col("merchant_name").isNotNull())
    exact = rows.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct(F.when(F.col("User").isNotNull() & F.col("Card").isNotNull(),
                               F.struct("User", "Card"))).alias("cards"))
    for r in exact.collect():
        g = got[r.merchant_name]
        assert g.txn_count == r.n
        assert abs(g.approx_cards - r.cards) <= max(1, round(0.1 * r.cards))


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_asof_rate_equals_merge_asof(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    feed_rows = with_times(routed_rows(feed_silver(spark, sf01, keep=("msg_id",)))).select("msg_id", "event_ts")
    priced = attach_rate_asof(feed_rows, "event_ts", read_rates(spark, sf01)).toPandas()
    pts = rate_points(read_rates(spark, sf01)).toPandas().sort_values("updated_at")
    left = priced.dropna(subset=["event_ts"]).sort_values("event_ts")
    expected = pd.merge_asof(left, pts, left_on="event_ts", right_on="updated_at", direction="backward")
    assert (expected["rate_x"].fillna(-1) == expected["rate_y"].fillna(-1)).all()
    assert priced[priced.event_ts.isna()].rate.isna().all()


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_card_amount_outliers_equal_brute_force(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    pdf = routed_rows(feed_silver(spark, sf01, keep=("msg_id",))).where(
        F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("Amount_USD").isNotNull()
    ).select("msg_id", "User", "Card", "Amount_USD").toPandas()
    expected = set()
    for _, g in pdf.groupby(["User", "Card"]):
        mean, std = g.Amount_USD.mean(), g.Amount_USD.std(ddof=0)
        if len(g) >= 10 and std > 0:
            expected |= set(g[(g.Amount_USD - mean).abs() > 4 * std].msg_id)
    assert {r.msg_id for r in feed.card_amount_outliers(spark, sf01).collect()} == expected


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_common_point_of_purchase_equals_brute_force(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    pdf = with_times(routed_rows(bronze_silver(spark, sf01))).where(
        F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("event_time").isNotNull()
    ).select("User", "Card", "merchant_name", "event_time", "is_fraud").toPandas()
    first = pdf[pdf.is_fraud == "Yes"].groupby(["User", "Card"]).event_time.min()
    seen = {}
    for (u, c), t0 in first.items():
        v = pdf[(pdf.User == u) & (pdf.Card == c) & (pdf.is_fraud == "No") & pdf.merchant_name.notna()
                & (pdf.event_time >= t0 - pd.Timedelta(days=30)) & (pdf.event_time < t0)]
        for m in set(v.merchant_name):
            seen.setdefault(m, set()).add((u, c))
    expected = {m: len(s) for m, s in seen.items() if len(s) >= 3}
    got = {r.merchant_name: r.fraud_cards for r in investigation.common_point_of_purchase(spark, sf01).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_components_equal_union_find(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    edges = gold.bronze_fraud(spark, sf01).where(
        F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("merchant_name").isNotNull()
    ).select("User", "Card", "merchant_name").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, c, m in edges:
        a, b = find(("c", u, c)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in groups.values():
        merchants = sorted(n[1] for n in nodes if n[0] == "m")
        cards = [n for n in nodes if n[0] == "c"]
        for n in cards:
            expected[(n[1], n[2])] = (merchants[0], len(cards), len(merchants))
    got = {(r.User, r.Card): (r.component, r.component_cards, r.component_merchants)
           for r in investigation.fraud_card_merchant_components(spark, sf01).collect()}
    assert got == expected


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_auc_and_stream_scores(spark, sf01):
    batch = model.fraud_classifier_train(spark, sf01).toPandas()
    assert batch.msg_id.is_unique and batch.fraud_score.between(0, 1).all()
    assert _auc(list(batch.label), list(batch.fraud_score)) >= 0.70
    again = model.fraud_classifier_train(spark, sf01).toPandas()
    assert batch.sort_values("msg_id").fraud_score.round(12).tolist() == again.sort_values("msg_id").fraud_score.round(12).tolist()
    stream = streams.fraud_score_stream(spark, sf01).toPandas()
    merged = batch.merge(stream, on="msg_id", suffixes=("_b", "_s"))
    assert len(merged) == len(batch) == len(stream)
    assert ((merged.fraud_score_b - merged.fraud_score_s).abs() < 1e-9).all()


def test_csv_publish_round_trip(spark, sf01):
    out = export.csv_file_publish(spark, sf01).collect()
    lines = spark.read.parquet(f"{sf01}/txn_csv_lines.parquet").toPandas()
    data = lines[(lines.line_no > 1) & (lines.line.str.rstrip("\r").str.strip() != "")]
    assert len(out) == len(data)
    header_keys = ["User", "Card", "Year", "Month", "Day", "Time", "Amount", "Use Chip", "Merchant Name",
                   "Merchant City", "Merchant State", "Zip", "MCC", "Errors?", "Is Fraud?"]
    for r in out[:200]:
        body = json.loads(r.body)
        assert [k for k in body if k != "null"][: len(header_keys)] == header_keys[: len([k for k in body if k != "null"])]


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_gold_merge_law_and_rerun(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    path = f"{run_dir(spark, 'merge_test')}/table"
    merged = serving.gold_merge_by_card(spark, sf01, table_path=path)
    both = bronze_silver(spark, sf01).unionByName(
        parse_silver(message_bronze(read_messages(spark, sf01, "msg_id", "body"))))
    expected = fraud_by_card(both.where(F.col("is_fraud") == "Yes"))
    key = lambda rows: sorted(rows, key=repr)
    assert key(rows_of(merged)) == key(rows_of(expected))
    assert key(rows_of(serving.gold_merge_by_card(spark, sf01, table_path=path))) == key(rows_of(merged))


def test_rate_history_upsert_is_idempotent(spark, sf01):
    path = f"{run_dir(spark, 'upsert_test')}/table"
    first = rows_of(rates.rate_history_upsert(spark, sf01, table=path))
    second = rows_of(rates.rate_history_upsert(spark, sf01, table=path))
    assert sorted(first, key=repr) == sorted(second, key=repr)
    stored = spark.read.parquet(f"{sf01}/exchange_rates.parquet").count()
    keys = {(r[0], r[2]) for r in first}
    assert len(first) >= stored and len(keys) <= len(first)


def test_rate_crawl_append_fails_without_resolved_fetch(spark, sf01):
    table = f"{run_dir(spark, 'crawl_test')}/table"
    empty = spark.read.parquet(f"{sf01}/rate_fetches.parquet").limit(0).select(
        F.lit("USD").alias("currency"), F.lit(1.0).alias("rate"), F.col("fetched_at").alias("updated_at"))
    with pytest.raises(EmptyRateTable):
        rates.append_rates(empty, table)
    out = rates.rate_crawl_append(spark, sf01, table=None)
    resolved = rates.rate_resolve(spark, sf01).where(F.col("source") != "failed").count()
    assert out.count() == resolved


def test_gold_publish_registers_and_replaces(spark, sf01):
    first = serving.gold_publish(spark, sf01, name="gold_publish_test")
    assert sorted(rows_of(first), key=repr) == sorted(rows_of(gold.fraud_by_card(spark, sf01)), key=repr)
    again = serving.gold_publish(spark, sf01, name="gold_publish_test")
    assert spark.sql("SELECT COUNT(*) FROM gold_publish_test").first()[0] == again.count()
    cards = [r.Card for r in spark.table("gold_publish_test").collect()]
    assert cards == sorted(cards, key=lambda c: (c is not None, c))


def test_bronze_replay_counts_every_bronze_row(spark, sf01):
    bronze = spark.read.parquet(f"{sf01}/bronze_txn.parquet").unionByName(
        message_bronze(read_messages(spark, sf01, "msg_id", "body")))
    expected = fraud_by_card(parse_silver(bronze).where(F.col("is_fraud") == "Yes"))
    got = serving.bronze_replay(spark, sf01)
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(expected), key=repr)


def test_layer_operators_round_trip(spark, sf01):
    from cardflow.plans import layers

    scanned = {(r.file_name, r.line_no): r.asDict() for r in layers.csv_scan(spark, sf01).collect()}
    encoded = {(r.file_name, r.line_no): json.loads(r.body) for r in layers.json_encode(spark, sf01).collect()}
    published = sorted(r.body for r in layers.message_publish(spark, sf01).collect())
    assert set(scanned) == set(encoded)
    for key, row in scanned.items():
        body = {"surplus": None} | {"surplus" if k == "null" else k: v for k, v in encoded[key].items()}
        assert body == {k: v for k, v in row.items() if k not in ("file_name", "line_no")}
    assert published == sorted(r.body for r in layers.json_encode(spark, sf01).collect())
    parsed = layers.transaction_parse(spark, sf01)
    renamed = layers.column_rename(spark, sf01)
    assert renamed.columns[6] == "Amount" and "is_fraud" in renamed.columns
    assert sorted(rows_of(parsed), key=repr) == sorted(rows_of(renamed), key=repr)


def test_stream_scans_keep_every_row(spark, sf01):
    messages = spark.read.parquet(f"{sf01}/txn_messages.parquet")
    assert sorted(rows_of(streams.message_stream_scan(spark, sf01)), key=repr) == sorted(rows_of(messages), key=repr)
    bronze = spark.read.parquet(f"{sf01}/bronze_txn.parquet")
    assert sorted(rows_of(streams.table_stream_scan(spark, sf01))) == sorted(rows_of(bronze))


def test_components_on_a_long_chain(spark):
    from cardflow.operators.graph import card_merchant_components
    # Made-up chain of 40 cards and 41 merchants linked end to end, plus a separate pair.
    rows = [(i, 0, f"m{i:03d}") for i in range(40)] + [(i, 0, f"m{i + 1:03d}") for i in range(40)]
    rows += [(100, 1, "z1")]
    edges = spark.createDataFrame(rows, "User INT, Card INT, merchant_name STRING")
    got = {(r.User, r.Card): (r.component, r.component_cards, r.component_merchants)
           for r in card_merchant_components(edges, ["User", "Card"], "merchant_name").collect()}
    assert got[(100, 1)] == ("z1", 1, 1)
    assert all(got[(i, 0)] == ("m000", 40, 41) for i in range(40))
