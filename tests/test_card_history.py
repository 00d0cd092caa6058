"""Card history features, message layouts and whole export files against brute force."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.functions.transactions import json_key_types
from cardflow.operators.silver import parse_silver, routed_rows
from cardflow.plans import export, feed, investigation
from cardflow.plans.common import feed_silver
from cardflow.schemas import TRANSACTION_FIELDS
from cardflow.session import run_dir
from cardflow.sources.tables import read_csv_lines, read_messages

DAY = 86_400_000_000


def cents(value):
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(params=["sf01", "odd", "made_up"])
def root(request, spark):
    if request.param != "made_up":
        return request.getfixturevalue(request.param)
    # Made-up messages for this test: one card with ties, exact day distances, long pauses, unknown amounts and merchants.
    start = dt.datetime(2024, 3, 1, 23, 59, tzinfo=dt.timezone.utc)
    shifts = [0, 0, 1, 60, 86399, 86400, 86401, 86401, 400000, 486400, 486401]
    made = []
    for i, seconds in enumerate(shifts):
        fields = {"User": "7", "Card": "0", "Amount": "n/a" if i < 3 else f"${i}.005", "Is Fraud?": "No", "Merchant Name": str(i % 3)}
        if i == 4:
            del fields["Merchant Name"]
        made.append((i, 0, i, start + dt.timedelta(seconds=seconds), bytearray(json.dumps(fields).encode())))
    folder = run_dir(spark, "made_up_history")
    spark.createDataFrame(made, "msg_id long, hub_partition int, seq_no long, enqueued_at timestamp, body binary").write.parquet(f"{folder}/txn_messages.parquet")
    return folder


def test_card_history(spark, root):
    cards = defaultdict(list)
    silver = routed_rows(feed_silver(spark, root, keep=("msg_id", "enqueued_at"))).withColumn("at", F.unix_micros("enqueued_at"))
    for r in silver.where("User is not null and Card is not null").collect():
        cards[r.User, r.Card].append(r)
    expected = {}
    for rows in cards.values():
        for r in rows:
            history = [h for h in rows if h.at < r.at]
            spent = [cents(h.Amount_USD) for h in history if h.Amount_USD is not None]
            expected[r.msg_id] = (
                r.User, r.Card, r.is_fraud, len(history), sum(r.at - h.at <= DAY for h in history),
                (r.at - max(h.at for h in history)) / 1e6 if history else None, float(sum(spent)) if spent else None,
                None if r.merchant_name is None else any(h.merchant_name == r.merchant_name for h in history))
    got = investigation.card_history_features(spark, root).collect()
    assert len(got) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def kind(value):
    names = {str: "string", bool: "boolean", type(None): "null", tuple: "object", list: "array"}
    return names.get(type(value), "number")


def layout(text):
    """The (key, type) pairs of a JSON object, keys sent twice included."""
    def refuse(name):
        raise ValueError(name)

    try:
        found = json.loads(text, object_pairs_hook=tuple, parse_constant=refuse)
    except ValueError:
        return None
    return sorted({(k, kind(v)) for k, v in found}) if isinstance(found, tuple) else None


def test_message_layouts(spark, root):
    seen = defaultdict(list)
    for r in read_messages(spark, root, "msg_id", "enqueued_at", "body").dropDuplicates(["msg_id"]).collect():
        for pair in layout(bytes(r.body).decode("utf-8", "replace")) or ():
            seen[pair].append(r.enqueued_at)
    known = {name for name, _ in TRANSACTION_FIELDS}
    expected = {(k, t, k in known, len(at), min(at), max(at)) for (k, t), at in seen.items()}
    assert {tuple(r) for r in feed.feed_schema_drift(spark, root).collect()} == expected


def test_key_types_of_odd_objects(spark):
    # Made-up texts for this test.
    texts = ['{"a":1,"a":"x","a":2}', '{"a":{"b":1},"c":[],"d":null,"e":true,"f":1.5e3,"g":""}', "{'a':1}", '{"a":1} x', '{"a":1}{"b":2}',
             '{"a":1},{"b":2}', '{"a":1},"b":{}', "{}", "[]", "null", "", '{"a":NaN}', ' {"A ":12345678901234567890123} ', '{"\\u00e9":1}', '{"a":1']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.k and [tuple(p) for p in r.k] for r in df.select("i", json_key_types(F.col("t")).alias("k")).collect()}
    assert {texts[i]: k or None for i, k in got.items()} == {t: layout(t) or None for t in texts}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_whole_export_files(spark, request, tables):
    root = request.getfixturevalue(tables)
    records, routes, usd = Counter(), Counter(), defaultdict(list)
    published = export.csv_file_publish(spark, root).select("file_name", F.col("body").cast("string").alias("transaction_data"))
    for r in parse_silver(published, keep=("file_name",)).collect():
        records[r.file_name] += 1
        routes[r.file_name, r.is_fraud] += 1
        if r.is_fraud == "Yes" and r.Amount_USD is not None:
            usd[r.file_name].append(cents(r.Amount_USD))
    files = {r.file_name for r in read_csv_lines(spark, root).select("file_name").distinct().collect()}
    expected = {f: (records[f], routes[f, "Yes"], routes[f, "No"], records[f] - routes[f, "Yes"] - routes[f, "No"],
                    float(sum(usd[f])) if usd[f] else None) for f in files}
    assert {r[0]: tuple(r[1:]) for r in export.csv_history_load(spark, root).collect()} == expected
