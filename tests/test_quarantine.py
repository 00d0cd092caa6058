"""Quarantined rows that are read again, files with differing headers and the rule scorecard."""

import json
from collections import Counter

from cardflow.operators.silver import fraud_rows
from cardflow.plans import feed, investigation, quality
from cardflow.plans.common import feed_silver
from cardflow.plans.export import csv_records, named_cells
from cardflow.session import run_dir
from cardflow.sources.versioned import VersionedTable
from cardflow.streaming.medallion import MedallionPaths, read_silver
from tests.compare import rows_of

# Made-up messages: text, then the route and user it should get.
MESSAGES = [
    ('{"User": "1", "Is Fraud?": "yes"}', "fraud", 1), ('{"user": "2", "IS FRAUD?": " No\\t"}', "safe", 2),
    ('{"USER": "3", "User": "4", "user": "5", "is fraud?": "NO"}', "safe", 4), ('{"USER": "6", "user": "7", "is fraud?": "Yes "}', "fraud", 6),
    ('{"User": null, "user": "8", "is fraud?": "YES"}', "fraud", None), ('{"User": "9", "Is Fraud?": "N", "is fraud?": "Yes"}', None, None),
    ('{"User": "1", "Is Fraud?": ""}', None, None), ('{"is fraud?": "yes"', None, None), ('[{"is fraud?": "yes"}]', None, None), ("oops", None, None), ("{}", None, None),
]


def test_reprocessing_repairs_each_row_once(spark):
    base = run_dir(spark, "repair_test")
    table, paths = VersionedTable(spark, f"{base}/quarantine"), MedallionPaths(base)
    table.commit(spark.createDataFrame([(m[0], "reason") for m in MESSAGES + MESSAGES[:1]], "transaction_data string, reason string"))
    got = quality.reprocess_quarantine(table, paths, 25_000.0)
    assert Counter((r.transaction_data, r.route, r.User) for r in got.collect()) == Counter(m for m in MESSAGES + MESSAGES[:1] if m[1])
    assert Counter(r.transaction_data for r in table.read().collect()) == Counter(m[0] for m in MESSAGES if not m[1])
    assert quality.reprocess_quarantine(table, paths, 26_000.0).count() == 0
    assert sorted(r.User for r in read_silver(spark, paths, "safe").collect()) == [2, 4]
    assert read_silver(spark, paths, "fraud").count() == 4


def test_quarantine_job_on_stored_rows(spark, sf01):
    expected = Counter()
    for text, _ in quality.unrouted_quarantine(spark, sf01).collect():
        try:
            row = json.loads(text)
        except ValueError:
            continue
        if isinstance(row, dict):
            label = row.get("Is Fraud?", next((v for k, v in row.items() if k.lower() == "is fraud?"), None))
            if str(label).strip().lower() in ("yes", "no"):
                expected[text, "fraud" if label.strip().lower() == "yes" else "safe"] += 1
    got = quality.quarantine_reprocess(spark, sf01).collect()
    assert expected and Counter((r.transaction_data, r.route) for r in got) == expected


def test_files_with_other_headers_load_together(spark):
    lines = {"a.csv": ["﻿User,Amount,user", "1,$2.00,x", "2", "3,,y,more,cells"], "b.csv": ["Amount,Note,line_no,Note,", '"$1,5",n,7,last,u']}
    rows = [(f, i, text) for f, texts in lines.items() for i, text in enumerate(texts, 1)]
    got = named_cells(csv_records(spark.createDataFrame(rows, "file_name string, line_no int, line string")))
    assert got.columns == ["file_name", "line_no", "User", "Amount", "user_", "Note", "line_no_", "_", "surplus"]
    assert sorted(rows_of(got), key=repr) == sorted([
        ("a.csv", 2, "1", "$2.00", "x", None, None, None, None), ("a.csv", 3, "2", None, None, None, None, None, None),
        ("a.csv", 4, "3", "", "y", None, None, None, ["more", "cells"]), ("b.csv", 2, None, "$1,5", None, "last", "7", "u", None)], key=repr)


def test_rule_scorecard(spark, sf01):
    frauds = {r.msg_id for r in fraud_rows(feed_silver(spark, sf01)).select("msg_id").collect()}
    rules = {"card_state_jumps": investigation.card_state_jumps, "card_testing_purchases": investigation.card_testing_purchases,
             "card_amount_outliers": feed.card_amount_outliers}
    got = {r.rule: r for r in investigation.fraud_rule_scorecard(spark, sf01).collect()}
    assert set(got) == {*rules, "merchant_volume_spikes", "any"}
    for rule, job in rules.items():
        flagged = {r.msg_id for r in job(spark, sf01).select("msg_id").collect()}
        hits = len(flagged & frauds)
        assert tuple(got[rule]) == (rule, len(flagged), hits, hits / len(flagged) if flagged else None, hits / len(frauds))
    assert max(r.flagged for k, r in got.items() if k != "any") <= got["any"].flagged <= sum(r.flagged for k, r in got.items() if k != "any")
