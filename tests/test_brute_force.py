"""Rate extraction, CSV publishing and feed-lag reports against
independent brute-force versions written with Python's standard library and
pandas."""

import csv
import datetime as dt
import html.parser
import json
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardflow.operators.silver import routed_rows, with_times
from cardflow.plans import export, feed, rates, streams
from cardflow.plans.common import feed_silver

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


class RowCells(html.parser.HTMLParser):
    """<tr> rows in document order with the text of their <td> cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.row, self.cell, self.skip = [], None, None, 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self._close_cell()
            self.cell = [] if tag == "td" else None

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip -= 1
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag in ("tr", "table"):
            self._close_row()

    def handle_data(self, data):
        if self.cell is not None and not self.skip:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).replace("\xa0", " "))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def close(self):
        super().close()
        self._close_row()


def expected_html_rate(page):
    if page is None:
        return None
    p = RowCells()
    p.feed(page)
    p.close()
    for cells in p.rows:
        if len(cells) >= 5 and "USD" in cells[0]:
            text = cells[2].strip().replace(",", "")
            return float(text) if NUMBER.match(text) else None
    return None


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_rate_from_html_equals_html_parser(spark, request, tables):
    root = request.getfixturevalue(tables)
    pages = {r.fetch_id: r.html for r in spark.read.parquet(f"{root}/rate_fetches.parquet").collect()}
    got = {r.fetch_id: r.html_rate for r in rates.rate_from_html(spark, root).collect()}
    assert got == {k: expected_html_rate(v) for k, v in pages.items()}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_csv_publish_equals_csv_module(spark, request, tables):
    root = request.getfixturevalue(tables)
    lines = spark.read.parquet(f"{root}/txn_csv_lines.parquet").toPandas().sort_values(["file_name", "line_no"])
    expected = {}
    for name, g in lines.groupby("file_name"):
        texts = [t[:-1] if t.endswith("\r") else t for t in g.line]
        header = next(csv.reader([texts[0].lstrip("\ufeff")]))
        for no, text in zip(list(g.line_no)[1:], texts[1:]):
            if text.strip() == "":
                continue
            cells = next(csv.reader([text]))
            body = {h: (cells[i] if i < len(cells) else None) for i, h in enumerate(header)}
            if len(cells) > len(header):
                body["null"] = cells[len(header):]
            expected[(name, no)] = body
    got = {(r.file_name, r.line_no): json.loads(r.body) for r in export.csv_file_publish(spark, root).collect()}
    assert got == expected


def _feed_pd(spark, root):
    f = with_times(feed_silver(spark, root, keep=("msg_id", "enqueued_at")))
    return f.select("msg_id", "enqueued_at", "event_ts", "event_time", "is_fraud", "Amount_USD").toPandas()


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_late_arrival_report_equals_pandas(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    pdf = _feed_pd(spark, sf01)
    enq = pd.to_datetime(pdf.enqueued_at, utc=True)
    ev = pd.to_datetime(pdf.event_ts, utc=True)
    pdf["lag"] = (enq - ev).dt.total_seconds()
    pdf["d"] = enq.dt.date
    exp = {}
    for d, g in pdf.groupby("d"):
        timed = g[g.event_ts.notna()]
        exp[d] = (len(g), len(timed), int((timed.lag > 3600).sum()),
                  round(timed.lag.max(), 3) if len(timed) else None)
    got = {r.arrival_date: (r.messages, r.timed, r.late_messages,
                            round(r.max_lag_seconds, 3) if r.max_lag_seconds is not None else None)
           for r in feed.late_arrival_report(spark, sf01).collect()}
    assert got == exp


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_arrival_lag_quantiles_within_rank_error(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    pdf = _feed_pd(spark, sf01)
    pdf = pdf[pdf.event_ts.notna()].copy()
    enq = pd.to_datetime(pdf.enqueued_at, utc=True)
    pdf["lag"] = (enq - pd.to_datetime(pdf.event_ts, utc=True)).dt.total_seconds()
    pdf["h"] = enq.dt.floor("h")
    got = {pd.Timestamp(r.arrival_hour).tz_localize("UTC") if pd.Timestamp(r.arrival_hour).tzinfo is None
           else pd.Timestamp(r.arrival_hour): r for r in feed.approx_arrival_lag_quantiles(spark, sf01).collect()}
    assert len(got) == pdf.h.nunique()
    for h, g in pdf.groupby("h"):
        vals = sorted(g.lag)
        n = len(vals)
        r = got[h]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank = sum(v <= est + 1e-9 for v in vals)
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n + 1


def test_silver_live_rate_equals_merge_asof(spark, sf01):
    got = streams.silver_live_rate(spark, sf01).toPandas()
    pts = spark.read.parquet(f"{sf01}/exchange_rates.parquet").groupBy("updated_at").agg(
        F.max("rate").alias("r")).toPandas().sort_values("updated_at")
    routed = routed_rows(feed_silver(spark, sf01, keep=("msg_id", "enqueued_at"))).select("msg_id", "enqueued_at").toPandas()
    exp = pd.merge_asof(routed.sort_values("enqueued_at"), pts, left_on="enqueued_at", right_on="updated_at")
    merged = exp.merge(got, on="msg_id")
    assert len(merged) == len(routed) == len(got)
    assert (merged.r.fillna(-1) == merged.rate.fillna(-1)).all()


def expected_json_rate(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    usd = doc.get("usd") if isinstance(doc, dict) else None
    vnd = usd.get("vnd") if isinstance(usd, dict) else None
    if isinstance(vnd, bool) or vnd is None:
        return None
    if isinstance(vnd, (int, float)):
        return float(vnd)
    if isinstance(vnd, str) and NUMBER.match(vnd.strip()):
        return float(vnd.strip())
    return None


def _resolved(spark, root):
    out = []
    for r in spark.read.parquet(f"{root}/rate_fetches.parquet").collect():
        api, page = expected_json_rate(r.api_body), expected_html_rate(r.html)
        if api is not None:
            rate, source = (api, "api") if api != 0 else (None, "failed")
        elif page is not None and page != 0:
            rate, source = page, "html"
        else:
            rate, source = None, "failed"
        out.append((r.fetch_id, r.fetched_at, api, page, rate, source))
    return out


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_rate_reports_equal_brute_force(spark, request, tables):
    root = request.getfixturevalue(tables)
    fetches = _resolved(spark, root)
    got = {r.fetch_id: (r.rate, r.source) for r in rates.rate_resolve(spark, root).collect()}
    assert got == {f[0]: (f[4], f[5]) for f in fetches}

    daily = {}
    for f in fetches:
        d = f[1].astimezone(dt.timezone.utc).date() if f[1].tzinfo else f[1].date()
        c = daily.setdefault(d, {"api": 0, "html": 0, "failed": 0})
        c[f[5]] += 1
    got = {r.fetch_date: (r.fetches, r.api, r.html, r.failed) for r in rates.crawler_outcomes_daily(spark, root).collect()}
    assert got == {d: (sum(c.values()), c["api"], c["html"], c["failed"]) for d, c in daily.items()}

    spread = {f[0]: (f[2], f[3], f[2] - f[3]) for f in fetches if f[2] is not None and f[2] != 0 and f[3] is not None}
    got = {r.fetch_id: (r.api_rate, r.html_rate, r.spread) for r in rates.api_html_rate_spread(spark, root).collect()}
    assert got == spread

    times = sorted({f[1] for f in fetches if f[5] != "failed"})
    gaps = {a: (b, (b - a).total_seconds() / 60) for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 1800}
    got = {r.gap_start: (r.gap_end, r.gap_minutes) for r in rates.rate_refresh_gaps(spark, root).collect()}
    assert set(got) == set(gaps)
    for k, (end, minutes) in gaps.items():
        assert got[k][0] == end and abs(got[k][1] - minutes) < 1e-6


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_fraud_loss_vnd_asof_daily_equals_pandas(spark, request, tables):
    sf01 = request.getfixturevalue(tables)
    priced = rates.asof_rate_convert(spark, sf01).toPandas()
    labels = routed_rows(feed_silver(spark, sf01, keep=("msg_id",))).select("msg_id", "is_fraud").toPandas()
    rows = priced.merge(labels, on="msg_id")
    rows = rows[(rows.is_fraud == "Yes") & rows.event_time.notna()].copy()
    rows["d"] = pd.to_datetime(rows.event_time).dt.date
    exp = {}
    for d, g in rows.groupby("d"):
        priced_rows = g.Amount_VND.notna().sum()
        exp[d] = (len(g), int(priced_rows), round(g.Amount_VND.sum(), 2) if priced_rows else None)
    got = {r.txn_date: (r.fraud_rows, r.priced_rows, round(r.fraud_amount_vnd, 2) if r.fraud_amount_vnd is not None else None)
           for r in rates.fraud_loss_vnd_asof_daily(spark, sf01).collect()}
    assert got == exp


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_rate_history_upsert_equals_set_logic(spark, request, tables):
    root = request.getfixturevalue(tables)
    stored = [(r.currency, r.rate, r.updated_at) for r in spark.read.parquet(f"{root}/exchange_rates.parquet").collect()]
    keys = {(c, t) for c, _, t in stored}
    fresh = {}
    for f in _resolved(spark, root):
        if f[5] != "failed":
            k = ("USD", f[1])
            fresh[k] = max(fresh.get(k, f[4]), f[4])
    expected = stored + [(c, r, t) for (c, t), r in fresh.items() if (c, t) not in keys]
    got = [(r.currency, r.rate, r.updated_at) for r in rates.rate_history_upsert(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_watermarked_hours_never_exceed_the_full_count(spark, sf01):
    full = with_times(routed_rows(feed_silver(spark, sf01, keep=("msg_id",))))
    full = full.where(F.col("event_ts").isNotNull()).groupBy(
        F.window("event_ts", "1 hour").start.alias("h")).count().toPandas()
    exact = dict(zip(pd.to_datetime(full.h), full["count"]))
    got = streams.hourly_volume_watermarked(spark, sf01).toPandas()
    assert got.hour_start.is_unique
    for h, n in zip(pd.to_datetime(got.hour_start), got.txn_count):
        assert 0 < n <= exact[h]
    assert got.txn_count.sum() >= 0.9 * sum(exact.values())
