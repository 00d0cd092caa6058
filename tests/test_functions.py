"""Edge cases of the column transforms, on small rows built here.

Every transaction, page and rate in this file is made up for the tests.
"""

import html
from html.entities import html5

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardflow.functions.csv import csv_cells, record_json, strip_bom
from cardflow.functions.money import money_sum
from cardflow.functions.rates import cell_text, rate_from_html, rate_from_json, resolve_rate
from cardflow.functions.transactions import event_time, is_json_object, parse_amount
from cardflow.operators.rates import EmptyRateTable, latest_rate
from cardflow.operators.silver import fraud_rows, parse_silver, safe_rows


def one_col(spark, values, name="v", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_card_parses_from_quoted_and_bare_numbers(spark):
    df = one_col(spark, ['{"Card":"1"}', '{"Card":1}', '{"Card":""}', '{"Card":"7.0"}', "{}", '{"card":"2"}'],
                 "transaction_data")
    assert [r.Card for r in parse_silver(df).collect()] == [1, 1, None, None, None, None]


def test_non_objects_keep_their_row_with_null_fields(spark):
    df = one_col(spark, ["oops", "", '{"User": "1", "Ca', "null", "[]", "{}"], "transaction_data")
    rows = parse_silver(df, with_object_flag=True).collect()
    assert len(rows) == 6
    assert [r.is_object for r in rows] == [False, False, False, False, False, True]
    assert all(r.User is None and r.is_fraud is None for r in rows)


def test_amount_text(spark):
    df = one_col(spark, ["$134.09", "$-77.00", "-$5", "12", "$1,234.50", "n/a", "", " $3.10 ", None])
    got = [r[0] for r in df.select(parse_amount(F.col("v"))).collect()]
    assert got == [134.09, -77.0, -5.0, 12.0, None, None, None, 3.1, None]


@pytest.mark.parametrize(
    "parts,expected",
    [
        ((2024, 2, 29, "23:59"), dt.datetime(2024, 2, 29, 23, 59)),
        ((2024, 3, 1, "6:5"), dt.datetime(2024, 3, 1, 6, 5)),
        ((2024, 2, 30, "10:00"), None),
        ((2024, 3, 1, "24:00"), None),
        ((2024, 3, 1, "06"), None),
        ((2024, 3, 1, "06:21:33"), None),
        ((2024, 3, 1, " 06:21"), None),
        ((2024, 3, 1, ""), None),
        ((None, 3, 1, "06:21"), None),
        ((0, 3, 1, "06:21"), None),
    ],
)
def test_event_time(spark, parts, expected):
    df = spark.createDataFrame([parts], "y INT, m INT, d INT, t STRING")
    got = df.select(event_time(F.col("y"), F.col("m"), F.col("d"), F.col("t"))).first()[0]
    assert got == expected


def test_only_exact_labels_are_routed(spark):
    labels = ["Yes", "No", "yes", "Yes ", "", "NO", "N", None]
    rows = [(f'{{"Is Fraud?": "{x}"}}' if x is not None else '{"Is Fraud?": null}',) for x in labels]
    silver = parse_silver(spark.createDataFrame(rows, "transaction_data string"))
    assert fraud_rows(silver).count() == 1
    assert safe_rows(silver).count() == 1


def test_money_sum_is_exact_and_skips_null(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", None), ("b", None), ("c", 1.005)], "k string, x double")
    got = {r.k: r.s for r in df.groupBy("k").agg(money_sum(F.col("x")).alias("s")).collect()}
    assert got == {"a": 0.3, "b": None, "c": 1.01}


def test_rate_from_json(spark):
    bodies = ['{"usd": {"vnd": 24612.38}}', '{"usd": {"vnd": " 25000.5 "}}', '{"usd": {"vnd": 0}}',
              '{"usd": {"eur": 0.9}}', "Bad Gateway", '{"usd": {"vnd": 2461', None,
              '{\n  "usd": {\n    "vnd": -3\n  }\n}', '{"USD": {"vnd": 1}}', '{"usd": {"vnd": "abc"}}']
    got = [r[0] for r in one_col(spark, bodies).select(rate_from_json(F.col("v"))).collect()]
    assert got == [24612.38, 25000.5, 0.0, None, None, None, None, -3.0, None, None]


PAGE = (
    "<table><tr><th>USD</th><th>x</th><th>1</th><th>2</th><th>3</th></tr>"
    "<tr><td>USD note</td></tr>"
    "<TR class='r'><td>EUR</td><td>Euro</td><td>27,000.00</td><td>2</td><td>3</td></TR>"
    "{row}"
    "<tr><td>USD</td><td>Dollar</td><td>20,000.00</td><td>2</td><td>3</td></tr></table>"
)


@pytest.mark.parametrize(
    "row,expected",
    [
        ("<tr><td><b>USD</b> (1-2-5)</td><td>D</td><td> 24,900.00&nbsp;</td><td>2</td><td>3</td></tr>", 24900.0),
        ("<tr><td>USD</td><td>D</td><td>-</td><td>2</td><td>3</td></tr>", None),
        ("<!-- <tr><td>USD</td><td>D</td><td>1</td><td>2</td><td>3</td></tr> -->", 20000.0),
        ("", 20000.0),
    ],
)
def test_rate_from_html(spark, row, expected):
    df = one_col(spark, [PAGE.replace("{row}", row)])
    assert df.select(rate_from_html(F.col("v"))).first()[0] == expected


def test_rate_from_html_without_match(spark):
    df = one_col(spark, ["<html><h1>Access denied</h1></html>", None])
    assert [r[0] for r in df.select(rate_from_html(F.col("v"))).collect()] == [None, None]


def test_api_zero_does_not_fall_back(spark):
    df = spark.createDataFrame([(0.0, 24000.0), (None, 24000.0), (None, 0.0), (25000.0, 24000.0)], "a double, h double")
    rate, source = resolve_rate(F.col("a"), F.col("h"))
    got = [(r[0], r[1]) for r in df.select(rate, source).collect()]
    assert got == [(None, "failed"), (24000.0, "html"), (None, "failed"), (25000.0, "api")]


def test_latest_rate_ties_and_empty(spark):
    t = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    rates = spark.createDataFrame([("USD", 24000.0, t), ("USD", 24100.0, t), ("USD", 25000.0, t - dt.timedelta(hours=1))],
                                  "currency string, rate double, updated_at timestamp")
    assert latest_rate(rates).first()["rate"] == 24100.0
    with pytest.raises(EmptyRateTable):
        latest_rate(rates.limit(0))


def test_csv_cells_and_json(spark):
    df = spark.createDataFrame([("\ufeffA,B,C", 'x,"y,""z""",'), ("A,B,C", "1"), ("A,B,C", "1,2,3,4,")],
                               "h string, l string")
    out = df.select(csv_cells(strip_bom(F.col("h"))).alias("h"), csv_cells(F.col("l")).alias("c"))
    out = out.select("h", "c", record_json(F.col("h"), F.col("c")).alias("j")).collect()
    assert out[0].h == ["A", "B", "C"]
    assert out[0].c == ["x", 'y,"z"', ""]
    import json
    assert json.loads(out[0].j) == {"A": "x", "B": 'y,"z"', "C": ""}
    assert json.loads(out[1].j) == {"A": "1", "B": None, "C": None}
    assert json.loads(out[2].j) == {"A": "1", "B": "2", "C": "3", "null": ["4", ""]}


def test_json_object_flag(spark):
    df = one_col(spark, ['{"a": 1}', "{}", "[1]", '"s"', "1", "{bad"])
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [True, True, False, False, False, False]


def test_read_export_csv_and_publish(spark, tmp_path):
    # Made-up export file for this test: a byte-order mark, an empty cell and a quoted cell.
    path = tmp_path / "export.csv"
    path.write_text('\ufeffUser,Errors?,Is Fraud?\n7,"Bad PIN,Timeout",No\n8,,Yes\n', encoding="utf-8")
    from cardflow.sources.csv_files import read_export_csv
    from cardflow.streaming.feed import publish_messages
    import json
    df = read_export_csv(spark, str(path))
    assert df.columns == ["User", "Errors?", "Is Fraud?"]
    assert [tuple(r) for r in df.orderBy("User").collect()] == [("7", "Bad PIN,Timeout", "No"), ("8", "", "Yes")]
    publish_messages(df, str(tmp_path / "messages"))
    bodies = [json.loads(bytes(r.body).decode()) for r in spark.read.parquet(str(tmp_path / "messages")).collect()]
    assert sorted(bodies, key=lambda b: b["User"]) == [
        {"User": "7", "Errors?": "Bad PIN,Timeout", "Is Fraud?": "No"},
        {"User": "8", "Errors?": "", "Is Fraud?": "Yes"},
    ]


def test_gold_by_card_semantics(spark):
    from cardflow.operators.reports import fraud_by_card

    def txn(user, card, amount):
        parts = [f'"User": "{user}"', f'"Is Fraud?": "Yes"']
        if card is not None:
            parts.append(f'"Card": "{card}"')
        if amount is not None:
            parts.append(f'"Amount": "{amount}"')
        return ("{" + ", ".join(parts) + "}",)

    rows = [txn(1, 0, "$10.00"), txn(2, 0, "$5.50"), txn(3, 1, "n/a"), txn(3, 1, None),
            txn(4, None, "$7.00"), txn(5, 2, "$-3.00"), txn(5, 2, "$1.005")]
    silver = parse_silver(spark.createDataFrame(rows, "transaction_data string"))
    got = {r.Card: (r.total_fraud_amount, r.total_fraud_cases) for r in fraud_by_card(silver).collect()}
    assert got == {0: (15.5, 2), 1: (None, 2), None: (7.0, 0), 2: (-1.99, 2)}


def test_cell_text_decodes_every_entity(spark):
    references = [f"&{name}" for name in html5 if name.endswith(";") or name == "nbsp"] + ["&#8239;", "&#x2009;", "&#65", "&amp;lt;", "&nosuch;", "&"]
    rows = spark.createDataFrame([(r, f"<b>24{r} 5</b>") for r in references], "r string, v string")
    for r in rows.select("r", cell_text(F.col("v")).alias("t")).collect():
        assert r.t == html.unescape(f"24{r.r} 5").replace("\xa0", " "), r.r


@pytest.mark.parametrize("price", ["24,900&thinsp;", "&#8239;24,900", "\u202f24900\u2003", "24900&period;0", "&NonBreakingSpace;24,900&nbsp"])
def test_rates_between_odd_spaces(spark, price):
    page = f"<table><tr><td>USD</td><td>x</td><td>{price}</td><td>1</td><td>2</td></tr></table>"
    assert spark.createDataFrame([(page,)], "v string").select(rate_from_html(F.col("v"))).first()[0] == 24900.0
