"""Physical plans keep the work in the JVM, read only needed columns and
parse each raw row once."""

import pytest

from cardflow.operators.delivery import undelivered_records
from cardflow.plans import feed, gold, investigation, layers, quality, rates, volume

BATCH_JOBS = [
    gold.fraud_by_card, gold.fraud_by_card_vnd, gold.top_merchants_by_fraud_loss,
    gold.merchant_fraud_rank_by_mcc, volume.hourly_volume, volume.rolling_7d_fraud_loss,
    volume.error_type_counts, volume.approx_amount_quantiles_by_mcc, quality.parse_quality_report,
    quality.layer_reconciliation, rates.rate_resolve, rates.hourly_rate_series, rates.asof_rate_convert,
    rates.rate_series_clean, feed.sequence_gap_check, feed.card_amount_outliers, feed.late_arrival_report,
    layers.csv_scan,
]


def plan_of(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf01, capsys, job):
    plan = plan_of(job(spark, sf01), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_flagship_reads_one_column_and_parses_once(spark, sf01, capsys):
    plan = plan_of(gold.fraud_by_card(spark, sf01), capsys)
    assert "ReadSchema: struct<transaction_data:string>" in plan
    assert plan.count("Generate") >= 1
    physical = plan.split("\n\n")[0]
    assert physical.count("Generate") == 1
    assert "from_json" not in plan.split("(2) Generate")[0]


def test_asof_pricing_has_no_nested_loop_or_cartesian_join(spark, sf01, capsys):
    plan = plan_of(rates.asof_rate_convert(spark, sf01), capsys)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_gold_over_a_silver_table_reads_two_columns(spark, sf01, capsys):
    from cardflow.operators.reports import fraud_by_card
    from cardflow.plans.serving import replay_bronze
    from cardflow.schemas import SILVER_SCHEMA
    from cardflow.session import run_dir
    from cardflow.sources.tables import read_bronze, read_rates

    target = run_dir(spark, "pruning_test")
    replay_bronze(spark, read_bronze(spark, sf01), read_rates(spark, sf01), target)
    fraud = spark.read.schema(SILVER_SCHEMA).parquet(f"{target}/silver/route=fraud")
    plan = plan_of(fraud_by_card(fraud), capsys)
    assert "ReadSchema: struct<Card:int,Amount_USD:double>" in plan


@pytest.mark.parametrize("job", [investigation.card_history_features, feed.card_amount_outliers], ids=lambda j: j.__name__)
def test_tables_of_keys_as_long_as_the_feed_are_not_broadcast(spark, sf01, capsys, job):
    assert "BroadcastExchange" not in plan_of(job(spark, sf01), capsys)


def test_delivery_check_splits_each_line_once(spark, sf01, capsys):
    missing = undelivered_records(layers.json_encode(spark, sf01), layers.body_decode(spark, sf01).toDF("body"))
    plan = plan_of(missing, capsys, "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # Once for the headers and once for the records.
    assert plan.count("regexp_extract_all") == 2
