"""The command line lists jobs and writes a job's result where asked."""

from cardflow.__main__ import main
from cardflow.jobs import JOBS
from cardflow.plans import gold
from tests.compare import rows_of


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_result(spark, sf01, tmp_path):
    out = str(tmp_path / "fraud_by_card")
    assert main(["run", "fraud_by_card", "--root", sf01, "--output", out], spark=spark) == 0
    assert sorted(rows_of(spark.read.parquet(out)), key=repr) == sorted(rows_of(gold.fraud_by_card(spark, sf01)), key=repr)
