"""The command-line job runner."""

from shoplens.plans.__main__ import jobs, main
from tests.conftest import data_dir


def test_every_job_is_found():
    found = jobs()
    assert {"top_shops_by_daily_revenue", "revenue_report_from_files", "stream_trade_counters"} <= set(found)
    assert "run_trade_counters" not in found


def test_a_job_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "top")
    main(["top_shops_by_daily_revenue", data_dir("sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() == 10


def test_job_parameters_are_passed(spark, tmp_path):
    out = str(tmp_path / "views")
    main(["shop_views_from_files", data_dir("sf0.01"), "--arg", "shop_id=1003", "--arg", "grain=1", "--out", out])
    labels = [r.time_stamp for r in spark.read.parquet(out).collect()]
    assert labels and all(len(label) == 10 for label in labels)
