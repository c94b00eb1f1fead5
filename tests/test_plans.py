"""Physical plans: no Python in the hot path, top-k without a full sort,
filters and column pruning at the Parquet scan, partial aggregation."""

import contextlib
import io

import pytest

from shoplens.plans import files, reports
from tests.conftest import data_dir

TABLES = "sf0.01"
BATCH_JOBS = [n for n in dir(reports) if not n.startswith("_") and n.islower() and callable(getattr(reports, n))
              and n not in {"read_table"}]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_evaluation(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir(TABLES)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_global_top_k_is_take_ordered(spark):
    text = plan(reports.top_shops_by_daily_revenue(spark, data_dir(TABLES)))
    assert "TakeOrderedAndProject" in text
    assert "Sort " not in text.split("TakeOrderedAndProject")[0]


def test_per_group_top_k_limits_before_the_shuffle(spark):
    text = plan(reports.popular_shops_every_category(spark, data_dir(TABLES)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_one_shop_filter_reaches_the_scan(spark):
    text = plan(reports.shop_views_monthly(spark, data_dir(TABLES)))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(shop_id,1003)" in pushed and "IsNotNull(time_stamp)" in pushed


def test_scans_read_only_needed_columns(spark):
    text = plan(reports.top_viewed_shops(spark, data_dir(TABLES)))
    assert "ReadSchema: struct<shop_id:bigint>" in text
    text = plan(reports.city_spend(spark, data_dir(TABLES)))
    assert "ReadSchema: struct<city_name:string,per_pay:double>" in text


def test_facts_are_aggregated_before_the_join(spark):
    text = plan(reports.top_viewed_shops(spark, data_dir(TABLES)))
    assert text.index("HashAggregate") > text.index("Join")  # aggregation sits below the join in the tree


def test_view_file_job_parses_only_what_it_needs(spark):
    text = plan(files.shop_views_from_files(spark, data_dir(TABLES)))
    assert "ReadSchema: struct<line:string>" in text


def test_without_broadcast_facts_are_still_aggregated_before_the_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (reports.orphan_fact_report, reports.top_viewed_shops, reports.city_daily_payments):
            text = plan(job(spark, data_dir(TABLES)))
            tree = text.split("\n\n")[0]
            join_at = tree.index("SortMergeJoin")
            assert "HashAggregate" in tree[join_at:], job.__name__
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_parsers_and_stream_plans_stay_in_the_jvm(spark):
    from shoplens.sources import lines
    from shoplens.sources.messages import parse_payment_messages
    from shoplens.streaming.counters import counter_updates
    from shoplens.streaming.source import read_topic_table
    from shoplens.tables import read_table, table_path

    tables = data_dir(TABLES)
    frames = [
        lines.parse_shop_lines(read_table(spark, tables, "shop_lines")),
        lines.parse_shop_lines_narrow(read_table(spark, tables, "shop_lines")),
        lines.parse_event_lines(read_table(spark, tables, "pay_lines")),
        parse_payment_messages(read_table(spark, tables, "pay_messages")),
        counter_updates(read_topic_table(spark, table_path(tables, "pay_messages")),
                        read_table(spark, tables, "shop_info"), read_table(spark, tables, "city_codes")),
    ]
    for df in frames:
        text = plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct"):
            assert node not in text
