"""Warehouse loads of several tables as one unit, and jobs that start from text files. All lines are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import files
from shoplens.sources.warehouse import Warehouse
from shoplens.tables import SHOP_SCHEMA
from tests.conftest import data_dir

TABLES = ("shop_info", "user_pay", "user_view", "user_pay_rejected")
SHOPS = [(1, "'北京'"), (1, "'北京 '"), (2, "'北京'"), (2, "'上海'"), (3, None)]
PAY_FILES = {
    "pay-1.txt": "﻿7,1,2016-01-01 10:00:00\n7,1,2016-01-01 10:00:00\r\n7, 2 ,2016-01-01 11:00:00,x\n\n7,1,2016-02-30 10:00:00\n",
    "pay-2.txt": "8,3,2016-01-02 10:00:00\n8,99,2016-01-02 10:00:00",
}
VIEW_FILES = {"view.txt": "7,1,2016-01-01 09:00:00\nx,1,2016-01-01 09:00:00\n"}


@pytest.fixture
def delivered(spark, tmp_path):
    """A table folder with staged shops, and folders of text files for payments and views."""
    rows = [(shop, city, 1, 2.0, 3.0, 4, 0, "'a'", "'b'", "'c'") for shop, city in SHOPS]
    spark.createDataFrame(rows, SHOP_SCHEMA).write.parquet(str(tmp_path / "tables/shop_staged.parquet"))
    for folder, texts in (("pays", PAY_FILES), ("views", VIEW_FILES)):
        (tmp_path / folder).mkdir()
        for name, text in texts.items():
            (tmp_path / folder / name).write_bytes(text.encode())
    return str(tmp_path / "tables"), {"pay_files": str(tmp_path / "pays"), "view_files": str(tmp_path / "views/*.txt")}


def contents(wh):
    return {t: sorted(map(repr, wh.read(t).collect())) for t in TABLES}


def test_refresh_from_text_files_into_a_named_warehouse(spark, tmp_path, delivered):
    tables, paths = delivered
    place = f"{tmp_path}/dw,city_dw"
    found = files.refresh_warehouse(spark, tables, warehouse=place, **paths)
    expected = {("北京", 2, 3, 1), ("上海", 1, 1, 0), (None, 1, 1, 0)}
    assert {tuple(r) for r in found.collect()} == expected
    wh = Warehouse(spark, f"{tmp_path}/dw", "city_dw")
    rejected = {(r["file_name"], r["line_no"], r["line"], r["reason"]) for r in wh.read("user_pay_rejected").collect()}
    assert rejected == {
        ("pay-1.txt", 4, "", "fewer than 3 fields"), ("pay-1.txt", 5, "7,1,2016-02-30 10:00:00", "time is not a valid yyyy-MM-dd HH:mm:ss")
    }
    before = contents(wh)
    files.refresh_warehouse(spark, tables, warehouse=place, **paths)
    assert contents(wh) == before
    (old,) = wh.replaced_loads("user_pay")
    assert os.path.isdir(old) and old not in wh.location("user_pay")


def test_a_failed_load_leaves_all_tables(spark, tmp_path, delivered):
    """Once a delivery can't be read, once a table can't be repointed."""
    tables, paths = delivered
    wh = Warehouse(spark, f"{tmp_path}/dw", "failing_dw")
    files.refresh_warehouse(spark, tables, warehouse=wh, **paths)
    before = contents(wh)
    lines = spark.createDataFrame([("f", 1, "9,1,2016-01-01 10:00:00")], "file_name string, line_no long, line string")
    staged = spark.read.parquet(f"{tables}/shop_staged.parquet").limit(1)
    broken = lines.withColumn("line", F.when(F.raise_error(F.lit("lost")).isNull(), F.col("line")))
    with pytest.raises(Exception, match="lost"):
        files.load_warehouse(wh, staged, lines, broken)
    assert contents(wh) == before

    repoint = wh._repoint
    wh._repoint = lambda table, folder: repoint(table, folder if table != "user_view" or "outcome" not in folder or folder in shown else "no:such/place")
    shown = {wh.location(t) for t in TABLES + ("user_view",)}
    with pytest.raises(Exception):
        files.load_warehouse(wh, staged, lines, lines)
    assert contents(wh) == before
    wh._repoint = repoint
    files.load_warehouse(wh, staged, lines, lines)
    assert wh.read("user_view").count() == 1 and wh.read("shop_info").count() == 1


def test_report_jobs_take_text_paths(spark, tmp_path):
    """The three report jobs give the same from text files as from the tables of the same lines."""
    tables = data_dir("sf0.001")
    paths = {}
    for kind in ("shop", "pay", "view"):
        lines = spark.read.parquet(f"{tables}/{kind}_lines.parquet").orderBy("file_name", "line_no").collect()
        (tmp_path / kind).mkdir()
        for name in {r["file_name"] for r in lines}:
            text = "".join(r["line"] + "\n" for r in lines if r["file_name"] == name)
            (tmp_path / kind / os.path.basename(name)).write_bytes(text.encode())
        paths[f"{kind}_files"] = str(tmp_path / kind)

    def same(job, *kinds, **options):
        given = {f"{k}_files": paths[f"{k}_files"] for k in kinds}
        expected = sorted(map(repr, getattr(files, job)(spark, tables, **options).collect()))
        assert expected and sorted(map(repr, getattr(files, job)(spark, "unused", **given, **options).collect())) == expected

    same("revenue_report_from_files", "shop", "pay")
    same("top_viewed_from_files", "shop", "view")
    same("shop_views_from_files", "view", grain=1)
