"""Ingest, warehouse loads and the end-to-end jobs that start from delivered files.

Delivered files are read as ``file_name, line_no, line`` rows. Jobs take the
paths of text files (``shop_files``, ``pay_files``, ``view_files``: a file, folder
or pattern, several separated by commas) or else read the tables of lines in
the table folder. Parsed rows are written once, accepted and rejected lines
side by side, and the warehouse tables are repointed at the new data in one
commit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.timefmt import resolve_grain
from shoplens.operators import rankings, shops
from shoplens.operators.activity import (
    activity_summary,
    city_activity,
    merge_summaries,
    shop_pay_activity,
    summarized_activity,
)
from shoplens.operators.traffic import DEFAULT_SHOP, shop_view_buckets
from shoplens.session import run_folder
from shoplens.sources import lines
from shoplens.sources.warehouse import Warehouse
from shoplens.tables import SHOP_COLUMNS, read_table

EVENT_COLUMNS = ["user_id", "shop_id", "time_stamp"]


def warehouse_for(spark: SparkSession, job: str, warehouse: Warehouse | str | None = None) -> Warehouse:
    """``warehouse`` if given, else a fresh warehouse database for one run of ``job`` under the shared folder.

    A text names a standing warehouse by its folder or as ``FOLDER,DATABASE``.
    """
    if isinstance(warehouse, str):
        root, _, database = warehouse.partition(",")
        return Warehouse(spark, root, database or "shop_dw")
    if warehouse is not None:
        return warehouse
    return Warehouse(spark, run_folder(spark, job), database=f"shop_dw_{uuid.uuid4().hex[:10]}")


def delivered_lines(spark: SparkSession, tables: str, name: str, paths: str | None = None) -> DataFrame:
    """The lines of the text files at ``paths``, or else table ``name`` of the table folder."""
    return lines.read_line_files(spark, paths.split(",")) if paths else read_table(spark, tables, name)


def ingest_shop_file(spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Typed shop rows of the shop file; rejected lines quarantined with a reason."""
    parsed = lines.parse_shop_lines(read_table(spark, tables, "shop_lines"))
    wh = warehouse_for(spark, "ingest_shop_file", warehouse)
    returned = ["file_name", "line_no", *SHOP_COLUMNS]
    return wh.load_parsed(parsed, "shop_info", SHOP_COLUMNS, quarantine="shop_info_rejected", returned=returned)


def ingest_shop_file_narrow(spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Shop id, city and required spend per head of the shop file; rejects counted in quarantine."""
    parsed = lines.parse_shop_lines_narrow(read_table(spark, tables, "shop_lines"))
    wh = warehouse_for(spark, "ingest_shop_file_narrow", warehouse)
    return wh.load_parsed(
        parsed,
        "shop_spend",
        ["file_name", "line_no", "shop_id", "city_name", "per_pay"],
        quarantine="shop_spend_rejected",
    )


# DuckDB spelling of the white space trimmed around fields: space, tab, CR, LF, U+3000.
_FIELD_WS = "' ' || chr(9) || chr(13) || chr(10) || chr(12288)"


def _int_ok(x: str, type_name: str = "BIGINT") -> str:
    """DuckDB test that a text is a decimal integer that fits ``type_name``."""
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS {type_name}) IS NOT NULL)"


def _num_ok(x: str) -> str:
    """DuckDB test that a text is a plain decimal number."""
    return rf"regexp_full_match({x}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"


def _shop_file_sql(missing_as_zero: bool) -> str:
    """DuckDB statement of the accepted shop lines, missing measures as NULL or as 0."""

    def measure(x: str, type_name: str) -> str:
        value = f"CASE WHEN {x} = '' THEN NULL ELSE CAST({x} AS {type_name}) END"
        return f"coalesce({value}, 0)" if missing_as_zero else value

    return f"""
WITH t AS (
  SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: trim(x, {_FIELD_WS})) AS q FROM shop_lines
)
SELECT file_name, line_no, CAST(q[1] AS BIGINT) AS shop_id, q[2] AS city_name, CAST(q[3] AS INTEGER) AS location_id,
       {measure("q[4]", "DOUBLE")} AS per_pay, {measure("q[5]", "DOUBLE")} AS score,
       {measure("q[6]", "INTEGER")} AS comment_cnt, CAST(q[7] AS INTEGER) AS shop_level,
       q[8] AS cate_1_name, q[9] AS cate_2_name, q[10] AS cate_3_name
FROM t
WHERE len(q) >= 10 AND {_int_ok("q[1]")} AND {_int_ok("q[3]", "INTEGER")} AND {_int_ok("q[7]", "INTEGER")}
  AND (q[4] = '' OR {_num_ok("q[4]")}) AND (q[5] = '' OR {_num_ok("q[5]")}) AND (q[6] = '' OR {_int_ok("q[6]", "INTEGER")})
"""


INGEST_SHOP_FILE_SQL = _shop_file_sql(missing_as_zero=False)


INGEST_SHOP_FILE_NARROW_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, string_split(line, ',') AS p FROM shop_lines
), t AS (
  SELECT file_name, line_no, len(p) AS n,
         trim(p[1], ' ' || chr(9) || chr(13) || chr(10) || chr(12288)) AS a,
         trim(p[2], ' ' || chr(9) || chr(13) || chr(10) || chr(12288)) AS b,
         trim(p[4], ' ' || chr(9) || chr(13) || chr(10) || chr(12288)) AS d
  FROM f
)
SELECT file_name, line_no, CAST(a AS BIGINT) AS shop_id, b AS city_name, CAST(d AS DOUBLE) AS per_pay FROM t
WHERE n >= 4 AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""


def _event_sql(table: str, user: bool) -> str:
    """DuckDB statement of the accepted payment or view lines of ``table``."""
    ws = _FIELD_WS
    user_check = "AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL" if user else ""
    return rf"""
WITH f AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS p FROM {table}
), t AS (
  SELECT file_name, line_no, len(p) AS n, trim(p[1], {ws}) AS u, trim(p[2], {ws}) AS s, trim(p[3], {ws}) AS ts FROM f
), v AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS tv
  FROM t
)
SELECT file_name, line_no, {"CAST(u AS BIGINT) AS user_id," if user else ""} CAST(s AS BIGINT) AS shop_id,
       CAST(tv AS TIMESTAMP) AS time_stamp, CAST(tv AS DATE) AS day
FROM v
WHERE n >= 3 {user_check} AND regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL AND tv IS NOT NULL
"""


INGEST_PAY_FILE_SQL = _event_sql("pay_lines", user=True)
INGEST_VIEW_FILE_SQL = (
    "SELECT file_name, line_no, shop_id, day FROM (" + _event_sql("view_lines", user=False) + ")"
)
LOAD_PAY_FILE_OVERWRITE_SQL = "SELECT user_id, shop_id, time_stamp FROM (" + INGEST_PAY_FILE_SQL + ")"
LOAD_VIEW_FILE_OVERWRITE_SQL = (
    "SELECT user_id, shop_id, time_stamp FROM (" + _event_sql("view_lines", user=True) + ")"
)


def ingest_pay_file(spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Typed payments of the payment files, every line validated, rejects quarantined."""
    parsed = lines.parse_event_lines(read_table(spark, tables, "pay_lines"))
    wh = warehouse_for(spark, "ingest_pay_file", warehouse)
    returned = ["file_name", "line_no", *EVENT_COLUMNS, "day"]
    return wh.load_parsed(parsed, "user_pay", EVENT_COLUMNS, quarantine="user_pay_rejected", returned=returned)


def ingest_view_file(spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Shop and day of each accepted view line; the user field is never parsed."""
    parsed = lines.parse_event_lines(read_table(spark, tables, "view_lines"), parse_user=False)
    wh = warehouse_for(spark, "ingest_view_file", warehouse)
    columns = ["file_name", "line_no", "shop_id", "day"]
    return wh.load_parsed(parsed, "user_view_days", columns, quarantine="user_view_rejected")


def load_event_file(wh: Warehouse, table: str, delivered: DataFrame) -> DataFrame:
    """Replace warehouse ``table`` with the accepted lines of ``delivered`` in one commit.

    Rejected lines land in ``<table>_rejected``. Loading the same lines
    again leaves the same rows.
    """
    parsed = lines.parse_event_lines(delivered)
    return wh.load_parsed(
        parsed, table, EVENT_COLUMNS, quarantine=f"{table}_rejected", cluster_by=["shop_id", "time_stamp"]
    )


def load_pay_file_overwrite(spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Replace the warehouse payment table with the accepted lines of the payment files."""
    wh = warehouse_for(spark, "load_pay_file_overwrite", warehouse)
    return load_event_file(wh, "user_pay", read_table(spark, tables, "pay_lines"))


def load_view_file_overwrite(spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Replace the warehouse view table with the accepted lines of the view files."""
    wh = warehouse_for(spark, "load_view_file_overwrite", warehouse)
    return load_event_file(wh, "user_view", read_table(spark, tables, "view_lines"))


IMPORT_SHOP_TABLE_SQL = """
SELECT shop_id, city_name, location_id, per_pay, score, comment_cnt, shop_level, cate_1_name, cate_2_name, cate_3_name
FROM shop_info
"""


def import_shop_table(
    spark: SparkSession, tables: str, num_partitions: int = 8, warehouse: Warehouse | None = None
) -> DataFrame:
    """Import the relational shop table into staging, reading ranges of shop_id in parallel.

    The exported ``shop_info`` table stands for the database; with a JDBC
    URL use :func:`shoplens.sources.relational.read_jdbc_in_ranges` instead.
    """
    source = read_table(spark, tables, "shop_info").select(*SHOP_COLUMNS)
    wh = warehouse_for(spark, "import_shop_table", warehouse)
    return wh.replace("shop_staging", source.repartitionByRange(num_partitions, "shop_id"))


CLEAN_STAGED_SHOPS_SQL = """
SELECT shop_id, replace(city_name, '''', '') AS city_name, location_id, per_pay, score, comment_cnt, shop_level,
       replace(cate_1_name, '''', '') AS cate_1_name, replace(cate_2_name, '''', '') AS cate_2_name,
       replace(cate_3_name, '''', '') AS cate_3_name
FROM shop_staged
"""


def rebuild_shops_from_staging(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Overwrite the warehouse shop table with the cleaned staging rows; staging is only read."""
    return wh.replace("shop_info", shops.clean_staged_shops(staged))


def clean_staged_shops(spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Rebuild the shop table from staging without single quotes; staging is left as it is."""
    wh = warehouse_for(spark, "clean_staged_shops", warehouse)
    return rebuild_shops_from_staging(wh, read_table(spark, tables, "shop_staged"))


CITY_SPEND_FROM_STAGED_SQL = """
SELECT replace(city_name, '''', '') AS city_name, sum(per_pay) AS pay FROM shop_staged GROUP BY 1
"""


def city_spend_from_staged(spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """The warehouse report chain: rebuild the shop table from staging, then sum spend by city."""
    wh = warehouse_for(spark, "city_spend_from_staged", warehouse)
    cleaned = rebuild_shops_from_staging(wh, read_table(spark, tables, "shop_staged"))
    return rankings.city_spend(cleaned, trim=False)


def revenue_reports(dim: DataFrame, pays: DataFrame, k_revenue: int = 10, k_popular: int = 5) -> DataFrame:
    """``report, rank, shop_id, value``: top revenue shops and popular milk-tea and fast-food shops.

    ``dim`` holds one row per shop with measures already defaulted (see
    :func:`shoplens.sources.lines.first_line_per_shop`); ``pays`` are payments.
    """
    activity = shop_pay_activity(pays).join(dim.select("shop_id", "per_pay"), "shop_id")
    avg_total = (F.col("pay_times") * F.coalesce(F.col("per_pay"), F.lit(0.0))) / F.col("date_times")
    revenue = rankings.ranked(
        activity.select("shop_id", avg_total.alias("value")), k_revenue, F.desc_nulls_last("value"), F.asc("shop_id")
    ).select(F.lit("top_revenue").alias("report"), "rank", "shop_id", "value")
    out = revenue
    for category in (rankings.MILK_TEA, rankings.CHINESE_FAST_FOOD):
        top = rankings.popular_shops(dim, category, k=k_popular)
        ranked = rankings.ranked(
            top.select("shop_id", F.col("popularity").alias("value")),
            k_popular,
            F.desc_nulls_last("value"),
            F.asc("shop_id"),
        )
        out = out.unionByName(ranked.select(F.lit(category).alias("report"), "rank", "shop_id", "value"))
    return out


def revenue_report_from_files(
    spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None,
    shop_files: str | None = None, pay_files: str | None = None,
) -> DataFrame:
    """The batch ranking job from delivered shop and payment files.

    The shop file is parsed with missing measures as 0, and its first line
    per shop id becomes the shop table, written once and read by all three
    reports.
    """
    wh = warehouse_for(spark, "revenue_report_from_files", warehouse)
    shop_parsed = lines.parse_shop_lines(delivered_lines(spark, tables, "shop_lines", shop_files), missing="zero")
    shop_rows = wh.load_parsed(
        shop_parsed, "shop_lines_accepted", ["file_name", "line_no", *SHOP_COLUMNS], quarantine="shop_info_rejected"
    )
    dim = wh.replace("shop_info", lines.first_line_per_shop(shop_rows).select(*SHOP_COLUMNS))
    pays = load_event_file(wh, "user_pay", delivered_lines(spark, tables, "pay_lines", pay_files))
    return revenue_reports(dim, pays)


def top_viewed_from_files(
    spark: SparkSession, tables: str, k: int = 50, warehouse: Warehouse | str | None = None,
    shop_files: str | None = None, view_files: str | None = None,
) -> DataFrame:
    """The top-viewed job from delivered shop and view files."""
    wh = warehouse_for(spark, "top_viewed_from_files", warehouse)
    shop_rows = wh.load_parsed(
        lines.parse_shop_lines_narrow(delivered_lines(spark, tables, "shop_lines", shop_files)),
        "shop_spend",
        ["file_name", "line_no", "shop_id", "city_name", "per_pay"],
        quarantine="shop_spend_rejected",
    )
    views = wh.load_parsed(
        lines.parse_event_lines(delivered_lines(spark, tables, "view_lines", view_files), parse_user=False),
        "user_view_days",
        ["file_name", "line_no", "shop_id", "day"],
        quarantine="user_view_rejected",
    )
    dim = lines.first_line_per_shop(shop_rows).select("shop_id", "city_name", "per_pay")
    counts = views.groupBy("shop_id").agg(F.count(F.lit(1)).alias("view_count"))
    joined = counts.join(dim, "shop_id").select("shop_id", "city_name", "per_pay", "view_count")
    return rankings.top_k(joined, k, F.desc("view_count"), F.asc("shop_id"))


def shop_views_from_files(
    spark: SparkSession, tables: str, shop_id: int = DEFAULT_SHOP, grain: int | str = 3, view_files: str | None = None
) -> DataFrame:
    """One shop's views per day (1), week (2) or month (3) read from the view files."""
    resolve_grain(grain)
    parsed = lines.parse_event_lines(delivered_lines(spark, tables, "view_lines", view_files), parse_user=False)
    return shop_view_buckets(lines.accepted(parsed), shop_id, grain).orderBy("time_stamp")


SHOP_VIEWS_FROM_FILES_SQL = (
    "SELECT strftime(day, '%Y-%m') AS time_stamp, count(*) AS view_count FROM ("
    + _event_sql("view_lines", user=False)
    + ") WHERE shop_id = 1003 GROUP BY 1 ORDER BY 1"
)


def _first_per_shop_sql(rows: str) -> str:
    return (
        "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY file_name, line_no) AS _rn "
        f"FROM ({rows})) WHERE _rn = 1"
    )


REVENUE_REPORT_FROM_FILES_SQL = f"""
WITH dim AS ({_first_per_shop_sql(_shop_file_sql(missing_as_zero=True))}),
pay AS ({INGEST_PAY_FILE_SQL}),
act AS (SELECT shop_id, count(*) AS pay_times, count(DISTINCT day) AS date_times FROM pay GROUP BY shop_id),
rev AS (SELECT a.shop_id, (a.pay_times * d.per_pay) / a.date_times AS value FROM act a JOIN dim d ON d.shop_id = a.shop_id),
pop AS (
  SELECT d.cate_3_name AS report, d.shop_id,
         (d.score / 5.0) * 0.7 + (CASE WHEN m.max_pay = 0 THEN NULL ELSE d.per_pay / m.max_pay END) * 0.3 AS value
  FROM dim d JOIN (SELECT cate_3_name, max(per_pay) AS max_pay FROM dim GROUP BY cate_3_name) m
    ON m.cate_3_name = d.cate_3_name
  WHERE d.cate_3_name IN ('奶茶', '中式快餐') AND trim(d.city_name, {_FIELD_WS}) IN ('北京', '上海', '广州', '深圳')
)
SELECT report, rank, shop_id, value FROM (
  SELECT 'top_revenue' AS report, CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, shop_id) AS INTEGER) AS rank,
         shop_id, value FROM rev)
WHERE rank <= 10
UNION ALL
SELECT report, rank, shop_id, value FROM (
  SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY value DESC NULLS LAST, shop_id) AS INTEGER) AS rank,
         shop_id, value FROM pop)
WHERE rank <= 5
"""

TOP_VIEWED_FROM_FILES_SQL = f"""
WITH dim AS ({_first_per_shop_sql(INGEST_SHOP_FILE_NARROW_SQL)}),
v AS ({INGEST_VIEW_FILE_SQL})
SELECT d.shop_id, d.city_name, d.per_pay, c.view_count
FROM (SELECT shop_id, count(*) AS view_count FROM v GROUP BY shop_id) c JOIN dim d ON d.shop_id = c.shop_id
ORDER BY c.view_count DESC, d.shop_id LIMIT 50
"""


def _loaded_events_sql(table: str) -> str:
    return f"SELECT shop_id, count(*) AS n FROM ({_event_sql(table, user=True)}) GROUP BY 1"


REFRESH_WAREHOUSE_SQL = f"""
WITH s AS (
  SELECT DISTINCT trim(replace(city_name, '''', ''), ' ' || chr(9) || chr(12288)) AS city_name, shop_id FROM shop_staged
)
SELECT city_name, count(*) AS shop_count, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS pay_count,
       CAST(coalesce(sum(v.n), 0) AS BIGINT) AS view_count
FROM s LEFT JOIN ({_loaded_events_sql("pay_lines")}) p ON p.shop_id = s.shop_id
LEFT JOIN ({_loaded_events_sql("view_lines")}) v ON v.shop_id = s.shop_id
GROUP BY city_name
"""


def load_warehouse(wh: Warehouse, staged_shops: DataFrame, pay_lines: DataFrame, view_lines: DataFrame) -> None:
    """Replace the shop, payment and view tables of ``wh`` as one unit.

    Nothing changes before all three are written, so a load that fails leaves
    the tables of the load before. Rejected lines land in
    ``user_pay_rejected`` and ``user_view_rejected``.
    """
    loads = [wh.stage("shop_info", shops.clean_staged_shops(staged_shops))]
    events = {"user_pay": pay_lines, "user_view": view_lines}
    for table, delivered in events.items():
        loads += wh.stage_parsed(
            lines.parse_event_lines(delivered), table, EVENT_COLUMNS, f"{table}_rejected", ["shop_id", "time_stamp"]
        )
    wh.switch(loads)
    for table in events:
        wh.report_rejected(table, f"{table}_rejected")


def refresh_warehouse(
    spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None,
    pay_files: str | None = None, view_files: str | None = None,
) -> DataFrame:
    """Load all deliveries into a warehouse in one run, then count shops, payments and views per city.

    Shops come from the staging table, which is only read.
    """
    wh = warehouse_for(spark, "refresh_warehouse", warehouse)
    load_warehouse(
        wh, read_table(spark, tables, "shop_staged"), delivered_lines(spark, tables, "pay_lines", pay_files),
        delivered_lines(spark, tables, "view_lines", view_files),
    )
    return city_activity(wh.read("shop_info"), wh.read("user_pay"), wh.read("user_view"))


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("days_from", T.LongType()),
        T.StructField("pay_times", T.LongType()),
        T.StructField("days", T.BinaryType()),
    ]
)
MERGED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])
REJECTED_SCHEMA = "line_no bigint, line string, reason string, file_name string"

INCREMENTAL_SHOP_ACTIVITY_SQL = (
    "SELECT shop_id, count(*) AS pay_times, count(DISTINCT day) AS date_times FROM (" + INGEST_PAY_FILE_SQL + ") GROUP BY shop_id"
)


def rejected_folder(wh: Warehouse) -> str:
    return f"{wh.root}/shop_activity_rejected"


def merge_deliveries(wh: Warehouse, delivered: DataFrame) -> DataFrame:
    """Add the payment files in ``delivered`` to the saved summary of ``wh``; return each shop's activity so far.

    Only files that were not merged before are parsed, and no earlier payment
    is read: the new files' summary joins the saved one. The summary and the list of
    merged files change together. Rejected lines are kept per file under
    :func:`rejected_folder`, where a repeated attempt replaces them.
    """
    wh.create_table("shop_activity", SUMMARY_SCHEMA)
    wh.create_table("merged_pay_files", MERGED_SCHEMA)
    summary, merged = wh.read("shop_activity"), wh.read("merged_pay_files")
    new = delivered.join(merged, "file_name", "left_anti")
    files = new.select("file_name").distinct()
    if not files.isEmpty():
        parsed = lines.parse_event_lines(new)
        rejected = lines.rejected(parsed).write.partitionBy("file_name").option("partitionOverwriteMode", "dynamic")
        rejected.mode("overwrite").parquet(rejected_folder(wh))
        added = merge_summaries(summary, activity_summary(lines.accepted(parsed))).select(*SUMMARY_SCHEMA.names)
        wh.switch([wh.stage("shop_activity", added), wh.stage("merged_pay_files", merged.unionByName(files))])
    return summarized_activity(wh.read("shop_activity"))


def incremental_shop_activity(
    spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None, pay_files: str | None = None
) -> DataFrame:
    """Payments and active days of each shop, kept up to date from every newly delivered payment file."""
    wh = warehouse_for(spark, "incremental_shop_activity", warehouse)
    return merge_deliveries(wh, delivered_lines(spark, tables, "pay_lines", pay_files))
