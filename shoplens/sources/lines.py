"""Parsing of delivered comma-separated files with a fixed positional schema.

Input is a DataFrame of ``file_name, line_no, line`` (see :func:`read_line_files`
for reading real files into that shape). Each parser returns every input line
with its typed fields and a ``reason``: NULL for an accepted line, otherwise
why it was rejected. :func:`accepted` and :func:`rejected` split the two, and
:func:`shoplens.sources.warehouse.Warehouse.load_parsed` writes both from one pass.

Rules shared by all files: a line is split on every comma, trailing empty
fields kept; each field is trimmed of spaces, tabs, CR, LF and U+3000; fields
past the schema are ignored; numbers must be plain decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import (
    drop_leading_bom,
    field,
    parse_integer,
    parse_number,
    split_fields,
)
from shoplens.functions.timefmt import strict_timestamp

SHOP_FIELD_COUNT = 10


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, or NULL when all pass."""
    expr = None
    for failed, message in checks:
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr


def _optional(text: Column, parsed: Column) -> tuple[Column, Column]:
    """(value, invalid) of a field that may be empty: empty gives NULL and is valid."""
    empty = text == F.lit("")
    return F.when(~empty, parsed), (~empty) & parsed.isNull()


def parse_shop_lines(lines: DataFrame, missing: str = "null") -> DataFrame:
    """Parse shop lines: ``shop_id, city_name, location_id, per_pay, score,
    comment_cnt, shop_level, cate_1_name, cate_2_name, cate_3_name``.

    Rejected: fewer than ten fields (an empty line has one); an empty or
    non-integer ``shop_id``, ``location_id`` or ``shop_level``; a non-empty
    ``per_pay`` or ``score`` that is not a decimal number; a non-empty
    ``comment_cnt`` that is not an integer. An empty measure is NULL, or 0 with
    ``missing='zero'``. Text fields keep their trimmed value ('' included).
    """
    if missing not in ("null", "zero"):
        raise ValueError("missing must be 'null' or 'zero'")
    fields = split_fields("line")
    t = [field(fields, i) for i in range(SHOP_FIELD_COUNT)]
    shop_id = parse_integer(t[0])
    location_id = parse_integer(t[2], "int")
    shop_level = parse_integer(t[6], "int")
    per_pay, bad_pay = _optional(t[3], parse_number(t[3]))
    score, bad_score = _optional(t[4], parse_number(t[4]))
    comment_cnt, bad_cnt = _optional(t[5], parse_integer(t[5], "int"))
    reason = _first_reason(
        [
            (F.size(fields) < SHOP_FIELD_COUNT, "fewer than 10 fields"),
            (shop_id.isNull(), "shop_id is not an integer"),
            (location_id.isNull(), "location_id is not an integer"),
            (bad_pay, "per_pay is not a number"),
            (bad_score, "score is not a number"),
            (bad_cnt, "comment_cnt is not an integer"),
            (shop_level.isNull(), "shop_level is not an integer"),
        ]
    )
    if missing == "zero":
        per_pay = F.coalesce(per_pay, F.lit(0.0))
        score = F.coalesce(score, F.lit(0.0))
        comment_cnt = F.coalesce(comment_cnt, F.lit(0))
    return lines.select(
        "file_name",
        "line_no",
        shop_id.alias("shop_id"),
        t[1].alias("city_name"),
        location_id.alias("location_id"),
        per_pay.alias("per_pay"),
        score.alias("score"),
        comment_cnt.alias("comment_cnt"),
        shop_level.alias("shop_level"),
        t[7].alias("cate_1_name"),
        t[8].alias("cate_2_name"),
        t[9].alias("cate_3_name"),
        "line",
        reason.alias("reason"),
    )


def parse_shop_lines_narrow(lines: DataFrame) -> DataFrame:
    """Read only ``shop_id``, ``city_name`` and a required ``per_pay``.

    Accepted: at least four fields, an integer first field and a decimal
    number fourth field. Nothing else is checked.
    """
    fields = split_fields("line")
    shop_text, city, pay_text = field(fields, 0), field(fields, 1), field(fields, 3)
    shop_id = parse_integer(shop_text)
    per_pay = parse_number(pay_text)
    reason = _first_reason(
        [
            (F.size(fields) < 4, "fewer than 4 fields"),
            (shop_id.isNull(), "shop_id is not an integer"),
            (per_pay.isNull(), "per_pay is missing or not a number"),
        ]
    )
    return lines.select(
        "file_name",
        "line_no",
        shop_id.alias("shop_id"),
        city.alias("city_name"),
        per_pay.alias("per_pay"),
        "line",
        reason.alias("reason"),
    )


def parse_event_lines(lines: DataFrame, parse_user: bool = True) -> DataFrame:
    """Parse payment or view lines: ``user_id,shop_id,yyyy-MM-dd HH:mm:ss``.

    A leading U+FEFF is dropped. Accepted: at least three fields, an integer
    ``shop_id`` and a strict, real calendar time; with ``parse_user`` the
    ``user_id`` must be an integer too, otherwise it is never looked at.
    """
    fields = split_fields(drop_leading_bom("line"))
    user_id = parse_integer(field(fields, 0))
    shop_id = parse_integer(field(fields, 1))
    time_stamp = strict_timestamp(field(fields, 2))
    checks = [(F.size(fields) < 3, "fewer than 3 fields")]
    if parse_user:
        checks.append((user_id.isNull(), "user_id is not an integer"))
    checks += [
        (shop_id.isNull(), "shop_id is not an integer"),
        (time_stamp.isNull(), "time is not a valid yyyy-MM-dd HH:mm:ss"),
    ]
    columns = ["file_name", "line_no"]
    if parse_user:
        columns.append(user_id.alias("user_id"))
    columns += [
        shop_id.alias("shop_id"),
        time_stamp.alias("time_stamp"),
        F.to_date(time_stamp).alias("day"),
        "line",
        _first_reason(checks).alias("reason"),
    ]
    return lines.select(*columns)


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted rows without the raw line and reason."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``file_name, line_no, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def first_line_per_shop(shops: DataFrame) -> DataFrame:
    """Keep one row per ``shop_id``: the lowest (file_name, line_no).

    An aggregate of ``min(struct)`` rather than a window, so a shop id repeated
    many times is reduced map-side before the shuffle.
    """
    others = [c for c in shops.columns if c not in ("shop_id", "file_name", "line_no")]
    best = F.min(F.struct("file_name", "line_no", *others)).alias("_best")
    return shops.groupBy("shop_id").agg(best).select(
        "shop_id", *[F.col(f"_best.{c}").alias(c) for c in ("file_name", "line_no", *others)]
    )


def read_line_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``file_name, line_no, line`` with exact 1-based line numbers.

    Lines are read in parallel splits. Each row gets an id that is
    consecutive within its split; a small per-split table (one row per split)
    gives each split's first id and line count, and a running sum of the
    counts over a file's splits, in file order, gives the split's first line
    number. Only that small table is aggregated and joined back, so no file
    is ever funnelled through one task.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    blocks = raw.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(blocks.select("_path", "_block", "_first", "_base"), ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_base") + (F.col("_rid") - F.col("_first")) + F.lit(1)).alias("line_no"),
        "line",
    )
