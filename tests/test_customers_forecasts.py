"""Related shops and payment forecasts on hand-worked rows and against plain repeats."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from shoplens.operators.forecasts import forecast_shop_payments
from shoplens.tables import read_table
from tests import fixtures
from tests.conftest import data_dir

NOON = dt.datetime(2016, 1, 4, 12)


def shops_paid(spark, visits):
    return fixtures.pays(spark, [(user, shop, NOON) for user, shops in visits.items() for shop in shops])


FIRST = dt.date(2016, 12, 18)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_closer_than_repeating_last_week(spark, folder):
    pays, shops = (read_table(spark, data_dir(folder), t) for t in ("user_pay", "shop_info"))
    found = forecast_shop_payments(pays, shops, FIRST).cache()
    daily = pays.groupBy("shop_id", F.to_date("time_stamp").alias("before")).agg(F.count("*").alias("n"))
    ahead = F.datediff("day", F.lit(FIRST)) % 7
    repeated = found.withColumn("before", F.date_add(F.lit(FIRST), (ahead - 7).cast("int"))).join(daily, ["shop_id", "before"], "left")
    error, plain = repeated.agg(
        F.sum(F.abs(F.col("forecast") - F.col("pay_count"))), F.sum(F.abs(F.coalesce("n", F.lit(0)) - F.col("pay_count")))
    ).first()
    assert error < 0.9 * plain
    paid = pays.where(F.col("time_stamp") < F.lit(FIRST).cast("timestamp_ntz")).join(shops, "shop_id", "left_semi")
    assert found.count() == 14 * paid.select("shop_id").distinct().count()
    assert found.where("forecast IS NULL OR forecast < 0 OR isnan(forecast)").count() == 0


def test_later_payments_never_change_a_forecast(spark):
    days = [dt.datetime(2016, 11, 20, 9) + dt.timedelta(days=d) for d in range(28)]
    earlier = [(1, 1, d) for d in days if d.weekday() != 6] + [(2, 2, days[-1]), (3, 3, dt.datetime(2015, 10, 1)), (4, 99, days[0])]
    later = [(1, 1, dt.datetime(2016, 12, 18))] * 5 + [(1, 5, dt.datetime(2016, 12, 19))] + [(1, None, days[0]), (1, 6, None)]
    shops = fixtures.shops(spark)

    def run(rows):
        return {(r["shop_id"], r["day"]): (r["forecast"], r["pay_count"]) for r in forecast_shop_payments(fixtures.pays(spark, rows), shops, FIRST).collect()}

    without, found = run(earlier), run(earlier + later)
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in without.items()}
    assert {shop for shop, _ in found} == {1, 2, 3}
    assert found[1, FIRST][1] == 5 and without[1, FIRST][1] == 0
    # Shop 1 is closed on Sundays and takes one payment on other days; shop 3 has no recent payment.
    assert found[1, FIRST][0] < 0.2 < 0.8 < found[1, FIRST + dt.timedelta(days=1)][0] < 1.3
    assert found[3, FIRST][0] == 0
