"""Recommendations, returning customers, subtotals and the history of shops, on made-up rows and against SQL."""

import datetime as dt
import re

import pytest

from shoplens.operators import loyalty, subtotals
from shoplens.operators.shops import clean_staged_shops
from shoplens.plans import history
from shoplens.sources.warehouse import Warehouse
from shoplens.tables import read_table
from tests import fixtures
from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tests.test_plans import plan

NOON = dt.datetime(2016, 1, 4, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [(history, "track_shop_history")])
def test_job_matches_sql(spark, folder, module, name):
    tables = data_dir(folder)
    assert_same(getattr(module, name)(spark, tables), duck(tables), getattr(module, f"{name.upper()}_SQL"))


def test_subtotals_tell_missing_names_from_totals(spark):
    shops = [(1, " 北京", 1, 10.0, None, None, 0, None, "a", ""), (2, "北京\t", 1, None, None, None, 0, "", "a", "x")]
    pays = [(7, 1, NOON), (7, 1, NOON), (7, 2, NOON), (None, 2, NOON), (8, 99, NOON), (8, 1, None), (8, 1, dt.datetime(1970, 1, 1))]
    found = subtotals.trade_with_subtotals(fixtures.pays(spark, pays), fixtures.shops(spark, shops)).collect()
    assert {tuple(r)[1:] for r in found} == {
        ("all", None, None, None, None, 4, 1, 20.0),
        ("city", "北京", None, None, None, 4, 1, 20.0),
        ("cate_1", "北京", None, None, None, 2, 1, 20.0),
        ("cate_1", "北京", "", None, None, 2, 1, 0.0),
        ("cate_2", "北京", None, "a", None, 2, 1, 20.0),
        ("cate_2", "北京", "", "a", None, 2, 1, 0.0),
        ("cate_3", "北京", None, "a", "", 2, 1, 20.0),
        ("cate_3", "北京", "", "a", "x", 2, 1, 0.0),
    }
    assert len(found) == 8 and {r["month"] for r in found} == {"2016-01"}


def test_subtotals_repeat_no_payment_for_each_level(spark):
    """Levels are made from totals; users' rows would be five times the payments."""
    text = plan(subtotals.trade_with_subtotals(fixtures.pays(spark, [(7, 1, NOON)]), fixtures.shops(spark)))
    repeated = re.findall(r"Expand\s*\nInput[^\n]*", text)
    assert repeated and not any("user_id" in columns for columns in repeated)


def test_later_payments_never_change_a_probability(spark, tmp_path):
    first = dt.date(2016, 12, 1)
    pays = read_table(spark, data_dir("sf0.001"), "user_pay")
    earlier = pays.where("time_stamp < DATE '2016-12-01'")
    chances = []
    for rows in (pays, earlier):
        model = loyalty.learn_returns(rows.coalesce(1), first)
        chances.append({r["user_id"]: round(r["probability"], 6) for r in loyalty.predict_returns(rows, model, first).collect()})
    assert chances[0] == chances[1]


def test_returns_are_defined_without_examples(spark):
    first = dt.date(2016, 12, 1)
    pays = fixtures.pays(spark, [(1, 1, dt.datetime(2016, 11, 30, 23, 59, 59)), (2, 1, dt.datetime(2016, 12, 1))])
    ((user, chance, returned),) = loyalty.predict_returns(pays, loyalty.learn_returns(pays, first), first).collect()
    assert (user, returned) == (1, False) and 0 <= chance <= 1


def shop(number, city, score=1.0):
    return number, city, 1, 2.0, score, 3, 0, "a", "b", "c"


def versions(wh):
    return {(r["shop_id"], r["city_name"], str(r["valid_from"]), str(r["valid_to"])) for r in wh.read("shop_history").collect()}


def test_history_over_several_imports(spark, tmp_path):
    """Shop 1 stays, 2 moves and back, 3 closes, 4 opens, 5 and 6 are imported with differing rows."""
    wh = Warehouse(spark, str(tmp_path), "history_dw")
    days = [dt.date(2016, 1, 1), dt.date(2016, 7, 1), dt.date(2016, 9, 1)]
    opening = [shop(1, "x", None), shop(2, "x"), shop(3, "x"), shop(5, "x")]
    second = [shop(1, "'x'", None)] * 2 + [shop(2, "'y'"), shop(4, "'x'"), shop(5, "y"), shop(5, "z"), shop(6, "y"), shop(6, None)]
    history.import_shops(wh, fixtures.shops(spark, opening), days[0])
    expected = {
        (1, "x", "2016-01-01", "None"), (2, "x", "2016-01-01", "2016-07-01"), (2, "y", "2016-07-01", "None"),
        (3, "x", "2016-01-01", "2016-07-01"), (4, "x", "2016-07-01", "None"), (5, "x", "2016-01-01", "None"),
    }
    for _ in range(2):
        history.import_shops(wh, clean_staged_shops(fixtures.shops(spark, second)), days[1])
        assert versions(wh) == expected and wh.read("shop_history").count() == len(expected)
        assert sorted(r["shop_id"] for r in wh.read("shop_history_rejected").collect()) == [5, 5, 6, 6]
    third = [shop(1, "x", None), shop(2, "x"), shop(3, "x"), shop(4, "x"), shop(5, "x")]
    history.import_shops(wh, fixtures.shops(spark, third), days[2])
    expected = expected - {(2, "y", "2016-07-01", "None")} | {
        (2, "y", "2016-07-01", "2016-09-01"), (2, "x", "2016-09-01", "None"), (3, "x", "2016-09-01", "None")
    }
    assert versions(wh) == expected and wh.read("shop_history_rejected").count() == 4
    with pytest.raises(ValueError):
        history.import_shops(wh, fixtures.shops(spark, third), days[1])
    assert versions(wh) == expected
