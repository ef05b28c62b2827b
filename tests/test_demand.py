"""Forecasts, price bands, pairs of categories, review words and seller months on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from starmart.models import forecasting
from starmart.plans import assortment, jobs, review_text, service

PRODUCTS = [("p1", "toys"), ("p2", "books"), ("p3", None)]


def products(spark):
    return spark.createDataFrame(PRODUCTS, "product_id string, product_category_en string")


def sales(spark, extra=()):
    """Thirty months of sales with growth and a peak each November; ``extra`` has more rows (product, year, month)."""
    rows = []
    for at in range(2022 * 12, 2022 * 12 + 30):
        peak = 2 if at % 12 == 10 else 1
        rows += [("p1", at // 12, at % 12 + 1)] * ((10 + at - 2022 * 12) * peak) + [("p2", at // 12, at % 12 + 1)] * (3 * peak)
    return spark.createDataFrame([*rows, *extra], "product_id string, year int, month int")


def test_back_test_does_not_see_later_rows(spark):
    plain = {tuple(r[:3]): r[3:] for r in forecasting.category_demand_forecast(sales(spark, [("p3", 2022, 1)]), products(spark)).collect()}
    assert len(plain) == 18 and all(f is not None and math.isfinite(f) and f >= 0 for _, f in plain.values())
    assert [plain["toys", 2024, m][0] for m in range(4, 10)] == [37, 38, 39, None, None, None]
    later = forecasting.category_demand_forecast(sales(spark, [("p3", 2022, 1), *[("p2", 2024, 5)] * 500]), products(spark)).collect()
    past = {tuple(r[:3]): r[4] for r in later if r["month"] <= 6}
    assert past == {k: f for k, (_, f) in plain.items() if k[2] <= 6}


def test_forecast_beats_last_year(spark, mid_dir):
    made_up = forecasting.category_forecast_error(sales(spark), products(spark)).collect()
    real = jobs.category_forecast_error_job(spark, mid_dir).collect()
    for rows in (made_up, real):
        assert len(rows) == 3 and sum(r["forecast_error_pct"] for r in rows) < sum(r["last_year_error_pct"] for r in rows)


def test_a_new_category_has_six_months(spark):
    only = spark.createDataFrame([("p1", 2024, 1)], "product_id string, year int, month int")
    rows = forecasting.category_demand_forecast(only, products(spark)).collect()
    assert [tuple(r[1:4]) for r in rows] == [(2023, 11, 0), (2023, 12, 0), (2024, 1, 1), (2024, 2, None), (2024, 3, None), (2024, 4, None)]
    assert [r[4] for r in rows[:3]] == [0, 0, 0]


def test_price_bands_are_half_open(spark):
    prices = [0.01, 25.0, 25.01, 50.0, 1000.0, 1000.01, math.inf, math.nan]
    fact = spark.createDataFrame([("p1", "delivered", p, None if p == 50.0 else 1.0) for p in prices],
                                 "product_id string, order_status string, price double, total_value double")
    rows = [tuple(r) for r in assortment.category_price_bands(fact, products(spark)).collect()]
    assert rows == [("toys", 0.0, 25.0, 2, 2.0, 25.0), ("toys", 25.0, 50.0, 2, 1.0, 25.0), ("toys", 500.0, 1000.0, 1, 1.0, 12.5), ("toys", 1000.0, None, 3, 3.0, 37.5)]


def test_words_of_reviews(spark):
    rows = [("r1", 1, "Não", "não NÃO nao\r\nbom2mau 👍ok"), ("r1", 1, "Não", "não NÃO nao\r\nbom2mau 👍ok"),
            ("r2", 5, None, "café ́x " + "ok " * 50_000 + "fim"), ("r3", 3, None, None), ("r4", 3, "123", "!?")]
    reviews = spark.createDataFrame(rows, "review_id string, review_score int, review_comment_title string, review_comment_message string")
    found = {r["word"]: tuple(r[1:]) for r in review_text.review_word_scores(reviews).collect()}
    assert found == {"ok": (2, 1, 3.0), "não": (1, 1, 1.0), "nao": (1, 1, 1.0), "bom": (1, 1, 1.0), "mau": (1, 1, 1.0),
                     "café": (1, 0, 5.0), "x": (1, 0, 5.0), "fim": (1, 0, 5.0)}


def test_a_seller_change_skips_months_without_orders(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("o1", 1, 5.0, t), ("o1", 1, 5.0, t), ("o2", 1, 4.0, None), ("o3", 3, 3.0, t + dt.timedelta(2)), ("o4", 4, None, None), ("o5", 5, 1.0, t)]
    fact = spark.createDataFrame([(o, "s", "delivered", 2024, m, score, at, t) for o, m, score, at in rows],
                                 "order_id string, seller_id string, order_status string, year int, month int, review_score double, "
                                 "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    found = [tuple(r[2:]) for r in service.seller_review_trend(fact).collect()]
    assert found == [(1, 2, 4.5, 0.0, None, None), (3, 1, 3.0, 100.0, -1.5, 100.0), (4, 1, None, None, None, None), (5, 1, 1.0, 0.0, None, None)]
