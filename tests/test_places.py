"""City names and person histories on made-up rows."""

from __future__ import annotations

import datetime as dt

from starmart.plans import jobs, places


def cities(spark, rows):
    customers = spark.createDataFrame(rows, "customer_state string, customer_city string")
    sellers = spark.createDataFrame([("SP", "São Paulo")], "seller_state string, seller_city string")
    return {(r["raw_state"], r["raw_city"]): (r["state"], r["city"], r["row_count"]) for r in places.standard_city_names(customers, sellers).collect()}


def test_spellings_of_a_place_share_one_name(spark):
    # Composed and decomposed accents, case, padding, no-break and ideographic spaces.
    spellings = ["São Paulo", "sao paulo", "SÃO  PAULO", " São Paulo ", "Sa\u0303o Paulo", "S\u00e3o\u00a0Paulo", "São\u3000Paulo", "São\tPaulo\n"]
    found = cities(spark, [("SP", s) for s in spellings] + [(" sp ", "São Paulo")])
    assert {v[:2] for v in found.values()} == {("SP", "São Paulo")}
    assert found["SP", "São Paulo"][2] == 2


def test_ties_states_and_missing_names(spark):
    found = cities(spark, [("RJ", "b"), ("RJ", "B"), (None, "B"), (" ", "b"), ("SP", None), ("SP", " "), (None, None), ("SP", "Straße"), ("SP", "strasse")])
    assert found["RJ", "b"] == found["RJ", "B"] == ("RJ", "B", 1)
    assert found[None, "B"] == found[" ", "b"] == (None, "B", 1)
    assert found["SP", None] == found["SP", " "] == ("SP", None, 1) and found[None, None] == (None, None, 1)
    assert found["SP", "Straße"][1] == found["SP", "strasse"][1]


def test_city_rows_add_up(spark, odd_dir):
    names = jobs.standard_city_names_job(spark, odd_dir).collect()
    raw = [spark.read.parquet(f"{odd_dir}/raw_{t}.parquet").count() for t in ("customers", "sellers")]
    assert sum(r["row_count"] for r in names) == sum(raw) and len({(r["raw_state"], r["raw_city"]) for r in names}) == len(names)


def test_a_return_to_an_earlier_zip_opens_a_version(spark):
    day = dt.datetime(2024, 1, 1)
    moves = [("c1", "01", "a"), ("c2", "01", "A"), ("c3", "02", "b"), ("c4", "01", "a"), ("c5", None, "a"), ("c6", None, "x")]
    customers = spark.createDataFrame([(c, "p", z, city, "SP") for c, z, city in moves],
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    # The third and fourth order have the same time, and one order is repeated.
    at = [day, day + dt.timedelta(1), day + dt.timedelta(2), day + dt.timedelta(2), day + dt.timedelta(3), day + dt.timedelta(4)]
    rows = [(f"o{i}", f"c{i + 1}", t) for i, t in enumerate(at)]
    orders = spark.createDataFrame([*reversed(rows), rows[0], ("o9", "unknown", day)], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    found = sorted(map(tuple, places.dim_person_history(orders, customers).collect()), key=lambda r: r[1])
    assert found == [
        ("p", 1, "01", "a", "SP", at[0], at[2], False, 2), ("p", 2, "02", "b", "SP", at[2], at[3], False, 1),
        ("p", 3, "01", "a", "SP", at[3], at[4], False, 1), ("p", 4, None, "a", "SP", at[4], None, True, 2),
    ]
