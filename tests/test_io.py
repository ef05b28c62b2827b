"""Writing, reading, exporting and loading star tables, on small frames built here."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from starmart.operators.modelling import build_star
from starmart.plans import diagnostics, jobs
from starmart.schemas import STAR_SCHEMAS
from starmart.sources import raw as raw_io
from starmart.sources import star_io, warehouse


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="starmart-io-")


def test_build_writes_five_tables_and_reruns_cleanly(spark, small_dir):
    out = _tmp()
    first = {r.table_name: r.row_count for r in jobs.build_star_warehouse(spark, small_dir, out).collect()}
    again = {r.table_name: r.row_count for r in jobs.build_star_warehouse(spark, small_dir, out).collect()}
    counts = {r.table_name: r.row_count for r in jobs.table_row_counts_job(spark, small_dir).collect()}
    assert first == again == counts
    assert sorted(p.name for p in Path(out).iterdir()) == sorted(counts)
    assert any(p.name.startswith("year=") for p in (Path(out) / "fact_orders").iterdir())


def test_build_fails_before_writing_when_a_column_is_missing(spark, small_dir):
    src, out = _tmp(), _tmp()
    for name in ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews", "raw_customers",
                 "raw_products", "raw_sellers", "raw_category_translation"):
        df = raw_io.read_raw_table(spark, small_dir, name)
        if name == "raw_payments":
            df = df.drop("payment_value")
        df.write.parquet(f"{src}/{name}.parquet")
    try:
        jobs.build_star_warehouse(spark, src, out + "/star")
        raise AssertionError("expected a failure")
    except ValueError as exc:
        assert "payment_value" in str(exc)
    assert not Path(out, "star").exists()


def test_read_star_table_prunes_months(spark, small_dir):
    out = _tmp()
    jobs.build_star_warehouse(spark, small_dir, out).collect()
    path = out + "/fact_orders"
    whole = star_io.read_star_table(spark, path)
    early = star_io.read_star_table(spark, path, to_month="2023-06")
    late = star_io.read_star_table(spark, path, from_month="2023-07")
    assert early.count() + late.count() == whole.count()
    plan = early._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_load_csv_rejects_bad_lines_whatever_is_selected(spark):
    folder = _tmp()
    # Made-up lines: good, short, long, a word in an int column, NULL tokens, 3.0 as an int.
    Path(folder, "dim_date.csv").write_text(
        "date_id,full_date,year,month,day,quarter,weekday,week_of_year\n"
        "20240101,2024-01-01,2024,1,1,1,2,1\n"
        "20240102,2024-01-02,2024,1\n"
        "20240103,2024-01-03,2024,1,3,1,4,1,99\n"
        "x,2024-01-04,2024,1,4,1,5,1\n"
        "20240105,NULL,null,,5,1,6,1\n"
        "20240106,2024-01-06,2024.0,1,6,1,7,1\n"
    )
    accepted, rejected = warehouse.load_csv(spark, folder, STAR_SCHEMAS["dim_date"])
    assert accepted.count() == 3 and rejected.count() == 3
    assert accepted.select("date_id").count() == 3
    assert sorted(r.date_id for r in accepted.select("date_id").collect()) == [20240101, 20240105, 20240106]
    row = accepted.filter(F.col("date_id") == 20240105).first()
    assert row.full_date is None and row.year is None and row.month is None


def test_export_keeps_going_after_a_bad_folder(spark, small_dir):
    star, out = _tmp(), _tmp()
    jobs.build_star_warehouse(spark, small_dir, star).collect()
    Path(star, "broken_table").mkdir()
    Path(star, "broken_table", "part-0.parquet").write_text("not parquet")
    report = {r.table_name: (r.row_count, r.error) for r in star_io.export_csv(spark, star, out).collect()}
    assert report["broken_table"][0] is None and report["broken_table"][1]
    assert all(v[1] is None and v[0] is not None for k, v in report.items() if k != "broken_table")
    back = raw_io.read_raw_csv(spark, out + "/dim_customer")
    assert back.count() == report["dim_customer"][0]


def test_load_csv_mapped_aborts_on_a_malformed_line(spark):
    folder = _tmp()
    Path(folder, "sellers_1.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\na,01001,x,SP\n\nb,01002,y,RJ\n")
    Path(folder, "sellers_2.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\nc,01003,z\n")
    Path(folder, "other.csv").write_text("whatever\n")
    mapping = {"seller_id": "seller_id", "seller_zip_code_prefix": "zip_code_prefix", "seller_city": "city",
               "seller_state": "state"}
    df = raw_io.load_csv_mapped(spark, folder, r"sellers_[0-9]+[.]csv", mapping)
    try:
        df.collect()
        raise AssertionError("expected the load to fail")
    except Exception as exc:
        assert "AssertionError" not in type(exc).__name__
    Path(folder, "sellers_2.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\nc,01003,z,MG\n")
    rows = raw_io.load_csv_mapped(spark, folder, r"sellers_[0-9]+[.]csv", mapping).collect()
    assert sorted(r.seller_id for r in rows) == ["a", "b", "c"]
    assert rows[0].zip_code_prefix.startswith("0")


def test_quarantine_matches_reject_report(spark, mid_dir):
    out = _tmp() + "/q"
    q = jobs.quarantine_raw_rejects(spark, mid_dir, out)
    got = {(r.source, r.reason): r["count"] for r in q.groupBy("source", "reason").count().collect()}
    report = {(r.source, r.reason): r.row_count for r in jobs.raw_reject_report_job(spark, mid_dir).collect()}
    assert got == {k: v for k, v in report.items() if v}
    assert sorted(p.name for p in Path(out).iterdir() if p.name.startswith("source="))


def test_discovered_types(spark, mid_dir):
    got = {(r.table_name, r.column_name): r.data_type for r in jobs.discover_raw_schemas_job(spark, mid_dir).collect()}
    assert got[("raw_customers", "customer_zip_code_prefix")] == "int"
    assert got[("raw_orders", "order_id")] == "string"
    assert got[("raw_geolocation", "geolocation_lat")] == "double"
    assert got[("raw_reviews", "review_creation_date")] == "timestamp"


def test_load_csv_abort_mode(spark):
    folder = _tmp()
    # Made-up lines: one good, one with a word in an int column.
    Path(folder, "d.csv").write_text("date_id,full_date,year,month,day,quarter,weekday,week_of_year\n"
                                     "20240101,2024-01-01,2024,1,1,1,2,1\nx,2024-01-04,2024,1,4,1,5,1\n")
    try:
        warehouse.load_csv(spark, folder, STAR_SCHEMAS["dim_date"], on_error="abort")
        raise AssertionError("expected the load to abort")
    except ValueError as exc:
        assert "nothing loaded" in str(exc)


def test_sample_rows_are_real_rows(spark, small_dir):

    fact = jobs.fact_orders_job(spark, small_dir)
    sample = diagnostics.sample_rows(fact, n=3, order_by=list(fact.columns))
    assert sample.count() == 3
    assert sample.drop("info").exceptAll(fact).count() == 0


def test_load_parquet_appends_to_a_declared_table(spark, small_dir):
    import uuid

    star = _tmp()
    counts = {r.table_name: r.row_count for r in jobs.build_star_warehouse(spark, small_dir, star).collect()}
    ns = "io_test_" + uuid.uuid4().hex[:8]
    warehouse.create_star_tables(spark, ns)
    assert warehouse.load_parquet(spark, star + "/dim_seller", f"{ns}.dim_seller") == counts["dim_seller"]
    assert warehouse.load_parquet(spark, star + "/fact_orders", f"{ns}.fact_orders") == counts["fact_orders"]
    loaded = spark.table(f"{ns}.fact_orders")
    assert loaded.filter(F.col("year").isNull() | F.col("month").isNull()).count() == 0


def test_clustered_fact_needs_no_shuffle_by_customer(spark, small_dir):
    import uuid

    fact = jobs.fact_orders_job(spark, small_dir)
    table = star_io.write_clustered(fact, "clustered_" + uuid.uuid4().hex[:8], buckets=4)
    assert table.exceptAll(fact).count() == 0 and fact.exceptAll(table).count() == 0
    per_customer = table.groupBy("customer_id").agg(F.sum("total_value"))
    plan = per_customer._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_sample_of_few_orders_has_whole_fact_rows(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        raw = raw_io.read_raw_tables(spark, folder)
        rows = diagnostics.fact_of_few_orders(raw, rows=3).limit(3)
        assert rows.count() == 3 and rows.exceptAll(build_star(raw).fact_orders).count() == 0
    # Items without an order first: the sample goes on until it finds some.
    items = raw["raw_order_items"]
    orphans = items.limit(40).withColumn("order_id", F.lit("none"))
    mixed = {**{n: raw[n] for n in ("raw_orders", "raw_payments", "raw_reviews")}, "raw_order_items": orphans.unionByName(items).coalesce(1)}
    assert diagnostics.fact_of_few_orders(mixed, rows=3).limit(3).count() == 3
