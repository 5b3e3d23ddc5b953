"""Public building blocks: file-based refresh, DataFrame-level rules, strict checks, views."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starwright.operators import cleanse
from starwright.plans import loads, quality
from starwright.schemas import BRONZE
from starwright.sources.delimited import bronze_from_lines, quarantine_from_lines, read_file_lines
from starwright.sources.storage import Warehouse, publish_view

AS_OF = datetime(2025, 1, 1)

# A made-up delivery of the six source files, one folder, CRLF line ends.
DELIVERY = {
    "cust_info.csv": ["cst_id,k,f,l,m,g,d", "1,CS1, Ann ,Lee,s,f,2021-01-01", "1,CS1,Ann,Lee,M,M,2020-01-01", "x,CS2,a,b,S,F,2020-01-01"],
    "prd_info.csv": ["h", "1,AA-BB-P1,Pack,10,M,2020-01-01,", "2,AA-BB-P1,Pack,12,R,2021-06-01 08:00:00,"],
    "sales_details.csv": ["h", "SO1,p1 ,1,20210701,20210705,20210710,24,2,12", "SO2,P9,7,20210231,0,1234,,1,5"],
    "LOC_A101.csv": ["h", "CS-1, de"],
    "CUST_AZ12.csv": ["h", "NASCS1,1980-05-05,female"],
    "PX_CAT_G1V2.csv": ["H", "AA_BB,Bags,Packs,Yes"],
}


def write_delivery(folder: Path) -> None:
    folder.mkdir(parents=True)
    for name, lines in DELIVERY.items():
        (folder / name).write_text("\r\n".join(lines) + "\r\n")


def test_refresh_from_csv_files(spark, scratch):
    source = Path(scratch) / "delivery"
    write_delivery(source)
    wh = Warehouse(spark, f"{scratch}/wh", prefix="t_files_")
    counts = {(r.layer, r.table_name): r.row_count for r in loads.refresh(wh, read_file_lines(spark, str(source)), AS_OF).collect()}
    assert counts[("bronze", "crm_cust_info")] == 2
    assert counts[("silver", "crm_cust_info")] == 1
    assert counts[("silver", "crm_prd_info")] == 2
    assert counts[("gold", "dim_products")] == 1
    assert counts[("gold", "fact_sales")] == 2
    fact = {r.order_number: (r.product_key, r.customer_key, r.order_date) for r in wh.table("gold", "fact_sales").collect()}
    assert fact["SO1"][0] is not None and fact["SO1"][1] is not None and fact["SO1"][2] == date(2021, 7, 1)
    assert fact["SO2"] == (None, None, None)
    customer = wh.table("gold", "dim_customers").first()
    assert (customer.first_name, customer.marital_status, customer.gender, customer.country) == ("Ann", "Single", "Female", "Germany")
    assert [r.reason for r in loads.quarantine(wh).collect()] == ["bad_value"]


def test_lines_helpers(spark):
    rows = [(i, f"d/{name}", n + 1, text) for i, (name, lines) in enumerate(DELIVERY.items()) for n, text in enumerate(lines)]
    lines = spark.createDataFrame([(i * 10 + r[2], r[1], r[2], r[3]) for i, r in enumerate(rows)], "line_id bigint, file_path string, line_no int, line string")
    assert bronze_from_lines(lines, "crm_cust_info").count() == 2
    assert [r.reason for r in quarantine_from_lines(lines).collect()] == ["bad_value"]


def test_dataframe_rules(spark):
    df = spark.createDataFrame([(" a ", None, "AB-CD-X"), (None, 1, "EF-GH-Y")], "name string, n int, prd_key string")
    out = cleanse.trim_text(cleanse.default_value(df, "n", 0), ["name"])
    out = cleanse.split_product_key(out)
    assert [tuple(r) for r in cleanse.select_rename(out, {"prd_key": "short", "cat_id": "cat", "name": "nm"}).collect()] == [
        ("X", "AB_CD", "a"),
        ("Y", "EF_GH", None),
    ]
    assert cleanse.drop_null_keys(df, ["name"]).count() == 1
    assert cleanse.current_rows(df.withColumn("end", F.lit(None).cast("date")), "end").count() == 2


def test_conform_insert_enforces_widths(spark):
    good = spark.createDataFrame([("x" * 50, "y")], "a string, b string")
    bound = cleanse.conform_insert(good, BRONZE["erp_loc_a101"], limit=50)
    assert bound.columns == ["cid", "cntry"] and bound.count() == 1
    wide = spark.createDataFrame([("x" * 51, "y")], "a string, b string")
    with pytest.raises(Exception):
        cleanse.conform_insert(wide, BRONZE["erp_loc_a101"], limit=50).collect()


def test_strict_load_guards(spark):
    sales = spark.createDataFrame([("SO1", "P", 1, 20200231, 0, 0, 1, 1, 1)], BRONZE["crm_sales_details"])
    with pytest.raises(ValueError):
        quality.assert_real_dates(sales)
    with pytest.raises(ValueError):
        quality.assert_text_widths({"t": spark.createDataFrame([("x" * 51,)], "s string")})
    quality.assert_text_widths({"t": spark.createDataFrame([("x" * 50,)], "s string")})


def test_views_and_empty_tables(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="t_api_")
    wh.create_tables("bronze", {t: BRONZE[t] for t in ("erp_loc_a101", "erp_cust_az12")})
    assert wh.table("bronze", "erp_loc_a101").count() == 0
    assert wh.table("bronze", "erp_cust_az12").schema.fieldNames() == BRONZE["erp_cust_az12"].fieldNames()
    view = publish_view(spark, "t_api_view", spark.range(3))
    assert view.count() == 3
