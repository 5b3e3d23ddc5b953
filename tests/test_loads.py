"""Parsing, storage, loads and merges on hand-made deliveries."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starwright.plans import loads, merges, silver
from starwright.schemas import BRONZE
from starwright.sources.delimited import parse_extract_lines, read_delimited_files
from starwright.sources.storage import FAILED, SUCCEEDED, Warehouse

AS_OF = datetime(2025, 1, 1)
LINE_SCHEMA = "line_id bigint, file_path string, line_no int, line string"


def lines_frame(spark, files):
    rows, n = [], 0
    for path, lines in files.items():
        for i, text in enumerate(lines, start=1):
            rows.append((n, path, i, text))
            n += 1
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_customer_lines(spark):
    # Made-up customer lines: a CRLF file with a malformed tail.
    lines = lines_frame(
        spark,
        {
            "d1/cust_info.csv": [
                "CST_ID,CST_KEY,a,b,c,d,e\r",
                "1,K1, Ann ,Lee,S,F,2020-01-02\r",
                "2,K2,,,,,\r",
                "\r",
                "3,K3,x,y,M,M,2020-02-30\r",
                "4,K4,x,y,M,M\r",
                "five,K5,x,y,M,M,2020-01-01\r",
                "6," + "K" * 51 + ",x,y,M,M,2020-01-01\r",
                '7,K7,"Smith, Jr",y,M,M,2020-01-01\r',
                "-8,K8,x,y,M,M,2020-01-01",
            ]
        },
    )
    parsed = parse_extract_lines(lines, "crm_cust_info")
    got = {r.line_no: (r.reason, r.cst_id, r.cst_firstname) for r in parsed.collect()}
    assert got == {
        2: (None, 1, " Ann "),
        3: (None, 2, None),
        5: ("bad_value", 3, "x"),
        6: ("field_count", None, None),
        7: ("bad_value", None, "x"),
        8: ("too_long", 6, "x"),
        9: ("field_count", None, None),
        10: (None, -8, "x"),
    }


def test_product_timestamps(spark):
    lines = lines_frame(
        spark,
        {
            "prd_info.csv": [
                "h",
                "1,AA-BB-X,n,10,M,2020-01-01,",
                "2,AA-BB-X,n,,M,2020-01-01 10:11:12,2019-12-31",
                "3,AA-BB-X,n,1,M,2020-01-01T10:11:12,",
            ]
        },
    )
    got = {r.line_no: (r.reason, r.prd_start_dt) for r in parse_extract_lines(lines, "crm_prd_info").collect()}
    assert got[2] == (None, datetime(2020, 1, 1))
    assert got[3] == (None, datetime(2020, 1, 1, 10, 11, 12))
    assert got[4][0] == "bad_value"


def test_csv_files_round_trip(spark, scratch):
    folder = Path(scratch) / "delivery"
    folder.mkdir()
    (folder / "part1_sales_details.csv").write_text(
        "sls_ord_num,k,c,o,s,d,sa,q,p\r\nSO1,P1,1,20200101,20200105,20200110,20,2,10\r\nSO2,P2,,0,,,,,\r\n"
    )
    (folder / "part2_sales_details.csv").write_text(
        "HEADER\nSO3,P3,3,20200101,20200105,20200110,20,2,10\n\n  \nSO4,P4,x,1,1,1,1,1,1\nSO5, P5 ,5,1,1,1,1,1,1"
    )
    parsed = read_delimited_files(spark, str(folder), "crm_sales_details")
    good = {r.sls_ord_num: (r.sls_prd_key, r.sls_cust_id) for r in parsed.where("reason IS NULL").collect()}
    bad = sorted((r.line_no, r.line, r.reason) for r in parsed.where("reason IS NOT NULL").collect())
    assert good == {"SO1": ("P1", 1), "SO2": ("P2", None), "SO3": ("P3", 3), "SO5": (" P5 ", 5)}
    assert bad == [(4, "  ", "field_count"), (5, "SO4,P4,x,1,1,1,1,1,1", "bad_value")]


def test_failed_replace_keeps_old_table(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="t_fail_")
    ok = spark.createDataFrame([("a", 1)], "s string, n int")
    wh.replace("silver", "things", ok)
    bad = spark.createDataFrame([("a", 0)], "s string, n int").select(
        "s", (F.lit(10) / F.col("n")).cast("int").alias("n")  # division by zero under ANSI mode
    )
    with pytest.raises(Exception):
        wh.replace("silver", "things", bad)
    assert [tuple(r) for r in wh.table("silver", "things").collect()] == [("a", 1)]
    statuses = [(r.status, r.error_class is not None) for r in wh.audit().orderBy("started_at").collect()]
    assert statuses == [(SUCCEEDED, False), (FAILED, True)]
    fresh = Warehouse(spark, scratch, prefix="t_fail2_")
    fresh.attach()
    assert fresh.table("silver", "things").count() == 1


def test_rerun_replaces_instead_of_appending(spark, scratch):
    lines = lines_frame(
        spark,
        {
            "x/cust_info.csv": ["h", "1,K1,a,b,S,F,2020-01-01", "bad line"],
            "x/prd_info.csv": ["h", "1,AA-BB-X,n,1,M,2020-01-01,"],
            "x/sales_details.csv": ["h", "SO1,X,1,20200101,20200105,20200110,20,2,10"],
            "x/LOC_A101.csv": ["h", "K-1,DE"],
            "x/CUST_AZ12.csv": ["h", "NASK1,1980-01-01,F"],
            "x/PX_CAT_G1V2.csv": ["h", "AA_BB,c,s,Yes"],
        },
    )
    wh = Warehouse(spark, scratch, prefix="t_rerun_")
    first = {r.layer + "." + r.table_name: r.row_count for r in loads.refresh(wh, lines, AS_OF).collect()}
    second = {r.layer + "." + r.table_name: r.row_count for r in loads.refresh(wh, lines, AS_OF).collect()}
    assert first == second
    assert first["bronze.crm_cust_info"] == 1 and first["gold.fact_sales"] == 1
    assert loads.quarantine(wh).count() == 1


def test_customer_merges_are_order_independent(spark, scratch):
    rows = [
        (1, "K1", "a", "x", "S", "F", date(2020, 1, 1)),
        (1, "K1", "b", "x", "S", "F", date(2021, 1, 1)),
        (1, "K1", "c", "x", "S", "F", None),
        (2, "K2", "z", "x", "M", "M", date(2021, 1, 1)),
        (2, "K2", "y", "x", "M", "M", date(2021, 1, 1)),
        (None, "K9", "n", "x", "M", "M", date(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    full = sorted(tuple(r) for r in silver.silver_customers(df, AS_OF).collect())
    for split in ([0, 3], [1, 4], [2, 5, 0]):
        wh = Warehouse(spark, f"{scratch}/m{split[0]}", prefix=f"t_merge{len(split)}{split[0]}_")
        parts = [df.where(F.col("cst_id").isNull() | (F.col("cst_firstname") == rows[i][2])) for i in split]
        rest = df.subtract(parts[0])
        for part in parts + [rest, rest]:
            merges.merge_customers(wh, part, AS_OF)
        assert sorted(tuple(r) for r in wh.table("silver", "crm_cust_info").collect()) == full


def test_sales_batch_reload(spark, scratch):
    rows = [("SO1", "P", 1, 20220101, 0, 0, 10, 1, 10), ("SO2", "P", 1, 20230101, 0, 0, 10, 1, 10),
            ("SO3", "P", 1, None, 0, 0, 10, 1, 10)]
    df = spark.createDataFrame(rows, BRONZE["crm_sales_details"]).withColumn("b", merges.sales_batch_key())
    wh = Warehouse(spark, scratch, prefix="t_batch_")
    for batch in ["2022", "2023", "other", "2022"]:
        merges.load_sales_batch(wh, df.where(F.col("b") == batch).drop("b"), batch, AS_OF)
    assert sorted(r.sls_ord_num for r in merges.loaded_sales(wh).collect()) == ["SO1", "SO2", "SO3"]
    merges.load_sales_batch(wh, df.limit(0).drop("b"), "2023", AS_OF)
    assert sorted(r.sls_ord_num for r in merges.loaded_sales(wh).collect()) == ["SO1", "SO3"]
    assert merges.batch_log(wh).count() == 5


def test_warehouses_in_one_session_stay_apart(spark, scratch):
    rows = [(1, "K1", "a", "x", "S", "F", date(2020, 1, 1)), (2, "K2", "b", "x", "M", "M", date(2020, 1, 1))]
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    first = Warehouse(spark, f"{scratch}/one")
    merges.merge_customers(first, df, AS_OF)
    second = Warehouse(spark, f"{scratch}/two")
    assert not second.exists("silver", "crm_cust_info")
    merged = merges.merge_customers(second, df.where(F.col("cst_id") == 2), AS_OF)
    assert [r.cst_id for r in merged.collect()] == [2]


def test_warehouse_survives_a_restart(spark, scratch):
    rows = [(i, f"K{i}", "a", "x", "S", "F", date(2020, 1, 1)) for i in (1, 2)]
    for row in rows:  # each extract is merged by a warehouse that was opened anew
        merges.merge_customers(Warehouse(spark, scratch, prefix="t_restart_"), spark.createDataFrame([row], BRONZE["crm_cust_info"]), AS_OF)
    Warehouse(spark, scratch, prefix="t_restart_").replace("gold", "parts", spark.range(5).withColumn("p", F.col("id") % 2), partition_by=["p"], audit=False)
    later = Warehouse(spark, scratch, prefix="t_later_")
    assert sorted(r.cst_id for r in later.table("silver", "crm_cust_info").collect()) == [1, 2]
    later.attach()
    assert spark.table("t_later_gold.parts").count() == 5


def test_failures_before_the_write_are_recorded(spark, scratch):
    wide = spark.createDataFrame([(None, "K" * 51, "a", "x", "S", "F", None)], BRONZE["crm_cust_info"])
    wh = Warehouse(spark, scratch, prefix="t_early_")
    with pytest.raises(Exception):
        loads.load_silver(wh, AS_OF, strict_widths={"crm_cust_info"}, source=lambda table: wide)
    assert [(r.table_name, r.status) for r in loads.run_audit(wh).collect()] == [("crm_cust_info", FAILED)]
    assert wh.audit().where("table_name is null and layer = 'silver' and duration_sec >= 0").count() == 1


def test_merges_follow_a_full_load(spark, scratch):
    """One record merged by a warehouse opened anew keeps every loaded customer and version."""
    lines = lines_frame(spark, {
        "cust_info.csv": ["h", *(f"{i},K{i}, a ,b,S,F,2020-01-0{i}" for i in range(1, 6)), "2,K2,old,b,S,F,2019-01-01"],
        "prd_info.csv": ["h", "1,AA-BB-X,n,1,M,2020-01-01,", "2,AA-BB-Y,n,1,M,2020-01-01,"],
    })
    wh = Warehouse(spark, scratch, prefix="t_follow_")
    loads.load_bronze(wh, lines)
    loads.load_silver(wh, AS_OF)
    later = Warehouse(spark, scratch, prefix="t_follow2_")
    newer = spark.createDataFrame([(2, "K2", "new", "b", "M", "F", date(2021, 1, 1))], BRONZE["crm_cust_info"])
    got = {r.cst_id: r.cst_firstname for r in merges.merge_customers(later, newer, AS_OF).collect()}
    assert got == {1: "a", 2: "new", 3: "a", 4: "a", 5: "a"}
    version = spark.createDataFrame([(3, "AA-BB-X", "n", 1, "M", datetime(2021, 1, 1), None)], BRONZE["crm_prd_info"])
    merged = merges.merge_product_versions(later, version, "second", AS_OF)
    assert {r.prd_id: r.prd_end_dt for r in merged.collect()} == {1: date(2020, 12, 31), 2: None, 3: None}
    assert "raw_prd_key" not in merged.columns and "raw_prd_key" not in spark.table("t_follow2_silver.crm_prd_info").columns


def test_every_line_of_a_delivery_is_accounted_for(spark, scratch):
    """Made-up files: only a newline ends a line, and a line of spaces is not empty."""
    folder = Path(scratch) / "in"
    folder.mkdir()
    (folder / "cust_info.csv").write_bytes(b"h\r\n1,K1,a,b,S,F,2020-01-01\r\n\r\n   \r\nx\r\n2,K\x0b2,a,b,S,F,\n")
    (folder / "LOC_A101.csv").write_text("h\n")
    (folder / "other.csv").write_text("h\n1\n")
    wh = Warehouse(spark, f"{scratch}/wh", prefix="t_files_")
    for _ in range(2):
        got = {r.file_path.rsplit("/", 1)[1]: tuple(r)[1:] for r in loads.load_delivery_files(wh, str(folder)).collect()}
        assert got == {"cust_info.csv": (6, 2, 2, 1, 4, 5), "LOC_A101.csv": (1, 0, 0, 0, None, None)}
    assert wh.table("bronze", "crm_cust_info").count() == 2 and wh.table("bronze", "erp_loc_a101").count() == 0


def test_replaced_contents_are_removed(spark, scratch):
    root = Path(scratch)
    wh = Warehouse(spark, scratch, prefix="t_removed_")
    for n in (1, 2, 3):
        wh.replace("gold", "numbers", spark.range(n))
    assert len(list((root / "gold" / "numbers").iterdir())) == 1
    assert spark.table("t_removed_gold.numbers").count() == 3
