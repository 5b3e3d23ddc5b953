"""What is kept across deliveries, on hand-made ones."""

from datetime import date, datetime

import pytest

from starwright.plans import deliveries, merges
from starwright.plans.baskets import product_pairs
from starwright.schemas import BRONZE
from starwright.sources.storage import Warehouse

DAYS = [date(2025, 1, 1), date(2025, 1, 31), date(2025, 2, 28)]
PRODUCT = "1,AA-BB-P1,Pack,10,M,2020-01-01,"
# Made-up deliveries: customer 2 vanishes and returns, customer 1 moves, a sale of November arrives in January.
DELIVERIES = [
    {
        "cust_info.csv": ["1,K1,Ann,Lee,S,F,2020-01-01", "2,K2,Bo,Lee,M,M,2020-01-01"],
        "LOC_A101.csv": ["K-1,DE"],
        "sales_details.csv": ["SO1,P1,1,20241105,20241106,20241107,20,2,10"],
    },
    {
        "cust_info.csv": ["1,K1,Ann,Lee,S,F,2020-01-01", "0,K0,Cy,Lee,M,M,2020-01-01"],
        "LOC_A101.csv": ["K-1,France"],
        "sales_details.csv": ["SO1,P1,1,20241105,20241106,20241107,30,3,10", "SO2,P1,1,20241120,20241121,20241122,5,1,5", "SO3,P9,,20250102,0,0,7,1,7"],
    },
    {
        "cust_info.csv": ["1,K1,Ann,Lee,S,F,2020-01-01", "2,K2,Bo,Lee,M,M,2020-01-01"],
        "LOC_A101.csv": ["K-1,France"],
        "sales_details.csv": ["SO1,P1,1,20241105,20241106,20241107,30,3,10", "SO2,P1,1,20241120,20241121,20241122,5,1,5", "SO3,P9,,20250102,0,0,7,1,7"],
    },
]


def lines_of(spark, files):
    files = {"prd_info.csv": [PRODUCT], "CUST_AZ12.csv": [], "PX_CAT_G1V2.csv": ["AA_BB,Bags,Packs,Yes"], **files}
    rows = [(name, at, text) for name, lines in files.items() for at, text in enumerate(["header", *lines], 1)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id bigint, file_path string, line_no int, line string")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """All deliveries, the last one twice, each by a warehouse that is opened anew."""
    root = str(tmp_path_factory.mktemp("operated"))
    for i in (0, 1, 2, 2):
        wh = Warehouse(spark, root, prefix=f"t_operated{i}_")
        deliveries.load_delivery(wh, lines_of(spark, DELIVERIES[i]), DAYS[i])
        if i == 0:
            deliveries.save_report_views(wh)
    return Warehouse(spark, root, prefix="t_operated_")


def test_keys_last(stored):
    got = {(r.dimension, r.natural_key): tuple(r)[2:] for r in stored.table("gold", deliveries.KEYS).collect()}
    assert got == {
        ("dim_customers", "1"): (1, DAYS[0], DAYS[2]),
        ("dim_customers", "2"): (2, DAYS[0], DAYS[2]),
        ("dim_customers", "0"): (3, DAYS[1], DAYS[1]),
        ("dim_products", "P1"): (1, DAYS[0], DAYS[2]),
    }


def test_history_has_a_row_per_run(stored):
    got = sorted((r.customer_id, r.country or "", r.valid_from, r.valid_to or date.max, r.is_current) for r in stored.table("gold", deliveries.HISTORY).collect())
    assert got == [
        (0, "", DAYS[1], date(2025, 2, 27), False),
        (1, "France", DAYS[1], date.max, True),
        (1, "Germany", DAYS[0], date(2025, 1, 30), False),
        (2, "", DAYS[0], date(2025, 1, 30), False),
        (2, "", DAYS[2], date.max, True),
    ]


def test_changes_of_a_load(stored):
    rows = stored.table("gold", deliveries.CHANGES).collect()
    got = {(r.delivery_date, r.natural_key, r.line_product): (r.table_name, r.change, r.old_rows, r.new_rows, r.changed_columns) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        (DAYS[1], "0", None): ("dim_customers", "added", 0, 1, None),
        (DAYS[1], "1", None): ("dim_customers", "changed", 1, 1, "country"),
        (DAYS[1], "2", None): ("dim_customers", "removed", 1, 0, None),
        (DAYS[1], "SO1", "P1"): ("fact_sales", "changed", 1, 1, "sales_amount,quantity"),
        (DAYS[1], "SO2", "P1"): ("fact_sales", "added", 0, 1, None),
        (DAYS[1], "SO3", None): ("fact_sales", "added", 0, 1, None),
        (DAYS[2], "0", None): ("dim_customers", "removed", 1, 0, None),
        (DAYS[2], "2", None): ("dim_customers", "added", 0, 1, None),
    }


def test_late_sales_restate_months(stored):
    got = [tuple(r) for r in stored.table("gold", deliveries.RESTATED).collect()]
    assert got == [(DAYS[1], date(2024, 11, 1), 2, 35, 20, 20, 35)]


def test_views_show_the_newest_load(spark, stored):
    got = spark.table("t_operated_gold.country_category_sales").collect()
    assert sorted((r.country or "", r.category or "", r.line_count, r.total_sales) for r in got) == [("", "", 1, 7), ("France", "Bags", 2, 35)]


def test_merge_history(spark, scratch):
    def extract(*rows):
        return spark.createDataFrame(rows, "line_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE["crm_cust_info"].fields))

    first = (7, 1, "K1", "Ann", "Lee", "S", "F", date(2020, 1, 1))
    second = [(3, 1, "K1", " Ann", "Lee", "M", "F", date(2021, 1, 1)), (2, 1, "K1", " Ann", "Lee", "M", "F", date(2021, 1, 1)), (4, 2, "K2", "Bo", None, "S", "M", None)]
    old = (9, 1, "K1", "Old", "Lee", "M", "F", date(2019, 1, 1))
    for day, rows in [(DAYS[0], [first]), (DAYS[1], second), (DAYS[1], second), (DAYS[2], [old])]:
        merges.merge_customers(Warehouse(spark, scratch, prefix="t_merged_"), extract(*rows), datetime(2025, 1, 1), day)
    got = sorted((tuple(r) for r in Warehouse(spark, scratch, prefix="t_merged_").table("silver", merges.CUSTOMER_MERGES).collect()), key=lambda r: r[:2])
    assert got == [
        (DAYS[0], 1, 7, date(2020, 1, 1), None, None),
        (DAYS[1], 1, 2, date(2021, 1, 1), date(2020, 1, 1), "cst_marital_status,cst_create_date"),
        (DAYS[1], 2, 4, None, None, None),
    ]


def test_pairs_of_huge_orders_count(spark):
    """Nine orders hold everything, so pairs of ordinary orders need one more."""
    rows = [(f"huge{i}", p) for i in range(9) for p in range(60)]
    rows += [("small", 1), ("small", 2), ("small", 2), ("other", 1), ("other", 3), (None, 1), (None, 4), ("small", None)]
    rows += [(f"pair{i}", p) for i in range(12) for p in (70, 71)]
    fact = spark.createDataFrame(rows, "order_number string, product_key bigint")
    assert sorted(tuple(r) for r in product_pairs(fact).collect()) == [(1, 2, 10), (1, 3, 10), (70, 71, 12)]
