"""Cleansing rules on small hand-made rows, including the odd cases."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starwright.functions import columns as C
from starwright.plans import gold, silver

AS_OF = datetime(2025, 1, 1)

# (sales, quantity, price) -> (sales out, price out)
REPAIRS = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((25, 2, None), (25, 12)),
    ((20, 2, -10), (20, 10)),
    ((50, 2, -10), (20, 25)),
    ((None, 2, -10), (20, None)),
    ((20, 2, 0), (0, 10)),
    ((20, 0, None), (20, None)),
    ((20, 0, 10), (0, 10)),
    ((-7, 2, None), (None, -3)),
    ((None, 2, None), (None, None)),
    ((20, None, 10), (20, 10)),
    ((20, -2, 10), (-20, 10)),
]


def test_sales_and_price_repair(spark):
    rows = [inp for inp, _ in REPAIRS]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    out = df.select(
        C.repaired_sales("s", "q", "p").alias("s2"), C.repaired_price("s", "q", "p").alias("p2")
    ).collect()
    assert [(r.s2, r.p2) for r in out] == [exp for _, exp in REPAIRS]


@pytest.mark.parametrize(
    "mapping,cases",
    [
        (silver.MARITAL_STATUS, {" s": "Single", "M": "Married", "Single": "n/a", "": "n/a", None: "n/a"}),
        (silver.CRM_GENDER, {"f ": "Female", "Female": "n/a", None: "n/a"}),
        (silver.ERP_GENDER, {" male ": "Male", "F": "Female", "x": "n/a", None: "n/a"}),
        (silver.PRODUCT_LINE, {"S ": "Other Sales", "r": "Road", "X": "n/a", None: "n/a"}),
    ],
)
def test_code_decoding(spark, mapping, cases):
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.d for r in df.select("v", C.decode("v", mapping).alias("d")).collect()}
    assert got == cases


def test_country_standardisation(spark):
    cases = {"DE": "Germany", "de": "Germany", " USA ": "United States", " ": "n/a", None: "n/a", " Peru": "Peru"}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.d for r in df.select("v", C.standard_country("v", silver.COUNTRY_ALIASES).alias("d")).collect()}
    assert got == cases


def test_integer_dates(spark):
    cases = {20200229: date(2020, 2, 29), 0: None, 1234: None, 2020011: None, 202001011: None, None: None,
             20200231: None, -2020011: None}
    df = spark.createDataFrame([(k,) for k in cases], "v int")
    got = {r.v: r.d for r in df.select("v", C.int_to_date("v").alias("d")).collect()}
    assert got == cases
    flagged = {r.v for r in df.where(C.int_date_violation("v")).collect()}
    assert flagged == {20200231, -2020011}


def test_strict_dates_raise(spark):
    df = spark.createDataFrame([(20200231,)], "v int")
    with pytest.raises(Exception):
        df.select(C.strict_int_to_date("v", "v")).collect()


def test_marker_prefix(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU1",), ("CU1",), ("ABNAS1",), ("NAS",), (None,)], "v string")
    loose = [r[0] for r in df.select(C.strip_marker_prefix("v")).collect()]
    anchored = [r[0] for r in df.select(C.strip_marker_prefix("v", anchored=True)).collect()]
    assert loose == ["CU1", "CU1", "CU1", "AS1", "", None]
    assert anchored == ["CU1", "CU1", "CU1", "ABNAS1", "", None]


def test_future_birthdates(spark):
    df = spark.createDataFrame([(date(2025, 1, 1),), (date(1800, 1, 1),), (date(2025, 1, 2),)], "d date")
    assert [r[0] for r in df.select(C.not_after("d", AS_OF)).collect()] == [date(2025, 1, 1), date(1800, 1, 1), None]


def test_gender_resolution(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("Male", "n/a"), ("Male", None), ("n/a", "Male"), ("n/a", None)], "crm string, erp string"
    )
    default = [r[0] for r in df.select(gold.resolve_gender(F.col("crm"), F.col("erp"))).collect()]
    prefer = [r[0] for r in df.select(gold.resolve_gender(F.col("crm"), F.col("erp"), prefer_crm=True)).collect()]
    assert default == ["Female", "n/a", "n/a", "Male", None]
    assert prefer == ["Male", "Male", "Male", "Male", "n/a"]


def test_newest_customer_record_wins(spark):
    rows = [
        (1, "K1", "a", "x", "S", "F", date(2020, 1, 1)),
        (1, "K1", "b", "x", "S", "F", date(2020, 3, 1)),
        (1, "K1", "c", "x", "S", "F", None),
        (2, "K2", "lone", "x", "M", "M", None),
        (3, "K3", "z", "x", "M", "M", date(2021, 1, 1)),
        (3, "K3", "y", "x", "M", "M", date(2021, 1, 1)),
        (3, "K3", None, "x", "M", "M", date(2021, 1, 1)),
        (None, "K4", "dropped", "x", "M", "M", date(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, silver_schema())
    got = {r.cst_id: r.cst_firstname for r in silver.silver_customers(df, AS_OF).collect()}
    assert got == {1: "b", 2: "lone", 3: None}


def silver_schema():
    from starwright.schemas import BRONZE

    return BRONZE["crm_cust_info"]


def test_validity_end_dates(spark):
    from starwright.schemas import BRONZE

    ts = datetime.fromisoformat
    rows = [
        (1, "AA-BB-X", "n", 1, "M", ts("2020-01-01 00:00:00"), None),
        (2, "AA-BB-X", "n", 1, "M", ts("2020-03-01 00:00:00"), None),
        (3, "CC-DD-Y", "n", 1, "M", ts("2021-05-01 00:00:00"), None),
        (4, "cc-dd-y ", "n", 1, "M", ts("2021-05-01 00:00:00"), None),
    ]
    df = spark.createDataFrame(rows, BRONZE["crm_prd_info"])
    got = {r.prd_id: r.prd_end_dt for r in silver.silver_products(df, AS_OF).collect()}
    assert got == {1: date(2020, 2, 29), 2: None, 3: date(2021, 4, 30), 4: None}


def test_split_product_key(spark):
    from starwright.operators.cleanse import split_product_key

    df = spark.createDataFrame([("AA-BB-CC-1",), ("AA-B",), (None,)], "prd_key string")
    got = [(r.cat_id, r.prd_key) for r in split_product_key(df).collect()]
    assert got == [("AA_BB", "CC-1"), ("AA_B", ""), (None, None)]


def test_a_carriage_return_inside_the_field_is_no_number(spark):
    from pyspark.sql.types import DateType, IntegerType, TimestampNTZType

    from starwright.sources.delimited import _convert

    row = spark.range(1).select(
        *[_convert(F.lit(text + end), kind)[1].alias(f"{i}{len(end)}") for end in ("", "\r") for i, (text, kind) in enumerate(
            [("10", IntegerType()), ("2024-01-31", DateType()), ("2024-01-31 10:00:00", TimestampNTZType())])]
    ).first()
    assert list(row) == [False] * 3 + [True] * 3
