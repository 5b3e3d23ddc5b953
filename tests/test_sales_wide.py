"""The wide sales table against the fact joined to its dimensions."""

from datetime import date, datetime

from starwright.plans import gold
from starwright.schemas import GOLD, SILVER


def test_wide_sales_look_each_dimension_up_once(spark):
    day = date(2024, 5, 1)
    lines = [("SO1", "aa-1 ", 1), ("SO1", "AA-1", 2), ("SO2", "BB-2", None), ("SO3", None, 9)]
    sales = spark.createDataFrame([(o, p, c, day, day, day, 5, 1, 5, datetime(2025, 1, 1)) for o, p, c in lines], SILVER["crm_sales_details"])

    def dimension(name, rows):
        schema = GOLD[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    # Product AA-1 is listed twice, so its lines count twice.
    products = dimension("dim_products", [{"product_key": i, "product_number": n, "category": c} for i, n, c in ((1, "AA-1", "x"), (2, "AA-1", "y"), (3, "BB-2", None))])
    customers = dimension("dim_customers", [{"customer_key": i, "customer_id": i, "country": c} for i, c in ((1, "France"), (2, None))])
    wide = gold.sales_wide(sales, products, customers)
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2
    named = gold.fact_sales(sales, products, customers)
    named = named.join(customers.select("customer_key", "customer_number", "country", "gender"), "customer_key", "left")
    named = named.join(products.select("product_key", *gold.PRODUCT_ATTRIBUTES), "product_key", "left").select(*wide.columns)
    assert wide.count() == 6 and wide.exceptAll(named).isEmpty() and named.exceptAll(wide).isEmpty()
