"""Table schemas of the three layers, in column order.

Every column is nullable and nothing is inferred: readers and writers bind
columns by these schemas.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def ddl(text: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` (simple types only, all nullable)."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Raw extracts as the bronze load stores them (source table names).
BRONZE = {
    "crm_cust_info": ddl(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": ddl(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": ddl(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_loc_a101": ddl("cid string, cntry string"),
    "erp_cust_az12": ddl("cid string, bdate date, gen string"),
    "erp_px_cat_g1v2": ddl("id string, cat string, subcat string, maintenance string"),
}

# Load order of the six source tables, and the file each one is delivered in.
SOURCE_TABLES = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
]
SOURCE_FILES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_loc_a101": "LOC_A101.csv",
    "erp_cust_az12": "CUST_AZ12.csv",
    "erp_px_cat_g1v2": "PX_CAT_G1V2.csv",
}

# Longest text the source systems store in any column.
MAX_TEXT_LENGTH = 50

SILVER = {
    "crm_cust_info": ddl(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": ddl(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": ddl(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_loc_a101": ddl("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_cust_az12": ddl(
        "cid string, bdate date, gen string, dwh_create_date timestamp_ntz"
    ),
    "erp_px_cat_g1v2": ddl(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD = {
    "dim_customers": ddl(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, gender string, country string, marital_status string, "
        "birthdate date, create_date date"
    ),
    "dim_products": ddl(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, product_cost int, product_line string, category string, "
        "subcategory string, maintenance string, start_date date, end_date date"
    ),
    "fact_sales": ddl(
        "product_key bigint, customer_key bigint, order_number string, order_date date, "
        "shipping_date date, due_date date, price int, sales_amount int, quantity int"
    ),
}


def conform(df, schema: StructType):
    """Bind a frame's columns by position to a schema's names and types (ANSI casts)."""
    from pyspark.sql import functions as F

    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}"
        )
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )
