"""Data-quality checks: what the cleansing repairs, duplicates, orphans, codes, profiles.

The checks read the raw tables beside their cleaned results and report
counts or the offending rows, so a data team can see what each rule does and
extend the code tables. All checks are aggregations or key lookups; none
collects rows to the driver.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starwright.functions.columns import (
    NOT_AVAILABLE,
    decode,
    int_date_violation,
    int_to_date,
    match_key,
    repaired_price,
    repaired_sales,
    standard_country,
)
from starwright.operators.history import latest_per_key, validity_end_date
from starwright.operators.joins import lookup_join
from starwright.plans.silver import COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from starwright.schemas import MAX_TEXT_LENGTH, SOURCE_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _day(as_of: date | datetime) -> date:
    return as_of.date() if isinstance(as_of, datetime) else as_of


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, NULLs and repeated rows included."""
    return _union(
        [
            df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for name, df in tables.items()
        ]
    )


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct whole rows and repeated rows per table (NULLs equal, text exact)."""
    frames = []
    for name, df in tables.items():
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(
            distinct.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
        )
    return _union(frames)


def string_width_check(tables: dict[str, DataFrame], limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Per text column: values longer than ``limit`` code points and the longest length."""
    frames = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not text_cols:
            continue
        aggs = []
        for c in text_cols:
            aggs += [
                F.count_if(F.char_length(c) > limit).alias(f"{c}__long"),
                F.max(F.char_length(c)).alias(f"{c}__max"),
            ]
        wide = df.agg(*aggs)
        frames.append(
            wide.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.col(f"{c}__long").cast("bigint").alias("long_values"),
                                F.col(f"{c}__max").cast("int").alias("max_length"),
                            )
                            for c in text_cols
                        ]
                    )
                )
            )
        )
    return _union(frames)


def assert_text_widths(tables: dict[str, DataFrame], limit: int = MAX_TEXT_LENGTH) -> None:
    """Strict load check: raise when any text value is longer than the limit."""
    bad = string_width_check(tables, limit).where(F.col("long_values") > 0).collect()
    if bad:
        listed = ", ".join(f"{r.table_name}.{r.column_name} ({r.long_values})" for r in bad)
        raise ValueError(f"text longer than {limit} characters in {listed}")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: type, rows, NULLs, exact distinct values, text lengths and blanks."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            c = f.name
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.countDistinct(c).alias(f"{c}__distinct")]
            if isinstance(f.dataType, StringType):
                aggs += [
                    F.min(F.char_length(c)).alias(f"{c}__min"),
                    F.max(F.char_length(c)).alias(f"{c}__max"),
                    F.count_if(F.trim(F.col(c)) == "").alias(f"{c}__blank"),
                ]
        wide = df.agg(*aggs)
        structs = []
        for f in df.schema.fields:
            c, is_text = f.name, isinstance(f.dataType, StringType)
            structs.append(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col("__rows").cast("bigint").alias("row_count"),
                    F.col(f"{c}__nulls").cast("bigint").alias("null_count"),
                    F.col(f"{c}__distinct").cast("bigint").alias("distinct_count"),
                    (F.col(f"{c}__min") if is_text else F.lit(None)).cast("int").alias("min_length"),
                    (F.col(f"{c}__max") if is_text else F.lit(None)).cast("int").alias("max_length"),
                    (F.col(f"{c}__blank") if is_text else F.lit(None)).cast("bigint").alias("blank_count"),
                )
            )
        frames.append(wide.select(F.inline(F.array(*structs))))
    return _union(frames)


def sales_date_violations(raw_sales: DataFrame) -> DataFrame:
    """Raw sales lines whose date passes the 8-digit guard but is no real day,
    one row per (line, column)."""
    cols = raw_sales.columns
    return _union(
        [
            raw_sales.where(int_date_violation(c)).select(*cols, F.lit(c).alias("column_name"))
            for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
        ]
    )


def assert_real_dates(raw_sales: DataFrame) -> None:
    """Strict load check: raise when a date passes the guard but is no real day."""
    bad = sales_date_violations(raw_sales).limit(5).collect()
    if bad:
        raise ValueError(f"sales dates that are no real day, e.g. {[tuple(r) for r in bad]}")


def sales_amount_repairs(raw_sales: DataFrame) -> DataFrame:
    """Raw lines whose cleaned sales or price differ from the raw value (NULL-aware)."""
    clean_sales = repaired_sales("sls_sales", "sls_quantity", "sls_price")
    clean_price = repaired_price("sls_sales", "sls_quantity", "sls_price")
    rows = raw_sales.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_quantity").alias("raw_quantity"),
        F.col("sls_price").alias("raw_price"),
        clean_sales.alias("clean_sales"),
        clean_price.alias("clean_price"),
    )
    changed = ~F.col("clean_sales").eqNullSafe(F.col("raw_sales")) | ~F.col("clean_price").eqNullSafe(
        F.col("raw_price")
    )
    return rows.where(changed)


def duplicate_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Customer ids delivered in several records: counts, date range and whether
    distinct records tie on the newest date."""
    cols = raw_customers.columns
    # Distinct records with their multiplicity, read twice below: materialised once.
    distinct = (
        raw_customers.where(F.col("cst_id").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("__n"))
        .checkpoint(eager=True)
    )
    per_id = distinct.groupBy(F.col("cst_id").alias("__id")).agg(
        F.sum("__n").cast("bigint").alias("record_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("cst_create_date").isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint")
        .alias("null_dates"),
        F.min("cst_create_date").alias("first_date"),
        F.max("cst_create_date").alias("last_date"),
    ).where(F.col("record_count") > 1)
    at_latest = lookup_join(
        distinct, per_id, F.col("cst_id"), F.col("__id"), right_columns=["last_date"]
    ).where(F.col("cst_create_date") == F.col("last_date"))
    ties = at_latest.groupBy(F.col("cst_id").alias("__tid")).agg(F.count(F.lit(1)).alias("__at_latest"))
    out = lookup_join(per_id, ties, F.col("__id"), F.col("__tid"), right_columns=["__at_latest"])
    return out.select(
        F.col("__id").alias("cst_id"),
        "record_count",
        "distinct_rows",
        "null_dates",
        "first_date",
        "last_date",
        F.coalesce(F.col("__at_latest") >= 2, F.lit(False)).alias("tied_latest"),
    )


def unmapped_codes(
    raw_customers: DataFrame, raw_products: DataFrame, raw_demographics: DataFrame, raw_locations: DataFrame
) -> DataFrame:
    """Raw code values that decode to ``n/a``, per table and column, with row counts.

    Customer codes are taken from the records the customer cleaning keeps.
    """
    kept = latest_per_key(
        raw_customers.where(F.col("cst_id").isNotNull()),
        keys=["cst_id"],
        order_col="cst_create_date",
        tie_break=raw_customers.columns[1:6],
    )
    checks = [
        ("crm_cust_info", "cst_marital_status", kept, decode("cst_marital_status", MARITAL_STATUS)),
        ("crm_cust_info", "cst_gndr", kept, decode("cst_gndr", CRM_GENDER)),
        ("crm_prd_info", "prd_line", raw_products, decode("prd_line", PRODUCT_LINE)),
        ("erp_cust_az12", "gen", raw_demographics, decode("gen", ERP_GENDER)),
        ("erp_loc_a101", "cntry", raw_locations, standard_country("cntry", COUNTRY_ALIASES)),
    ]
    return _union(
        [
            df.where(cleaned == NOT_AVAILABLE)
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "row_count")
            for table, column, df, cleaned in checks
        ]
    )


def _key_set(df: DataFrame, key, name: str) -> DataFrame:
    """Distinct non-NULL lookup keys of a dimension, flagged as present."""
    return df.select(key.alias(name)).where(F.col(name).isNotNull()).distinct().withColumn(f"{name}__hit", F.lit(True))


def orphan_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales lines that find no current product or no customer."""
    prod_keys = _key_set(products, match_key("product_number"), "__pk")
    cust_keys = _key_set(customers, F.col("customer_id"), "__ck")
    flagged = lookup_join(sales, prod_keys, match_key("sls_prd_key"), F.col("__pk"), right_columns=["__pk__hit"])
    flagged = lookup_join(flagged, cust_keys, F.col("sls_cust_id"), F.col("__ck"), right_columns=["__ck__hit"])
    missing_product = F.col("__pk__hit").isNull()
    missing_customer = F.col("__ck__hit").isNull()
    return flagged.where(missing_product | missing_customer).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_sales",
        missing_product.alias("missing_product"),
        missing_customer.alias("missing_customer"),
    )


def unmatched_category_ids(products: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Category ids derived from product keys that no category row carries."""
    known = _key_set(raw_categories, match_key("id"), "__cat")
    flagged = lookup_join(products, known, match_key("cat_id"), F.col("__cat"), right_columns=["__cat__hit"])
    return (
        flagged.where(F.col("__cat__hit").isNull())
        .groupBy(match_key("cat_id").alias("cat_id"))
        .agg(
            F.count(F.lit(1)).alias("product_rows"),
            F.count_if(F.col("prd_end_dt").isNull()).alias("current_rows"),
        )
    )


def unmatched_erp_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP rows whose conformed id matches no cleaned CRM customer number."""
    known = _key_set(customers, match_key("cst_key"), "__cst")
    frames = []
    for table, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        flagged = lookup_join(df, known, match_key("cid"), F.col("__cst"), right_columns=["__cst__hit"])
        frames.append(
            flagged.where(F.col("__cst__hit").isNull())
            .groupBy(match_key("cid").alias("cid"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "cid", "row_count")
        )
    return _union(frames)


def join_key_fanout(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lookup keys matching several dimension rows, with the sales lines they multiply."""
    specs = [
        ("dim_products", products, match_key("product_number"), match_key("sls_prd_key")),
        ("dim_customers", customers, F.col("customer_id").cast("string"), F.col("sls_cust_id").cast("string")),
    ]
    frames = []
    for dim_name, dim, dim_key, sales_key in specs:
        multi = (
            dim.groupBy(dim_key.alias("lookup_key"))
            .agg(F.count(F.lit(1)).alias("matches"))
            .where(F.col("lookup_key").isNotNull() & (F.col("matches") > 1))
        )
        multi = multi.checkpoint(eager=True)
        # Only lines whose key fans out are counted: at most one row per such key.
        lines = (
            lookup_join(
                sales.select(sales_key.alias("__key")),
                multi.select(F.col("lookup_key").alias("__multi"), F.lit(True).alias("__fans_out")),
                F.col("__key"),
                F.col("__multi"),
                right_columns=["__fans_out"],
            )
            .where(F.col("__fans_out"))
            .groupBy("__key")
            .agg(F.count(F.lit(1)).alias("__lines"))
        )
        joined = lookup_join(
            multi, lines, F.col("lookup_key"), F.col("__key"), right_columns=["__lines"], size_bound=multi
        )
        frames.append(
            joined.select(
                F.lit(dim_name).alias("dimension"),
                "lookup_key",
                "matches",
                F.coalesce("__lines", F.lit(0)).cast("bigint").alias("sales_lines"),
            )
        )
    return _union(frames)


def product_key_collisions(raw_products: DataFrame) -> DataFrame:
    """Short product keys shared by several full raw keys, with their open versions."""
    with_end = validity_end_date(
        raw_products, partition_key=match_key("prd_key"), start_col="prd_start_dt", tie_break=["prd_id"], out_col="__end"
    )
    short = match_key(F.col("prd_key").substr(F.lit(7), F.lit(2**31 - 1)))
    return (
        with_end.groupBy(short.alias("prd_key"))
        .agg(
            F.countDistinct(match_key("prd_key")).alias("raw_keys"),
            F.count_if(F.col("__end").isNull()).alias("current_rows"),
        )
        .where(F.col("raw_keys") > 1)
    )


def quality_report(
    raw: dict[str, DataFrame],
    products: DataFrame,
    sales: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    fact: DataFrame,
    as_of: date | datetime,
) -> DataFrame:
    """Counts of rows each cleansing rule repairs, duplicate keys, orphans and
    multiplied fact rows, one row per (table, rule), zero counts included."""

    def rules(table: str, df: DataFrame, named: list[tuple[str, object]]) -> DataFrame:
        agg = df.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(rule) for rule, expr in named])
        return agg.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("failing_rows"))
                        for rule, _ in named
                    ]
                )
            )
        )

    cust = raw["crm_cust_info"]
    prd = raw["crm_prd_info"]
    sls = raw["crm_sales_details"]
    az = raw["erp_cust_az12"]
    count_if = F.count_if
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    clean_s = repaired_sales(s, q, p)
    frames = [
        rules(
            "crm_cust_info",
            cust,
            [
                ("null_id", count_if(F.col("cst_id").isNull())),
                ("duplicate_id", F.count("cst_id") - F.countDistinct("cst_id")),
            ],
        ),
        rules(
            "crm_prd_info",
            prd,
            [
                ("null_cost", count_if(F.col("prd_cost").isNull())),
                ("end_before_start", count_if(F.col("prd_end_dt") < F.col("prd_start_dt"))),
            ],
        ),
        rules("crm_prd_info", dim_products, [("no_category", count_if(F.col("category").isNull()))]),
        rules(
            "crm_sales_details",
            sls,
            [
                ("bad_order_date", count_if(F.col("sls_order_dt").isNotNull() & int_to_date("sls_order_dt").isNull())),
                ("bad_ship_date", count_if(F.col("sls_ship_dt").isNotNull() & int_to_date("sls_ship_dt").isNull())),
                ("bad_due_date", count_if(F.col("sls_due_dt").isNotNull() & int_to_date("sls_due_dt").isNull())),
                ("sales_repaired", count_if(s.isNull() | ~clean_s.eqNullSafe(s))),
                ("price_repaired", count_if(p.isNull() | (p <= 0))),
                ("zero_price_positive_sales", count_if((p == 0) & (s > 0))),
                ("negative_price_null_sales", count_if((p < 0) & s.isNull())),
            ],
        ),
        rules(
            "crm_sales_details",
            orphan_sales(sales, dim_products, dim_customers),
            [
                ("orphan_product", count_if(F.col("missing_product"))),
                ("orphan_customer", count_if(F.col("missing_customer"))),
            ],
        ),
        rules("erp_cust_az12", az, [("future_birthdate", count_if(F.col("bdate") > F.lit(_day(as_of))))]),
        rules(
            "erp_cust_az12",
            demographics,
            [("duplicate_cid", F.count(match_key("cid")) - F.countDistinct(match_key("cid")))],
        ),
        rules(
            "erp_loc_a101",
            locations,
            [("duplicate_cid", F.count(match_key("cid")) - F.countDistinct(match_key("cid")))],
        ),
    ]
    # Fact rows minus sales rows, as one aggregation over both (each row counts +1 or -1).
    signed = fact.select(F.lit(1).alias("__sign")).unionByName(sales.select(F.lit(-1).alias("__sign")))
    frames.append(
        signed.agg(F.coalesce(F.sum("__sign"), F.lit(0)).cast("bigint").alias("failing_rows")).select(
            F.lit("fact_sales").alias("table_name"), F.lit("multiplied_rows").alias("rule"), "failing_rows"
        )
    )
    return _union(frames)


def source_tables(read) -> dict[str, DataFrame]:
    """The six source tables by name, from a reader function of the table name."""
    return {t: read(t) for t in SOURCE_TABLES}
