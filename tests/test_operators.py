"""Operators against brute-force versions computed in plain Python."""

import random
from collections import defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.operators.graph import connected_components
from starwright.operators.joins import lookup_join, period_join
from starwright.operators.keys import ntile_from_rank, number_rows
from starwright.operators.ranking import rank_within


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows_is_dense_and_ordered(spark, partitions):
    rows = [(random.randint(0, 50), random.choice(["a", "b", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(partitions)
    out = number_rows(df, [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, len(rows) + 1))
    by_n = [(r.k, r.s) for r in sorted(out, key=lambda r: r.n)]
    assert by_n == sorted(rows, key=lambda t: (t[0], t[1] is not None, t[1] or ""))


def test_number_rows_spreads_one_hot_value(spark):
    # A third of the rows share one key; tie columns still order them.
    rows = [(7, i) for i in range(300)] + [(i, i) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, t int")
    out = number_rows(df, ["k", "t"], "n")
    assert out.select(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (1, 900, 900)


@given(st.integers(min_value=0, max_value=40), st.integers(min_value=1, max_value=6))
@settings(max_examples=60, deadline=None)
def test_ntile_formula_matches_sql(n, buckets):
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if n == 0:
        return
    df = spark.range(1, n + 1).withColumn("b", ntile_from_rank(F.col("id"), F.lit(n), buckets))
    got = [r.b for r in df.orderBy("id").collect()]
    expected = []
    base, extra = divmod(n, buckets)
    for bucket in range(buckets):
        expected += [bucket + 1] * (base + (1 if bucket < extra else 0))
    assert got == expected


def test_rank_within_matches_brute_force(spark):
    rows = [(random.choice(["x", "y", None]), random.randint(0, 10), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {r.id: r.rk for r in rank_within(df, ["g"], "v", "rk").collect()}
    for g, v, i in rows:
        better = sum(1 for g2, v2, _ in rows if g2 == g and v2 > v)
        assert got[i] == better + 1
    glob = {r.id: r.rk for r in rank_within(df, [], "v", "rk").collect()}
    for g, v, i in rows:
        assert glob[i] == 1 + sum(1 for _, v2, _ in rows if v2 > v)


@pytest.mark.parametrize("broadcast_rows,hot_rows", [(2_000_000, 100_000), (0, 50), (0, 10_000)])
def test_lookup_join_paths_agree(spark, broadcast_rows, hot_rows):
    # One key holds a third of the left rows; some left keys are NULL or unmatched;
    # the dimension repeats one key.
    left = [(1 if i % 3 == 0 else (None if i % 17 == 0 else i % 40), i) for i in range(600)]
    right = [(k, f"d{k}") for k in range(0, 30)] + [(5, "dup")]
    l = spark.createDataFrame(left, "k int, i int")
    r = spark.createDataFrame(right, "rk int, label string")
    out = lookup_join(l, r, F.col("k"), F.col("rk"), right_columns=["label"],
                      max_broadcast_rows=broadcast_rows, hot_key_rows=hot_rows)
    got = sorted((x.i, x.label) for x in out.collect())
    index = defaultdict(list)
    for k, lab in right:
        index[k].append(lab)
    expected = sorted((i, lab) for k, i in left for lab in (index.get(k) or [None]))
    assert got == expected


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


@pytest.mark.parametrize("shape", ["chain", "random", "star"])
def test_connected_components(spark, shape):
    if shape == "chain":
        edges = [(i, i + 1) for i in range(200)]  # one long path
    elif shape == "star":
        edges = [(0, i) for i in range(1, 150)] + [(500, 501)]
    else:
        rng = random.Random(3)
        edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(250)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {n: c for n, c in _components_brute(edges).items() if any(n in e for e in edges if e[0] != e[1])}
    assert got == expected


def test_identity_groups_brute_force(spark):
    from starwright.plans.identity import customer_identity_groups
    from starwright.schemas import BRONZE

    # Ids 1-2-3 linked through keys A and B (B written with spaces and lower case), 4 alone, 5 without key.
    rows = [(1, "A"), (2, "A"), (2, " b "), (3, "B"), (4, "C"), (5, None), (None, "A")]
    full = [(i, k, None, None, None, None, None) for i, k in rows]
    df = spark.createDataFrame(full, BRONZE["crm_cust_info"])
    got = {r.cst_id: (r.group_id, r.group_size, r.key_count) for r in customer_identity_groups(df).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 1, 1), 5: (5, 1, 0)}


def test_command_line_lists_every_job():
    from starwright.__main__ import available_jobs

    names = available_jobs()
    assert "fact_sales" in names and "warehouse_refresh" in names
    assert "star" not in names and "extract_lines" not in names


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_lookup_join_with_validity_condition(spark, broadcast_rows):
    # Versions of key 1 valid on different day ranges; a third of the lines use key 1.
    lines = [(1 if i % 3 == 0 else i % 5, i % 30) for i in range(300)] + [(None, 3)]
    versions = [(1, "v1", 0, 9), (1, "v2", 10, None), (2, "w", 5, 20), (3, "x", 0, None)]
    l = spark.createDataFrame(lines, "k int, day int")
    r = spark.createDataFrame(versions, "vk int, name string, start int, stop int")
    valid = (F.col("start") <= F.col("day")) & (F.col("stop").isNull() | (F.col("day") <= F.col("stop")))
    out = lookup_join(l, r, F.col("k"), F.col("vk"), right_columns=["name", "start", "stop"], condition=valid,
                      max_broadcast_rows=broadcast_rows, hot_key_rows=20)
    got = sorted((x.k if x.k is not None else -1, x.day, x.name or "") for x in out.collect())
    expected = []
    for k, day in lines:
        names = [n for vk, n, a, b in versions if vk == k and a <= day and (b is None or day <= b)]
        for n in names or [""]:
            expected.append((k if k is not None else -1, day, n))
    assert got == sorted(expected)


def test_number_rows_spreads_identical_copies(spark):
    # A third of the rows are copies of one record: they must not all land in one partition.
    rows = [(1, "same")] * 3000 + [(i, "other") for i in range(6000)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(8)
    # Keep the range partitions as planned: this data is small enough for
    # adaptive execution to merge them all into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = number_rows(df, ["k", "s"], "n")
        copies = out.where((F.col("k") == 1) & (F.col("s") == "same"))
        tasks = copies.select(F.shiftrightunsigned(F.monotonically_increasing_id(), 33).alias("p")).distinct().count()
        assert out.select(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (1, 9000, 9000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_rows": 0, "hot_key_rows": 3, "salt_buckets": 4}])
def test_period_join_compares_dates_within_years(spark, limits):
    """Every combination of made-up days and periods, NULLs and an end before the start included."""
    days = [None, date(2019, 6, 1), date(2020, 1, 1), date(2020, 12, 31), date(2021, 1, 1), date(2023, 5, 5)]
    periods = [(date(2018, 1, 1), date(2020, 1, 1)), (date(2020, 1, 2), date(2020, 12, 31)), (date(2021, 1, 1), None), (None, None), (date(2022, 1, 1), date(2021, 1, 1))]
    left = [(i, k, day) for i, day in enumerate(days) for k in ("a", "b", None)]
    right = [(n, k, start, end) for n, (start, end) in enumerate(periods) for k in ("a", None)]
    got = period_join(
        spark.createDataFrame(left, "i int, k string, day date"), spark.createDataFrame(right, "n int, rk string, since date, until date"),
        F.col("k"), F.col("rk"), "day", "since", "until", right_columns=["n"], **limits)
    want = []
    for i, k, day in left:
        found = [n for n, rk, start, end in right if k and k == rk and day and start and start <= day and (end is None or day <= end)]
        want += [(i, k, day, n) for n in found or [None]]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
