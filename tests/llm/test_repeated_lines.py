"""Dropping lines of many documents, against a plain count over made-up texts."""

import random
from collections import Counter

import pytest

from starwright.llm.repeated_lines import drop_repeated_lines, repeated_lines

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, key string, line long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    common = ["All rights reserved", "  all RIGHTS reserved\t", "Read more", "ÄRGER über alles", "x"]
    made = [(i, "\n".join(rng.choice([*common, "", " \r", f"line {rng.randrange(40)}", f"own {i}"]) for _ in range(rng.randrange(9)))) for i in range(60)]
    return [*made, (60, None), (61, ""), (62, "\n\n"), (None, "Read more\nkept"), (3, made[3][1]), (63, "word " * 40_000 + "\nRead more")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA)


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def cleaned(texts, least, keep_first=False):
    lines = [(i, (t or "").split("\n")) for i, t in texts]
    counts = Counter(k for _, own in lines for k in {key(x) for x in own} if k)
    first = {}
    for i, own in sorted((x for x in lines if x[0] is not None), key=lambda x: x[0]):
        for at, line in enumerate(own):
            first.setdefault(key(line), (i, at))
    out = []
    for i, own in lines:
        kept = [x for at, x in enumerate(own) if counts[key(x)] < least or keep_first and first.get(key(x)) == (i, at)]
        out.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    return Counter(out)


@pytest.mark.parametrize("least", [2, 10])
@pytest.mark.parametrize("limits", [{}, {"most_filter_bytes": 1}, {"most_broadcast_bytes": 0}, {"keep_first": True}])
def test_lines_of_many_documents_go(docs, texts, least, limits):
    """The result is the same with saturated filters and without broadcasting."""
    got = Counter(tuple(r) for r in drop_repeated_lines(docs, least, **limits).collect())
    assert got == cleaned(texts, least, limits.get("keep_first", False))


def test_first_occurrence(spark):
    rows = spark.createDataFrame([(5, "a\nB "), (2, "x\nb"), (None, "b")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(rows, 3).collect()] == [("b", 3, 2, 1)]


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
