"""Id lists in conditions. All people and lists are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.memberships import Memberships


@pytest.fixture()
def people(spark):
    spark.createDataFrame([(1, "a"), (1, "b"), (2, "it's )"), (None, "a")], "eid long, kind string").createOrReplaceTempView("seen")
    return spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "eid long, age int")


def kept(spark, people, condition):
    lists = Memberships(spark)
    replaced = lists.replaced(condition)
    return replaced, {r["eid"] for r in lists.join(people).where(F.expr(replaced)).collect()}


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ("eid in (select eid from seen)", {1, 2}),
        ("eid NOT IN (select eid from seen where kind = 'a')", {2, 3}),
        (r"eid in (select eid from seen where kind = 'it\'s )') or (age > 25)", {2, 3}),
        ("not (eid in (select eid from seen where kind = 'b' union select 3))", {2}),
        ("(eid in ( select eid from seen where eid in (select eid from seen where kind = 'b')))", {1}),
    ],
)
def test_lists_become_flags(spark, people, condition, expected):
    replaced, found = kept(spark, people, condition)
    assert "select" not in replaced
    assert found == expected


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ("eid in (1, 3)", {1, 3}),
        ("'eid in (select' = 'x' or age = 20", {2}),
        ("exists (select 1 from (select kind, eid as e from seen) where e = 1 and kind = 'b')", {1, 2, 3}),
        ("eid in (select s.eid from seen s where s.eid * 10 = age)", {1, 2}),
    ],
)
def test_other_conditions_stay(spark, people, condition, expected):
    assert kept(spark, people, condition) == (condition, expected)


def test_a_repeated_list_is_computed_once(spark, people):
    lists = Memberships(spark)
    first, again = (lists.replaced(f"eid in (select eid from seen where kind = 'a') and age > {n}") for n in (1, 15))
    out = lists.join(people).select("eid", F.expr(first).alias("x"), F.expr(again).alias("y"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, True, False), (2, False, False), (3, False, False)]
    assert len(lists.join(people).columns) == 3
