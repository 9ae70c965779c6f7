"""Rebuild waves and reach against plain walks over small graphs, made up for the tests."""

import datetime as dt
import random

import pytest

from estatelens.operators import dependencies
from estatelens.params import CollectionParams

COLUMNS = ", ".join(f"{side}_{part} string" for side in ("referencing", "referenced") for part in ("database", "schema", "object_name"))


def plain_waves(links):
    """Wave of each node by repeated peeling; nodes that never come free have none."""
    nodes = {n for link in links for n in link if n is not None}
    needs = {n: {b for a, b in links if a == n and b is not None} for n in nodes}
    waves = {}
    while free := [n for n in nodes if n not in waves and all(b in waves for b in needs[n])]:
        waves |= {n: max((waves[b] + 1 for b in needs[n]), default=0) for n in free}
    return {n: (waves.get(n), len(needs[n]), len({a for a, b in links if b == n and a is not None})) for n in nodes}


def found_waves(spark, links):
    def side(n):
        return (None, "s", "gone") if n is None else ("D", "s", str(n))

    rows = spark.createDataFrame([(*side(a), *side(b)) for a, b in links], COLUMNS)
    got = dependencies.rebuild_order(rows).collect()
    assert len(got) == len({r.object_name for r in got})
    return {int(r.object_name): (r.wave, r.n_references, r.n_referenced_by) for r in got}


RINGS = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 4), (5, 6), (7, 7), (8, 7), (9, 6), (9, None), (None, 10), (9, 6), (11, 12), (12, 11),
         (20, 21), (21, 20), (20, 22), (22, 21), (21, 22), (6, 30), (30, 31)]  # the last ring has no node with a single reference


@pytest.mark.parametrize("links", [
    RINGS,
    [(i, i + 1) for i in range(100)] + [(i, i + 7) for i in range(0, 90, 10)],
    [(i, i * 3 % 61) for i in range(1, 40)] + [(i, i + 5) for i in range(40)],
], ids=["rings", "chain", "mixed"])
def test_waves_equal_plain_peeling(spark, links):
    assert found_waves(spark, links) == plain_waves(set(links))


def test_no_dependencies(spark):
    assert dependencies.rebuild_order(spark.createDataFrame([], COLUMNS)).count() == 0


def test_need_passes_over_unlisted_tables_and_rings(spark):
    day = dt.date(2026, 10, 20)
    flows = [("c.s.a", "c.s.b"), ("c.s.b", "x.y.z"), ("x.y.z", "c.s.d"), ("c.s.d", None), ("c.s.d", None), ("c.s.b", "c.s.a"),
             ("c.s.e", "c.s.e"), (None, "c.s.e")]
    lineage = spark.createDataFrame([(*f, day) for f in flows] + [("c.s.old", None, dt.date(2020, 1, 1))],
                                    "source_table_full_name string, target_table_full_name string, event_date date")
    tables = spark.createDataFrame([("c", "s", n, None) for n in ("a", "b", "d", "e", "old")],
                                   "table_catalog string, table_schema string, table_name string, detail struct<size_in_bytes:bigint>")
    got = {r.table_name: (r.n_reads, r.steps_to_read) for r in dependencies.tables_in_use(tables, lineage, CollectionParams()).collect()}
    assert got == {"a": (0, 3), "b": (0, 2), "d": (2, 0), "e": (0, None), "old": (0, None)}
