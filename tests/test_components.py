"""Connected components and the links between instruments, against a plain search."""

import random

from pyspark.sql import functions as F

from parityflow.operators.components import connected_components
from parityflow.operators.instruments import duplicate_groups
from parityflow.operators.load import daily_load


def searched(edges):
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for e in edges if e[0] != e[1] for x in e}


def test_components_of_chains_stars_and_random_links(spark):
    r = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1120)]
    star = [(5000, 5001 + i) for i in range(300)]
    edges = chain + star + [(r.randrange(400), r.randrange(400)) for _ in range(250)] + [(7, 7), (9999, 9999)] + chain[:5]
    r.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({x.node for x in got})
    assert {x.node: x.root for x in got} == searched(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).isEmpty()


def test_an_id_that_many_share_makes_one_group(spark):
    held = [(i, "ISIN", None, " ab1 " if i % 2 else "AB1") for i in range(200)] + [(i, "RIC", 7, "X") for i in (150, 900)]
    held += [(901, "ISIN", None, ""), (902, "ISIN", None, None), (903, "ISIN", 1, "AB1")]
    rows = duplicate_groups(spark.createDataFrame(held, "id_imnt long, id_typ_alt_imnt string, id_exch int, id_imnt_alt string")).collect()
    assert {r.id_imnt for r in rows} == {*range(200), 900}
    assert {(r.group_id, r.group_size) for r in rows} == {(0, 201)}


def test_load_is_carried_over_minutes_and_midnight(spark):
    hour = 3_600_000_000
    runs = [("c", 23 * hour, 25 * hour), ("c", 25 * hour, 26 * hour), ("c", 24 * hour, 24 * hour + 1), ("d", 0, 72 * hour)]
    runs += [("busy", i * 1_000_000, 10 * hour) for i in range(3000)]
    load = daily_load(spark.createDataFrame(runs, "cluster string, start long, stop long"))
    got = {(r.cluster, r.day.day): (r.peak_runs, round(r.run_hours, 6)) for r in load.collect()}
    assert got[("c", 1)] == (1, 1.0) and got[("c", 2)] == (2, 2.0)
    assert [got[("d", d)] for d in (1, 2, 3)] == [(1, 24.0)] * 3
    assert got[("busy", 1)][0] == 3000
    total = load.agg(F.sum("run_hours")).first()[0]
    assert abs(total - sum(b - a for _, a, b in runs) / hour) < 1e-6
