"""Overlaps of intervals, found in one pass over their starts and ends in order of time.

The starts and ends of all groups stand in one order and are cut into parts of bounded size, so a group with many intervals
spreads over many tasks. What a part must know of the others is a few values for each part.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.session import ensure_checkpoint_dir

#: Starts and ends that are gone through in one task.
PART = 200_000
#: In this order at one instant: an interval doesn't hold its end, nor a point at its start.
END, POINT, START = 0, 1, 2


def _least(*ids: str | None) -> str | None:
    return min((i for i in ids if i is not None), default=None)


class _Parts:
    """The first event of each part, and the least id that starts in each."""

    def __init__(self, firsts: list[tuple], least: list[str | None]):
        self.firsts, self.least = firsts, least

    def part_of(self, event: tuple) -> int:
        return bisect_right(self.firsts, event) - 1

    def covering(self, part: int, events: list[tuple]) -> Iterator[tuple[int, str]]:
        """For each later part, the least id of those that start in this one and end after that one."""
        by_end: dict[int, str] = {}
        for *group, _, kind, name, other in events:
            if kind == START and (last := self.part_of((*group, other, END, name))) > part + 1:
                by_end[last] = min(by_end.get(last, name), name)
        least = None
        for later in range(max(by_end, default=0) - 1, part, -1):
            least = _least(least, by_end.get(later + 1))
            yield later, least

    def overlaps(self, part: int, events: list[tuple], opened: int, closed: int, cover: str | None) -> Iterator[tuple]:
        """Each event's share in ``id, *group, n, other`` of its interval; the shares are added up.

        ``opened`` intervals and points stand before this part, ``closed`` ended before it, and
        ``cover`` is the least id of those that last through all of it.
        """
        running = [e[-2] for e in events if e[-3] == END and self.part_of((*e[:-4], e[-1], START, e[-2])) < part]
        heapify(running)
        ended: set[str] = set()
        started: dict[str, tuple[int, list]] = {}
        # The least id since any place: ids rise from each listed place to the next.
        places: list[int] = []
        ids: list[str] = []

        def least_after(place: int) -> str | None:
            at = bisect_right(places, place)
            return ids[at] if at < len(ids) else None

        for place, (*group, _, kind, name, other) in enumerate(events):
            if kind == END:
                ended.add(name)
                if name in started:
                    first = least_after(started.pop(name)[0])
                else:
                    begin = self.part_of((*group, other, START, name))
                    first = _least(least_after(-1), *self.least[begin + 1 : part])
                yield name, *group, opened, first
                closed += 1
                continue
            while running and running[0] in ended:
                heappop(running)
            first = _least(cover, running[0] if running else None)
            if kind == START:
                yield name, *group, -closed - 1, first
                heappush(running, name)
                started[name] = place, group
            else:
                yield name, *group, opened - closed, first
                closed += 1
            opened += 1
            while ids and ids[-1] >= name:
                places.pop(), ids.pop()
            places.append(place), ids.append(name)
        for name, (place, group) in started.items():
            yield name, *group, 0, least_after(place)


def count_overlaps(intervals: DataFrame, id_col: str, group: list[str]) -> DataFrame:
    """``id, *group, n, other``: how many others of its group each [s, e) overlaps, and the least id of them.

    An interval with s = e is a point, which overlaps those that hold it between start and end. Ids and group columns are
    texts, and ids are unique. None of these is null, and no interval ends before it starts. Each interval gives up to two
    rows, which add up to its result.
    """
    ensure_checkpoint_dir(intervals.sparkSession)
    event = lambda at, kind, other: F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), F.col(other).alias("other"))
    both = F.when(F.col("s") < F.col("e"), F.array(event("s", START, "e"), event("e", END, "s")))
    events = intervals.select(*group, id_col, F.explode(both.otherwise(F.array(event("s", POINT, "s")))).alias("event"))
    order = [*group, "at", "kind", id_col]
    events = events.select(*group, "event.at", "event.kind", id_col, "event.other")
    events = events.repartitionByRange(1 + 2 * intervals.count() // PART, *order).sortWithinPartitions(*order)
    events = events.withColumn("part", F.spark_partition_id()).checkpoint()
    kinds = [F.count_if(F.col("kind") == k).alias(f"n{k}") for k in (END, POINT, START)]
    found = events.groupBy("part").agg(
        F.min(F.struct(*order)).alias("first"), F.min(F.when(F.col("kind") != END, F.col(id_col))).alias("least"), *kinds
    ).orderBy("part").collect()
    parts = _Parts([tuple(r["first"]) for r in found], [r["least"] for r in found])
    number = {r["part"]: i for i, r in enumerate(found)}
    opened, closed = [0], [0]
    for r in found:
        opened.append(opened[-1] + r[f"n{START}"] + r[f"n{POINT}"])
        closed.append(closed[-1] + r[f"n{END}"] + r[f"n{POINT}"])

    def in_parts(rows_of, names: list[str]):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))]
            if rows:
                out = [*rows_of(number[rows[0][-1]], [row[:-1] for row in rows])]
                for i in range(0, len(out), 10_000):
                    columns = zip(*out[i : i + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind_of(n)) for n, c in zip(names, columns)], names=names)

        kind_of = lambda name: pa.int64() if name in ("n", "later") else pa.string()
        schema = ", ".join(f"`{n}` {'long' if n in ('n', 'later') else 'string'}" for n in names)
        return events.mapInArrow(run, schema)

    covers = in_parts(parts.covering, ["later", "least"]).groupBy("later").agg(F.min("least").alias("least")).collect()
    cover = {r["later"]: r["least"] for r in covers}
    return in_parts(
        lambda i, rows: parts.overlaps(i, rows, opened[i], closed[i], cover.get(i)), [id_col, *group, "n", "other"]
    )
