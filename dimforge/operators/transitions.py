"""Fastest transitions between pages, without ever listing pairs of hits.

From one page to another, only the latest earlier hit of the first page can be the fastest start for a hit
of the second.  Hits are therefore scanned in time order, and each is compared with the latest hit of every page so far.

One task scans all days of an ordinary user, so its times are final and never shuffled.  A busy user, such as a crawler,
is dealt by days to as many tasks as its hits need, and each task sends one time for each page pair.  A very busy
day is cut into blocks of neighbouring seconds with about equally many hits.  A block also gets the
latest earlier hit of each page, so blocks are scanned by different tasks and still give the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.web import micros_since_epoch

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND
_NEVER = np.iinfo(np.int64).max
_HELD_PAIRS = 1 << 22
_ORDINARY_HITS = 4096


def _cut_busy_days(hits: DataFrame, block_hits: int) -> DataFrame:
    """``user``, ``day``, ``second``, ``block`` and the day's ``last_block`` for user-days of more than ``block_hits`` hits."""
    busy = hits.groupBy("user", "day").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_hits).select("user", "day")
    seconds = hits.join(busy, ["user", "day"]).groupBy("user", "day", "second").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("user", "day")  # at most 86,400 rows
    before = F.coalesce(F.sum("n").over(day.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = seconds.select("user", "day", "second", F.floor(before / block_hits).alias("block"))
    return blocks.withColumn("last_block", F.max("block").over(day))


def _carried(hits: DataFrame) -> DataFrame:
    """The latest hit of each page before each block of a busy day."""
    latest = hits.where("last_block > 0").groupBy("user", "share", "day", "page", "block", "last_block").agg(F.max("us").alias("us"))
    again = F.lead("block").over(Window.partitionBy("user", "day", "page").orderBy("block"))
    until = latest.withColumn("until", F.coalesce(again, F.col("last_block"))).where("until > block")
    return until.withColumn("block", F.explode(F.sequence(F.col("block") + 1, F.col("until")))).select("user", "share", "day", "block", "us", "page", F.lit(True).alias("carried"))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _lowest(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, keys))
    keys = keys[order]
    first = _changes(keys) if len(keys) else np.zeros(0, bool)
    return keys[first], values[order][first]


def _scan(rows: pa.Table) -> pa.Table:
    """Fastest transitions within whole blocks of hits, which are sorted by time and hold each page's time once."""
    coded = {c: rows[c].combine_chunks().dictionary_encode() for c in ("user", "page")}
    user, page = (coded[c].indices.to_numpy().astype(np.int64) for c in ("user", "page"))
    day, block, us = (rows[c].to_numpy() for c in ("day", "block", "us"))
    begins = _changes(user, day, block)
    group = np.cumsum(begins) - 1
    start = np.flatnonzero(begins)[group]
    order = np.lexsort((us, page, group))
    same = ~_changes(group[order], page[order])
    next_time = np.full(len(us), _NEVER)  # of the same page
    next_time[order[:-1][same[1:]]] = us[order[1:][same[1:]]]
    first_seen = np.zeros(len(us), np.int64)
    first_seen[order[~same]] = 1
    seen = np.concatenate([[0], np.cumsum(first_seen)])
    moment = np.flatnonzero(ties := _changes(group, us))[np.cumsum(ties) - 1]  # where hits of one time begin
    open_pages = seen[moment] - seen[start]  # pages with an earlier hit, each to be met once
    pages = len(coded["page"].dictionary)
    keys, gaps, held = [], [], 0
    at = np.flatnonzero(~rows["carried"].to_numpy() & (open_pages > 0))
    back = 0
    while len(at):
        back += 1
        other = at - back
        latest = (us[other] < us[at]) & (next_time[other] >= us[at])
        to, other = at[latest], other[latest]
        keys.append((user[to] * pages + page[other]) * pages + page[to])
        gaps.append(us[to] - us[other])
        held += len(to)
        open_pages[to] -= 1
        at = at[open_pages[at] > 0]
        if held > _HELD_PAIRS:
            k, g = _lowest(np.concatenate(keys), np.concatenate(gaps))
            keys, gaps, held = [k], [g], 0
    key, gap = _lowest(np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *gaps]))
    name = lambda column, codes: coded[column].dictionary.take(pa.array(codes))
    return pa.table({"from_page": name("page", key // pages % pages), "to_page": name("page", key % pages), "user": name("user", key // pages // pages), "fastest_us": gap})


def _scan_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan rows sorted by user, day and time, whole users at a time; a user may go on in the next batch."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if not held.num_rows:
            continue
        others = np.flatnonzero(pc.not_equal(held["user"], held["user"][held.num_rows - 1]).to_numpy())
        if len(others):
            whole = int(others[-1]) + 1
            yield from _scan(held.slice(0, whole)).to_batches()
            held = held.slice(whole)
    if held is not None and held.num_rows:
        yield from _scan(held).to_batches()


class _BusyUser:
    """The fastest times between the pages of one user, with a row of times for each page that was reached."""

    def __init__(self, user: str):
        self.user, self.codes, self.best = user, {}, {}
        self.last = np.full(64, -_NEVER // 2)  # latest earlier hit of each page

    def start(self) -> None:
        """Begin a day or block: no page has an earlier hit."""
        self.last[:] = -_NEVER // 2
        self.now, self.waiting = None, []

    def scan(self, pages: list[str], times: list[int], carried: list[bool]) -> Iterator[pa.RecordBatch]:
        for page, time, known in zip(pages, times, carried):
            code = self.codes.setdefault(page, len(self.codes))
            if code == len(self.last):
                self.last = np.concatenate([self.last, np.full(code, -_NEVER // 2)])
            if time != self.now:  # hits of one time don't see each other
                for other in self.waiting:
                    self.last[other] = self.now
                self.now, self.waiting = time, []
            self.waiting.append(code)
            if known:
                continue
            row = self.best.get(code)
            if row is None or len(row) < len(self.last):
                known_times = np.zeros(0, np.int64) if row is None else row
                row = self.best[code] = np.concatenate([known_times, np.full(len(self.last) - len(known_times), _NEVER)])
            np.minimum(row, time - self.last, out=row)
            if len(self.best) * len(self.last) > _HELD_PAIRS:
                yield from self.found()

    def found(self) -> Iterator[pa.RecordBatch]:
        """Hand over the times found so far."""
        names = pa.array(list(self.codes), pa.string())
        for to, row in self.best.items():
            start = np.flatnonzero(row <= _DAY)
            if len(start):
                columns = [names.take(pa.array(start)), pa.repeat(names[to], len(start)), pa.repeat(self.user, len(start)), pa.array(row[start])]
                yield pa.record_batch(columns, names=["from_page", "to_page", "user", "fastest_us"])
        self.best = {}


def _scan_busy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan rows sorted by user, day, block and time; times of several days of a user become one."""
    busy, at = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        user, day, block = (batch.column(c).dictionary_encode().indices.to_numpy() for c in ("user", "day", "block"))
        edges = [*np.flatnonzero(_changes(user, day, block)).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            rows = batch.slice(start, end - start)
            name, *place = (rows.column(c)[0].as_py() for c in ("user", "day", "block"))
            if busy is None or busy.user != name:
                if busy is not None:
                    yield from busy.found()
                busy, at = _BusyUser(name), None
            if place != at:
                busy.start()
                at = place
            yield from busy.scan(*(rows.column(c).to_pylist() for c in ("page", "us", "carried")))
    if busy is not None:
        yield from busy.found()


def fastest_transitions(hits: DataFrame, user: str, page: str, ts: str, block_hits: int = 1 << 20) -> DataFrame:
    """For each user, the shortest time from a hit of one page to a later hit of another, or of the same page.

    Both hits lie on one UTC day, whatever comes between; equal times never count.  Returns ``from_page``,
    ``to_page``, ``user`` and ``fastest_us`` (microseconds).  Rows without a user, page or time are ignored, and repeated
    rows change nothing.  ``block_hits`` is about how many hits of a busy user one task scans.
    """
    us = micros_since_epoch(ts)
    rows = hits.select(F.col(user).alias("user"), F.col(page).alias("page"), us.alias("us")).where("user IS NOT NULL AND page IS NOT NULL AND us IS NOT NULL")
    rows = rows.withColumns({"day": F.floor(F.col("us") / _DAY), "second": F.floor(F.col("us") / _SECOND)})
    ordinary = min(block_hits, _ORDINARY_HITS)
    busy = F.broadcast(rows.groupBy("user").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > ordinary))  # one user in thousands of hits at most
    schema = "from_page string, to_page string, user string, fastest_us long"

    whole = rows.join(busy, "user", "left_anti").select("user", "day", "us", "page").repartition("user").sortWithinPartitions("user", "day", "us")
    final = whole.withColumns({"block": F.lit(0).cast("long"), "carried": F.lit(False)}).mapInArrow(_scan_users, schema)

    many = rows.join(busy, "user").withColumn("share", F.col("day") % F.ceil(F.col("n") / block_hits)).drop("n")
    placed = many.join(_cut_busy_days(many, block_hits), ["user", "day", "second"], "left").na.fill(0, ["block", "last_block"])
    columns = ["user", "share", "day", "block", "us", "page", "carried"]
    both = placed.withColumn("carried", F.lit(False)).select(columns).union(_carried(placed).select(columns))
    dealt = both.repartition("user", "share", "block").sortWithinPartitions("user", "day", "block", "us")
    shares = dealt.mapInArrow(_scan_busy, schema)
    return final.union(shares.groupBy("from_page", "to_page", "user").agg(F.min("fastest_us").alias("fastest_us")))


def pages_of_many(hits: DataFrame, user: str, page: str, more_than: int) -> DataFrame:
    """Hits of pages that over ``more_than`` users have seen; no other page can be in a transition of so many.

    There is at most one such page for ``more_than`` hits, so the pages are broadcast and the hits stay where they are.
    """
    seen = hits.select(user, page).where(F.col(user).isNotNull()).distinct().groupBy(page).agg(F.count(F.lit(1)).alias("n"))
    return hits.join(F.broadcast(seen.where(F.col("n") > more_than).select(page)), page, "left_semi")


def shared_transitions(fastest: DataFrame, more_than: int, *values) -> DataFrame:
    """Per page pair ``num_users`` and the aggregates ``values`` of ``fastest_us``, for pairs of over ``more_than`` users."""
    grouped = fastest.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("num_users"), *values)
    return grouped.where(F.col("num_users") > more_than)
