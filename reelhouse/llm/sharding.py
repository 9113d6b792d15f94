"""Deal documents into shards of nearly equal bytes without splitting equal texts.

Equal texts form one atomic group. The groups stand in the order of their
digests, and shards are contiguous runs of them. The smallest capacity with
which all groups fit is found by binary search; each candidate is checked by
filling shards greedily. The driver never holds all group sizes: it sees the
last group end in each of a fixed number of cells, and looks again, with finer
cells, where the next cut of the capacity in question can fall, until it is exact.

Defined results: a null text has no bytes (size is the overhead alone) and is
equal to an empty one; a group larger than an even share gets a shard that is as
large as the group; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import stored

def cells_for(shards: int) -> int:
    """How many group ends one look may bring to the driver; enough that each look narrows what is left."""
    return max(4096, 16 * shards * shards)


def _outside(gap: tuple[int, int], zones: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is left of a gap beside the zones (low, high], which are in order."""
    left, (a, b) = [], gap
    for low, high in zones[max(0, bisect_left(zones, (a, 0)) - 1) :]:
        if low >= b:
            break
        if high > a:
            left.append((a, min(b, low + 1)))
            a = max(a, high)
    return [g for g in (*left, (a, b)) if g[1] - g[0] > 1]


class GroupEnds:
    """What is known of the ends of the ordered groups: some ends, and the gaps that may hide others."""

    def __init__(self, ends: DataFrame, total: int, cells: int, largest: int = 0):
        self.ends, self.total, self.cells, self.largest = ends, total, cells, largest
        self.order = [0, total]
        self.gaps = [(0, total)]  # ends may lie between the two, exclusively

    def look(self, zones: list[tuple[int, int]]) -> None:
        """Learn the last end in each cell of the zones (low, high]; one pass over the groups."""
        merged = self._unknown(zones)
        if not merged:
            return
        # each zone gets as many cells: the earlier a cut, the narrower the zone it lies in
        widths = [-(-(high - low) * len(merged) // self.cells) for low, high in merged]
        lows, highs, wide = (f"array({', '.join(f'{x}L' for x in side)})" for side in (*zip(*merged), widths))
        rows = self.ends.select("end", F.expr(f"size(filter({lows}, x -> x < end))").alias("i")).where("i > 0")
        rows = rows.select("end", "i", *[F.expr(f"element_at({side}, i)").alias(c) for c, side in (("low", lows), ("high", highs), ("width", wide))])
        cell = F.expr(f"(i - 1) * {self.cells + 1}L + (end - low - 1) div width")
        rows = rows.where("end <= high").groupBy(cell.alias("cell")).agg(F.max("end").alias("end"))
        self.gaps = [g for gap in self.gaps for g in _outside(gap, merged)]
        for at, end in rows.collect():  # a row for each cell
            i, n = divmod(at, self.cells + 1)
            self.order.append(end)
            self.gaps.append((merged[i][0] + n * widths[i], end))
        self.order = sorted(set(self.order))
        self.gaps = sorted(g for g in self.gaps if g[1] - g[0] > 1)

    def _unknown(self, zones: list[tuple[int, int]], most: int = 100) -> list[tuple[int, int]]:
        """The parts of the zones that have gaps, as at most ``most`` stretches: cut where the largest groups lie."""
        apart: list[tuple[int, int]] = []
        for low, high in sorted(zones):
            if apart and low <= apart[-1][1]:
                low, high = apart[-1][0], max(apart.pop()[1], high)
            apart.append((low, high))
        merged = [(max(a, low), min(b - 1, high)) for low, high in apart for a, b in self.gaps if a < high and low < b - 1]
        wide = sorted((b[0] - a[1] for a, b in zip(merged, merged[1:])), reverse=True)[: most - 1]
        out = merged[:1]
        for low, high in merged[1:]:
            if len(wide) == most - 1 and low - out[-1][1] <= wide[-1]:
                low = out.pop()[0]
            out.append((low, high))
        return out

    def below(self, x: int, hopeful: bool = False) -> int:
        """The last known end up to x; if hopeful, the last place up to x where an end may be."""
        end = self.order[bisect_right(self.order, x) - 1]
        gap = bisect_left(self.gaps, (x, -1)) - 1
        return max(end, min(x, self.gaps[gap][1] - 1)) if hopeful and gap >= 0 else end

    def fill(self, capacity: int, shards: int, hopeful: bool = False) -> list[int]:
        """Greedy cuts: every shard takes as much as fits."""
        cuts = [0]
        for _ in range(shards):
            cuts.append(self.below(cuts[-1] + capacity, hopeful))
        return cuts[1:]

    def uncertain(self, capacity: int, shards: int) -> list[tuple[int, int]]:
        """Where unknown ends decide on the cuts of a capacity. The first such zone is a single gap, so a look always learns something."""
        zones: list[tuple[int, int]] = []
        low = high = 0
        for _ in range(shards):
            reach = low + capacity
            low, high = self.below(reach), self.below(high + capacity, True)
            if low < high:
                zones.append((low, high) if zones else (max(low, self.gaps[bisect_left(self.gaps, (reach, -1)) - 1][0]), high))
            if high - low > capacity // 64:
                break  # a large group may fit or not; all later cuts depend on it
        return zones

    def smallest(self, shards: int, hopeful: bool) -> int:
        """Binary search for the smallest capacity whose greedy filling takes in everything."""
        low, high = max(self.largest, -(-self.total // shards)), self.total
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, hopeful)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low


def minimax_cuts(ends: DataFrame, total: int, shards: int, largest: int = 0) -> tuple[int, list[int]]:
    """The smallest feasible capacity over ordered groups (column ``end``: running size), and the last end of every shard.

    No shard can be smaller than the ``largest`` group; knowing it ends most searches early.
    """
    seen = GroupEnds(ends, total, cells_for(shards), largest)
    seen.look([(0, total)])
    while (low := seen.smallest(shards, True)) < (high := seen.smallest(shards, False)):
        # the lowest capacity in question may well be the answer; others between the two narrow the search at the same time
        seen.look([zone for i in range(4) for zone in seen.uncertain(low + (high - low) * i // 4, shards)])
    # of all cuts within that capacity take those nearest to even shares
    least = [total]  # from the right: the first end after which the rest still fits
    for _ in range(shards - 1):
        least.append(seen.order[bisect_left(seen.order, least[-1] - high)] if least[-1] > high else 0)
    least.reverse()
    cuts, last = [], 0
    for j in range(shards):
        aim = last + (total - last) / (shards - j)
        i = bisect_left(seen.order, aim)
        near = min(seen.order[max(0, i - 1) : i + 1], key=lambda x: abs(x - aim))
        last = max(min(near, seen.below(last + high)), least[j], last)
        cuts.append(last)
    return high, cuts


def shard_documents(documents: DataFrame, shards: int = 24, overhead: int = 8, rows_per_cell: int = 100_000) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot (gapless in its shard), grown_shard (null)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        documents.select(
            F.col("doc_id").cast("long"),
            F.unhex(F.sha2(text, 256)).alias("key"),
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    groups = groups.withColumn("part", F.conv(F.hex(F.substring("key", 1, 2)), 16, 10).cast("int"))
    # running totals: inside each of 65,536 ranges of digests, plus what lies in the ranges before
    parts = groups.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.sum("rows").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", *[F.coalesce(F.sum(f"part_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    inside = Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    ends = groups.join(parts, "part").select(
        "key",
        "rows",
        "bytes",
        (F.col("bytes_before") + F.sum("bytes").over(inside)).alias("end"),
        (F.col("rows_before") + F.sum("rows").over(inside) - F.col("rows")).alias("first_row"),
    )
    ends = stored(ends, "shard-groups")
    total, largest = ends.agg(F.max("end"), F.max("bytes")).first()
    cuts = minimax_cuts(ends.select("end"), total, shards, largest)[1] if total else [0]
    placed = ends.withColumn("shard", F.expr(f"size(filter(cast(array({', '.join(map(str, cuts[:-1]))}) as array<bigint>), c -> c < end))"))
    starts = placed.groupBy("shard").agg(F.min("first_row").alias("shard_row"))  # a row for each shard
    placed = placed.join(F.broadcast(starts), "shard").select("key", "shard", "rows", (F.col("first_row") - F.col("shard_row")).alias("first_slot"))
    # rows of a large group are numbered in cells, so that no task orders all its copies
    rows = rows.join(placed, "key").withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("rows") / rows_per_cell)))
    cells = rows.groupBy("key", "cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("key", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("cell_slot"))
    number = F.row_number().over(Window.partitionBy("key", "cell").orderBy("doc_id")) - 1
    return rows.join(cells, ["key", "cell"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_slot") + F.col("cell_slot") + number).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
