"""Find benchmark items inside documents, also with a few changed characters.

Texts are compared in lower case with white space collapsed. An item of n
characters may have k = n * rate errors. It is cut into k + 1 pieces: k errors
leave at least one piece intact, so an exact search for all pieces (one
automaton) misses no match. Where a piece is found, the bit-parallel edit
distance (Myers) of the whole item to the text around it decides.

The benchmark is read in blocks of bounded size, each sent to all tasks once; the
documents are never shuffled.

Defined results: null and empty texts contain nothing; items too short for an error
are parts of other words by chance, so they are found only between word borders; items without letters and digits are left out,
as they say nothing; repeated items are reported under each of their ids; an empty benchmark leaves all
documents clean.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices

#: Letters and digits, less those of scripts that put no spaces between words.
SPACED = re.compile(r"[^\W_\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
MATCH_SCHEMA = "doc_id long, item_id long, start long, end long, distance int"


def clean(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where that part ends."""
    n = len(item)
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score, best = full, 0, n, (n, 0)
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if score < best[0]:
            best = score, at
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across the ends of this part of ``text``."""
    return not any(0 < at < len(text) and SPACED.match(text, at - 1) and SPACED.match(text, at) for at in (start, end))


class Benchmark:
    """A block of benchmark items, ready to search for."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items, self.rate = items, rate

    def __reduce__(self):
        return Benchmark, (self.items, self.rate)

    def errors(self, item: str) -> int:
        return int(len(item) * self.rate)

    def automaton(self) -> ahocorasick.Automaton:
        places = defaultdict(list)
        for i, (_, item) in enumerate(self.items):
            pieces = self.errors(item) + 1
            cuts = [len(item) * j // pieces for j in range(pieces + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places[item[a:b]].append((i, b))
        found = ahocorasick.Automaton()
        for piece, at in places.items():
            found.add_word(piece, at)
        found.make_automaton()
        return found

    def search(self, automaton: ahocorasick.Automaton, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, end, distance) of the first match of every item that occurs in ``text``."""
        found: set[int] = set()
        compared: dict[int, tuple[int, int]] = {}
        for last, places in automaton.iter(text):
            for i, b in places:
                item_id, item = self.items[i]
                start, errors = last + 1 - b, self.errors(item)
                low, high = max(0, start - errors), start + len(item) + errors
                if i in found or (i in compared and compared[i][0] <= low and high <= compared[i][1]):
                    continue
                if not errors and not stands_alone(text, start, last + 1):
                    continue
                if start >= 0 and text.startswith(item, start):
                    distance, end = 0, start + len(item)
                else:
                    compared[i] = low, high
                    distance, end = best_match(item, text[low:high])
                    end += low
                if distance <= errors:
                    found.add(i)
                    yield item_id, max(0, end - len(item)), end, distance


def benchmark_blocks(benchmark: DataFrame, rate: float = 0.05, block_chars: int = 4_000_000) -> Iterator[Benchmark]:
    """The benchmark in blocks of at most ``block_chars`` characters (or one item), read one partition at a time."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text")).where("text IS NOT NULL")
    held, size = [], 0
    for item_id, text in rows.toLocalIterator():
        item = clean(text)
        if not any(map(str.isalnum, item)):
            continue
        if held and size + len(item) > block_chars:
            yield Benchmark(held, rate)
            held, size = [], 0
        held.append((item_id, item))
        size += len(item)
    if held:
        yield Benchmark(held, rate)


def contaminated(documents: DataFrame, benchmark: DataFrame, rate: float = 0.05) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, start, end (in the cleaned text), distance."""
    spark, docs = documents.sparkSession, documents.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for block in benchmark_blocks(benchmark, rate):
        sent = spark.sparkContext.broadcast(block)

        def each(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            block = sent.value
            automaton = block.automaton()
            for b in slices(batches, "text"):
                rows = [(i, *hit) for i, t in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()) for hit in block.search(automaton, clean(t))]
                types = [pa.int64()] * 4 + [pa.int32()]
                names = ["doc_id", "item_id", "start", "end", "distance"]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

        found = found.union(docs.mapInArrow(each, MATCH_SCHEMA))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, rate: float = 0.05) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all columns pass through."""
    for block in benchmark_blocks(benchmark, rate):
        sent = documents.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            block = sent.value
            automaton = block.automaton()
            for b in slices(batches, "text"):
                clear = [next(block.search(automaton, clean(t)), None) is None for t in b.column("text").to_pylist()]
                yield b.filter(pa.array(clear, pa.bool_()))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
