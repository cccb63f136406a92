"""Remove passages of lines that an earlier document has too, by aligning pairs of documents."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.session import stored

LEAST_WORDS = 5
WORD = r"[^\x20\x09-\x0D]+"


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in two documents, aligned without crossing.

    Equal lines at both ends are aligned first. Of the rest, lines that either document has once are
    anchors: the longest run of them in the same order is kept, and what lies between two anchors is
    aligned in the same way. Where no line is an anchor, lines are taken in order as they come.
    """
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        low, high, start, stop = todo.pop()
        while low < high and start < stop and a[low] == b[start]:
            found.append((low, start))
            low, start = low + 1, start + 1
        while low < high and start < stop and a[high - 1] == b[stop - 1]:
            high, stop = high - 1, stop - 1
            found.append((high, stop))
        if low >= high or start >= stop:
            continue
        once, other = Counter(a[low:high]), Counter(b[start:stop])
        place = {x: j for j, x in enumerate(b[start:stop], start) if other[x] == 1}
        pairs = [(i, place[x]) for i, x in enumerate(a[low:high], low) if once[x] == 1 and x in place]
        if not pairs:
            ahead: dict[int, list[int]] = {}
            for j in range(start, stop):
                ahead.setdefault(b[j], []).append(j)
            for i in range(low, high):
                own = ahead.get(a[i], [])
                if (k := bisect_left(own, start)) < len(own):
                    found.append((i, own[k]))
                    start = own[k] + 1
            continue
        tops: list[int] = []
        piles: list[int] = []
        back = [-1] * len(pairs)
        for n, (_, j) in enumerate(pairs):
            k = bisect_left(tops, j)
            back[n] = piles[k - 1] if k else -1
            tops[k : k + 1], piles[k : k + 1] = [j], [n]
        n, anchors = piles[-1], []
        while n >= 0:
            anchors.append(pairs[n])
            n = back[n]
        for i, j in reversed(anchors):
            todo.append((low, i, start, j))
            found.append((i, j))
            low, start = i + 1, j + 1
        todo.append((low, high, start, stop))
    return sorted(found)


def least_runs(words: list[int], least_words: int) -> Iterator[tuple[int, int]]:
    """Start and end of the shortest run of lines from each place on, and of the shortest one up to it, that has ``least_words`` words.

    Each line of a longer run is in one of these that lies within it.
    """
    least_words = max(least_words, 1)
    low, total, begun = 0, 0, -1
    for high, n in enumerate(words, 1):
        total += n
        while total - words[low] >= least_words:
            if low > begun:
                yield low, high
                begun = low
            total -= words[low]
            low += 1
        if total >= least_words:
            yield low, high
            begun = low


def common_blocks(a: list[int], b: list[int], words: list[int], least_words: int) -> list[int]:
    """Places in ``b`` of all blocks (lines that follow each other in both) with at least ``least_words`` words.

    The alignment keeps one order. Blocks that have moved or come again are then looked up by their runs.
    """
    out, block, last = [], [], (-2, -2)
    for i, j in [*patience(a, b), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(words[x] for x in block) >= least_words:
                out += block
            block = []
        block.append(j)
        last = (i, j)
    gone = set(out)
    known = set(a)
    left = [(i, j) for i, j in least_runs(words, least_words) if not gone.issuperset(range(i, j)) and known.issuperset(b[i:j])]
    there = {n: {tuple(a[i : i + n]) for i in range(len(a) - n + 1)} for n in {j - i for i, j in left}}
    for i, j in left:
        if tuple(b[i:j]) in there[j - i]:
            gone.update(range(i, j))
    return sorted(gone)


def _broken(lines: list[int], nth: list[int], own: str) -> tuple[list, list[int]]:
    """Lines with a mark of their own wherever other lines stand between two of them, and where each of them came from (-1 for marks)."""
    out, origin = [], []
    for i, (line, n) in enumerate(zip(lines, nth, strict=True)):
        if i and n != nth[i - 1] + 1:
            out.append((own, i))
            origin.append(-1)
        out.append(line)
        origin.append(i)
    return out, origin


def _aligned(least_words: int):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places = [], []
            for row in range(batch.num_rows):
                doc, first, first_nth, lines, nth, where, words = (c[row].as_py() for c in batch.columns)
                (a, _), (b, origin) = _broken(first, first_nth, "a"), _broken(lines, nth, "b")
                gone = common_blocks(a, b, [words[i] if i >= 0 else 0 for i in origin], least_words)
                owners += [doc] * len(gone)
                places += [where[origin[j]] for j in gone]
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(places, pa.int32())], names=["doc", "place"])

    return aligned


def _runs(least_words: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (lines, nth, words) in enumerate(zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)):
                own = {hash(tuple(lines[i:j])) for i, j in least_runs(words, least_words) if j - i > 1 and nth[j - 1] - nth[i] == j - 1 - i}
                rows += [row] * len(own)
                found += own
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(found, pa.int64())], names=["doc", "key", "run"])

    return runs


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Replace the text by one without passages of an earlier document; adds ``n_lines`` and ``removed_lines``.

    Earlier means a smaller key. A passage is a run of lines with ``least_words`` words or more; blank lines
    and the kind of line end don't matter. Every line in a passage that an earlier document has too goes, in whatever order passages stand;
    of all that have a passage the first document keeps it.

    A document is aligned with the first documents of the lines it shares, and of its shortest runs of lines with
    ``least_words`` words, as short lines may each be older than the passage they make. So each pair comes from a
    single look-up: a line in most documents costs one pair for each of them, not one for every two.
    ``removed_lines`` has the places (from 0). A copy may be left with an empty text; every
    row stays, a null text as it is, and rows that are the same in key and text are treated alike.
    """
    docs = docs.drop(*{"_doc", "n_lines", "removed_lines"} - {key, text}).withColumn("_doc", F.xxhash64(key, text))
    split = F.split(F.col(text), "\n")
    filled = F.filter(F.transform(split, lambda x, i: F.struct(i.alias("place"), x.alias("content"))), lambda r: r["content"].rlike(WORD))
    rows = docs.where(F.col(text).isNotNull()).select(F.col("_doc").alias("doc"), F.col(key).alias("key"), F.posexplode(filled).alias("nth", "at"))
    line, words = F.xxhash64(F.rtrim("at.content", F.lit("\r"))), F.regexp_count("at.content", F.lit(WORD))
    rows = stored(rows.select("doc", "key", "nth", "at.place", line.alias("line"), words.alias("words")), "document-lines")
    order = F.struct(F.col("key").isNotNull().alias("known"), "key", "doc")
    shared = rows.groupBy("line").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first.doc <> last.doc").select("line", F.col("first.doc").alias("first"))
    rows = stored(rows.join(shared, "line").dropDuplicates(["doc", "place"]), "shared-lines")
    parts = F.array_sort(F.collect_list(F.struct("place", "nth", "line", "words")))
    lists = stored(rows.groupBy("doc").agg(F.first("key").alias("key"), parts.alias("lines")), "line-lists")
    kind = lists.select("doc", "key").withColumn("run", F.lit(0).cast("long")).schema
    runs = stored(lists.select("doc", "key", "lines.line", "lines.nth", "lines.words").mapInArrow(_runs(least_words), kind), "line-runs")
    older = runs.groupBy("run").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first.doc <> last.doc").select("run", F.col("first.doc").alias("first"))
    pairs = rows.select("doc", "first").unionByName(runs.join(older, "run").select("doc", "first")).where("doc <> first").distinct()
    both = pairs.join(lists, "doc").join(lists.select(F.col("doc").alias("first"), F.col("lines.line").alias("earlier"), F.col("lines.nth").alias("earlier_nth")), "first")
    both = both.select("doc", "earlier", "earlier_nth", "lines.line", "lines.nth", "lines.place", "lines.words")
    gone = both.mapInArrow(_aligned(least_words), "doc long, place int").groupBy(F.col("doc").alias("_doc")).agg(F.array_sort(F.collect_set("place")).alias("removed_lines"))
    # All texts are moved once, whatever the size of the other side.
    out = docs.join(stored(gone, "removed-lines").hint("merge"), "_doc", "left").drop("_doc")
    left = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    none = F.expr("CAST(array() AS array<int>)")
    return out.withColumns({"n_lines": F.coalesce(F.size(split), F.lit(0)), text: F.when(F.col("removed_lines").isNull(), F.col(text)).otherwise(left), "removed_lines": F.coalesce("removed_lines", none)})
