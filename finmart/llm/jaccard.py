"""Groups of documents whose sets of word shingles are alike, exactly and without comparing all pairs."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.blocks import mix, span_hashes, text_blocks, word_spans
from finmart.llm.components import components, stars
from finmart.session import stored

FRAME_SHINGLES = 500_000
SIEVE_SLOTS = 1 << 21
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 600, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted set of 64-bit shingle hashes of each text; A-Z count as a-z.

    A text with fewer words is one shingle, a text without words has none.
    """
    for block in text_blocks(column):
        starts, ends, at = word_spans(block)
        hashes = span_hashes(block.data, starts, ends)
        n = max(len(hashes) - words + 1, 0)
        total = np.zeros(n, np.uint64)
        for j in range(words):
            total += hashes[j : j + n] * _FACTORS[j]
        total = mix(total)
        for i in range(block.texts):
            low, high = at[i], at[i + 1]
            if high - low >= words:
                yield block.first + i, np.unique(total[low : high - words + 1])
            elif high > low:
                yield block.first + i, mix((hashes[low:high] * _FACTORS[: high - low]).sum(keepdims=True) + np.uint64(high - low))
            else:
                yield block.first + i, total[:0]


class Parts:
    """Signatures of which two sets share one if they are alike enough.

    Sizes fall into classes so that alike sets are in the same class or in neighbouring ones, and a set
    gives signatures for its own class and the next. In a class alike sets differ in at most k shingles. The
    hash range is cut into k + 1 + s parts, so at least s + 1 parts are the same in both. A part's
    signature is a hash of all its shingles.

    A set with e empty parts has s + 1 - e signatures in common with every set like it. So it can do without s - e of them: some
    that most sets have, which come from passages that many documents share, and before that the largest of the rest.
    """

    def __init__(self, percent: int):
        if not 75 <= percent <= 100:
            raise ValueError("the least similarity has to be from 75 to 100 percent")
        self.percent, self.first = percent, [1]
        self.levels: list[tuple[int, int, int, np.ndarray]] = []

    def _next_level(self) -> None:
        smallest = self.first[-2] if len(self.first) > 1 else 1
        self.first.append(self.first[-1] * 100 // self.percent + 1)
        # With union U, intersection I and sizes a, b: 100 I >= percent U gives U - I <= (100 - percent) (a + b) / (100 + percent).
        largest = self.first[-1] - 1
        k = (100 - self.percent) * 2 * largest // (100 + self.percent)

        def mostly_empty(s: int) -> float:
            empty = (k + 1 + s) * (1 - 1 / (k + 1 + s)) ** smallest
            return empty + 4 * empty**0.5

        # The more spare parts, the more common passages can be left out; but a set has no more signatures than shingles.
        least = max(1, min(k // 3, 32 * largest // 100 - k))
        spare = next((s for s in range(least, 2 * k + 3) if s + 1 > mostly_empty(s)), k + 1)
        self.levels.append((k, spare, least, np.array([(i << 64) // (k + 1 + spare) for i in range(k + 1 + spare)], np.uint64)))

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The signatures of a set, and for each a number: 4 times how many of its kind the set can do without, plus the kind (0 to 3)."""
        while len(self.levels) < 2 or self.first[-2] <= len(shingles):
            self._next_level()
        own = bisect_left(self.first, len(shingles) + 1) - 1
        total = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mix(shingles ^ _FACTORS[40]), out=total[1:])
        out, kinds = [shingles[:0]], [np.zeros(0, np.int32)]
        for level in (own, own + 1):
            k, spare, most, edges = self.levels[level]
            if k == 0:
                continue  # only equal sets are alike, and those are one node already
            cut = np.append(np.searchsorted(shingles, edges), len(shingles))
            full = cut[1:] > cut[:-1]
            part = np.flatnonzero(full)
            marks = mix(total[cut[1:][full]] - total[cut[:-1][full]] + part.astype(np.uint64) * _FACTORS[41] + _FACTORS[100 + level])
            empty = np.flatnonzero(~full)
            dropped = max(spare - len(empty), 0)
            out.append(np.sort(marks)[: len(marks) - max(dropped - most, 0)])
            kinds.append(np.full(len(out[-1]), 4 * min(dropped, most) + level % 2, np.int32))
            if len(empty) > spare:
                # All common parts may be empty ones; sets with s + 1 common empty parts share a choice of so many.
                some = np.array(list(combinations(empty.tolist(), spare + 1)), np.uint64)
                out.append(mix((some + np.uint64(1)) @ _FACTORS[: some.shape[1]] + _FACTORS[300 + level]))
                kinds.append(np.full(len(some), 2 + level % 2, np.int32))
        return np.concatenate(out), np.concatenate(kinds)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles ^ _FACTORS[44]).sum(keepdims=True) + np.uint64(len(shingles))).astype(np.int64)[0])


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``signature, node, kind`` of all sets; equal sets of a batch give theirs once."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for batch in batches:
            found = {}
            for _, shingles in shingle_sets(batch.column(0), words):
                if len(shingles) and (node := _set_id(shingles)) not in found:
                    found[node] = parts.signatures(shingles)
            if found:
                marks, kinds = (np.concatenate(x) for x in zip(*found.values(), strict=True))
                nodes = np.repeat(np.fromiter(found, np.int64, len(found)), [len(x) for x, _ in found.values()])
                yield pa.RecordBatch.from_arrays([pa.array(marks.astype(np.int64)), pa.array(nodes), pa.array(kinds)], names=["signature", "node", "kind"])

    return docs.select("text").mapInArrow(signed, "signature long, node long, kind int")


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and node, those whose signature another node has too, each once."""
    last, told = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)], True
    for batch in batches:
        marks, nodes, kinds = (np.concatenate([x, c.to_numpy()]) for x, c in zip(last, batch.columns, strict=True))
        new = np.flatnonzero(np.r_[True, (marks[1:] != marks[:-1]) | (nodes[1:] != nodes[:-1])])
        marks, nodes, kinds = marks[new], nodes[new], kinds[new]
        same = marks[1:] == marks[:-1]
        shared = np.r_[same, False] | np.r_[False, same]
        send = np.flatnonzero(shared)
        if told and len(last[0]):
            send = send[send > 0]  # the row kept from the batch before has been sent with it
        told = bool(shared[-1:].any()) or (told and len(marks) == len(last[0]))
        yield pa.RecordBatch.from_arrays([pa.array(x[send]) for x in (marks, nodes, kinds)], names=["signature", "node", "kind"])
        last = [marks[-1:], nodes[-1:], kinds[-1:]]


def candidates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``signature, node``: alike sets have a signature in common here.

    Each set drops the signatures that most others have, as many as it can do without. What
    is left of a passage that many documents share seldom brings them together.
    """
    common = _signed(docs, words, percent).repartition("signature").sortWithinPartitions("signature", "node")
    common = stored(common.mapInArrow(_common, "signature long, node long, kind int"), "common-signatures")
    often = common.groupBy("signature").agg(F.count("*").alias("sets"))
    place = F.row_number().over(Window.partitionBy("node", F.col("kind") % 4).orderBy(F.col("sets").desc(), "signature"))
    kept = common.join(often, "signature").withColumn("place", place).where("place > kind div 4")
    return stored(kept.select("signature", "node"), "candidate-signatures")


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature, links that join the nodes with the same one."""
    last = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        marks, nodes = (np.concatenate([x, c.to_numpy()]) for x, c in zip(last, batch.columns, strict=True))
        same = np.flatnonzero((marks[1:] == marks[:-1]) & (nodes[1:] != nodes[:-1]))
        roots, tied = stars(nodes[same], nodes[same + 1])
        yield pa.RecordBatch.from_arrays([pa.array(roots), pa.array(tied)], names=["a", "b"])
        last = marks[-1:], nodes[-1:]


def search(nodes: list[int], sets: list[np.ndarray], percent: int, asked: list[bool] | None = None) -> list[tuple[int, int]]:
    """Links that join the given sets into the components of their alikeness (only pairs with an asked one, if given).

    T-occurrence search with inverted lists, for one set after the other in order of size. A set must share
    T shingles with a partner, so a partner is in one of all but its T - 1 longest lists: those short
    lists are merged with a heap, and the long ones are only probed for what the merge finds. Partners
    that are joined already are leapt over.
    """
    order = sorted(range(len(nodes)), key=lambda i: (len(sets[i]), nodes[i]))
    size = [len(sets[i]) for i in order]
    _, term = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(size)
    by_term = np.argsort(term, kind="stable")
    posts = np.searchsorted(ends, by_term, "right").tolist()
    begin = np.r_[0, np.cumsum(np.bincount(term))][:-1]
    filled, root, links = begin.copy(), np.arange(len(order)), []
    for x, i in enumerate(order):
        own = term[ends[x] - size[x] : ends[x]]
        lists = own[np.argsort(filled[own] - begin[own], kind="stable")]
        starts, stops = begin[lists].tolist(), filled[lists].tolist()
        filled[own] += 1
        smallest = -(-percent * size[x] // 100)
        fewest = -(-percent * (size[x] + smallest) // (100 + percent))
        lowest, short = bisect_left(size, smallest), size[x] - fewest + 1
        outside: list[int] | None = None
        heap = [(posts[at], j, at) for j in range(short) if (at := bisect_left(posts, lowest, starts[j], stops[j])) < stops[j]]
        heapq.heapify(heap)
        while heap:
            y, moved = heap[0][0], []
            while heap and heap[0][0] == y:
                moved.append(heapq.heappop(heap))
            if root[y] != root[x] and (asked is None or asked[i] or asked[order[y]]):
                need = -(-percent * (size[x] + size[y]) // (100 + percent)) - len(moved)
                misses = len(lists) - short - need
                for j in range(short, len(lists)):
                    if need <= 0 or misses < 0:
                        break
                    at = bisect_left(posts, y, starts[j], stops[j])
                    if at < stops[j] and posts[at] == y:
                        need -= 1
                    else:
                        misses -= 1
                if need <= 0:
                    links.append((nodes[order[y]], nodes[i]))
                    root[root == root[x]] = root[y]
                    outside = np.flatnonzero(root[:x] != root[x]).tolist()
            target = y + 1
            if outside is not None:
                k = bisect_left(outside, target)
                if k == len(outside):
                    break
                target = outside[k]
            for _, j, at in moved:
                at = bisect_left(posts, target, at, stops[j])
                if at < stops[j]:
                    heapq.heappush(heap, (posts[at], j, at))
    return links


def _searched(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Search every frame of ``frame, node, asked, text`` rows on its own."""

    def found(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("asked").drop_duplicates("node", keep="last")
        sets = [s for _, s in shingle_sets(pa.array(part["text"], pa.large_string()), words)]
        asked = None if part["asked"].all() else part["asked"].tolist()
        links = np.array(search(part["node"].tolist(), sets, percent, asked), np.int64).reshape(-1, 2)
        return pd.DataFrame(dict(zip("ab", stars(links[:, 0], links[:, 1]), strict=True)))

    return rows.groupBy("frame").applyInPandas(found, "a long, b long")


def _links(members: DataFrame, marks: DataFrame, words: int, percent: int, frame_shingles: int) -> DataFrame:
    """Links within groups of ``grp, node, n, text`` rows.

    Small groups share a frame. A group too large for one is cut into blocks, and each block is searched with
    the first. Then every set outside the group's largest component is held against the blocks that have a set
    with one of its signatures (``marks``). So each pair that can be alike is either joined already or compared, and a large
    group of copies costs little more than its size.
    """
    groups = members.groupBy("grp").agg(F.sum("n").alias("total")).withColumn("blocks", F.ceil(F.col("total") / frame_shingles).cast("int"))
    groups = stored(groups, "groups")
    small = groups.where("blocks <= 1").agg(F.sum("total")).first()[0] or 0
    frames = F.pmod(F.xxhash64("grp"), F.lit(2 * small // frame_shingles + 1))
    whole = members.join(groups.where("blocks <= 1").select("grp"), "grp").select(frames.alias("frame"), "node", F.lit(True).alias("asked"), "text")
    links = _searched(whole, words, percent)
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return links
    cut = members.join(large, "grp").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    everywhere, at_home = F.sequence(F.lit(0), F.col("blocks") - 1), F.array("block")
    frame = F.xxhash64("grp", "to")
    first = cut.withColumn("to", F.explode(F.when(F.col("block") == 0, everywhere).otherwise(at_home)))
    near = stored(_searched(first.select(frame.alias("frame"), "node", F.lit(True).alias("asked"), "text"), words, percent), "near-links")
    joined = cut.select("grp", "node").join(components(near), "node", "left").withColumn("root", F.coalesce("root", "node"))
    most = joined.groupBy("grp", "root").count().groupBy("grp").agg(F.max_by("root", F.struct("count", "root")).alias("most"))
    rest = stored(joined.join(most, "grp").where("root <> most").select("node", F.lit(True).alias("asked")), "outside-largest")
    if rest.isEmpty():
        return links.unionByName(near)
    placed = marks.join(cut.select("node", "block"), "node")
    visits = placed.join(rest, "node").select("node", "signature").join(placed.select("signature", F.col("block").alias("to")).distinct(), "signature")
    visits = stored(visits.select("node", "to").distinct(), "visits")
    home = cut.join(rest, "node", "left_anti").withColumns({"to": F.col("block"), "asked": F.lit(False)})
    second = home.unionByName(cut.join(visits, "node").withColumn("asked", F.lit(True)))
    return links.unionByName(near).unionByName(_searched(second.select(frame.alias("frame"), "node", "asked", "text"), words, percent))


def _sifted(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Most ``row, text`` rows that aren't among the chosen rows drop out, so that a join moves few other texts.

    The sieve has a fixed number of slots, whatever the size of the tables. It lets every chosen row through.
    """
    slots = chosen.select(F.pmod("row", F.lit(SIEVE_SLOTS)).cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()
    sieve = np.zeros(SIEVE_SLOTS, bool)
    sieve[slots] = True
    packed = rows.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def sifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_slots = np.unpackbits(packed.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(open_slots[batch.column(0).to_numpy() % SIEVE_SLOTS]))

    return rows.mapInArrow(sifted, rows.schema)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, frame_shingles: int = FRAME_SHINGLES) -> DataFrame:
    """``key, n_shingles, component_id`` for every document.

    Two documents link when their sets of ``words``-word shingles have at least ``percent`` percent of their
    union in common; ``component_id`` is the smallest key that links lead to. Documents without words link
    with nothing. No link is missed: sets with a signature in common (see ``Parts``) are gathered into
    groups, and each group is searched for links. Equal sets count as one from the start.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("row", F.xxhash64("key", "text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_id(s) if len(s) else None) for _, s in shingle_sets(batch.column(2), words)]
            n, node = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(node, pa.int64())], names=["key", "row", "n", "node"])

    schema = rows.select("key", "row", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("node")).schema
    sizes = stored(rows.select("key", "row", "text").mapInArrow(measured, schema), "shingle-sets")
    marks = candidates(rows, words, percent)
    near = components(marks.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(_ties, "a long, b long"))
    near = stored(near.unionByName(near.select(F.col("root").alias("node"), "root").distinct()), "candidate-groups")
    chosen = sizes.groupBy("node").agg(F.min("row").alias("row"), F.max("n").alias("n")).join(near, "node").select("row", "node", "n", F.col("root").alias("grp"))
    chosen = stored(chosen, "candidates")
    members = _sifted(rows.select("row", "text"), chosen).join(chosen, "row").select("grp", "node", "n", "text")
    roots = components(_links(stored(members, "candidate-texts"), marks, words, percent, frame_shingles))
    least = sizes.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("least")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = stored(least, "set-roots")
    names = least.select("node", "root").join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    out = sizes.join(names, "node", "left")
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Of each group of ``similar_documents`` the row with the smallest key; a null key is larger than any other.

    Rows with equal key and text count as one document, of which one row stays. Documents without words all stay. Only the
    texts of groups are shuffled for it.
    """
    member = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("content"))
    named = docs.withColumn("_member", member)
    groups = similar_documents(named.select("_member", F.col(text).alias("text")), key="_member", **options)
    found = groups.groupBy("_member").agg(F.first("component_id").alias("kept"), F.count("*").alias("rows"))
    found = stored(found.where("_member <> kept OR rows > 1").select("_member", (F.col("_member") == F.col("kept")).alias("_repeated")), "similar-documents")
    single = named.join(found, "_member", "left_anti")
    repeated = named.join(found.where("_repeated"), "_member", "left_semi").dropDuplicates(["_member"])
    return single.unionByName(repeated).select(*docs.columns)
