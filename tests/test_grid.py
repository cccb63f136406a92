"""Grid operators on small hand-made sheets, many sheets in one DataFrame."""

from __future__ import annotations

import random

from finmart.functions.a1 import cell_ref, col_index, col_letters, column_list, row_list
from finmart.operators import grid as GR
from finmart.schemas import INPUT_SCHEMAS


def cells(spark, sheets: dict[str, list[str]]):
    rows = []
    for name, refs in sheets.items():
        for ref in refs:
            r, c = cell_ref(ref)
            rows.append(("book.xlsx", name, r, c, ref, None, None, None))
    return spark.createDataFrame(rows, INPUT_SCHEMAS["sheet_cells"])


def by_sheet(df, key="sheet"):
    return {r[key]: r for r in df.collect()}


def test_a1_addresses():
    assert [col_index(x) for x in ("A", "Z", "AA", "AB")] == [1, 26, 27, 28]
    assert col_letters(28) == "AB"
    assert column_list("A:D,G,M:N,AB") == [(1, 4), (7, 7), (13, 14), (28, 28)]
    assert row_list("1:5,10") == [(1, 5), (10, 10)]
    assert cell_ref("G1") == (1, 7)


def test_split_tables_on_two_sheets(spark):
    # Tables at both edges, gaps of one and of several columns, and a table that only the second band row fills.
    sheets = {"p": ["A5", "A6", "C6", "D5", "I6", "I7", "A1"], "q": ["F5", "E6", "H9"]}
    got = sorted(tuple(r)[1:] for r in GR.grid_split_columns(cells(spark, sheets), "5:7").select("path", "sheet", "table_no", "first_col", "last_col", "n_cells").collect())
    assert got == [("p", 1, 1, 1, 2), ("p", 2, 3, 4, 2), ("p", 3, 9, 9, 2), ("q", 1, 5, 6, 2)]
    assert GR.grid_split_columns(cells(spark, sheets), "5:7", limit=1).count() == 2
    down = {"p": ["B1", "C2", "B6", "C11", "C12", "Z3"], "q": ["C4"]}
    got = sorted(tuple(r) for r in GR.grid_split_rows(cells(spark, down), "B:C").select("sheet", "table_no", "first_row", "last_row").collect())
    assert got == [("p", 1, 1, 2), ("p", 2, 6, 6), ("p", 3, 11, 12), ("q", 1, 4, 4)]
    assert GR.grid_split_rows(cells(spark, down).where("false"), "B:C").count() == 0


def test_next_rows_and_columns_equal_a_scan(spark):
    rng = random.Random(8)
    sheets = {f"s{i}": sorted({f"{rng.choice('ABCDEF')}{rng.randint(1, 9)}" for _ in range(rng.randint(1, 14))}) for i in range(30)}
    df = cells(spark, sheets)
    for band, start in (("B:C", 1), ("A,D:E", 4), ("F", 2)):
        inside = {c for low, high in column_list(band) for c in range(low, high + 1)}
        rows, cols = by_sheet(GR.grid_next_row(df, band, start)), by_sheet(GR.grid_next_col(df, ",".join(map(str, sorted(inside))), start))
        for name, refs in sheets.items():
            at = [cell_ref(x) for x in refs]
            for got, kind, along, across in ((rows, "row", 0, 1), (cols, "col", 1, 0)):
                filled, last = {p[along] for p in at if p[across] in inside}, max(p[along] for p in at)
                if name in got:
                    assert max(got[name][f"next_filled_{kind}"], 0) == min((x for x in filled if x >= start), default=0), (name, band, kind)
                    assert max(got[name][f"next_empty_{kind}"], 0) == next((x for x in range(start, last + 1) if x not in filled), 0), (name, band, kind)


def test_table_at_and_find(spark):
    df = cells(spark, {"s": ["A1", "A4", "B4", "C5", "A5", "A6", "B7", "A9"], "t": ["B1"]})
    t = by_sheet(GR.grid_table_at(df, "A4", has_header=True))
    assert (t["s"]["first_row"], t["s"]["last_row"], t["s"]["first_col"], t["s"]["last_col"]) == (4, 7, 1, 3)
    assert t["s"]["n_cells"] == 6 and "t" not in t
    f = by_sheet(GR.grid_find(df.withColumn("text", df["text"]), "C5", "A1"))
    assert (f["s"]["row"], f["s"]["col"]) == (5, 3)


def test_find_searches_column_by_column(spark):
    df = cells(spark, {"s": ["B2", "A9"]}).selectExpr("path", "sheet", "row", "col", "'key' AS text", "num", "ts", "modified")
    f = GR.grid_find(df, "key", "A1").first()
    assert (f["row"], f["col"]) == (9, 1)


def test_marker_blocks(spark):
    rows = [
        ("h.xlsx", "s", 1, 1, "PAY PERIOD"), ("h.xlsx", "s", 2, 1, "1"), ("h.xlsx", "s", 9, 2, "TOTAL"),
        ("h.xlsx", "s", 5, 1, "PAY PERIOD"),
        ("h.xlsx", "s", 12, 1, "PAY PERIOD"), ("h.xlsx", "s", 20, 2, "TOTAL"),
        ("h.xlsx", "s", 25, 1, "PAY PERIOD"),
    ]
    df = spark.createDataFrame([(*r, None, None, None) for r in rows], INPUT_SCHEMAS["sheet_cells"])
    got = [tuple(r)[2:] for r in GR.grid_marker_blocks(df).orderBy("block_no").collect()]
    assert got == [(1, 1, 9, 5, 6), (2, 12, 20, 16, 17), (3, 25, None, None, None)]


def test_marker_block_ends_where_another_start_stands(spark):
    marks = [(1, 1, "PAY PERIOD"), (5, 2, "TOTAL"), (5, 1, "PAY PERIOD"), (8, 1, "PAY PERIOD"), (20, 2, "TOTAL")]
    df = spark.createDataFrame([("h.xlsx", "s", *m, None, None, None) for m in marks], INPUT_SCHEMAS["sheet_cells"])
    assert [tuple(r) for r in GR.grid_marker_blocks(df).orderBy("block_no").select("start_row", "end_row").collect()] == [(1, 5), (8, 20)]


def test_marker_blocks_equal_a_loop(spark):
    rng, rows, expected = random.Random(11), [], []
    for sheet in range(60):
        marks = {r: rng.choice(["start", "end", "both", "both", "none"]) for r in range(1, rng.randint(2, 14))}
        begun, number = None, 0
        for row, kind in marks.items():
            rows += [("h.xlsx", str(sheet), row, 1, "PAY PERIOD")] * (kind in ("start", "both")) + [("h.xlsx", str(sheet), row, 2, "TOTAL")] * (kind in ("end", "both"))
            if begun is not None and kind in ("end", "both"):
                number += 1
                expected.append((str(sheet), number, begun, row))
                begun = None
            elif begun is None and kind in ("start", "both"):
                begun = row
        if begun is not None:
            expected.append((str(sheet), number + 1, begun, None))
    df = spark.createDataFrame([(*r, None, None, None) for r in rows], INPUT_SCHEMAS["sheet_cells"])
    got = [tuple(r) for r in GR.grid_marker_blocks(df).select("sheet", "block_no", "start_row", "end_row").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_promote_header(spark):
    df = cells(spark, {"s": ["A2", "B2", "A3", "B3", "C3", "A4"]})
    out = GR.grid_promote_header(df, 2).collect()
    assert sorted((r["row"], r["col"], r["header"]) for r in out) == [(3, 1, "A2"), (3, 2, "B2"), (4, 1, "A2")]
