"""Decode ``.xlsx`` workbooks into the cell table on the executors.

Spark's ``binaryFile`` source lists and reads the files; ``mapInArrow`` decodes each file's bytes in
the task that holds it and emits one row per non-empty cell: ``(path, sheet, row, col, text, num,
ts, modified)`` with 1-based positions. A workbook is an Office Open XML zip: shared strings, one
XML part per sheet, and a style table that says which numbers are dates. Formula cells contribute
their cached values; empty strings and error cells count as empty.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from finmart.schemas import INPUT_SCHEMAS

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

CELL_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("sheet", pa.string()),
        ("row", pa.int32()),
        ("col", pa.int32()),
        ("text", pa.string()),
        ("num", pa.float64()),
        ("ts", pa.timestamp("us", tz="UTC")),
        ("modified", pa.timestamp("us", tz="UTC")),
    ]
)


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", stripped)) and "general" not in stripped


def _text_of(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.findall("m:numFmts/m:numFmt", NS)
    }
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
            out.add(i)
    return out


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", NS)}
    out = []
    for s in wb.findall("m:sheets/m:sheet", NS):
        t = target.get(s.get(f"{{{NS['r']}}}id"), "")
        part = t.lstrip("/") if t.startswith("/") else "xl/" + t
        out.append((s.get("name"), part))
    return out


def decode_workbook(data: bytes) -> Iterator[tuple[str, int, int, str | None, float | None, dt.datetime | None]]:
    """Cells of one workbook as ``(sheet, row, col, text, num, ts)``, empty cells left out."""
    z = zipfile.ZipFile(io.BytesIO(data))
    names = set(z.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
            shared.append(_text_of(si))
    dates = _date_styles(z)
    for sheet, part in _sheet_parts(z):
        if part not in names:
            continue
        for _, el in ET.iterparse(io.BytesIO(z.read(part))):
            if el.tag != f"{{{NS['m']}}}c":
                continue
            m = _REF.match(el.get("r", ""))
            if not m:
                continue
            row, col = int(m.group(2)), _col_number(m.group(1))
            kind = el.get("t", "n")
            v = el.find("m:v", NS)
            raw = v.text if v is not None else None
            text = num = ts = None
            if kind == "s" and raw is not None:
                text = shared[int(raw)]
            elif kind == "inlineStr":
                is_ = el.find("m:is", NS)
                text = _text_of(is_) if is_ is not None else None
            elif kind == "str":
                text = raw
            elif kind == "d" and raw:
                ts = dt.datetime.fromisoformat(raw)
            elif kind in ("n", "b") and raw not in (None, ""):
                value = float(raw)
                if kind == "n" and int(el.get("s", "0")) in dates:
                    ts = EXCEL_EPOCH + dt.timedelta(days=value)
                else:
                    num = value
            el.clear()
            if text == "":
                text = None
            if text is None and num is None and ts is None:
                continue
            if ts is not None and ts.tzinfo is None:
                ts = ts.replace(tzinfo=dt.timezone.utc)
            yield sheet, row, col, text, num, ts


def _decode_batches(root_prefix: str):
    def run(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            mods = batch.column("modificationTime").to_pylist()
            contents = batch.column("content").to_pylist()
            cols: dict[str, list] = {f.name: [] for f in CELL_ARROW_SCHEMA}
            for path, mod, content in zip(paths, mods, contents):
                path = unquote(path)
                rel = path[len(root_prefix):] if path.startswith(root_prefix) else path
                for sheet, row, col, text, num, ts in decode_workbook(content):
                    cols["path"].append(rel)
                    cols["sheet"].append(sheet)
                    cols["row"].append(row)
                    cols["col"].append(col)
                    cols["text"].append(text)
                    cols["num"].append(num)
                    cols["ts"].append(ts)
                    cols["modified"].append(mod)
            yield pa.RecordBatch.from_pydict(cols, schema=CELL_ARROW_SCHEMA)

    return run


def read_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of every ``.xlsx`` file under ``folder``, paths relative to the folder."""
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    files = files.select("path", "modificationTime", "content")
    qualified = _qualified_prefix(spark, root)
    return files.mapInArrow(_decode_batches(qualified + "/"), INPUT_SCHEMAS["sheet_cells"])


def _qualified_prefix(spark: SparkSession, root: str) -> str:
    """The folder as a fully qualified URI, as ``binaryFile`` reports paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString())
