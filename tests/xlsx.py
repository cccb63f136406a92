"""A minimal ``.xlsx`` writer for tests: shared strings, inline strings, numbers and date cells."""

from __future__ import annotations

import datetime as dt
import zipfile
from xml.sax.saxutils import escape

from finmart.functions.a1 import col_letters

EPOCH = dt.datetime(1899, 12, 30)


def write_xlsx(path: str, sheets: dict[str, dict[tuple[int, int], object]]) -> None:
    """``sheets`` maps a sheet name to ``{(row, col): value}``; str, float/int or datetime values.

    Strings alternate between the shared-string table and inline strings, and one cell per sheet
    holds an empty string, so the reader's handling of each is exercised.
    """
    shared: list[str] = []
    parts = {}
    for i, (name, cells) in enumerate(sheets.items(), start=1):
        rows: dict[int, list[str]] = {}
        for n, ((r, c), v) in enumerate(sorted(cells.items())):
            ref = f"{col_letters(c)}{r}"
            if isinstance(v, str):
                if n % 2 == 0:
                    shared.append(v)
                    xml = f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
                else:
                    xml = f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
            elif isinstance(v, dt.datetime):
                days = (v - EPOCH).total_seconds() / 86400
                xml = f'<c r="{ref}" s="1"><v>{days}</v></c>'
            else:
                xml = f'<c r="{ref}"><v>{v}</v></c>'
            rows.setdefault(r, []).append(xml)
        rows.setdefault(1000, []).append('<c r="A1000" t="inlineStr"><is><t></t></is></c>')
        body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData>{body}</sheetData></worksheet>"
        )
    sheet_xml = "".join(
        f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1)
    )
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        f'Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="xml" ContentType="application/xml"/></Types>',
        )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{sheet_xml}</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{rels}</Relationships>",
        )
        z.writestr(
            "xl/styles.xml",
            '<?xml version="1.0" encoding="UTF-8"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            '<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            + "</sst>",
        )
        for name, xml in parts.items():
            z.writestr(name, xml)
