"""Minimal spreadsheet workbooks (Office Open XML) on ``zipfile`` and ``xml.etree``.

Enough for upload sheets and print sheets: the first worksheet, cells as text
(shared or inline strings, numbers, booleans), and pictures anchored to cells.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    text = escape(str(value))
    space = ' xml:space="preserve"' if text != text.strip() or "\n" in text else ""
    return f'<c r="{ref}" t="inlineStr"><is><t{space}>{text}</t></is></c>'


def write_workbook(header, rows, row_numbers=None, images=None, image_px: int = 80, row_height_pt: float | None = None) -> bytes:
    """A workbook with one sheet: ``header`` on row 1, then ``rows`` (text cells).

    ``row_numbers`` gives each data row's sheet row (default 2, 3, ...). ``images`` is
    a list of ``(data_row_index, column_index, png_bytes)`` drawn ``image_px`` wide.
    """
    row_numbers = row_numbers or list(range(2, len(rows) + 2))
    images = images or []
    lines = ['<row r="1">' + "".join(_cell(f"{column_letter(j)}1", h) for j, h in enumerate(header)) + "</row>"]
    ht = f' ht="{row_height_pt}" customHeight="1"' if row_height_pt else ""
    for rn, vals in zip(row_numbers, rows):
        lines.append(f'<row r="{rn}"{ht}>' + "".join(_cell(f"{column_letter(j)}{rn}", v) for j, v in enumerate(vals)) + "</row>")
    drawing = '<drawing r:id="rId1"/>' if images else ""
    sheet = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<worksheet xmlns="{NS["m"]}" xmlns:r="{NS["r"]}"><sheetData>' + "".join(lines) + f"</sheetData>{drawing}</worksheet>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        media = "".join('<Default Extension="png" ContentType="image/png"/>' for _ in images[:1])
        drawing_ct = '<Override PartName="/xl/drawings/drawing1.xml" ContentType="application/vnd.openxmlformats-officedocument.drawing+xml"/>' if images else ""
        z.writestr("[Content_Types].xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>' + media +
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            + drawing_ct + "</Types>"
        ))
        z.writestr("_rels/.rels", (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS["pr"]}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>"
        ))
        z.writestr("xl/workbook.xml", (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ))
        z.writestr("xl/_rels/workbook.xml.rels", (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS["pr"]}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            "</Relationships>"
        ))
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if images:
            z.writestr("xl/worksheets/_rels/sheet1.xml.rels", (
                f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS["pr"]}">'
                '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/drawing" Target="../drawings/drawing1.xml"/>'
                "</Relationships>"
            ))
            emu = image_px * 9525
            anchors, rels = [], []
            for k, (ri, cj, data) in enumerate(images, 1):
                z.writestr(f"xl/media/image{k}.png", data, zipfile.ZIP_STORED)  # a PNG is compressed already
                rels.append(f'<Relationship Id="rId{k}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/image" Target="../media/image{k}.png"/>')
                row0 = row_numbers[ri] - 1
                anchors.append(
                    f'<xdr:oneCellAnchor><xdr:from><xdr:col>{cj}</xdr:col><xdr:colOff>0</xdr:colOff><xdr:row>{row0}</xdr:row><xdr:rowOff>0</xdr:rowOff></xdr:from>'
                    f'<xdr:ext cx="{emu}" cy="{emu}"/><xdr:pic><xdr:nvPicPr><xdr:cNvPr id="{k + 1}" name="Picture {k}"/><xdr:cNvPicPr/></xdr:nvPicPr>'
                    f'<xdr:blipFill><a:blip r:embed="rId{k}"/><a:stretch><a:fillRect/></a:stretch></xdr:blipFill>'
                    f'<xdr:spPr><a:xfrm><a:off x="0" y="0"/><a:ext cx="{emu}" cy="{emu}"/></a:xfrm><a:prstGeom prst="rect"><a:avLst/></a:prstGeom></xdr:spPr></xdr:pic><xdr:clientData/></xdr:oneCellAnchor>'
                )
            z.writestr("xl/drawings/_rels/drawing1.xml.rels", f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS["pr"]}">' + "".join(rels) + "</Relationships>")
            z.writestr("xl/drawings/drawing1.xml", (
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<xdr:wsDr xmlns:xdr="http://schemas.openxmlformats.org/drawingml/2006/spreadsheetDrawing" '
                'xmlns:a="http://schemas.openxmlformats.org/drawingml/2006/main" '
                f'xmlns:r="{NS["r"]}">' + "".join(anchors) + "</xdr:wsDr>"
            ))
    return buf.getvalue()


def read_first_sheet(data: bytes) -> list[tuple[int, list[str | None]]]:
    """``(row_number, cells)`` of the first worksheet; each cell as text, empty as None."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", NS)
        rid = first.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", NS) if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in sst.findall("m:si", NS)]
        sheet = ET.fromstring(z.read(path))
    out = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        rn = int(row.get("r"))
        cells: dict[int, str | None] = {}
        for k, c in enumerate(row.findall("m:c", NS)):
            ref = c.get("r")
            col = column_index(_REF.match(ref).group(1)) if ref else k
            t = c.get("t")
            if t == "inlineStr":
                val = "".join(x.text or "" for x in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                raw = v.text if v is not None else None
                if raw is None:
                    val = None
                elif t == "s":
                    val = shared[int(raw)]
                elif t == "b":
                    val = "TRUE" if raw == "1" else "FALSE"
                else:
                    val = raw
            cells[col] = val if val != "" else None
        width = max(cells) + 1 if cells else 0
        out.append((rn, [cells.get(j) for j in range(width)]))
    return out
