"""Build minimal .xlsx workbooks for tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    sheets: Mapping[int, Sequence[Sequence] | str], n_sheets: int, inline: bool = False
) -> bytes:
    """Build a workbook from a mapping of 1-based tab positions to rows or raw row XML.

    Cells set to None are omitted. Worksheet files are numbered in reverse tab order.
    """
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value: str | float) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            (chr(ord("A") + i), value)
            for i, value in enumerate(values)
            if value is not None
        )
        cells_xml = "".join(
            render_cell(f"{column}{row_number}", value) for column, value in cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        tabs_xml = ""
        rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/strings.xml"/>'
        for position in range(1, n_sheets + 1):
            rows = sheets.get(position, [])
            sheet_path = f"worksheets/sheet{n_sheets + 1 - position}.xml"
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(*r) for r in enumerate(rows, 1))
            )
            sheet_xml = f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{sheet_path}", sheet_xml)
            tabs_xml += f'<sheet name="Tab {position}" r:id="r{position}"/>'
            rels_xml += f'<Relationship Id="r{position}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{sheet_path}"/>'
        strings_xml = "".join(
            f"<si><t>{escape(text)}</t></si>" for text in shared_strings
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{_MAIN_NAMESPACE}">{strings_xml}</sst>'
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{tabs_xml}</sheets></workbook>',
        )
    return buffer.getvalue()
