"""Build small ``.xlsx`` test files with cell-level control."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from xml.sax.saxutils import escape, quoteattr

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Style 0 is the General format and style 1 is a built-in date format; custom formats follow.
FIRST_CUSTOM_STYLE = 2


@dataclass(frozen=True)
class RawCell:
    """A cell specified as raw XML attributes and content."""

    attributes: str
    content: str


def build_workbook(
    rows: Iterable[Sequence],
    formats: Sequence[str] = (),
    from_1904: bool = False,
    with_addresses: bool = True,
) -> bytes:
    """Build a workbook with ``rows`` on its first sheet, omitting ``None`` cells and empty rows.

    The first sheet is stored as ``sheet2.xml``; ``sheet1.xml`` holds notes that must not be read.
    """
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bool):
            value = RawCell('t="b"', f"<v>{value:d}</v>")
        elif isinstance(value, str):
            value = RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        elif isinstance(value, date):
            value = RawCell('s="1"', f"<v>{(value - date(1899, 12, 30)).days}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f"<c {render_address(address)} {value.attributes}>{value.content}</c>"

    def render_address(address: object) -> str:
        return f'r="{address}"' if with_addresses else ""

    def render_row(row_num: int, values: Sequence) -> str:
        non_null = (
            (index, value) for index, value in enumerate(values) if value is not None
        )
        cells = "".join(
            render_cell(f"{_column_letters(index)}{row_num}", value)
            for index, value in non_null
        )
        return f"<row {render_address(row_num)}>{cells}</row>" if cells else ""

    def render_sheet(sheet_rows: Iterable[Sequence]) -> str:
        body = "".join(
            render_row(row_num, values)
            for row_num, values in enumerate(sheet_rows, start=1)
        )
        return (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'
        )

    parts = {
        "_rels/.rels": _relations([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
            <workbookPr date1904="{from_1904:d}"/>
            <sheets><sheet sheetId="2" r:id="rId1"/><sheet sheetId="1" r:id="rId0"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": _relations(
            [
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("styles", "styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ]
        ),
        "xl/worksheets/sheet1.xml": render_sheet([["notes"]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/styles.xml": _build_styles_xml(formats),
    }
    items = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    return build_zip(
        parts | {"xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{items}</sst>'}
    )


def build_workbook_from_records(
    records: Sequence[Mapping], columns: Iterable[str] | None = None
) -> bytes:
    """Build a workbook from records, with title-cased headers such as ``Product Id``."""
    columns = list(columns or records[0])
    headers = [name.replace("_", " ").title() for name in columns]
    return build_workbook(
        [headers, *([record[name] for name in columns] for record in records)]
    )


def build_zip(parts: Mapping[str, str]) -> bytes:
    """Build a deterministic zip archive whose bytes depend only on ``parts``."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _relations(targets: Iterable[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}">{relationships}</Relationships>'


def _build_styles_xml(formats: Sequence[str]) -> str:
    codes = dict(enumerate(formats, start=164))
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(codes[n])}/>' for n in codes
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, *codes)
    )
    body = f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>"
    return f'<styleSheet xmlns="{_MAIN_NS}">{body}</styleSheet>'
