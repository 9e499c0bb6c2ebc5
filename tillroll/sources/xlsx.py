"""Parse the cell values of a workbook's first sheet, since Spark has no XLSX reader.

This is the only Python code that runs on executors. Header handling, casting and transaction
logic are left to ``tillroll.sources.workbooks``, which does that work in Spark.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

Cell = tuple[str, str]
Cells = list[tuple[int, Cell]]

_CELLS = pa.map_(pa.int32(), pa.struct([("kind", pa.string()), ("value", pa.string())]))
SHEET_CHUNK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("source_system", pa.string()),
        ("readable", pa.bool_()),
        ("chunk_num", pa.int32()),
        ("first_row", _CELLS),
        ("rows", pa.list_(pa.struct([("row_num", pa.int32()), ("cells", _CELLS)]))),
    ]
)

ROWS_PER_CHUNK = 500
_OUTPUT_BATCH_BYTES = 4 * 2**20

# IDs of the built-in number formats that display a date (ECMA-376 part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    52,
    53,
    54,
    57,
    58,
}
# Quoted text, escaped or padding characters, and colours or conditions in a custom format.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[(?![hs]+])[^]]*]')
_ESCAPED_CHARACTER = re.compile("_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")

# Errors raised by the zip, XML and number parsers on truncated, encrypted or non-XLSX files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class FirstSheetReader:
    """Reads the first sheet in tab order, yielding each row's number and its non-empty cells."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._relations("")["officeDocument"]
        workbook = self._parse(workbook_path)
        parts = self._relations(workbook_path)
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        self._sheet_path = parts[attributes["id"]]
        self._namespace = workbook.tag.removesuffix("workbook")
        self._counts_from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.findall("{*}workbookPr")
        )
        self._texts = [
            self._text(item) for item in self._stream(parts.get("sharedStrings"), "si")
        ]
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else ()
        )

    def __iter__(self) -> Iterator[tuple[int, Cells]]:
        row_num = 0
        for row in self._stream(self._sheet_path, "row"):
            row_num = int(row.get("r") or row_num + 1)
            cells, col_num = {}, 0
            for element in row.findall(self._namespace + "c"):
                letters = element.get("r", "").rstrip("0123456789")
                col_num = _column_number(letters) or col_num + 1
                if cell := self._cell(element):
                    cells[col_num] = cell
            if cells:
                yield row_num, sorted(cells.items())

    def _cell(self, element: Element) -> Cell | None:
        cell_type = element.get("t", "n")
        raw_value = element.findtext(self._namespace + "v")
        if cell_type == "inlineStr":
            text = "".join(map(self._text, element.findall(self._namespace + "is")))
        elif not raw_value or cell_type == "e":
            return None
        elif cell_type == "s":
            text = self._texts[int(raw_value)]
        elif cell_type == "str":
            text = _unescape(raw_value)
        elif cell_type == "b":
            return "boolean", "TRUE" if raw_value in ("1", "true") else "FALSE"
        elif cell_type == "d":
            return "date", raw_value.partition("T")[0]
        else:
            iso_date = element.get("s", "0") in self._date_styles and self._day(
                raw_value
            )
            return ("date", iso_date) if iso_date else ("number", raw_value)
        return ("text", text) if text else None

    def _day(self, serial: str) -> str | None:
        """Convert a date serial to an ISO date, allowing for Excel's 1900 leap year bug."""
        try:
            days = float(serial)
            if self._counts_from_1904:
                epoch = date(1904, 1, 1)
            else:
                epoch = date(1899, 12, 31) if 0 < days < 60 else date(1899, 12, 30)
            return (epoch + timedelta(days)).isoformat()
        except (OverflowError, ValueError):
            return None

    def _text(self, item: Element) -> str:
        """Extract plain or rich text, ignoring phonetic hints."""
        runs = (item, *item.findall(self._namespace + "r"))
        return _unescape(
            "".join([run.findtext(self._namespace + "t", "") for run in runs])
        )

    def _relations(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        paths = {}
        for relationship in self._parse(
            posixpath.join(folder, "_rels", f"{name}.rels")
        ):
            attributes = relationship.attrib
            path = posixpath.normpath(
                posixpath.join(folder, attributes["Target"])
            ).lstrip("/")
            paths[attributes["Id"]] = paths[attributes["Type"].rpartition("/")[2]] = (
                path
            )
        return paths

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str | None, name: str) -> Iterator[Element]:
        """Yield the named elements of a part, clearing each after use to limit memory usage."""
        if part is None:
            return
        tag = self._namespace + name
        with self._archive.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag == tag:
                    yield element
                    element.clear()


def unpack_uploads(uploads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse uploads into batches of ``SHEET_CHUNK_SCHEMA`` rows, at least one row per file."""
    pending, pending_bytes = [], 0
    for upload in (row for batch in uploads for row in batch.to_pylist()):
        for chunk in _parse_workbook(upload):
            pending.append(chunk)
            pending_bytes += chunk.get_total_buffer_size()
            if pending_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _parse_workbook(upload: dict) -> list[pa.RecordBatch]:
    """Return a file's chunks, or a single chunk marked unreadable if parsing fails at any point."""

    def build_chunk(
        chunk_num: int, first_row: Cells, rows: tuple, readable: bool = True
    ) -> pa.RecordBatch:
        fields = {
            "readable": readable,
            "chunk_num": chunk_num,
            "first_row": first_row,
            "rows": rows,
        }
        return pa.RecordBatch.from_pylist([upload | fields], SHEET_CHUNK_SCHEMA)

    chunks, first_row = [], []
    try:
        for rows in batched(FirstSheetReader(upload["file_bytes"]), ROWS_PER_CHUNK):
            first_row = dict(rows).get(1, first_row)
            chunks.append(build_chunk(len(chunks), first_row, rows))
    except _CORRUPT_FILE_ERRORS:
        return [build_chunk(0, [], (), readable=False)]
    return chunks or [build_chunk(0, [], ())]


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that display a date rather than a number or a time."""
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        tokens = set(
            _FORMAT_LITERAL.sub("", custom_format.attrib["formatCode"].lower())
        ) & set("ymdhs")
        is_date_format[int(custom_format.attrib["numFmtId"])] = tokens == {"m"} or bool(
            tokens & set("yd")
        )
    return {
        str(index)
        for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", "0")))
    }


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based number: ``A`` is 1 and ``AA`` is 27."""
    return (
        _column_number(letters[:-1]) * 26 + int(letters[-1], 36) - 9 if letters else 0
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
