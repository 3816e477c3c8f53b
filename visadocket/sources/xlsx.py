"""Decode the cells of a workbook's first sheet. Runs on executors, as Spark has no .xlsx reader."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# Exceptions that can be raised when decoding a truncated, corrupt or non-xlsx file.
DECODING_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    zlib.error,
)

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ZERO_FRACTION = re.compile(r"(?<=\d)\.0*$")
_CHUNK_BYTES = 16 * 1024


class FirstSheet:
    """Reader for the first sheet of an .xlsx file, located through the workbook's relationships."""

    def __init__(self, content: bytes) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        workbook_part = self._related_parts("")["officeDocument"]
        parts = self._related_parts(workbook_part)
        workbook = self._parse(workbook_part)
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        uses_1904_epoch = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iterfind("{*}workbookPr")
        )
        self._namespace = workbook.tag.removesuffix("workbook")
        self._sheet_part = parts[attributes["id"]]
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        shared_strings = (
            self._stream(parts["sharedStrings"], "*", "si")
            if "sharedStrings" in parts
            else ()
        )
        self._shared_texts = [self._joined_runs(item) for item in shared_strings]

    def rows(self) -> Iterator[tuple[int, dict[int, Element]]]:
        """Yield the row number and cells by column for each row containing a value or an error."""
        row_number = 0
        column_number = cache(_column_number)
        for row in self._stream(self._sheet_part, "*/{*}sheetData", "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column = {}, 0
            for cell in row.findall(self._namespace + "c"):
                address = cell.get("r")
                column = (
                    column_number(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                cells[column] = cell
            if any(self.text(cell) != "" for cell in cells.values()):
                yield row_number, cells

    def text(self, cell: Element) -> str | None:
        """Return a cell's value as text, using the cached result for formulas and None for errors."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._joined_runs, cell.findall(self._namespace + "is")))
        raw_value = cell.findtext(self._namespace + "v")
        if cell_type == "e":
            return None
        if not raw_value:
            return ""
        if cell_type == "s":
            return self._shared_texts[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._serial_date(float(raw_value))
        return _ZERO_FRACTION.sub("", raw_value) if cell_type == "n" else raw_value

    def _serial_date(self, days: float) -> str | None:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        if self._day_zero.year < 1900 and 0 < days < 60:
            days += 1
        try:
            return (self._day_zero + timedelta(seconds=round(days * 86400))).isoformat(
                " "
            )
        except OverflowError:
            return None

    def _joined_runs(self, item: Element) -> str:
        text = item.findtext(self._namespace + "t", "")
        for run in item.findall(self._namespace + "r"):
            text += run.findtext(self._namespace + "t", "")
        return text

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
            is_date_format[int(custom_format.attrib["numFmtId"])] = any(
                unit in code for unit in "ymdhs"
            )
        return {
            str(index)
            for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }

    def _related_parts(self, part: str) -> dict[str, str]:
        """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
        parent_dir, name = posixpath.split(part)
        parts = {}
        for rel in self._parse(posixpath.join(parent_dir, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(parent_dir, rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        return parts

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, parent_path: str, tag: str) -> Iterator[Element]:
        """Parse a large part incrementally, yielding matching children and pruning completed ones.

        This is twice as fast as ``iterparse``, which returns to Python for every element.
        """
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    yield from (
                        item
                        for item in parent[:-1]
                        if item.tag == self._namespace + tag
                    )
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{parent_path}/{self._namespace}{tag}")


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index, e.g. 'A' to 1 and 'AA' to 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
