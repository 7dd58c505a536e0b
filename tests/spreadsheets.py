"""Minimal, independent XLSX reader and writer, so import and export bugs cannot mask each other."""

import io
import re
import zipfile
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

COLUMN_LETTERS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]


def pack_workbook(rows_xml: str, strings_xml: str = "") -> bytes:
    """Zip the XML into a two-sheet workbook whose first sheet is stored as sheet2.xml."""
    parts = {
        "_rels/.rels": f"""<Relationships xmlns="{PACKAGE_RELS_NS}">
            <Relationship Id="a" Type="{OFFICE_RELS_NS}/officeDocument" Target="xl/workbook.xml"/>
            </Relationships>""",
        "xl/workbook.xml": f"""<workbook xmlns="{MAIN_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>
            <sheet name="Orders" sheetId="2" r:id="b"/><sheet name="Other" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{PACKAGE_RELS_NS}">
            <Relationship Id="a" Type="{OFFICE_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{OFFICE_RELS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{OFFICE_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": (
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
    }
    output = io.BytesIO()
    with zipfile.ZipFile(output, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return output.getvalue()


def build_workbook(grid: list[list], shared_strings: bool = True) -> bytes:
    """Build a workbook with the grid's text and numbers on its first sheet, omitting None cells."""
    strings, rows = [], []
    for row_number, values in enumerate(grid, start=1):
        cells = []
        for column, value in zip(COLUMN_LETTERS, values):
            cell_prefix = f'<c r="{column}{row_number}"'
            if isinstance(value, str) and shared_strings:
                cells.append(f'{cell_prefix} t="s"><v>{len(strings)}</v></c>')
                strings.append(f"<si>{_text_element(value)}</si>")
            elif isinstance(value, str):
                cells.append(
                    f'{cell_prefix} t="inlineStr"><is>{_text_element(value)}</is></c>'
                )
            elif value is not None:
                cells.append(f"{cell_prefix}><v>{value}</v></c>")
        rows.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return pack_workbook("".join(rows), "".join(strings))


def _text_element(text: str) -> str:
    encoded = re.sub(r"[\x00-\x1f_]", lambda match: f"_x{ord(match[0]):04x}_", text)
    return f"<t>{escape(encoded)}</t>"


def read_grid(content: bytes) -> dict[int, dict[int, str | int | float]]:
    """Read the first sheet's non-empty cells by row number and column index, keeping numeric types."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list[minidom.Element]:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    sheet_rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        read_elements("xl/sharedStrings.xml", "si") if has_shared_strings else []
    )
    grid = {}
    for cell in read_elements(f"xl/{targets[sheet_rel_id]}", "c"):
        raw_value = _extract_text(cell, "v")
        if cell.getAttribute("t") == "s":
            value = _extract_text(shared_strings[int(raw_value)], "t")
        elif raw_value:
            value = (
                int(raw_value)
                if re.fullmatch(r"-?\d+", raw_value)
                else float(raw_value)
            )
        else:
            value = _extract_text(cell, "t")
        if value != "":
            column, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            grid.setdefault(int(row), {})[COLUMN_LETTERS.index(column)] = value
    return grid


def _extract_text(element: minidom.Element, tag: str) -> str:
    nodes = (
        node
        for parent in element.getElementsByTagName(tag)
        for node in parent.childNodes
    )
    text = "".join(node.data for node in nodes)
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
