"""Test station-info workbook ingestion using XLSX files assembled from raw XML parts."""

from zipfile import ZipFile

import pyarrow.parquet as pq

from spokeflow.plans.bronze import load_station_info, load_station_workbooks
from spokeflow.queries.landing import bronze_workbook_ingest
from spokeflow.sources import tables
from spokeflow.sources.landing import LandingZone
from spokeflow.sources.workbooks import read_workbooks, workbook_files
from tests.awkward_data import landing_table
from tests.helpers import bag

# The XML namespaces of the XLSX format.
MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'

SHARED_STRINGS = "<si><t>역 &amp; 앞</t></si><si><r><t>동</t></r><r><t>구</t></r><rPh><t>hint</t></rPh></si>"
ROWS = """
<row r="1"><c r="A1"><v>999</v></c></row>
<row r="5"><c r="A5"><v>998</v></c></row>
<row r="6">
  <c r="A6"><v>102</v></c><c r="B6" t="s"><v>0</v></c><c r="C6" t="s"><v>1</v></c>
  <c r="E6"><v>37.5</v></c><c r="F6" t="e"><v>#N/A</v></c><c r="G6" s="3"/>
  <c r="I6"><f>G6+H6</f><v>10</v></c>
  <c r="AA6"><v>7</v></c>
</row>
<row><c t="str"><v> 7.0 </v></c><c t="inlineStr"><is><t>시장</t></is></c></row>
<row r="9"><c r="B9" t="inlineStr"><is><t>a note</t></is></c></row>"""


def write_workbook(path, rows_xml, shared_strings=None, target="worksheets/sheet2.xml"):
    sheets = '<sheet name="stations" r:id="rId2"/><sheet name="notes" r:id="rId1"/>'
    relationships = (
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Target="{target}"/>'
    )
    parts = {
        "xl/workbook.xml": f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}><sheets>{sheets}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships {PACKAGE_XMLNS}>{relationships}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    if shared_strings:
        parts["xl/sharedStrings.xml"] = f"<sst {MAIN_XMLNS}>{shared_strings}</sst>"
    with ZipFile(path, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)


def test_loads_stations_from_first_sheet_and_skips_header_rows(
    spark, tmp_path, warehouse
):
    write_workbook(tmp_path / "north.xlsx", ROWS, SHARED_STRINGS)
    numeric_row_xml = '<row r="70000"><c r="A70000"><v>3</v></c></row>'
    write_workbook(
        tmp_path / "south.xlsx", numeric_row_xml, target="/xl/worksheets/sheet2.xml"
    )
    write_workbook(tmp_path / "blank.xlsx", "")
    (tmp_path / "notes.txt").write_text("not a workbook")

    files = workbook_files(spark, tmp_path)
    assert set(bag(read_workbooks(files), "row_no", "c0")) == {
        (0, "999"),
        (4, "998"),
        (5, "102"),
        (6, " 7.0 "),
        (8, None),
        (69_999, "3"),
    }
    assert load_station_workbooks(warehouse, files) == 3
    assert load_station_info(warehouse, LandingZone(spark, tmp_path)) == 0
    assert set(
        bag(warehouse.read(tables.WORKBOOK_INFO).drop("file_path", "row_no"))
    ) == {
        ("ST-102", "102", "역 & 앞", "동구", "37.5", None, "10"),
        ("ST-7", "7", "시장", None, None, None, None),
        ("ST-3", "3", None, None, None, None, None),
    }


def test_corrupt_workbooks_are_recorded_and_skipped(spark, tmp_path, warehouse):
    write_workbook(tmp_path / "good.xlsx", ROWS, SHARED_STRINGS)
    # Synthetic corruption: a truncated upload and a sheet with an unclosed XML tag.
    (tmp_path / "cut.xlsx").write_bytes((tmp_path / "good.xlsx").read_bytes()[:500])
    write_workbook(tmp_path / "open.xlsx", f"{ROWS}<row>", SHARED_STRINGS)
    assert load_station_workbooks(warehouse, workbook_files(spark, tmp_path)) == 2
    rejected_files = bag(warehouse.read(tables.REFUSED_FILES), "file_path")
    assert {path.split("/")[-1] for (path,) in rejected_files} == {
        "cut.xlsx",
        "open.xlsx",
    }


def test_workbook_ingest_loads_only_matching_file_names(spark, tmp_path):
    write_workbook(tmp_path / "book", ROWS, SHARED_STRINGS)
    paths = ("a/station_info.xlsx", "a/~$station_info.xlsx", "b/STATION_INFO.XLSX")
    files = dict.fromkeys(paths, (tmp_path / "book").read_bytes()) | {
        "c/station_info.xlsx": b""
    }
    pq.write_table(landing_table(files), tmp_path / "landing_workbooks.parquet")
    loaded_df = bronze_workbook_ingest(spark, str(tmp_path))
    assert bag(loaded_df, "file_path", "row_no", "station_id") == {
        (paths[0], 5, "ST-102"): 1,
        (paths[0], 6, "ST-7"): 1,
    }
