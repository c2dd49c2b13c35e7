"""Uploaded workbooks, the intake of all files, and scores for new patients.  All files here are made up for the tests."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carecohort.operators import cleaning, intake, quality, risk
from carecohort.plans import uploads as upload_jobs
from carecohort.schema import PATIENT_COLUMNS
from carecohort.sources import upload_csv, workbooks
from tests.conftest import data_root
from tests.helpers import raw_patients
from tests.test_models import _auc

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook(rows: str, strings: str = "", styles: str = "", first: str = "worksheets/sheet2.xml", book: str = "", prefix: str = "") -> bytes:
    """A workbook whose first sheet in order is the second part."""
    parts = {
        "xl/workbook.xml": f'<workbook {NS} xmlns:r="rel">{book}<sheets><sheet name="P" sheetId="9" r:id="rId7"/><sheet name="N" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId7" Target="{first}"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>5</v></c></row><row r="2"/></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<?xml version='1.0'?>\n<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {NS}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {NS}>{styles}</styleSheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return out.getvalue()


def _text(place: str, text: str) -> str:
    return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _read(spark, files: dict):
    parts = workbooks.open_workbooks(spark.createDataFrame(list(files.items()), "file_name string, content binary"))
    rows = workbooks.ingest_workbooks(parts, workbooks.workbook_headers(parts)).collect()
    return {(r.file_name, r.row_no): r for r in rows}, {r.file_name for r in workbooks.unreadable_files(parts).collect()}


STYLES = (
    '<numFmts><numFmt numFmtId="170" formatCode="&quot;day &quot;0"/><numFmt numFmtId="171" formatCode="d/m/yy"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>'
)


def test_kinds_of_cells(spark):
    strings = "<si><t>Age</t></si><si/><si><r><t xml:space='preserve'>Ash </t></r><r><rPr><b/></rPr><t>moor &amp; Co</t></r><rPh><t>x</t></rPh></si><si><t>N/A</t></si>"
    header = _text("B1", "Region") + '<c r="A1" t="s"><v>0</v></c>' + _text("C1", "Last_Visit_Date") + _text("D1", "Total_Visits") + _text("E1", "Total_Prescriptions") + _text("F1", "MPR")
    rows = (
        f'<row r="1">{header}</row>'
        '<row r="2"><c r="A2"><v>5.7E1</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" s="1"><v>45000.49999999</v></c><c r="D2"><v>12.0</v></c><c r="E2" t="str"><v> 3 </v></c><c r="F2"><v>84.900000000000006</v></c></row>'
        '<row r="3"><c r="A3" t="e"><v>#N/A</v></c><c r="B3" t="s"><v>3</v></c><c r="C3" s="3"><v>45001</v></c><c r="D3"><v>1.5</v></c></row>'
        f'<row r="4">{_text("A4", "fifty")}{_text("B4", " x ")}<c r="C4" s="2"><v>7</v></c></row>'
        '<row r="5"/>'
    )
    got, bad = _read(spark, {"a.xlsx": _workbook(rows, strings, STYLES)})
    assert not bad and len(got) == 4
    shown = {k[1]: (r.Age, r.Region, r.Last_Visit_Date, r.Total_Visits, r.Prescription_Count, r.MPR, r.Patient_ID) for k, r in got.items()}
    assert shown == {
        1: (57.0, "Ash moor & Co", "2023-03-15 12:00:00", 12, 3, 84.9, None),
        2: (None, None, "2023-03-16", None, None, None, None),
        3: (None, " x ", "7", None, None, None, None),
        4: (None,) * 7,
    }


def test_dates_count_from_1904_where_the_workbook_says_so(spark):
    rows = f'<row r="1">{_text("A1", "Date_of_Birth")}</row><row r="2"><c r="A2" s="3"><v>1</v></c></row>'
    got, _ = _read(spark, {"old.xlsx": _workbook(rows, styles=STYLES, book='<workbookPr date1904="1"/>'), "new.xlsx": _workbook(rows, styles=STYLES)})
    assert {k[0]: r.Date_of_Birth for k, r in got.items()} == {"old.xlsx": "1904-01-02", "new.xlsx": "1900-01-01"}


def test_prefixes_missing_places_and_absolute_targets(spark):
    rows = "<x:row><x:c t='inlineStr'><x:is><x:t>Patient_ID</x:t></x:is></x:c></x:row><x:row><x:c t='str'><x:v>PT1</x:v></x:c></x:row>"
    got, _ = _read(spark, {"a.xlsx": _workbook(rows, first="/xl/worksheets/sheet2.xml")})
    assert {k: r.Patient_ID for k, r in got.items()} == {("a.xlsx", 1): "PT1"}


def test_unreadable_files_stop_nothing(spark):
    good = _workbook(f'<row r="1">{_text("A1", "Patient_ID")}</row><row r="2">{_text("A2", "PT1")}</row>')
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    damaged = bytearray(good)
    damaged[good.index(b"sheet2.xml") + 20] ^= 0xFF
    files = {"good": good, "cut": good[:-40], "noise": b"PK no workbook", "none": None, "empty": empty.getvalue(), "damaged": bytes(damaged)}
    got, bad = _read(spark, files)
    assert list(got) == [("good", 1)] and bad == set(files) - {"good"}


def test_large_sheets_are_cut_between_rows(monkeypatch):
    monkeypatch.setattr(workbooks, "PIECE_BYTES", 50)
    rows = "".join(f'<row r="{i}">{_text(f"A{i}", "é" * (i % 7))}</row>' for i in range(1, 40))
    batch = pa.record_batch({"file_name": ["a"], "content": [_workbook(rows)]})
    pieces = [p.to_pylist()[0] for p in workbooks.unzip(iter([batch]))]
    sheet = [p for p in pieces if p["part"].endswith("sheet2.xml")]
    assert len(sheet) > 10 and "".join(p["xml"][7:-8] for p in sheet) == rows
    assert all(f'<row r="{p["before"] + 1}">' in p["xml"] for p in sheet)


def test_every_file_is_judged_alone(spark):
    full = ",".join(PATIENT_COLUMNS)
    texts = {
        "a.csv": [full, "P1,A,B,1980-01-01,40,F,Flu,None,,,,D1,120,2024-01-02,1,W,30,2", "P1,A,B,1980-01-01,40,F,Flu,None,,,,D1,120,2024-01-02,1,W,30,2", ",A,B,2,200,,,,,,,,-4,,,,,", "P3,,,13/45/2023,150,,,,,,,,50,x,,,,"],
        "b.csv": ["Patient_ID,Region,MPR,Other", "P1,,50,1", "P1,Unknown,50,2", "P2,North,,3", "P2,North,,4"],
        "c.csv": ["Region", "North", "North", ""],
        "d.csv": ["Patient_ID,Age"],
    }
    lines = [(f, i, line) for f, own in texts.items() for i, line in enumerate(own)] + [("e.csv", 0, "Name,Street"), ("e.csv", 1, "a,b"), ("f.csv", 3, "headless")]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string").withColumn("source", F.lit("csv"))
    rows, headers = upload_csv.ingest_patient_csv(table).withColumn("source", F.lit("csv")), upload_csv.csv_headers(table).withColumn("source", F.lit("csv"))
    report = {r.file_name: r for r in intake.intake_report(intake.clean_each_file(rows.drop("line_no"), headers), table, headers).collect()}
    assert {f for f, r in report.items() if r.status == "unreadable"} == {"e.csv", "f.csv"}
    assert all(v is None for f in "ef" for k, v in report[f"{f}.csv"].asDict().items() if k not in ("source", "file_name", "status"))
    for name in texts:
        alone = rows.where(F.col("file_name") == name).select([r.name for r in headers.where(F.col("file_name") == name).collect()])
        cleaned = cleaning.clean(alone)
        level, got = quality.quality_level(alone).first(), report[name]
        assert (got.columns, got.raw_rows, got.clean_rows) == (len(alone.columns), alone.count(), cleaned.count())
        assert got.duplicates_removed == alone.count() - alone.distinct().count()
        assert got.raw_rows - got.duplicates_removed - got.missing_id_removed == got.clean_rows
        assert (got.missing_pct, got.quality_level) == (pytest.approx(level.missing_pct) if got.raw_rows else None, level.quality_level)
        assert got.quality_score == pytest.approx(quality.quality_score(cleaned).first().quality_score)


def test_a_saved_model_scores_unseen_values(spark):
    # Made-up patients: those with one disease seldom take their medicine.
    rows = [(f"P{i}", 50.0 if i % 2 else 95.0, 40.0 + i % 9, "F", None, "Medicare", "Flu" if i % 2 else None, i % 2) for i in range(200)]
    training = spark.createDataFrame(rows, "Patient_ID string, MPR double, Age double, Gender string, Region string, Insurance_Type string, Disease_Type string, Non_Adherent int")
    model = risk.fit_forest(training, num_trees=10)
    new = raw_patients(spark, [{"Patient_ID": str(i), "Disease_Type": d, "Gender": g, "MPR": m} for i, (d, g, m) in enumerate([("Flu", "F", 1.0), ("Flu", "F", None), (None, "F", 2.0), ("New", "New", 3.0)])])
    got = [r.risk_score for r in risk.score_patients(model, new).orderBy("Patient_ID").collect()]
    assert got[0] == got[1] > 0.7 and got[2] < 0.3 and 0 <= got[3] <= 1


def test_new_uploads_are_ranked_by_risk(spark):
    data_dir = f"{data_root()}/sf0.1"
    scored = upload_jobs.score_new_uploads(spark, data_dir).cache()
    uploaded = upload_csv.ingest_patient_csv(spark.read.parquet(f"{data_dir}/upload_lines.parquet")).where("Patient_ID is not null")
    assert scored.count() == uploaded.count()
    assert _auc(scored.where("mpr is not null").withColumn("label", (F.col("mpr") < 80).cast("int"))) >= 0.6
