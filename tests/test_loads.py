"""Incremental load, streaming contact hours and workbook decoding."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from lectern.jobs.loads import activity_typed_load
from lectern.jobs.reports import student_day_kpi_report
from lectern.plans import timetable as TT
from lectern.sources.tables import read_table
from lectern.sources.workbook import decode_workbooks, read_workbooks, sheet_rows
from lectern.streaming.batches import BatchTable
from lectern.streaming.contact import COMPACT_AFTER, compact, current_contact_hours, run_contact_stream, update_log
from lectern.streaming.incremental import load_new_rows


def _source(spark, n=300):
    rows = [(i, f"x{i % 7}", dt.datetime(2014, 1 + i % 12, 1 + i % 27, 10)) for i in range(n)]
    return spark.createDataFrame(rows, "row_id bigint, v string, loaded_at timestamp_ntz")


def test_incremental_load_takes_late_and_undated_rows_once(spark, scratch_dir):
    target, source = f"{scratch_dir}/t", _source(spark)
    cut = F.lit("2014-05-10").cast("timestamp_ntz")
    assert load_new_rows(spark, source.where(F.col("loaded_at") < cut), target).count() < 300
    undated = spark.createDataFrame([(900, "x", None)], source.schema)
    same_time = source.orderBy(F.desc("loaded_at")).limit(1).withColumn("row_id", F.lit(901).cast("bigint"))
    load_new_rows(spark, source, target)  # more rows of the same quarter, and later ones
    everything = source.union(undated).union(same_time)
    for _ in range(2):
        got = load_new_rows(spark, everything, target)
        assert sorted(r.row_id for r in got.collect()) == [*range(300), 900, 901]


def test_typed_load_keeps_extract_as_text(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "activities").withColumn("extract", F.lit("2013"))
    lines.write.parquet(f"{scratch_dir}/in/activities.parquet")
    assert dict(activity_typed_load(spark, f"{scratch_dir}/in").dtypes)["extract"] == "string"


def test_results_of_two_sources_stay_apart(spark, small_dir, odd_dir):
    first = student_day_kpi_report(spark, small_dir)
    before = sorted(map(tuple, first.collect()))
    student_day_kpi_report(spark, odd_dir)
    assert sorted(map(tuple, first.collect())) == before


def test_stream_equals_batch_and_survives_restart(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "activities")
    landing = f"{scratch_dir}/landing"
    early = F.col("loaded_at") < F.lit("2015-01-01").cast("timestamp_ntz")
    load_new_rows(spark, lines.where(early), landing)
    first = run_contact_stream(spark, landing, f"{scratch_dir}/s", files_per_batch=2).count()
    load_new_rows(spark, lines, landing)
    streamed = run_contact_stream(spark, landing, f"{scratch_dir}/s", files_per_batch=4)
    programmes = read_table(spark, small_dir, "programmes")
    batch = TT.daily_contact_hours(TT.cohort_sessions(lines, programmes)).drop("size")
    cols = streamed.columns
    assert first <= streamed.count()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    again = run_contact_stream(spark, landing, f"{scratch_dir}/s")
    assert again.count() == streamed.count()


def _xlsx(sheet_xml: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="http://schemas.'
                   'openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet '
                   'name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.'
                   'openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" '
                   'Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                   + sheet_xml + "</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_cells_shared_inline_and_skipped():
    xml = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
           '<row r="2"><c r="A2"><v>2013</v></c><c r="C2" t="inlineStr"><is><t>Été</t></is></c>'
           '<c r="D2" t="s"><v>1</v></c></row>')
    rows = sheet_rows(_xlsx(xml, ["Banner", "Jansen"]))
    assert rows == [["Banner"], ["2013", None, "Été", "Jansen"]]


def test_workbooks_from_a_folder_and_from_a_column(spark, scratch_dir):
    rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>' for r in (1, 2, 4, 5))
    content = _xlsx(rows + '<row r="6"></row>', [])
    os.makedirs(f"{scratch_dir}/books")
    for name in ("a.xlsx", "b.xlsx", "ignored.txt"):
        with open(f"{scratch_dir}/books/{name}", "wb") as file:
            file.write(content)
    got = read_workbooks(spark, f"{scratch_dir}/books", ["x", "y"], skip_rows=1)
    assert sorted((r.source_file[-6:], r.x, r.y) for r in got.collect()) == [
        (name, x, None) for name in ("a.xlsx", "b.xlsx") for x in ("4", "5")]
    files = spark.createDataFrame([("one", content), ("none", None), ("empty", b"")], "path string, content binary")
    assert sorted(map(tuple, decode_workbooks(files, ["x"], skip_rows=1).collect())) == [("4", "one"), ("5", "one")]


def test_delimited_latin1_with_repeated_header(spark, scratch_dir):
    from lectern.sources.csv import read_delimited
    path = f"{scratch_dir}/extract.csv"
    # made-up extract lines for the test
    text = "Naam;Hostkey;Hostkey;Grootte\r\n Café B1 x ;201400001;NA;10\r\nP B2 y;;#SPLUS1; 20 \r\n"
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    df = read_delimited(spark, path, names=["name", "hostkey", "hostkey_1", "size"])
    rows = [tuple(r) for r in df.orderBy("name").collect()]
    assert rows == [("Café B1 x", 201400001, None, 10), ("P B2 y", None, "#SPLUS1", 20)]


def _interrupted(table: BatchTable, rows) -> None:
    """What an append leaves behind that stopped before its record was written."""
    rows.write.parquet(f"{table.path}/0123interrupted")


def test_unfinished_appends_are_not_read(spark, scratch_dir):
    source = _source(spark)
    table = BatchTable(spark, f"{scratch_dir}/t", source.schema)
    assert table.read().count() == 0 and table.labels() == set()
    table.append(source.where("row_id < 100"), ["a"])
    _interrupted(table, source.where("row_id BETWEEN 100 AND 200"))
    assert table.read().count() == 100
    table.append(source.where("row_id >= 100"), ["b", "c"])
    assert sorted(r.row_id for r in table.read().collect()) == [*range(300)] and table.labels() == {"a", "b", "c"}
    table.append(source.where("row_id = 5"), snapshot=True)
    table.append(source.where("row_id = 6"), ["d"])
    assert sorted(r.row_id for r in table.read().collect()) == [5, 6] and table.labels() == {"a", "b", "c", "d"}


def test_interrupted_load_is_repeated_whole(spark, scratch_dir):
    source = _source(spark)
    cut = F.lit("2014-05-10").cast("timestamp_ntz")
    load_new_rows(spark, source.where(F.col("loaded_at") < cut), f"{scratch_dir}/t")
    # Only the newest of the next rows had arrived when the load stopped.
    _interrupted(BatchTable(spark, f"{scratch_dir}/t", source.schema), source.where("loaded_at > '2014-11-01'"))
    assert sorted(r.row_id for r in load_new_rows(spark, source, f"{scratch_dir}/t").collect()) == [*range(300)]


def test_compacted_log_gives_the_same_hours(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "activities").repartition(12)
    lines.write.parquet(f"{scratch_dir}/landing")
    want = sorted(map(tuple, run_contact_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/s", 1).collect()))
    log = update_log(spark, f"{scratch_dir}/s")
    assert len(log.records()) > COMPACT_AFTER and len(log.since_snapshot()) <= COMPACT_AFTER
    _interrupted(log, log.read())  # a compaction that stopped
    compact(log, after=0)
    assert len(log.since_snapshot()) == 1
    assert sorted(map(tuple, current_contact_hours(spark, f"{scratch_dir}/s").collect())) == want
