"""Star schema and distinct counts that grow with their source, and records of delimited files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lectern.jobs.warehouse import REFRESHED
from lectern.operators.profile import SUMMARIES, growing_distinct_counts
from lectern.plans import warehouse as W
from lectern.sources.csv import read_records
from lectern.sources.tables import read_table
from lectern.streaming.batches import BatchTable


def _tables(spark, path):
    return {name: BatchTable(spark, f"{path}/{name}", schema) for name, schema in REFRESHED.items()}


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "superstore_lines")


def test_ids_do_not_depend_on_the_batches_of_a_load(spark, lines, scratch_dir):
    at_once = sorted(map(tuple, W.refresh_star(lines, _tables(spark, f"{scratch_dir}/a")).collect()))
    tables, first_ids = _tables(spark, f"{scratch_dir}/b"), None
    for until in ("2010-07", "2011-02", "2011-02", W.UNDATED):
        W.refresh_star(lines.where(W.month_label() <= until), tables)
        ids = {r.product_id: tuple(r)[1:] for r in tables["product"].read().collect()}
        assert sorted(ids) == [*range(1, len(ids) + 1)]
        assert first_ids is None or first_ids.items() <= ids.items()
        first_ids = ids
    assert sorted(map(tuple, tables["sales"].read().collect())) == at_once


def test_interrupted_refresh_is_completed(spark, lines, scratch_dir, monkeypatch):
    want = sorted(map(tuple, W.refresh_star(lines, _tables(spark, f"{scratch_dir}/a")).collect()))
    tables = _tables(spark, f"{scratch_dir}/b")
    with monkeypatch.context() as patched:
        patched.setattr(W, "build_fact", lambda *_: 1 / 0)  # stops after both dimensions were written
        with pytest.raises(ZeroDivisionError):
            W.refresh_star(lines.where(W.month_label() <= "2011-02"), tables)
    assert sorted(map(tuple, W.refresh_star(lines, tables).collect())) == want


def test_counts_grow_without_reading_earlier_extracts(spark, scratch_dir):
    rows = [("2013", f"n{i}", f"k{i % 50}", None) for i in range(3000)] + [("2012", f"n{i}", None, "r ") for i in range(1000)]
    rows += [("2014", f"n{i}", "K1", "r") for i in range(2000, 6000)] * 2
    lines = spark.createDataFrame(rows, "extract string, name string, hostkey string, room string")
    table = BatchTable(spark, scratch_dir, SUMMARIES)
    growing_distinct_counts(lines.where("extract < '2014'"), table)
    late = lines.where("extract = '2014'").withColumn("name", F.when(F.col("extract") == "2014", F.col("name")))
    got = growing_distinct_counts(late, table)
    assert [r.extract for r in got.orderBy("extract").collect()] == ["2012", "2013", "2014"]
    want = {"2012": (1000, 0, 1), "2013": (3000, 50, 1), "2014": (6000, 51, 2)}
    for r in growing_distinct_counts(lines, table).collect():  # loading all again changes nothing
        for estimate, exact in zip(tuple(r)[1:], want[r.extract]):
            assert abs(estimate - exact) <= max(1, exact / 20)
    assert growing_distinct_counts(lines, table).count() == 3


def test_every_record_of_delimited_files_is_accounted_for(spark, scratch_dir):
    # Made-up records: quoted separators and line breaks, backslashes, and damaged lines.
    text = ('id;key;key;note\n1;a b;;"x; ""y""\nz"\n2; A ;NA;\\\n3;short;row\n4;one;cell;too;many\n5;"";é;"NA"\n6;NAN;n;"end"')
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8", newline="") as out:
        out.write(text)
    good, malformed = read_records(spark, scratch_dir, "id int, key string, key_1 string, note string", sep=";", encoding="UTF-8")
    assert sorted(map(tuple, good.collect())) == [
        (1, "a b", None, 'x; "y"\nz'), (2, " A ", None, "\\"), (5, None, "é", None), (6, "NAN", "n", "end")]
    assert sorted(r.record.strip() for r in malformed.collect()) == ["3;short;row", "4;one;cell;too;many"]
