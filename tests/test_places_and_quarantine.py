"""The place reference through text files, and the report on rows set aside."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from visitlens import runs
from visitlens.operators.enrich import PLACE_REFERENCE_SQL
from visitlens.session import work_dir
from visitlens.sources.tables import read_lookup_csv, write_lookup_csv
from visitlens.streaming.ingest import QUARANTINE_REPORT_SQL


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_reports_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(runs.place_reference(spark, folder), PLACE_REFERENCE_SQL, folder)
    out = work_dir(spark, "quarantine-test")
    assert_same_rows(runs.quarantine_report(spark, folder, out), QUARANTINE_REPORT_SQL, folder)
    assert_same_rows(runs.quarantine_report(spark, folder, out), QUARANTINE_REPORT_SQL, folder)  # nothing counts twice


def test_names_survive_text_files(spark):
    names = ["a;b", '"quoted"', 'one " only', " blanks  ", "two\nlines", "carriage\r\nreturn", "lone\rreturn", "back\\slash", "\\", "", "#x", "\t", "N/A", "Ёлка", None]
    table = spark.createDataFrame([(n, k) for k, n in enumerate(names)], "name string, number int")
    path = write_lookup_csv(table.coalesce(2), f"{work_dir(spark, 'lookup')}/csv")
    back = read_lookup_csv(spark, path, ["n", "k"]).collect()
    assert {int(r["k"]): r["n"] for r in back} == dict(enumerate(names))
    with pytest.raises(ValueError, match="expected 3 columns"):
        read_lookup_csv(spark, path, ["a", "b", "c"])
