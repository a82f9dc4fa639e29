"""The CSV import job builds its report without rescanning the output table."""

import pytest

from tasteloom.jobs.ingest import import_export
from tasteloom.sources.tables import read_table
from tests.helpers import assert_rows_equal, capture_stages

HEADER = "id,a.b,word,blank"
# Synthetic data covering empty fields, non-finite numbers, a duplicate and malformed lines.
VALID_LINES = [
    '1,NaN,"",',
    "3, 2.5,\N{CRESCENT MOON} ,",
    "3, 2.5,\N{CRESCENT MOON} ,",
    ",-Infinity,x,",
]
MALFORMED_LINES = ['4,"cut', "", "5,6"]


def run_import(spark, base_dir, lines, table_name="table", **options):
    (base_dir / "any.csv").write_text(
        "\n".join([HEADER, *lines]) + "\n", encoding="utf-8"
    )
    paths = (str(base_dir / name) for name in ("any.csv", table_name, "quarantine"))
    return import_export(spark, *paths, **options)


def test_scans_input_only_for_quote_check_schema_inference_and_write(spark, tmp_path):
    lines = [f"{i},0.5,x," for i in range(1000)]
    stages = capture_stages(
        spark, lambda: run_import(spark, tmp_path, lines, line_breaks=True).collect()
    )
    assert sum(stage.inputRecords() >= len(lines) for stage in stages) == 3


@pytest.mark.parametrize("line_breaks, table", [(False, "table"), (True, "table.csv")])
def test_header_only_file_is_reported_as_empty(spark, tmp_path, line_breaks, table):
    report_df = run_import(spark, tmp_path, [], table, line_breaks=line_breaks)
    assert_rows_equal(
        report_df, [(name, "string", 0, 0, 0, None, None) for name in HEADER.split(",")]
    )
