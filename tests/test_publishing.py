"""Test round trips through CSV and an embedded, in-process database."""

import codecs
import csv
import io
from datetime import date

from tests.support import assert_same_rows, create_df, collect_tuples
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import export
from tillroll.plans.export import export_reports
from tillroll.plans.reload import StarReload
from tillroll.plans.views import REPORTS, REPORTS_BY_VIEW, Basis
from tillroll.session import session_settings
from tillroll.sources.database import (
    Database,
    get_configured_database,
    create_embedded_database,
)
from tillroll.sources.report_csv import read_report, write_report
from tillroll.sources.tables import read_star

TODAY = date(2025, 6, 18)


def read_exported_files(folder):
    headers, records = set(), []
    for file in sorted(folder.glob("*.csv")):
        assert file.read_bytes().startswith(codecs.BOM_UTF8)
        header, *rows = csv.reader(
            io.StringIO(file.read_bytes().decode("utf-8-sig"), newline="")
        )
        headers.add(",".join(header))
        records += rows
    return headers, records


def test_export_basis_counts_orders_only_for_exported_products(spark, small_dir):
    star = read_star(spark, small_dir)
    full_basis = Basis.of(star)
    export_basis = Basis.for_export(star)
    assert (
        export_basis.by_product.dropna(subset="nb_orders").count()
        == 50
        < full_basis.by_product.count()
    )
    for report in (
        REPORTS_BY_VIEW["v_top_products"],
        REPORTS_BY_VIEW["v_kpis_summary"],
    ):
        assert collect_tuples(report.for_export(export_basis, TODAY)) == collect_tuples(
            report.for_export(full_basis, TODAY)
        )


def test_export_rerun_overwrites_every_report_with_sorted_rows(
    spark, spread, small_dir, awkward_dir, tmp_path
):
    export_reports(read_star(spread, small_dir), str(tmp_path), TODAY)
    assert [
        len(read_exported_files(tmp_path / name)[1])
        for name in ("ca_daily", "top_products")
    ] == [365, 50]
    customer_codes = [
        record[0] for record in read_exported_files(tmp_path / "rfm_current")[1]
    ]
    assert (
        customer_codes == sorted(customer_codes)
        and len(list(tmp_path.glob("rfm_current/*.csv"))) > 1
    )
    unrelated_files = [tmp_path / "notes.txt", tmp_path / "ca_daily" / "notes.txt"]
    for file in unrelated_files:
        file.write_text("mine")
    paths_before = set(tmp_path.rglob("*"))

    star = read_star(spark, awkward_dir)
    export_reports(star, str(tmp_path), TODAY)
    assert set(tmp_path.rglob("*")) == paths_before and all(
        file.read_text() == "mine" for file in unrelated_files
    )
    assert {path.name for path in tmp_path.iterdir() if path.is_dir()} == {
        report.export for report in REPORTS
    }
    manifest = {
        row[0]: row[1:] for row in collect_tuples(export.manifest(spark, str(tmp_path)))
    }
    basis = Basis.of(star)
    for report in REPORTS:
        expected_df = report.in_order(report.build(basis, TODAY), report.export_rows)
        rows, header = expected_df.collect(), ",".join(expected_df.columns)
        assert read_exported_files(tmp_path / report.export) == (
            {header},
            [["" if value is None else str(value) for value in row] for row in rows],
        )
        assert manifest[report.export] == (
            len(rows),
            header,
            sum(row[report.control] or 0 for row in rows),
        )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        " padded ",
        'say "when", twice',
        "back\\slash",
        "Crème ▲",
        "two\nlines",
        "carriage\r\nreturn",
        "#hash",
    ]
    report_df = create_df(
        spark, "text string, n string", [(text, "1") for text in texts]
    )
    write_report(report_df, str(tmp_path / "report"))
    result_df = read_report(spark, str(tmp_path / "report"))
    assert result_df.columns == report_df.columns
    assert_same_rows(result_df, report_df)


def test_replace_rewrites_table_when_task_retry_duplicates_rows(spark, monkeypatch):
    database = create_embedded_database(spark)
    copies_per_write = [1, 2]

    def write_with_duplicates(self, table, df, mode, original_write=Database._write):
        original_write(
            self, table, df if copies_per_write.pop() == 1 else df.union(df), mode
        )

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    database.replace("numbers", spark.range(5))
    assert database.read_table(spark, "numbers").count() == 5


def test_jdbc_settings_come_from_session_and_repr_hides_password(spark):
    assert get_configured_database(spark) is None
    # The URL and password are dummy test values.
    settings = {
        "spark.tillroll.jdbc.url": "jdbc:postgresql://db.example/shop",
        "spark.tillroll.jdbc.password": "made-up",
    }
    with session_settings(spark, settings):
        database = get_configured_database(spark)
    assert (database.url, database.options) == (
        "jdbc:postgresql://db.example/shop",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
