"""Test CSV parsing and loading, using Python's CSV reader as the reference."""

import csv
from collections import Counter
from datetime import date
from unittest.mock import Mock

import duckdb
import pytest

from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_from_dir,
    collect_tuples,
)
from tillroll.plans import incremental, refresh
from tillroll.plans.load import MALFORMED_RECORDS, load_files
from tillroll.queries import loading, quality
from tillroll.queries.catalog import render_equivalent_sql
from tillroll.schemas import INPUT_TABLES, LINE_FIELDS
from tillroll.session import session_settings
from tillroll.sources.deliveries import deliver_files
from tillroll.sources.invoice_csv import (
    MISSING_VALUES,
    list_files,
    read_lines,
    parse_records,
    filter_well_formed,
    with_digests,
)
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Transaction, Warehouse


class ReferenceInvoiceFiles:
    """Reference implementation that parses invoice files in Python and cleans them into the DuckDB table `clean`."""

    def __init__(self, folder):
        self.folder = folder
        self.files = (
            create_duckdb_from_dir(folder)
            .sql("SELECT file_id, file_name, content FROM invoice_files ORDER BY 1")
            .fetchall()
        )
        self.records, self.malformed = [], []
        for file_id, _, content in self.files:
            lines = (
                line.removesuffix("\r")
                for line in content.decode("latin-1").split("\n")
            )
            header, *records = csv.reader(line for line in lines if line)
            column_names = [
                name.strip().lower().replace(" ", "").replace("_", "")
                for name in header
            ]
            for record_no, record in enumerate(records, 1):
                row = {
                    name: value
                    for name, value in zip(column_names, record)
                    if value not in MISSING_VALUES
                }
                if len(record) > len(header):
                    self.malformed.append((file_id, record_no))
                else:
                    self.records.append(
                        (
                            file_id,
                            record_no,
                            *(row.get(name.replace("_", "")) for name in LINE_FIELDS),
                        )
                    )
        raw_rows = [
            (file_id * 10**6 + record_no, *fields)
            for file_id, record_no, *fields in self.records
        ]
        self.duck = duckdb.connect()
        self.duck.register(
            "raw_invoice_lines",
            create_arrow_table(INPUT_TABLES["raw_invoice_lines"], raw_rows),
        )
        self.duck.sql(
            "CREATE TABLE clean AS SELECT *, floor(row_id / 1e6)::BIGINT AS file_id, invoice_date::DATE AS date_id "
            f"FROM ({render_equivalent_sql('clean_invoice_lines')})"
        )

    def per_file(self, agg_expr):
        return dict(
            self.duck.sql(
                f"SELECT file_id, {agg_expr} FROM clean GROUP BY ALL"
            ).fetchall()
        )


@pytest.fixture(scope="module", params=["awkward_dir", "data_dir"])
def delivered(request):
    return ReferenceInvoiceFiles(request.getfixturevalue(request.param))


def test_deliver_files_preserves_bytes(spark, delivered, tmp_path):
    deliver_files(read_table(spark, delivered.folder, "invoice_files"), str(tmp_path))
    written_files = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert written_files == {
        f"{file_id}.csv": content for file_id, _, content in delivered.files
    }


def test_ingest_parses_records_and_quarantines_those_with_extra_fields(
    spark, delivered, warehouse
):
    assert_same_rows(
        loading.ingest_invoice_csv(spark, delivered.folder, warehouse.root.uri),
        delivered.records,
    )
    assert_same_rows(
        warehouse.read(MALFORMED_RECORDS).select("file_id", "record_no"),
        delivered.malformed,
    )


def test_record_order_is_preserved_across_input_splits(spread, awkward_dir, tmp_path):
    inbox = deliver_files(
        read_table(spread, awkward_dir, "invoice_files"), str(tmp_path)
    )
    with session_settings(spread, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = filter_well_formed(
            parse_records(read_lines(spread, inbox), with_row_id=True)
        )
    assert (
        collect_tuples(
            records_df.orderBy("row_id"), "file_id", "record_no", *LINE_FIELDS
        )
        == ReferenceInvoiceFiles(awkward_dir).records
    )


def test_load_audit_accounts_for_every_record(spark, delivered):
    parsed, malformed = (
        Counter(row[0] for row in rows)
        for rows in (delivered.records, delivered.malformed)
    )
    clean, cancelled = (
        Counter(delivered.per_file(agg_expr))
        for agg_expr in ("count(*)", "count(*) FILTER (is_cancelled)")
    )
    expected = [
        (
            i,
            name,
            parsed[i] + malformed[i],
            malformed[i],
            parsed[i] - clean[i],
            clean[i],
            cancelled[i],
        )
        for i, name, _ in delivered.files
    ]
    assert_same_rows(quality.file_load_audit(spark, delivered.folder), expected)


def test_full_load_stores_and_scores_every_customer(spark, delivered):
    delivered.duck.sql("CREATE OR REPLACE VIEW fact_sales AS FROM clean")
    expected_sql = f"""
        SELECT customer_code, customer_key, customers.country, first_order_date,
               coalesce(rfm_segment, 'Unknown') AS segment, count(*) AS n_lines,
               sum(quantity * unit_price) AS net_amount
        FROM ({render_equivalent_sql("build_dim_customer")}) customers
        LEFT JOIN ({render_equivalent_sql("rfm_scores")}) USING (customer_code)
        JOIN clean ON customer_id = customer_code GROUP BY ALL
    """
    assert_matches_sql(
        loading.load_warehouse_from_csv(spark, delivered.folder),
        delivered.duck,
        expected_sql,
    )


def test_ledger_marks_duplicate_files(spark, delivered):
    counts = delivered.per_file("count(*)")
    amounts = delivered.per_file("sum(quantity * unit_price)")
    first_id_by_content, expected = {}, []
    for i, _, content in delivered.files:
        first_id = first_id_by_content.setdefault(content, i)
        expected.append(
            (i, "loaded", None, counts.get(i, 0), amounts.get(i))
            if first_id == i
            else (i, "duplicate", first_id, 0, None)
        )
    assert_same_rows(loading.append_new_files(spark, delivered.folder), expected)


def test_append_recovers_from_interruption_and_skips_processed_files(
    warehouse, tmp_path, monkeypatch
):
    def write_invoice_csv(name, quantity):
        (tmp_path / name).write_text(
            f"InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice\n1,100,{quantity},1/2/2024,1\n"
        )

    def interrupt_ledger_write(
        transaction, table, part, df, put_part=Transaction.put_part
    ):
        if table == incremental.FILE_LEDGER:
            raise KeyboardInterrupt
        put_part(transaction, table, part, df)

    write_invoice_csv("a.csv", 1)
    write_invoice_csv("b.csv", 2)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "put_part", interrupt_ledger_write)
        incremental.append_new_files(warehouse, str(tmp_path))
    assert (
        incremental.append_new_files(warehouse, str(tmp_path), files_per_batch=1) == 2
    )

    write_invoice_csv("a.csv", 99)
    version = warehouse.snapshot().version
    assert incremental.append_new_files(warehouse, str(tmp_path)) == 0
    assert warehouse.snapshot().version == version

    write_invoice_csv("b resent.csv", 2)
    assert incremental.append_new_files(warehouse, str(tmp_path)) == 1
    assert_same_rows(
        warehouse.read(incremental.INVOICE_LINES).select("quantity"), [(1,), (2,)]
    )


def test_incremental_load_assigns_same_dimension_keys_as_full_load(
    spark, warehouse, awkward_dir, tmp_path
):
    original_files_df = read_table(spark, awkward_dir, "invoice_files").filter(
        "file_id <= 101"
    )
    inbox = deliver_files(original_files_df, str(tmp_path / "inbox"))
    incremental.append_new_files(warehouse, inbox, to_star=True, files_per_batch=4)
    full_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    load_files(full_warehouse, inbox, date(2025, 1, 1))
    incremental_df, full_df = (
        target.read("fact_sales").orderBy("sale_id")
        for target in (warehouse, full_warehouse)
    )
    assert collect_tuples(
        incremental_df.drop("sale_id", "created_at")
    ) == collect_tuples(full_df.drop("sale_id", "created_at"))


def test_same_named_files_in_different_partitions_use_their_own_headers(
    spark, tmp_path
):
    for day, text in (
        ("1", "Country,Quantity\nSpain,2\n"),
        ("2", "Quantity,Country\n3,Peru\n"),
    ):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "sales.csv").write_text(text)
    records_df = parse_records(
        read_lines(spark, str(tmp_path)), with_row_id=True
    ).orderBy("row_id")
    assert collect_tuples(records_df, "record_no", "country", "quantity") == [
        (1, "Spain", "2"),
        (1, "Peru", "3"),
    ]


HEADER = "InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice\n"


def test_ledger_tracks_files_by_relative_path_and_includes_empty_files(
    warehouse, tmp_path
):
    inbox = tmp_path / "in box"
    for name, text in (
        ("day=1/sales.csv", "1,100,1"),
        ("day=2/sales.csv", "1,100,2"),
        ("a b+c/é 50%.CSV", "1,100,3"),
    ):
        (inbox / name).parent.mkdir(parents=True)
        (inbox / name).write_text(f"{HEADER}{text},1/2/2024,1\n")
        assert incremental.append_new_files(warehouse, str(inbox)) == 1
    for name in ("1.csv", "2.csv"):
        (inbox / name).touch()
    assert incremental.append_new_files(warehouse, str(inbox)) == 2
    assert sorted(
        collect_tuples(
            warehouse.read(incremental.FILE_LEDGER),
            "file_name",
            "duplicate_of",
            "net_amount",
        )
    ) == [
        ("1.csv", None, None),
        ("2.csv", "1.csv", None),
        ("a b+c/é 50%.CSV", None, 3),
        ("day=1/sales.csv", None, 1),
        ("day=2/sales.csv", None, 2),
    ]


def test_batch_reads_only_requested_files_and_packs_them_into_few_tasks(
    spark, tmp_path
):
    batch_files = [
        "[1].csv",
        "{1,2}.csv",
        "*.csv",
        "?.csv",
        "it's 5%20.csv",
        *(f"{n}.csv" for n in range(10, 310)),
    ]
    for name in [*batch_files, "1.csv", "2.csv"]:
        (tmp_path / name).write_text(f"{HEADER}1,100,1,1/2/2024,1\n")
    path_by_name = dict(
        collect_tuples(list_files(spark, str(tmp_path)), "file_name", "file_path")
    )
    lines_df = read_lines(
        spark, str(tmp_path), [path_by_name[name] for name in batch_files]
    )
    assert len(lines_df.inputFiles()) == len(batch_files)
    records_df = parse_records(lines_df)
    assert sorted(name for name, in collect_tuples(records_df, "file_name")) == sorted(
        batch_files
    )
    assert len(records_df.inputFiles()) <= 6
    assert read_lines(spark, str(tmp_path), []).isEmpty()


def test_digest_detects_byte_differences_and_is_independent_of_input_splits(
    spark, spread, tmp_path
):
    body = b"".join(b"%d,line\n" % i for i in range(300))
    contents = [
        body + end
        for end in (
            b"",
            b"\n",
            b"a\nb\nb\na\n",
            b"b\na\na\nb\n",
            b"b\na\na\nb",
            b"\xe9",
            b"\xe8",
        )
    ]
    contents += [
        b"\xef\xbb\xbf" + body,
        b"\n" + body,
        body.replace(b"\n", b"\r\n"),
        b"",
        b"\n",
    ]
    for i, content in enumerate(contents * 2):
        (tmp_path / f"{i:02d}.csv").write_bytes(content)

    def compute_digests(session):
        files_df = list_files(session, str(tmp_path))
        digests_df = with_digests(
            files_df,
            str(tmp_path),
            [path for path, in collect_tuples(files_df, "file_path")],
        )
        return collect_tuples(digests_df.orderBy("file_name"), "digest")

    with session_settings(spread, {"spark.sql.files.maxPartitionBytes": "700"}):
        split_digests = compute_digests(spread)
    assert compute_digests(spark) == split_digests == split_digests[
        : len(contents)
    ] * 2 and len(set(split_digests)) == len(contents)


def reference_refresh_log(reference):
    """Yield the expected log row for each of the two refresh runs by replaying their inserts in DuckDB."""
    conn = create_duckdb_from_dir(reference.folder)
    seen_contents = set()
    in_first_run = dict(
        conn.sql(
            "SELECT file_id, arrived_at < '2025-06-01' FROM invoice_files"
        ).fetchall()
    )
    conn.register("clean", reference.duck.sql("FROM clean").to_arrow_table())
    conn.sql(
        "CREATE TABLE sales AS FROM fact_sales; CREATE OR REPLACE VIEW fact_sales AS FROM sales"
    )
    conn.sql("ALTER TABLE sales ADD stock_code VARCHAR")
    for run_date, is_first_run in (
        (date(2025, 6, 1), True),
        (date(2025, 6, 18), False),
    ):
        files = [
            (i, content)
            for i, _, content in reference.files
            if in_first_run[i] == is_first_run
        ]
        loaded_ids = [
            i
            for i, content in files
            if content not in seen_contents and not seen_contents.add(content)
        ]
        columns = "invoice_no, date_id, stock_code, customer_id, quantity, unit_price, is_cancelled"
        lines_sql = f"SELECT {columns} FROM clean WHERE file_id IN {loaded_ids}"
        conn.sql(f"INSERT INTO sales BY NAME {lines_sql}")
        codes_sql = "SELECT customer_code FROM dim_customer UNION SELECT customer_id FROM sales WHERE stock_code NOTNULL"
        metrics_sql = f"""
            SELECT (SELECT count(*) FROM ({lines_sql})), (SELECT count(*) FROM sales),
                (SELECT count(stock_code) FROM (SELECT stock_code FROM dim_product UNION SELECT stock_code FROM sales)),
                (SELECT count(customer_code) FROM ({codes_sql})), count(*),
                count(*) FILTER (rfm_segment = 'Champions' AND customer_code IN ({codes_sql})),
                (SELECT total_revenue FROM ({render_equivalent_sql("kpi_summary")}))
            FROM ({render_equivalent_sql("rfm_scores")})
        """
        yield run_date, len(loaded_ids), len(files) - len(loaded_ids), *conn.sql(
            metrics_sql
        ).fetchall()[0]


def test_scheduled_refresh_recovers_from_interruptions_and_is_idempotent(
    spark, awkward_dir, warehouse, monkeypatch
):
    for module, step in ((incremental, "append_sales"), (refresh, "export_reports")):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(module, step, Mock(side_effect=KeyboardInterrupt))
            loading.scheduled_refresh(spark, awkward_dir, warehouse.root.uri)
    reference = ReferenceInvoiceFiles(awkward_dir)
    root = warehouse.root.uri
    assert_same_rows(
        loading.scheduled_refresh(spark, awkward_dir, root),
        reference_refresh_log(reference),
    )
    version = warehouse.snapshot().version
    for run_date in (date(2025, 6, 1), date(2025, 6, 18)):
        refresh.run_refresh(
            warehouse, f"{root}/inbox/deliveries", f"{root}/export", run_date
        )
    assert warehouse.snapshot().version == version

    ledger_df, quarantine_df = map(
        warehouse.read, (incremental.FILE_LEDGER, incremental.RECORD_QUARANTINE)
    )
    loaded_ids = {
        int(name.removesuffix(".csv"))
        for name, in collect_tuples(ledger_df.filter("status = 'loaded'"), "file_name")
    }
    n_records = sum(
        record[0] in loaded_ids for record in reference.records + reference.malformed
    )
    assert (
        quarantine_df.count()
        + sum(n_lines for n_lines, in collect_tuples(ledger_df, "n_lines"))
        == n_records
    )
    assert warehouse.snapshot().parts("rfm_scores") == ["2025-06-01", "2025-06-18"]
