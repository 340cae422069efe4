"""End-to-end CLI tests, from initializing a store to querying the star schema."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.rows import to_arrow_table, frame, sale, write_file
from tillhouse.cli import main
from tillhouse.sources.dataset import SCHEMAS
from tillhouse.sources.layers import DIM_PRODUCT


def test_load_backfill_compact_roll_back_and_query(spark, tmp_path, capsys):
    source = tmp_path / "source.parquet"

    def run(command, *args):
        main([command, str(tmp_path / "store"), *map(str, args), "--prefix", "cli_"])
        return capsys.readouterr().out

    def query_fact_ids():
        return run(
            "sql",
            "SELECT sort_array(collect_list(txn_id)) FROM cli_gold.fact_transaction",
        )

    write_file(
        source, to_arrow_table(sale(day, txn_date=f"2025-01-0{day}") for day in (1, 2))
    )
    run("init", "--watermark", "2025-01-01")
    run("load", source, "--quarantine")
    with pytest.raises(SystemExit, match="cannot move back"):
        run("init", "--watermark", "2025-01-01")
    assert "[2]" in query_fact_ids()
    assert run("marts").count("1 batches added") == 5
    assert "1 rows landed" in run("backfill", source)
    run("load", source)
    run("compact")
    assert "[1, 2]" in query_fact_ids()
    assert run("marts").count("1 batches added") == 5
    assert run("marts").count("0 batches added") == 5
    assert "[1, 2]" in run(
        "sql", "SELECT sort_array(collect_list(txn_id)) FROM current_fact"
    )
    run("rollback", 1)
    assert "[2]" in query_fact_ids()
    assert run("history", "--table", "fact_transaction").count("fact_transaction") == 1
    with pytest.raises(SystemExit, match="Not a valid query"):
        run("sql", "DROP TABLE cli_gold.dim_customer")
    assert "0 dates and 0 more times" in run("standardize")
    assert "/customer_versions/load=" in run("erase", source, "2025-06-01")
    tables = (
        "standard_sales",
        "current_customer",
        "customer_versions",
        "cli_gold.dim_customer",
    )
    addresses = run(
        "sql", " UNION ".join(f"SELECT address FROM {table}" for table in tables)
    )
    assert "[erased]" in addresses and "Test Row" not in addresses


def test_stream_looks_up_products_in_lakehouse(spark, store, tmp_path, capsys):
    store.commit(store.write(DIM_PRODUCT, frame(spark, [sale(category="Known")]), [1]))
    write_file(
        tmp_path / "inbox/a",
        to_arrow_table([sale(inserted_at=0)], SCHEMAS["source_txn"]),
    )
    command = [
        "stream",
        str(tmp_path / "live"),
        "hourly-revenue",
        str(tmp_path / "inbox"),
    ]
    with pytest.raises(SystemExit, match="needs --lakehouse"):
        main(command)
    main([*command, "--lakehouse", store.root, "--max-bytes", "1000000"])
    main(
        [
            "sql",
            command[1],
            "SELECT category || revenue FROM hourly_revenue",
            "--prefix",
            "live_",
        ]
    )
    assert "Known10.0" in capsys.readouterr().out


def test_job_writes_output(spark, sample_dir, tmp_path):
    main(["job", "weekday_hour_sales", sample_dir, "--output", str(tmp_path / "grid")])
    assert pq.read_table(tmp_path / "grid").num_rows == 168


def test_query_does_not_create_missing_store(spark, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        main(["sql", str(tmp_path / "typo"), "SELECT 1"])
    assert not (tmp_path / "typo").exists()
