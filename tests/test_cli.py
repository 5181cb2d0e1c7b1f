"""Test the CLI commands end to end."""

from __future__ import annotations

from functools import partial

import pytest

from tests import shop
from tests.support import make_df, write_text
from tillhouse.cli import main
from tillhouse.queries import inputs
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.jdbc import Database


@pytest.fixture
def command(spark, capsys):
    def run(name, *args, status=0, **options):
        flags = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        assert main([name, *flags, *args]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_pipeline_from_csv_to_reports_and_dump(command, tmp_path):
    files = vars(shop.write_inputs(tmp_path))
    warehouse = tmp_path / "warehouse"
    summary = command("run", **files, warehouse=warehouse, output=tmp_path / "reports")
    assert "|store_quarterly_sales|6|5472.96|" in summary
    summary = command(
        "report", warehouse=warehouse, output=tmp_path / "reports", year=2021
    )
    assert "|store_quarter_revenue|1|60.00|" in summary
    assert "|2|15|8|7|1|16|5472.96|" in command("log", warehouse=warehouse)
    assert command("check", warehouse=warehouse) == ""
    assert "|unknown_product|99|1|2|" in command("rejects", warehouse=warehouse)
    command("rejects", warehouse=warehouse, rows=1, output=tmp_path / "all")
    assert "|7|" in command(
        "sql", "SELECT count(*) FROM reject_rates", warehouse=tmp_path / "all"
    )
    view_total_sql = "SELECT sum(total_sales) FROM store_quarterly_sales"
    assert "|5472.96|" in command("sql", view_total_sql, warehouse=warehouse)

    dump_output = command("dump", warehouse=warehouse, output=tmp_path / "dump")
    assert "|fact_sales|8|1|8|5472.96|" in dump_output


def test_jdbc_export_detects_missing_rows_and_full_reload_restores_them(
    spark, command, tmp_path
):
    database = Database(spark, "jdbc:derby:memory:cli;create=true")
    config_path = write_text(tmp_path / "db.ini", f"[jdbc]\nurl = {database.url}\n")
    export = partial(
        command, "jdbc", warehouse=tmp_path / "warehouse", settings=config_path
    )
    command(
        "load", **vars(shop.write_inputs(tmp_path)), warehouse=tmp_path / "warehouse"
    )
    assert "8of8rowsoffact_sales" in export()
    database.replace_table("fact_sales", make_df(spark, [], FACT_SALES))
    assert "0of8rowsoffact_sales" in export(status=1)
    export("--afresh")
    assert str(database.read("fact_sales").agg({"sale": "sum"}).first()[0]) == "5472.96"
    assert "|fact_sales|8|8|" in command(
        "takeover", settings=config_path, warehouse=tmp_path / "back"
    )


def test_retry_refresh_compact_and_replace(command, tmp_path):
    files = vars(shop.write_inputs(tmp_path))
    warehouse = tmp_path / "warehouse"
    count_sql = "SELECT count(*) FROM fact_sales"
    command("load", **files, warehouse=warehouse)
    products = write_text(
        tmp_path / "new.csv", shop.PRODUCTS + "99,New,1$,10,Acme,1,North\n"
    )
    retry_output = command(
        "retry", products=products, customers=files["customers"], warehouse=warehouse
    )
    assert "|accepted|1|" in retry_output
    command("refresh", warehouse=warehouse)
    # The pre-compaction directories must be retained until the aggregates are refreshed again.
    assert "/fact_sales/" not in command("compact", warehouse=warehouse)
    command("refresh", warehouse=warehouse)
    assert command("compact", warehouse=warehouse).count("/fact_sales/") == 2
    command("create", warehouse=warehouse)
    assert "|9|" in command("sql", count_sql, warehouse=warehouse)
    command("create", "--replace", warehouse=warehouse)
    assert "|0|" in command("sql", count_sql, warehouse=warehouse)


def test_stream_loads_deliveries_with_markers(command, tmp_path):
    files = vars(shop.write_inputs(tmp_path)) | {
        "transactions": tmp_path / "deliveries"
    }
    for batch_no, text in enumerate([shop.FIRST_BATCH, shop.SECOND_BATCH], start=1):
        write_text(tmp_path / "deliveries" / f"batch_no={batch_no}" / "sales.csv", text)
    dirs = {
        name: tmp_path / name for name in ("warehouse", "progress", "announcements")
    }
    for batch_no, expected_total in (("1", "5472.96"), ("2", "5492.96")):
        command("announce", batch_no, announcements=dirs["announcements"])
        command("stream", "--drain", **files, **dirs)
        output = command(
            "sql", "SELECT sum(sale) FROM fact_sales", warehouse=dirs["warehouse"]
        )
        assert expected_total in output


def test_stream_syncs_loads_to_database(spark, command, tmp_path):
    files = vars(shop.write_inputs(tmp_path))
    url = "jdbc:derby:memory:followed;create=true"
    dirs = {name: tmp_path / name for name in ("warehouse", "progress")}
    config_path = write_text(tmp_path / "db.ini", f"[jdbc]\nurl = {url}\n")
    command("stream", "--drain", **files, **dirs)
    write_text(tmp_path / "transactions" / "second.csv", shop.SECOND_BATCH)
    command("stream", "--drain", **files, **dirs, settings=config_path)
    orders = Database(spark, url).read("fact_sales").select("order_id").collect()
    assert sorted(order_id for (order_id,) in orders) == [*range(1, 9), 15]


def test_query_runs_analyses_on_persisted_warehouse(command, tmp_path):
    warehouse = tmp_path / "warehouse"
    results_dir = tmp_path / "results"
    command("load", **vars(shop.write_inputs(tmp_path)), warehouse=warehouse)
    for name in ("product_abc_classes", "weekly_store_sales", "product_abc_classes"):
        command("query", name, data=warehouse, output=results_dir)
        assert "|5472.96|" in command(
            "sql", f"SELECT sum(revenue) FROM {name}", warehouse=results_dir
        )


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "cohort_retention: How many customers" in capsys.readouterr().out


def test_streaming_aggregates_stay_in_sync_across_loads_and_compaction(
    command, tmp_path
):
    files = vars(shop.write_inputs(tmp_path))
    totals_dir = tmp_path / "totals"
    shared_dirs = {name: tmp_path / name for name in ("warehouse", "new_facts")}

    def refresh_totals():
        command(
            "stream", "--drain", **files, **shared_dirs, progress=tmp_path / "loaded"
        )
        live_options = {"output": totals_dir, "progress": tmp_path / "summed"}
        command(
            "live", "store_quarterly_sales", "--drain", **shared_dirs, **live_options
        )
        totals_sql = "SELECT sum(orders), sum(total_sales) FROM store_quarterly_sales"
        return command("sql", totals_sql, warehouse=totals_dir)

    assert "|8|5472.96|" in refresh_totals()
    new_date_csv = write_text(
        tmp_path / "backfill.csv", "16,2019-01-05 10:00:00,1,1,100,77\n"
    )
    command(
        "load",
        **files | {"transactions": new_date_csv},
        warehouse=shared_dirs["warehouse"],
    )
    command("compact", warehouse=shared_dirs["warehouse"])
    assert "|9|5492.96|" in refresh_totals()


def test_check_reports_missing_dim_time_rows_until_repaired(
    spark, command, odd_data, tmp_path
):
    files = shop.write_inputs(tmp_path)
    warehouse = inputs.warehouse_copy(spark, odd_data).root
    assert "dim_time" in command("check", warehouse=warehouse, status=1)
    command(
        "repair",
        products=files.products,
        customers=files.customers,
        warehouse=warehouse,
    )
    assert "dim_time" not in command("check", warehouse=warehouse, status=1)
