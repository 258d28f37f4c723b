"""End-to-end tests for the CLI commands."""

import shlex

import pytest

from tallyhouse import schemas
from tallyhouse.cli import COMMANDS, main
from tallyhouse.sources.tables import Table
from tests.support.rows import (
    delivery,
    make_daily_transactions,
    transaction,
    values,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its output. ``@`` expands to the test data directory."""
    purchases = [
        *make_daily_transactions(range(10, 50), category="food"),
        transaction("2023-01-03", 7, category="fun"),
    ]
    tables = {
        "ledger": purchases,
        "raw_transactions": [delivery("a"), delivery("b", currency="JPY")],
        "evaluation_reports": [
            {"file_path": f"ml_evaluation_2025030{day}_000000.json"} for day in (1, 9)
        ],
    }
    for name, rows in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", schemas.TABLES[name], rows)

    def run_command(command: str, exit_code: int = 0) -> str:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
            == exit_code
        )
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_sync_runs_selected_steps_and_defaults_to_all(run):
    path_args = "--warehouse @ledger.parquet --store @store"
    assert "No table at" in run(f"sync {path_args} --validate", exit_code=1)
    assert "false" in run(f"status {path_args}")
    assert run(f"sync {path_args} --sync") == ""
    assert "2023-02" in run(f"sync {path_args}")
    assert "false" not in run(f"status {path_args}")


def test_validate_lists_failed_rules_and_sets_exit_code(run):
    assert "Validation succeeded" in run(
        "validate --warehouse @ledger.parquet --output @checks"
    )
    stderr = run(
        "validate --feed @raw_transactions.parquet --output @checks", exit_code=1
    )
    assert "raw: currency_known failed for 1 of 1" in stderr


def test_commands_apply_filter_options_and_save_results(spark, run, tmp_path):
    filter_args = (
        "--first-date 2023-01-03 --last-date 2023-01-31 --category food --max-amount 12"
    )
    run(f"overview --transactions @ledger.parquet {filter_args} --save-to @panels")
    panels_df = Table(spark, str(tmp_path / "panels")).read()
    assert values(
        panels_df.filter("panel = 'total'"), "transaction_count", "total_amount"
    ) == [(2, 23)]

    assert "Total spending: $23.00" in run(
        f"report --transactions @ledger.parquet {filter_args}"
    )
    run(f"export --transactions @ledger.parquet {filter_args} --output @export")
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 2


@pytest.mark.parametrize("option", ["--first-date yesterday", "--min-amount lots"])
def test_invalid_option_value_exits_with_usage_error(run, option):
    with pytest.raises(SystemExit, match="2"):
        run(f"overview --transactions @ledger.parquet {option}")


def test_sql_queries_tables_and_views_and_reports_errors(run):
    assert "|41 |" in run("sql --data-dir @ --text 'SELECT count(*) n FROM ledger'")
    assert "|40 |" in run(
        "sql --transactions @ledger.parquet --text 'SELECT count(*) n FROM daily_spending'"
    )
    assert "nothing" in run(
        "sql --data-dir @ --text 'SELECT nothing FROM ledger'", exit_code=1
    )
    assert "DIVIDE_BY_ZERO" in run(
        "sql --data-dir @ --text 'SELECT amount / 0 FROM ledger'", exit_code=1
    )


def test_predefined_queries_are_listed_and_run_by_name(run):
    assert "top_categories                The five largest categories" in run(
        "list-queries"
    )
    assert "|food " in run("query --name top_categories --data-dir @")
    assert "no query 'other'" in run("query --name other --data-dir @", exit_code=1)


def test_query_accepts_filter_as_of_and_whole_book_options(spark, run, tmp_path):
    scope_args = "--category food --max-amount 41 --as-of 2023-02-01 --whole-book"
    run(f"query --name period_comparison --data-dir @ {scope_args} --save-to @compared")
    comparison_df = Table(spark, str(tmp_path / "compared")).read()
    assert values(
        comparison_df,
        "account_id",
        "category",
        "current_amount",
        "previous_transactions",
    ) == [("all", "food", 40, 30)]
    assert "|remaining" in run(
        "insights --transactions @ledger.parquet --today 2023-02-01 --budget 50"
    )


def test_trained_model_is_available_to_other_commands(run):
    run("train-seasonal --transactions @ledger.parquet --models @models")
    assert "2023-02-12" in run("forecast --models @models --name seasonal --horizon 2")
    assert "train_rmse" in run("list-runs --models @models")
    score_command = (
        "score --transactions @ledger.parquet --models @models --name seasonal"
    )
    assert "not a detector" in run(score_command, exit_code=1)


def test_fixed_order_arima_models_are_saved_and_used_for_forecasts(run):
    run(
        "train-arima --transactions @ledger.parquet --models @models --ar-terms 2 --differences 0 --ma-terms 0"
    )
    assert "|2  |0  |0  |" in run(
        "forecast --models @models --name account_arima --horizon 1"
    )


def test_daily_models_fails_on_missing_input(run):
    command = (
        "daily-models --transactions @nowhere --models @models --run-time 2025-03-20"
    )
    assert "No table at" in run(command, exit_code=1)


def test_imported_reports_expire(spark, run, tmp_path):
    run(
        "import-table --kind evaluation_reports --source @evaluation_reports.parquet --output @reports"
    )
    run("expire-reports --reports @reports --run-date 2025-03-10 --keep-days 3")
    retained_paths = values(Table(spark, str(tmp_path / "reports")).read(), "file_path")
    assert retained_paths == ["ml_evaluation_20250309_000000.json"]


def test_upsert_rejects_plain_files_as_warehouse_but_accepts_them_as_seed(
    spark, run, tmp_path
):
    upsert_command = "upsert-warehouse --feed @raw_transactions.parquet"
    assert "plain files" in run(
        f"{upsert_command} --warehouse @ledger.parquet", exit_code=1
    )
    run(f"{upsert_command} --warehouse @warehouse --seed @ledger.parquet")
    assert Table(spark, str(tmp_path / "warehouse")).read().count() == 43
