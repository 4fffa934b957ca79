import re
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from tests.samples import messages, collect_sorted
from tillhouse import cli
from tillhouse.sources.lakehouse import TableNotFoundError
from tillhouse.sources.topics import FolderTopic

REPO_ROOT = Path(__file__).parent.parent


def parse(command_line: str):
    return cli.build_parser().parse_args(command_line.split())


def test_keyword_arguments_become_typed_options():
    args = parse("sales_by_store --warehouse w --start 2024-03-01 --stores 1 2")
    assert (args.start, args.end, args.stores) == (date(2024, 3, 1), None, [1, 2])
    assert parse("forecast_store_sales --warehouse w --backtest").backtest is True
    assert parse("forecast_store_sales --warehouse w").backtest is False


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job in cli.all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert "--warehouse" in capsys.readouterr().out


def test_docs_list_all_jobs():
    documented_jobs = re.findall(
        r"^\| `(\w+)`", (REPO_ROOT / "docs/jobs.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_jobs) == sorted(cli.all_jobs())


def test_iceberg_options_become_session_settings():
    options = "--warehouse w --format iceberg --catalog-option type=hive --conf a=b=c"
    settings = cli.session_settings(parse(f"init_lakehouse_tables {options}"))
    assert settings["spark.sql.catalog.lakehouse.type"] == "hive"
    assert settings["a"] == "b=c"


def test_kafka_topic_names_can_be_overridden(spark, tmp_path):
    command_line = f"ingest_pos_stream --warehouse {tmp_path} --kafka host:9092 --topic pos_messages=sales"
    topic = cli.build_workspace(spark, parse(command_line)).topic("pos_messages")
    assert (topic.servers, topic.name) == ("host:9092", "sales")


def run_process(*args: str) -> subprocess.CompletedProcess:
    command = [
        sys.executable,
        "-m",
        "tillhouse",
        *args,
        "--conf",
        "spark.ui.enabled=false",
    ]
    return subprocess.run(
        command, cwd=REPO_ROOT, capture_output=True, text=True, timeout=300
    )


def test_tables_persist_across_processes(spark, tmp_path):
    sale = {"store_id": 7, "total_amount": 2.5, "timestamp": "2024-03-01T10:00:00"}
    FolderTopic(f"{tmp_path}/topics/till_messages").publish(
        messages(spark, [sale, sale])
    )
    assert (
        run_process("nightly_topic_to_report", "--warehouse", str(tmp_path)).returncode
        == 0
    )

    query = (
        "SELECT double(total_sales) FROM marts.daily_till_sales WHERE sale_date = :day"
    )
    options = (
        f"--warehouse {tmp_path} --param day=2024-03-01 --output {tmp_path}/answer"
    )
    cli.main(["adhoc_sql", "--text", query, *options.split()])
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/answer")) == [(5.0,)]


def test_failed_job_returns_nonzero_exit_code(tmp_path):
    process = run_process("build_daily_sales_mart", "--extract", str(tmp_path))
    assert process.returncode == 1 and "PATH_NOT_FOUND" in process.stderr


@pytest.mark.parametrize(
    "job", ["build_daily_sales_mart", "sales_by_store", "compact_table"]
)
def test_missing_warehouse_raises_and_is_not_created(spark, tmp_path, job):
    with pytest.raises(TableNotFoundError):
        cli.main([job, "--warehouse", str(tmp_path / "mistyped")])
    assert list(tmp_path.iterdir()) == []
