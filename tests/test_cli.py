import re
from pathlib import Path

import pytest

from tests.support import make_records, values
from tillwatch.cli import main
from tillwatch.jobs import all_jobs, summary
from tillwatch.sources.stored import Warehouse


def test_every_job_is_listed_and_described(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    for name in all_jobs():
        main(["describe", name])
    describe_output = capsys.readouterr().out
    assert "--set highs=[110, 12500, 12600, 52500]" in describe_output
    assert "--set files_per_batch=null" in describe_output


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    expected_rows = [
        f"| `{name}` | {summary(job)} |" for name, job in all_jobs().items()
    ]
    assert [row for row in expected_rows if row not in readme] == []


def test_job_runs_with_parameters_and_stores_result(spark, given, out_dir, capsys):
    data_dir = given(
        order_detail=make_records("sales_order_id unit_price", (1, 5), (1, 15))
    )
    parameters = ["--set", "low=0", "--set", "highs=[10, 20]"]
    main(["run", "price_band_sweep", "--data", data_dir, "--out", out_dir, *parameters])
    assert "band_high" in capsys.readouterr().out
    get_table = Warehouse(spark, out_dir).table
    assert values(get_table("price_band_sweep_result").read(), "line_count") == [
        (1,),
        (2,),
    ]
    assert get_table("band_listings").exists()


def test_sql_statements_run_sequentially(spark, given, capsys):
    data_dir = given(sale_ledger=make_records("total", (2,)))
    create_view_sql = "create or replace temporary view thirds as select money_divide(total, 3) as third"
    main(
        [
            "sql",
            "--data",
            data_dir,
            f"{create_view_sql} from sale_ledger",
            "select * from thirds",
        ]
    )
    assert "0.6666" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["sql", "--data", data_dir, "select * from nowhere"])
    assert "`nowhere` cannot be found" in capsys.readouterr().err


def test_stored_tables_can_be_listed_compacted_and_dropped(spark, out_dir, capsys):
    warehouse = Warehouse(spark, out_dir)
    warehouse.table("blank").create("id bigint")
    for _ in range(3):
        warehouse.table("grown").append(spark.range(5))
    main(["tables", "--out", out_dir])
    listed_tables = re.findall(
        r"^\|(\w+) *\|(\d+)", capsys.readouterr().out, flags=re.MULTILINE
    )
    assert listed_tables == [("blank", "0"), ("grown", "15")]

    main(["compact", "grown", "--out", out_dir])
    assert capsys.readouterr().out.count("No longer in use") == 3
    compacted_table = warehouse.table("grown")
    assert (len(compacted_table.folders()), compacted_table.read().count()) == (1, 15)

    main(["drop", "grown", "--out", out_dir])
    assert list(warehouse.tables()) == ["blank"]
    with pytest.raises(SystemExit):
        main(["drop", "grown", "--out", out_dir])
    assert "there is no table" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job"], "there is no job"),
        (["top_sales", "--set", "size=3"], "unexpected keyword argument 'size'"),
        (
            ["stream_daily_sales", "--set", "evry=1"],
            "unexpected keyword argument 'evry'",
        ),
        (["top_sales", "--set", "count"], "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", "--data", "anywhere", *arguments])
    assert message in capsys.readouterr().err
