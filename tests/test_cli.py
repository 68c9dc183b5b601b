from datetime import date

import pytest

from newsloom import cli
from newsloom.sources.tables import read_table


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    command = "collect-corpus --responses r --settings s --output o --as-of 2025-11-20 --countries A B --days-back 30"
    options = cli.build_parser().parse_args(command.split())
    assert (options.as_of, options.countries, options.days_back) == (
        date(2025, 11, 20),
        ["A", "B"],
        30,
    )
    assert (options.topics, options.feed_limit) == (None, 10)


def test_jobs_can_be_chained_via_csv(spark, tiny, tmp_path):
    csv_path = f"{tmp_path}/articles.csv"
    assert (
        cli.main(
            [
                "convert-articles",
                "--articles",
                tiny.path("world_articles"),
                "--target",
                csv_path,
            ]
        )
        == 0
    )
    options = ["--output", str(tmp_path), "--date-col", "published", "--repair"]
    assert cli.main(["infer-years", "--articles", "gone.csv", csv_path, *options]) == 0
    dated_df = read_table(spark, f"{tmp_path}/dated.parquet")
    assert dated_df.count() == tiny.table("world_articles").count()
    assert dated_df.filter(
        "year_method = 'existing' AND year NOT BETWEEN 2010 AND 2030"
    ).isEmpty()


def test_unknown_query_prints_error_and_returns_nonzero_exit_code(tiny, capsys):
    assert cli.main(["query", "--name", "weather", "--data", tiny.folder]) == 1
    assert "Unknown query 'weather'" in capsys.readouterr().err
