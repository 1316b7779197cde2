"""Tests for the command-line interface. All input lines are synthetic."""

from datetime import date

import pytest

from shoptide import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_parser_converts_option_types():
    command = (
        "backfill-hot-items --source a --output b --days 2024-03-04 2024-03-05 --top 7"
    )
    options = cli.build_parser().parse_args(command.split())
    assert options.days == [date(2024, 3, 4), date(2024, 3, 5)]
    assert (options.top, options.slide) == (7, 300)


def test_streams_text_file_and_shows_alerts(tmp_path, output, few_tasks, capsys):
    log_path = tmp_path / "logins.csv"
    log_path.write_text("41,192.0.2.1,fail,100\n41,192.0.2.1,fail,104\n")
    cli.main(
        f"login-fail-pairs --source text:{log_path} --output {output} --gap 5 --echo".split()
    )
    assert "Batch 0 of alerts" in capsys.readouterr().out
    cli.main(["show", "--output", output, "--table", "alerts"])
    assert "|41|100|104|" in capsys.readouterr().out.replace(" ", "")


def test_strict_ingest_exits_on_malformed_line(tmp_path, output):
    log_path = tmp_path / "receipts.csv"
    log_path.write_text("a1,card,5\na2,card,soon\n")
    command = f"ingest --feed receipt_lines --source text:{log_path} --output {output} --strict"
    with pytest.raises(SystemExit, match="bad_time in the line with seq 2"):
        cli.main(command.split())
