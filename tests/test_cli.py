import pytest

from visitloom import plans
from visitloom.cli import build_parser, main


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in plans.__all__:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_start_date_after_end_date_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["daily_revenue", "anywhere", "--start", "20180101"])
    assert "after its end" in capsys.readouterr().err
