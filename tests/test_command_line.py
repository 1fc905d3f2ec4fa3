"""End-to-end tests for the batch commands on synthetic history. The streaming tests cover ``collect``."""

import pytest

from tests.made_up import to_history_rows, assign_sequence_numbers, table, make_minute
from tests.support import assert_matches_sql
from wickmill.__main__ import main
from wickmill.plans import audits_sql
from wickmill.plans.catalogue import PLANS
from wickmill.sources.landing import write_history_files


def test_backfill_repair_and_resume_from_csv(spark, tmp_path, capsys):
    def run_command(command, minutes, *extra_args):
        history_df = table(
            spark,
            "history_rows",
            to_history_rows(
                assign_sequence_numbers(
                    [[make_minute("AUSDT", minute) for minute in minutes]]
                )
            ),
        )
        write_history_files(history_df, str(tmp_path / command), "csv")
        path_args = [
            "--history",
            str(tmp_path / command),
            "--destination",
            f"{tmp_path}/bars",
        ]
        main([command, *path_args, "--format", "csv", *extra_args])
        return capsys.readouterr().out

    assert run_command("backfill", [0, 15, 20]) == "appended 2 bars\n"
    assert (
        run_command("resume", range(40), "--market", "spot", "--assets", "A")
        == "appended 3 bars\n"
    )
    assert run_command("repair", range(40)) == "appended 2 bars\n"


def test_query_writes_full_result(spark, recorded, folder):
    main(["query", "audit_bar_gaps", recorded, "--output", folder.path])
    assert (
        assert_matches_sql(
            spark.read.parquet(folder.path), recorded, audits_sql.AUDIT_BAR_GAPS
        )
        > 0
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and plan.__doc__.splitlines()[0] in help_text
        for name, plan in PLANS.items()
    )


@pytest.mark.usefixtures("spark")
def test_invalid_settings_exit_with_error_message(folder):
    path_args = [
        "--destination",
        folder.path,
        "--history",
        "nowhere",
        "--live-inbox",
        "nowhere",
    ]
    with pytest.raises(SystemExit, match="invalid settings: bad_market"):
        main(["collect", "--market", "margin", "--assets", "A", *path_args])
