"""Tests for the path-based entry points and the CLI. All identifiers are synthetic."""

import logging
from datetime import date

import pytest

from idweave import (
    MEMBER_KEY,
    KeyedTable,
    RunStopped,
    read_profiles,
    run_link_files,
    run_link_table,
    run_resumably,
)
from idweave.cli import main
from tests.brute_force import digest, path, shuffled
from tests.support import link, make_links_df, rows

LINES = 'account;ada;phone;1;vip;{"k":"v"};20240101;web;feed\naccount;ada;email;"a;b"\n\nphone;;account;bo;late\n'
PROFILE = (
    digest("phone::1"),
    (("account", ("ada",)), ("email", ("a;b",)), ("phone", ("1",))),
)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "links.txt").write_text(LINES, encoding="utf-8")
    return input_dir


def test_run_link_files_writes_profiles_and_overwrites_on_rerun(
    spark, inbox, tmp_path, capsys, caplog
):
    valid_dates = {date.today().strftime("%Y%m%d")}
    with caplog.at_level(logging.INFO, "idweave"):
        ((*profile, run_date),) = rows(
            run_link_files(spark, inbox, tmp_path / "out", preview=True)
        )
    assert tuple(profile) == PROFILE and run_date in valid_dates | {
        date.today().strftime("%Y%m%d")
    }
    assert rows(spark.read.parquet(str(tmp_path / "out/quarantine"))) == {
        (
            "phone",
            None,
            "account",
            "bo",
            "late",
            None,
            None,
            None,
            None,
            "missing_value",
        )
    }
    stdout = capsys.readouterr().out
    assert all(column in stdout for column in ("extra_json", "left_id", "id_map"))
    assert "contraction off; preparation took" in caplog.text

    (inbox / "links.txt").write_text("a;1;a;2\n")
    rerun_df = run_link_files(spark, inbox, tmp_path / "out", run_date="20240102")
    assert rows(rerun_df) == {(digest("a::1"), (("a", ("1", "2")),), "20240102")}


@pytest.mark.parametrize(
    "settings", [{"run_date": "2024011"}, {"run_date": "../x"}, {"file_format": "xml"}]
)
def test_invalid_settings_fail_before_writing_output(spark, inbox, tmp_path, settings):
    with pytest.raises(ValueError):
        run_link_files(spark, inbox, tmp_path / "out", **settings)
    assert not (tmp_path / "out").exists()


def test_snapshot_overwrites_only_its_date_partition(spark, tmp_path):
    for run_date, value in [
        ("20240101", "first"),
        ("20240102", "second"),
        ("20240102", "again"),
    ]:
        run_link_table(
            make_links_df(spark, [link(f"a={value}", f"a={value}")]), tmp_path, run_date
        )
    assert rows(read_profiles(spark, tmp_path / "profiles").drop("id_map")) == {
        (digest("a::first"), "20240101"),
        (digest("a::again"), "20240102"),
    }


def test_resumed_run_does_not_repeat_completed_steps(small_tasks, tmp_path):
    links_path = str(tmp_path / "links")
    completed_steps = []
    members_df = None
    make_links_df(
        small_tasks, [link(f"n={a}", f"n={b}") for a, b in shuffled(path(0, 150))]
    ).write.parquet(links_path)

    def record_and_stop(step):
        completed_steps.append(step)
        return True

    while members_df is None:
        try:
            members_df = run_resumably(
                small_tasks, links_path, tmp_path / "out", should_stop=record_and_stop
            )
        except RunStopped:
            assert not (tmp_path / "out/members").exists()
    assert completed_steps[:3] == ["groups", "pass-1", "pass-2"] and len(
        set(completed_steps)
    ) == len(completed_steps)
    assert rows(members_df.select("id_value", "identity_id")) == {
        (str(n), digest("n::0")) for n in range(151)
    }


def test_checkpoints_are_ignored_when_input_changes(spark, tmp_path):
    links_path = str(tmp_path / "links")
    make_links_df(spark, [link("a=1", "a=2")]).write.parquet(links_path)
    with pytest.raises(RunStopped):
        run_resumably(
            spark, links_path, tmp_path / "out", should_stop=lambda step: True
        )
    make_links_df(spark, [link("a=2", "a=3")]).write.mode("append").parquet(links_path)
    assert rows(
        run_resumably(spark, links_path, tmp_path / "out")
        .select("identity_id")
        .distinct()
    ) == {(digest("a::1"),)}


def test_resolve_command(spark, inbox, tmp_path):
    main(
        [
            "resolve",
            str(inbox),
            str(tmp_path),
            "--contraction",
            "--format",
            "json",
            "--run-date",
            "20240701",
        ]
    )
    assert rows(read_profiles(spark, tmp_path / "profiles", "json")) == {
        (*PROFILE, "20240701")
    }


def test_daily_and_members_commands(spark, tmp_path):
    links_path = str(tmp_path / "links")
    output_dir = tmp_path / "out"
    make_links_df(
        spark, [link("a=1", "a=2"), link("a=2", "a=1"), link("a=2", "a=3")]
    ).write.parquet(links_path)
    main(["daily", links_path, str(output_dir), "--run-date", "20240105"])
    assert rows(read_profiles(spark, output_dir / "profiles")) == {
        (digest("a::3"), (("a", ("1", "2", "3")),), "20240105")
    }
    main(["members", links_path, str(output_dir), "--threshold", "20"])
    members_df = spark.read.parquet(str(output_dir / "members")).select(
        "id_value", "identity_id"
    )
    assert rows(members_df) == {
        ("1", digest("a::1")),
        ("2", digest("a::1")),
        ("3", digest("a::3")),
    }


def test_job_command_accepts_settings_as_options(spark, make_folder, tmp_path):
    link_args = [
        ("a=1", "a=2", "2023-01-01"),
        ("a=3", "a=4", "2023-01-01"),
        ("a=2", "a=3", "2023-01-02"),
    ]
    input_dir = make_folder(id_links=[link(*args) for args in link_args])
    main(
        [
            "job",
            "identity_churn",
            input_dir,
            "--days",
            "2023-01-02",
            "2023-01-03",
            "--output",
            str(tmp_path),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == {
        (date(2023, 1, 2), 2, 2, 0, 0, 0, 0),
        (date(2023, 1, 3), 1, 0, 1, 0, 0, 2),
    }


def test_update_command_ingests_each_file_once(spark, inbox, tmp_path):
    main(["update", str(inbox), str(tmp_path)])
    (inbox / "more.txt").write_text("phone;1;device;d\n")
    main(["update", str(inbox), str(tmp_path)])
    members_df = KeyedTable(spark, tmp_path / "members", MEMBER_KEY).read()
    assert rows(members_df.select("id_value", "weight", "identity_id")) == {
        (value, weight, digest("email::a;b"))
        for value, weight in {"ada": 20, "1": 20, "a;b": 10, "d": 10}.items()
    }
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("links", "quarantine")
    ] == [3, 1]


def test_sql_job_and_list_commands(spark, inbox, data_dir, tmp_path, capsys):
    main(["sql", str(inbox), "SELECT identity_id FROM members WHERE is_representative"])
    assert digest("phone::1") in capsys.readouterr().out
    main(["job", "quarantine_bad_links", data_dir, "--output", str(tmp_path / "out")])
    assert {subdir.name for subdir in (tmp_path / "out").iterdir()} == {
        "accepted",
        "quarantine",
        "result",
    }
    main(["list"])
    assert "quarantine_bad_links" in capsys.readouterr().out
