"""Tests for the CLI and scratch space management."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from opstally import cli
from opstally.functions import certificates, manifests
from opstally.operators import components, stack_impact, stack_order
from opstally.runtime import (
    fallback_settings,
    materialize,
    release_materialized,
    new_scratch_path,
    scratch_scope,
)
from opstally.sinks import publishing
from opstally.sources import objects, trees


def test_job_keyword_arguments_become_cli_options():
    arguments = [
        "certificate_download_responses",
        "tables",
        "--modes",
        "raw",
        "--no-bodies",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.modes, options.bodies, options.bucket) == (
        ["raw"],
        False,
        "pki-files",
    )
    assert "org_cost_report" in cli.build_parser().format_help()


def test_cli_runs_job(spark, awkward_dir, output, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["top_service_shares", awkward_dir, "--top", "2", "--save", output])
    assert spark.read.parquet(output).count() == 2
    cli.main(["service_catalog_latest", awkward_dir])
    assert "db-core" in capsys.readouterr().out


def test_task_functions_unpickle_without_package_installed():
    task_functions = [
        certificates._parse_certificate_batch,
        components._small_star,
        manifests._parse_manifest_batch,
        objects._read_files,
        publishing._move_files,
        stack_impact._search_subgraph,
        stack_order._release_stacks,
        trees._list_folder_entries,
    ]
    script = "import pickle, sys; sys.modules['opstally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_functions),
        check=True,
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert df.count() == 3 and all(checkpoint_dir in file for file in df.inputFiles())


def test_only_scratch_tables_can_be_released(spark, sample_dir):
    with scratch_scope():
        file = Path(
            materialize(spark.range(3), "numbers").inputFiles()[0].removeprefix("file:")
        )
        assert file.exists()
    assert not file.parent.exists()
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(f"{sample_dir}/config_rules.parquet"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_fallback_settings_preserve_session_config_and_are_unset_on_exit(spark):
    with fallback_settings(
        spark, {"spark.sql.shuffle.partitions": "9", "opstally.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("opstally.test") == "on"
    assert spark.conf.get("opstally.test", None) is None
