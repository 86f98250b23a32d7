"""The command line lists its jobs and rejects unknown ones without starting Spark."""

import json
import os
import subprocess
import sys

import pytest

from ratewise import __main__ as cli
from ratewise.sources.store import STORE_SCHEMA, write_store

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    return subprocess.run(
        [sys.executable, "-m", "ratewise", *args], cwd=ROOT, capture_output=True, text=True, timeout=120
    )


def test_usage_without_a_job():
    out = run()
    assert out.returncode == 2
    for job in ("train", "publish", "ingest", "refresh", "lookup", "recent"):
        assert job in out.stdout


def test_unknown_job_is_rejected():
    assert run("nonsense").returncode == 2


def test_train_requires_its_paths():
    out = run("train")
    assert out.returncode == 2 and "--data" in out.stderr


def test_lookup_and_recent_print_json(spark, tmp_path, monkeypatch, capsys):
    """The commands run in the test's own session."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    write_store(spark.createDataFrame([("é u", ["p2", "p1"]), ("none", [])], STORE_SCHEMA), str(tmp_path / "store"))
    cli.main(["lookup", "--recommendations-path", str(tmp_path / "store"), "--user-id", "é u"])
    assert json.loads(capsys.readouterr().out) == {"user_id": "é u", "recommendations": ["p2", "p1"]}
    with pytest.raises(SystemExit, match="no recommendations"):
        cli.main(["lookup", "--recommendations-path", str(tmp_path / "store"), "--user-id", "É u"])
    (tmp_path / "log").mkdir()
    (tmp_path / "log/part-0.json").write_text('{"user_id":"a","score":5}\n{"user_id":"b"}\n')
    cli.main(["recent", "--log-path", str(tmp_path / "log"), "--limit", "1"])
    assert json.loads(capsys.readouterr().out) == {"user_id": "a", "score": 5}
