"""Tests for running the corpus jobs from the command line and on executors without the package installed."""

import pickle
import runpy
import subprocess
import sys
from types import SimpleNamespace

from pairwell.llm.batches import broadcast
from pairwell.llm.token_counts import PieceAutomaton
from pairwell.sources.sinks import read_result


def test_cli_writes_result_under_job_name(spark, small_data_dir, output, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        ["pairwell.llm", "count_word_pieces", small_data_dir, output, "--show", "0"],
    )
    runpy.run_module("pairwell.llm", run_name="__main__")
    assert (
        read_result(spark, output, "count_word_pieces").where("n_tokens > 0").count()
        == 200
    )


def test_broadcast_object_unpickles_without_package_installed(tmp_path):
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    script = "import pickle, sys; sys.modules['pairwell'] = None; print(pickle.load(sys.stdin.buffer).count('aa'))"
    payload = broadcast(fake_spark, PieceAutomaton.of([" a", "a"]))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=payload, cwd=tmp_path
        )
        == b"2\n"
    )
