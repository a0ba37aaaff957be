"""The jobs as separate processes: exit status 0 on success, 1 on failure."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=REPO, SPARK_LOCAL_IP="127.0.0.1")
    return subprocess.run(
        [sys.executable, "-m", "lexicount.plans.jobs", *args],
        env=env, capture_output=True, text=True, timeout=300,
    )


def test_exit_status_of_jobs():
    base = tempfile.mkdtemp(prefix="lexicount-cli-")
    source = os.path.join(base, "in")
    os.makedirs(source)
    with open(os.path.join(source, "a.txt"), "w") as handle:
        handle.write("one two three\n")
    out = os.path.join(base, "out")
    assert _run("length-class", source, out).returncode == 0
    with open([os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-")][0]) as handle:
        assert handle.read() == "Medium Words\t1\nShort Words\t2\n"
    assert _run("length-class", source, out).returncode == 1
    assert _run("length-class", os.path.join(base, "missing"), os.path.join(base, "o2")).returncode == 1
    assert _run("no-such-job", source, os.path.join(base, "o3")).returncode == 1


def test_running_count_from_the_command_line():
    base = tempfile.mkdtemp(prefix="lexicount-cli-")
    source = os.path.join(base, "in")
    os.makedirs(source)
    with open(os.path.join(source, "a.txt"), "w") as handle:
        handle.write("one two two\n")
    env = dict(os.environ, PYTHONPATH=REPO, SPARK_LOCAL_IP="127.0.0.1")
    command = [sys.executable, "-m", "lexicount.streaming.jobs", "word-count", source,
               os.path.join(base, "sink"), os.path.join(base, "checkpoint")]
    assert subprocess.run(command, env=env, capture_output=True, timeout=300).returncode == 0
    with open(os.path.join(source, "b.txt"), "w") as handle:
        handle.write("two\n")
    assert subprocess.run(command, env=env, capture_output=True, timeout=300).returncode == 0
    table = pq.read_table(os.path.join(base, "sink")).to_pandas()
    latest = table.sort_values("batch_id").groupby("word")["cnt"].last().to_dict()
    assert latest == {"one": 1, "two": 3}
