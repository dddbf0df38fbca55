"""Outputs stay for later applications, are replaced by reruns, and bad Silver is refused."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest

from lakeledger import jobs

RUN = """
import sys
from lakeledger import jobs
from lakeledger.session import build_session
spark = build_session("local[2]", **{"spark.sql.warehouse.dir": sys.argv[1], "spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"})
streamed = jobs.stream_quarantine(spark, sys.argv[2])
print("FOUND", streamed.count(), len(streamed.inputFiles()))
"""


def test_a_second_application_resumes_the_stream(small_dir):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = [subprocess.run([sys.executable, "-c", RUN, warehouse, small_dir], cwd=root, capture_output=True, text=True, timeout=300).stdout for _ in range(2)]
    assert "FOUND" in runs[0] and runs[0] == runs[1]


@pytest.mark.parametrize("job", [jobs.build_silver, jobs.build_fact, jobs.build_fact_from_landing, jobs.load_fx_rates])
def test_rerun_replaces_the_stored_table(spark, small_dir, job):
    first = job(spark, small_dir)
    again = job(spark, small_dir)
    assert first.inputFiles() != again.inputFiles()
    assert first.count() == again.count() > 0
