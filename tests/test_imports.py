"""The library imports on its own: without a Spark session and without the entry-point helpers."""

import subprocess
import sys

MODULES = [
    "meteoflow.entrypoints", "meteoflow.plans.load", "meteoflow.plans.live", "meteoflow.streaming.jobs",
    "meteoflow.sources.http", "meteoflow.operators.reports", "meteoflow.operators.quality", "meteoflow.sql",
]


def test_library_imports_without_a_session():
    code = (
        "import sys; sys.modules['_checks'] = None; sys.modules['__spark_entry__'] = None\n"
        + "".join(f"import {m}\n" for m in MODULES)
        + "from pyspark import SparkContext; assert SparkContext._active_spark_context is None\n"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
