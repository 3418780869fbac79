"""Python workers can import the package whatever folder the job is started from."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from snoutline.session import local_session
from snoutline.operators.images import pad_images
spark = local_session(cores=2, shuffle_partitions=2)
df = spark.createDataFrame([("a", 1, 2, bytes(6), None)], "canonical_name string, height int, width int, data binary, error string")
print("sides", [r["side"] for r in pad_images(df).collect()])
"""


def test_workers_import_the_package_from_another_folder():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    folder = tempfile.mkdtemp(prefix="elsewhere-")
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=folder, env=env, capture_output=True, text=True, timeout=300
    )
    assert "sides [2]" in result.stdout, result.stderr[-2000:]
