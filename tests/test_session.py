"""The work folder of a session that sets none."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from riskpanel.session import local_session, materialize, work_dir
spark = local_session(cores=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert materialize(spark.range(5)).count() == 5
assert work_dir(spark) == work_dir(spark)
"""


def test_stages_can_be_written_without_a_checkpoint_setting(tmp_path):
    settings = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_SUBMIT"))}
    settings |= {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path), "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=settings, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
