"""Intermediate tables do not outlive the session that made them."""

import os
import re
import subprocess
import sys

from lotwise.session import materialize

MAKE_TABLES = """
import sys
from lotwise.session import build_session, materialize, new_location
spark = build_session(master="local[1]", shuffle_partitions=1, checkpoint_dir=sys.argv[1])
materialize(spark.range(3))
spark.range(3).write.parquet(new_location(spark, "table"))
"""


def test_checkpoints_are_removed_at_the_end(tmp_path):
    (tmp_path / "shared").mkdir()
    (tmp_path / "shared" / "other").write_text("not ours")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", MAKE_TABLES, str(tmp_path / "shared")], check=True, cwd=root, timeout=300)
    left = [name for _, _, names in os.walk(tmp_path / "shared") for name in names]
    assert left == ["other"]


def test_size_estimates_do_not_multiply_over_rounds(spark, capsys):
    rows = materialize(spark.range(100))
    estimates = []
    for _ in range(5):
        rows = materialize(rows.join(rows.hint("merge"), "id"))
        rows.explain(mode="cost")
        estimates.append(re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)[0])
    assert len(set(estimates)) == 1
