from __future__ import annotations

import re
from pathlib import Path

from foliolake import cli
from tests.support import data_dir

ROOT = Path(__file__).resolve().parent.parent


def test_readme_lists_every_command():
    assert set(cli.JOBS) <= set(re.findall(r"`(\w+)", (ROOT / "README.md").read_text()))


def test_readme_examples_run(spark, tmp_path, capsys):
    examples = "\n".join(
        re.findall(r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL)
    )
    script = examples.replace("/data/inputs", data_dir("sf0.001")).replace(
        "/data/lake", str(tmp_path)
    )
    exec(script.replace("spark = get_session()", ""), {"spark": spark})
    stdout = capsys.readouterr().out
    assert all(
        column in stdout
        for column in ("completion_rate_pct", "total_commitment_usd", "chunk_id")
    )
