"""The command line, run in its own process over a landing folder of workbooks."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tests.test_workbooks import good_book

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_load_workbooks_from_a_folder():
    landing, store, ck = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    os.makedirs(os.path.join(landing, "lote_000"))
    with open(os.path.join(landing, "lote_000", "a.xlsx"), "wb") as f:
        f.write(good_book())
    with open(os.path.join(landing, "notes.txt"), "w") as f:
        f.write("not a workbook")
    cmd = [
        sys.executable, "-m", "silverbook", "--master", "local[2]",
        "--conf", "spark.sql.shuffle.partitions=4", "--conf", f"spark.checkpoint.dir={ck}",
        "load-workbooks", "--folder", landing, "--store", store,
    ]
    out = subprocess.run(cmd, cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    counts = dict(line.split("\t") for line in out.stdout.strip().splitlines())
    assert counts == {"dim_uf": "27", "dim_tempo": "22", "dim_municipio": "3", "fact_pib": "5", "fact_imp": "2", "fact_valor_add": "1"}
