"""Every library module imports on its own, in a fresh interpreter that sees only the
package (no entry module and no check scripts)."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import tempfile

import cumulus

CODE = """
import importlib, pkgutil, sys
import cumulus
names = [m.name for m in pkgutil.walk_packages(cumulus.__path__, "cumulus.")]
for name in names:
    importlib.import_module(name)
assert "__spark_entry__" not in sys.modules and not any(m.startswith("_checks") for m in sys.modules)
print(len(names))
"""


def test_library_imports_alone():
    folder = tempfile.mkdtemp(prefix="cumulus-import-")
    shutil.copytree(os.path.dirname(cumulus.__file__), os.path.join(folder, "cumulus"))
    out = subprocess.run([sys.executable, "-c", CODE], cwd=folder, capture_output=True, text=True,
                         env={**os.environ, "PYTHONPATH": folder}, timeout=300)
    assert out.returncode == 0, out.stderr
    assert int(out.stdout.strip().splitlines()[-1]) > 20
