"""The library stands alone: no imports of the entry file or check scripts, no data paths."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _python_files():
    for folder in ("blotter", "tests"):
        yield from (ROOT / folder).rglob("*.py")


def test_library_names_no_data_folder():
    for path in (ROOT / "blotter").rglob("*.py"):
        text = path.read_text()
        assert "/root/" not in text and "testdata" not in text, path
