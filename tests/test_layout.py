"""The library and its tests stand alone."""

from __future__ import annotations

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent
IMPORT = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)


def test_library_and_tests_do_not_import_the_entry_points():
    for folder in ("meteolake", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            assert not IMPORT.search(path.read_text(encoding="utf-8")), path


def test_library_names_no_data_folder():
    for path in (ROOT / "meteolake").rglob("*.py"):
        assert "/root/testdata" not in path.read_text(encoding="utf-8"), path
