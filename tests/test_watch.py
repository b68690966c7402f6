"""Tests for detecting changes to export files."""

import os

import pytest

from roomsweep.sources.watch import FilesChanged, FileWatcher

FILE_MUTATIONS = {
    "longer": lambda file: file.write_text("a,b\n1,2\n3,4\n"),
    "emptied": lambda file: file.write_text(""),
    "equally long and older": lambda file: os.utime(file, (1e9, 1e9)),
    "renamed": lambda file: file.rename(file.with_name("b.csv")),
    "removed": lambda file: file.unlink(),
    "joined by another": lambda file: file.with_name("b.csv").write_text("a,b\n"),
}


@pytest.fixture
def file(tmp_path):
    file = tmp_path / "site_id=1" / "a.csv"
    file.parent.mkdir()
    file.write_text("a,b\n1,2\n")
    return file


@pytest.mark.parametrize("change", FILE_MUTATIONS)
def test_detects_change_when_directory_is_listed_twice(spark, tmp_path, file, change):
    watcher = FileWatcher(spark, [str(tmp_path)] * 2)
    watcher.confirm_unchanged()
    FILE_MUTATIONS[change](file)
    with pytest.raises(FilesChanged, match="Run the job again"):
        watcher.confirm_unchanged()


def test_ignores_hidden_and_empty_files(spark, tmp_path, file):
    watcher = FileWatcher(spark, [str(tmp_path)])
    for name, text in {
        "_SUCCESS": "done",
        ".a.csv.lock": "open",
        "empty.csv": "",
    }.items():
        file.with_name(name).write_text(text)
    watcher.confirm_unchanged()
