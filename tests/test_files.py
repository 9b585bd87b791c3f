"""Small files on shared storage: read, replace in one step, directory checks."""

from __future__ import annotations

import os

from tessera import files


def test_text_round_trip_and_replacement(spark, tmp_path):
    folder = os.path.join(str(tmp_path), "nested", "folder")
    path = os.path.join(folder, "state.json")
    assert not files.exists(spark, path)
    assert files.read_text(spark, path) is None
    files.make_dirs(spark, folder)
    assert files.is_dir(spark, folder)
    files.write_text(spark, path, '{"version": 1, "name": "Désa Ülu"}')
    assert files.read_text(spark, path) == '{"version": 1, "name": "Désa Ülu"}'
    files.write_text(spark, path, '{"version": 2}')
    assert files.read_text(spark, path) == '{"version": 2}'
    assert files.exists(spark, path) and not files.is_dir(spark, path)
    # Only the target remains: the staging file was renamed over it.
    visible = [n for n in os.listdir(folder) if not n.startswith(".")]
    assert visible == ["state.json"]


def test_uri_paths_are_accepted(spark, tmp_path):
    path = "file:" + os.path.join(str(tmp_path), "marker.txt")
    files.write_text(spark, path, "done")
    assert files.read_text(spark, path) == "done"
    assert files.exists(spark, path)
