"""Reading drop files that the tests write."""

from __future__ import annotations
from cuadra.sources.notes import scan_notes

MANIFEST = "file_name string, fmt string, header array<string>"


def test_notes_of_all_levels_are_found(spark, tmp_path):
    for name in ["_index.md", "a/b/c/_x y.md", "a/b/z.txt", "a/private/no.md", ".obsidian/no.md", "a/é&1.md"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    got = scan_notes(spark, str(tmp_path)).collect()
    assert {r.path for r in got} == {r.text for r in got} == {"_index.md", "a/b/c/_x y.md", "a/é&1.md"}
