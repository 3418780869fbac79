"""Tar archives that stop early or hold a damaged header give a reason instead of some of their members."""

from __future__ import annotations

import io
import tarfile

from snoutline.sources.archives import extract_archives


def _tar(mode: str) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode=mode) as archive:
        for name in ("a", "b", "c"):
            info = tarfile.TarInfo(name)
            info.size = 700
            archive.addfile(info, io.BytesIO(name.encode() * 700))
    return out.getvalue()


def test_damaged_tars_give_no_members(spark):
    whole = _tar("w:")
    # Made-up damage: cut after the first member, and a second header overwritten.
    cut, broken = whole[:1536], whole[:1536] + b"\x07" * 100 + whole[1636:]
    rows = [("whole.tar", whole), ("whole.tar.gz", _tar("w:gz")), ("cut.tar", cut), ("broken.tar", broken)]
    members, rejected = extract_archives(spark.createDataFrame(rows, "path string, content binary"))
    assert {(r.archive, r.member, r.length) for r in members.collect()} == {
        (path, name, 700) for path in ("whole.tar", "whole.tar.gz") for name in "abc"
    }
    assert {r.archive: r.reason for r in rejected.collect()} == dict.fromkeys(("cut.tar", "broken.tar"), "unreadable_archive: ReadError")
