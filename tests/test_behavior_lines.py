"""Loading the clickstream from text lines; the lines are made up for the test."""

import pytest

from shopstream.plans import clickstream

GOOD = {"1,2,3,pv,0": "pv", " 4 ,5,6, Buy ,1,more": "Buy", "7,8,9,,2": ""}
BAD = ["", "1,2,3,pv", "1,2,,pv,0", "x,2,3,pv,0", "1,2,3000000000,pv,0", "1,2,3,pv,1.5", "1,2,3,a,b,0",
       "1,2,3,pv,9223372036854775807"]


def test_lines_parse_or_are_kept(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("\n".join([*GOOD, *BAD]) + "\n")
    found = clickstream.ingest_behavior_lines(spark, str(tmp_path / "lines.txt"), str(tmp_path / "out")).collect()
    assert sorted(r.rejected for r in found if r.rejected is not None) == sorted(BAD)
    assert all(r.user_id is None and r.behavior is None and r.ts is None for r in found if r.rejected is not None)
    assert sorted(r.behavior for r in found if r.rejected is None) == sorted(GOOD.values())
    with pytest.raises(Exception, match="malformed line"):
        clickstream.ingest_behavior_lines(spark, str(tmp_path / "lines.txt"), str(tmp_path / "strict"), fail_fast=True)
