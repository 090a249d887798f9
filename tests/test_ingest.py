"""Reply parsing, routing, rejects, quarantine and idempotent ingest."""

from __future__ import annotations
from skywave.operators import quality
from skywave.sources.captures import scan_capture_lines
from tests.fixtures import captures_df


def test_lines_split_at_lf_and_drop_cr_and_final_empty_piece(spark):
    rows = scan_capture_lines(captures_df(spark)).where("capture_id = 1").orderBy("seq").collect()
    lines = [r.line for r in rows]
    assert lines[0] == "Alt 10.5" and lines[1] == "Range  1532.5 km"
    assert lines[-1] == "Unknown line" and len(lines) == 9
    dx = scan_capture_lines(captures_df(spark)).where("capture_id = 2").collect()
    assert len(dx) == 5  # no final LF: the last line still counts


def test_quarantine_reasons(spark):
    got = {r.capture_id: r.reason for r in quality.quarantine_captures(captures_df(spark)).collect()}
    assert got == {5: "no_subject", 6: "unknown_kind", 7: "null_body"}
