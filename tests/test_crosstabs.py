"""Cross-tabs hold exactly the ranked rows, and every pair of labels of a part."""

from __future__ import annotations

import os
from collections import defaultdict

from blotter.plans import crosstabs, jobs, rankings


def test_cells_are_the_ranked_rows(spark, data_root, tmp_path):
    typed = jobs.typed(spark, os.path.join(data_root, "sf0.001"))
    out = str(tmp_path / "crosstabs")
    cells = crosstabs.write_crosstabs(typed, out).collect()
    parts = defaultdict(dict)
    for c in cells:
        parts[c.ranking, c.part][c.row_label, c.column_label] = c.n
    assert sum(map(len, parts.values())) == len(cells)
    for found in parts.values():
        assert len(found) == len({r for r, _ in found}) * len({c for _, c in found})
    assert {p for r, p in parts if r == "top_precinct_offenses"} <= {"75", "22"}
    assert ("top_times_by_half_day", "ALL AM") in parts
    ranked = defaultdict(dict)
    for r in rankings.top_offenses(typed).collect():
        ranked[r.scope][r.ofns_desc, str(r.ky_cd)] = r.n
    for scope, rows in ranked.items():
        assert {k: n for k, n in parts["top_offenses", scope].items() if n is not None} == rows
    wide = spark.read.parquet(f"{out}/top_offenses").filter("part = 'ALL'")
    assert {r.row_label for r in wide.collect()} == {label for label, _ in ranked["ALL"]}
    (label, code), n = next(iter(ranked["ALL"].items()))
    assert [r[code] for r in wide.filter(wide.row_label == label).collect()] == [n]
