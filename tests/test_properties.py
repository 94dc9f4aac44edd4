"""Properties: numeric parsing against a plain statement of the rule on
random text, and the laws of the threshold metrics on the scored table."""

from __future__ import annotations

import math
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loanscope.functions import parse_numeric
from loanscope.plans import evaluation
from tests.conftest import data_dir

_DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def _expected(raw):
    if raw is None:
        return None
    text = raw.strip("".join(chr(i) for i in range(0x21)))
    if not _DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


texts = st.text(alphabet="0123456789.eE+- \t,%nNaIifxd", max_size=12)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=300, max_size=300))
def test_parse_numeric_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_numeric("v")).collect()]
    for raw, g in zip(values, got):
        e = _expected(raw)
        assert (g is None and e is None) or (g is not None and e is not None and math.isclose(g, e, rel_tol=1e-12)), raw


def test_metric_laws_on_scored_table(spark):
    folder = os.path.join(data_dir(), "odd")
    counts = {(r["run_id"], r["threshold"]): r for r in evaluation.threshold_confusion(spark, folder).collect()}
    metrics = evaluation.metrics_by_run(spark, folder).collect()
    by_run: dict[str, list] = {}
    for r in metrics:
        by_run.setdefault(r["run_id"], []).append(r)
        if r["half_f1"] is not None:
            assert abs(2 * r["half_f1"] - r["f1"]) < 1e-12
    for run, rows in by_run.items():
        rows.sort(key=lambda r: -r["threshold"])
        recalls = [r["recall"] for r in rows]
        assert all(a <= b + 1e-12 for a, b in zip(recalls, recalls[1:]))
        lowest = counts[(run, rows[-1]["threshold"])]
        assert lowest["tp"] == lowest["n_pos"] and lowest["fp"] == lowest["n_neg"]
        if lowest["n_pos"] > 0:
            assert rows[-1]["recall"] == 1.0
