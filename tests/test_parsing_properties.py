"""Generated inputs for the parsing expressions, checked against plain-Python references."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cagestat.functions.odds import american_to_decimal
from cagestat.functions.status import parse_status


def _py_odds(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    o = float(t)
    if o > 0:
        return o / 100 + 1
    if o < 0:
        return 100 / abs(o) + 1
    return 1.0


def _py_status(text):
    s = text.strip()
    out = {"phase": s.upper() if s.upper() in ("PRE-FIGHT", "WALKOUTS", "INTROS") else None,
           "method": None, "round": None, "clock_s": None}
    m = re.fullmatch(r"Final(KO/TKO|S Dec|U Dec|Sub|No Contest) ?R(\d+), (\d+):(\d\d)", s)
    live = re.fullmatch(r"R(\d+), (\d+):(\d\d)", s)
    end = re.fullmatch(r"END R(\d+)", s)
    if m:
        out.update(method=m.group(1), round=int(m.group(2)), clock_s=int(m.group(3)) * 60 + int(m.group(4)))
    elif live:
        out.update(round=int(live.group(1)), clock_s=int(live.group(2)) * 60 + int(live.group(3)))
    elif end:
        out.update(round=int(end.group(1)))
    out["elapsed_s"] = ((out["round"] - 1) * 300 + out["clock_s"]
                        if out["round"] is not None and out["clock_s"] is not None else None)
    return out


odds_text = st.one_of(
    st.none(), st.just(""), st.just("n/a"),
    st.integers(-2000, 2000).map(lambda n: f"+{n}" if n > 0 else str(n)),
    st.integers(-2000, 2000).map(lambda n: f"  {n} "),
    st.text(alphabet="+-0123456789. ea", max_size=6))

status_text = st.one_of(
    st.sampled_from(["PRE-FIGHT", "walkouts", " Intros ", "END R2", "Final", "R", "END R"]),
    st.builds(lambda m, sp, r, mm, ss: f"Final{m}{sp}R{r}, {mm}:{ss:02d}",
              st.sampled_from(["KO/TKO", "S Dec", "U Dec", "Sub", "No Contest", "Draw"]),
              st.sampled_from(["", " ", "  "]), st.integers(1, 12), st.integers(0, 5), st.integers(0, 59)),
    st.builds(lambda r, mm, ss, pad: f"{pad}R{r}, {mm}:{ss:02d}{pad}", st.integers(1, 5),
              st.integers(0, 5), st.integers(0, 59), st.sampled_from(["", " "])),
    st.text(alphabet="RENDFinal ,:0123456789", max_size=12))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(odds_text, min_size=1, max_size=60))
def test_odds_conversion_matches_reference(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.d for r in df.select(american_to_decimal(F.col("c")).alias("d")).collect()]
    for cell, value in zip(cells, got):
        want = _py_odds(cell)
        assert (value is None and want is None) or abs(value - want) < 1e-12, (cell, value, want)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(status_text, min_size=1, max_size=60))
def test_status_parsing_matches_reference(spark, statuses):
    df = spark.createDataFrame([(s,) for s in statuses], "s string")
    p = parse_status(F.col("s"))
    rows = df.select(*[p[k].alias(k) for k in ("phase", "method", "round", "clock_s", "elapsed_s")]).collect()
    for text, row in zip(statuses, rows):
        assert row.asDict() == _py_status(text), text
