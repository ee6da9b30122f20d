"""Broadcast bout status texts: phase, method, round and clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pre-bout phases, compared without regard to case.
PHASES = ["PRE-FIGHT", "WALKOUTS", "INTROS"]

#: Methods that can follow ``Final`` in a final status.
FINAL_METHODS = ["KO/TKO", "S Dec", "U Dec", "Sub", "No Contest"]

_METHODS = "|".join(FINAL_METHODS)
FINAL_PATTERN = rf"^Final({_METHODS}) ?R(\d+), (\d+):(\d\d)$"
LIVE_PATTERN = r"^R(\d+), (\d+):(\d\d)$"
END_PATTERN = r"^END R(\d+)$"

#: Scheduled length of a round in seconds.
ROUND_SECONDS = 300


def parse_status(status: Column) -> dict[str, Column]:
    """Columns ``status, phase, method, round, clock_s, elapsed_s`` of a raw status."""
    s = F.trim(status)
    upper = F.upper(s)
    final = s.rlike(FINAL_PATTERN)
    live = s.rlike(LIVE_PATTERN)
    end = s.rlike(END_PATTERN)

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i).try_cast("int")

    rnd = (F.when(final, grp(FINAL_PATTERN, 2)).when(live, grp(LIVE_PATTERN, 1))
           .when(end, grp(END_PATTERN, 1)))
    minutes = F.when(final, grp(FINAL_PATTERN, 3)).when(live, grp(LIVE_PATTERN, 2))
    seconds = F.when(final, grp(FINAL_PATTERN, 4)).when(live, grp(LIVE_PATTERN, 3))
    clock = minutes * 60 + seconds
    return {
        "status": s,
        "phase": F.when(upper.isin(PHASES), upper),
        "method": F.when(final, F.regexp_extract(s, FINAL_PATTERN, 1)),
        "round": rnd,
        "clock_s": clock,
        "elapsed_s": (rnd - 1) * ROUND_SECONDS + clock,
    }
