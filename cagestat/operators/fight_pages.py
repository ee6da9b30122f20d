"""Typed statistics from extracted fight-page cells.

One typing rule serves both grains (round and whole fight): ``---`` is 0,
``X of Y`` is a landed/attempted pair, ``m:ss`` is seconds, ``42%`` is 42.0,
anything else an integer; a value that fits none of these is NULL and the
raw text is kept.  ``--`` (no control time) stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAIR = r"^(\d+) of (\d+)$"
_CLOCK = r"^(\d+):(\d\d)$"
_PCT = r"^(\d+(\.\d+)?)%$"
_INT = r"^-?\d+$"

#: Header labels of the totals and breakdown tables and their column names.
LABELS = {
    "KD": "kd", "Sig. str.": "sig_str", "Sig. str. %": "sig_str_pct", "Total str.": "total_str",
    "Td": "td", "Td %": "td_pct", "Sub. att": "sub_att", "Rev.": "rev", "Ctrl": "ctrl",
    "Head": "head", "Body": "body", "Leg": "leg", "Distance": "dist", "Clinch": "clinch",
    "Ground": "ground",
}
PAIR_LABELS = ["sig_str", "total_str", "td", "head", "body", "leg", "dist", "clinch", "ground"]
COUNT_LABELS = ["kd", "sub_att", "rev"]
PCT_LABELS = ["sig_str_pct", "td_pct"]


def typed_value(text: Column) -> dict[str, Column]:
    t = F.trim(text)
    kind = (F.when(t == "---", F.lit("dash")).when(t.rlike(_PAIR), F.lit("pair"))
            .when(t.rlike(_CLOCK), F.lit("clock")).when(t.rlike(_PCT), F.lit("percent"))
            .when(t.rlike(_INT), F.lit("integer")).otherwise(F.lit("invalid")))
    # Each value looks only for its own pattern: asking for the kind would try them all again.
    landed, attempted = (F.when(t == "---", F.lit(0)).when(t.rlike(_PAIR), F.regexp_extract(t, _PAIR, part).try_cast("int"))
                         for part in (1, 2))
    number = (F.when(t == "---", F.lit(0.0))
              .when(t.rlike(_CLOCK), (F.regexp_extract(t, _CLOCK, 1).try_cast("int") * 60
                                      + F.regexp_extract(t, _CLOCK, 2).try_cast("int")).cast("double"))
              .when(t.rlike(_PCT), F.regexp_extract(t, _PCT, 1).try_cast("double"))
              .when(t.rlike(_INT), t.try_cast("int").cast("double")))
    return {"kind": kind, "landed": landed, "attempted": attempted, "number": number}


def type_round_stats(cells: DataFrame) -> DataFrame:
    """Every per-round cell with its typed value."""
    r = cells.where(F.col("round").isNotNull() & (F.col("col") > 0))
    v = typed_value(F.col("text"))
    return r.select(F.regexp_extract("url", r"fight-details/([A-Za-z0-9]+)", 1).alias("fight_id"),
                    "corner", "fighter_url", "round", "table_kind", "label",
                    F.col("text").alias("raw"), v["kind"].alias("kind"), v["landed"].alias("landed"),
                    v["attempted"].alias("attempted"), v["number"].alias("number"))


def _wide(typed: DataFrame, keys: list[str], default_zero: bool) -> DataFrame:
    """One row per key with a column per label (pairs as _land/_att).

    Where both tables of a fight give a number, that of the totals table counts.
    """
    def value(label: str, column: str) -> Column:
        of_kind = [F.max(F.when((F.col("name") == label) & (F.col("table_kind") == kind), F.col(column)))
                   for kind in ("totals", "breakdown")]
        return F.coalesce(*of_kind) if label in ("sig_str", "sig_str_pct") else F.max(F.when(F.col("name") == label, F.col(column)))

    name = F.coalesce(F.element_at(F.create_map(*[x for k, v in LABELS.items()
                                                  for x in (F.lit(k), F.lit(v))]), F.col("label")),
                      F.lit(None))
    t = typed.withColumn("name", name).where(F.col("name").isNotNull())
    aggs = []
    for lab in PAIR_LABELS:
        for part, col in (("land", "landed"), ("att", "attempted")):
            c = value(lab, col)
            aggs.append((F.coalesce(c, F.lit(0)) if default_zero else c).alias(f"{lab}_{part}"))
    for lab in COUNT_LABELS:
        c = F.max(F.when(F.col("name") == lab, F.col("number"))).cast("int")
        aggs.append((F.coalesce(c, F.lit(0)) if default_zero else c).alias(lab))
    for lab in PCT_LABELS:
        c = value(lab, "number")
        aggs.append((F.coalesce(c, F.lit(0.0)) if default_zero else c).alias(lab))
    aggs.append(F.max(F.when(F.col("name") == "ctrl", F.col("number"))).cast("int").alias("ctrl_s"))
    return t.groupBy(*keys).agg(*aggs)


def type_fight_totals(cells: DataFrame) -> DataFrame:
    """One typed row per fight corner from the whole-fight tables (absent counts default to 0)."""
    overall = cells.where(F.col("round").isNull() & (F.col("col") > 0))
    v = typed_value(F.col("text"))
    typed = overall.select(F.regexp_extract("url", r"fight-details/([A-Za-z0-9]+)", 1).alias("fight_id"),
                           "corner", "fighter_url", "table_kind", "label", v["landed"].alias("landed"),
                           v["attempted"].alias("attempted"), v["number"].alias("number"))
    return _wide(typed, ["fight_id", "corner", "fighter_url"], default_zero=True)


def merge_round_breakdown(cells: DataFrame) -> DataFrame:
    """Per round and corner, round totals and the target/position breakdown side by side.

    Either side may be missing; the merge is one grouped pivot (a full outer
    join of the two tables without a join).
    """
    t = type_round_stats(cells)
    flags = t.groupBy("fight_id", "round", "corner").agg(
        F.max((F.col("table_kind") == "totals").cast("int")).cast("boolean").alias("has_totals"),
        F.max((F.col("table_kind") == "breakdown").cast("int")).cast("boolean").alias("has_breakdown"))
    wide = _wide(t.select("fight_id", "round", "corner", "fighter_url", "table_kind", "label", "landed", "attempted",
                          "number"), ["fight_id", "round", "corner", "fighter_url"], default_zero=False)
    return wide.join(flags, ["fight_id", "round", "corner"])
