"""The rule in force at an event's time: an as-of join against a rule table.

A control table holds rules that each take over from `valid_from` on; only
one rule is live at a time, and it applies to every key.  Every hour that has
events gets the rules that can be in force in it: those that start in it and
the last one before.  Events find their hour by an ordinary join, so the only
step without a key sees one row per hour, however many events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_HOUR, floor_to


def rules_in_force(events: DataFrame, rules: DataFrame, time_col: str) -> DataFrame:
    """Attach the columns of the rule in force at each event's `time_col`.

    Events before the first rule (or with a null time) are dropped.  A rule
    applies from its `valid_from` on, that moment included; ties go to the
    larger `rule_id`.  Columns that events have too keep the event's value.
    """
    added = [c for c in rules.columns if c not in events.columns]
    started = rules.select(floor_to("valid_from", MS_PER_HOUR).alias("_hour"),
                           F.struct("valid_from", "rule_id", F.struct(*added).alias("columns")).alias("_rule"))
    timed = events.where(F.col(time_col).isNotNull()).withColumn("_hour", floor_to(time_col, MS_PER_HOUR))
    hours = (timed.select("_hour").distinct().unionByName(started, allowMissingColumns=True)
             .groupBy("_hour").agg(F.collect_list("_rule").alias("_rules"), F.max("_rule").alias("_last")))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    choices = hours.select("_hour", F.array_append("_rules", F.max("_last").over(before)).alias("_rules"))
    rule = F.array_max(F.filter("_rules", lambda rule: rule["valid_from"] <= F.col(time_col)))
    return (timed.join(choices, "_hour").withColumn("_rule", rule).where(F.col("_rule").isNotNull())
            .select(*events.columns, *[F.col("_rule.columns")[c].alias(c) for c in added]))
