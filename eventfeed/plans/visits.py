"""What happens within visits, and how soon they lead to an apply.

These jobs read ``journey_records``. A visit is a device's clicks without a longer
pause than ``gap`` seconds between them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeed.functions.params import MISSING
from eventfeed.functions.times import CALENDAR_SECONDS, counting_seconds
from eventfeed.operators.events import app_events
from eventfeed.plans.feed import feed_from_messages
from eventfeed.plans.journeys import PAIR, journey_messages, session_funnel
from eventfeed.plans.metrics import is_apply, is_click, usable
from eventfeed.plans.sessions import DEFAULT_GAP, sessionize
from eventfeed.sources.archive import RECORD_KEY, distinct_records
from eventfeed.streaming.workspace import checkpointed

HOUR, DAY = 3_600, 86_400
#: No path is longer than this; PrefixSpan wants some limit.
ANY_LENGTH = 2**31 - 1


def visit_pages(spark: SparkSession, tables_dir: str, gap: int = DEFAULT_GAP) -> DataFrame:
    """``uuid, session_start, pages`` of every visit: the page of each click in order of time, then of name."""
    events = app_events(journey_messages(spark, tables_dir).drop("timestamp"))
    clicks = distinct_records(events.filter(usable("uuid")).select(*RECORD_KEY, "uuid", counting_seconds(F.col("time")).alias("t"), "page"))
    visits = sessionize(checkpointed(clicks.filter("t IS NOT NULL")), "uuid", gap)
    in_order = F.sort_array(F.collect_list(F.struct("t", "page")))
    return visits.groupBy("uuid", "session_start").agg(in_order.alias("clicks")).select("uuid", "session_start", F.col("clicks.page").alias("pages"))


def frequent_page_paths(spark: SparkSession, tables_dir: str, min_share: float = 0.05, gap: int = DEFAULT_GAP) -> DataFrame:
    """Page sequences that at least ``min_share`` of all visits hold, with or without other pages in between.

    Missing pages don't count, repeated ones do. PrefixSpan grows the sequences over
    ever smaller rests of the visits, all in Spark tasks.
    """
    pages = F.filter("pages", lambda page: page != MISSING)
    visits = checkpointed(visit_pages(spark, tables_dir, gap).select(F.transform(pages, lambda page: F.array(page)).alias("sequence")))
    total = visits.count()
    # A little less than the share, as it is rounded up to visits inside; the exact test follows.
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=ANY_LENGTH)
    share = F.col("freq") / F.lit(max(1, total))
    return miner.findFrequentSequentialPatterns(visits).filter(share >= min_share).select(
        F.array_join(F.flatten("sequence"), "&").alias("path"), F.size("sequence").alias("pages"), F.col("freq").alias("visits"), share.alias("share"))


def peak_active_devices(spark: SparkSession, tables_dir: str, gap: int = DEFAULT_GAP) -> DataFrame:
    """Per UTC hour: devices with a visit, the most of them at the same second, and the first such second.

    A visit counts from its first to its last click. Each hour is swept on its own: a visit
    adds one where it begins and takes one away after it ends, so an hour has at most
    3,600 steps however many devices there are.
    """
    feed = feed_from_messages(journey_messages(spark, tables_dir))
    clicks = feed.filter(is_click() & usable("uuid")).select("uuid", counting_seconds(F.col("time")).alias("t")).distinct()
    visits = sessionize(checkpointed(clicks.filter(F.col("t").between(*CALENDAR_SECONDS))), "uuid", gap)
    spans = visits.groupBy("uuid", "session_start").agg(F.max("t").alias("session_end"))
    hours = F.explode(F.sequence(F.floor(F.col("session_start") / HOUR), F.floor(F.col("session_end") / HOUR)))
    by_hour = checkpointed(spans.withColumn("hour", hours).select(
        "uuid", "hour", F.greatest("session_start", F.col("hour") * HOUR).alias("first"),
        F.least("session_end", F.col("hour") * HOUR + HOUR - 1).alias("last")))
    devices = by_hour.groupBy("hour").agg(F.count_distinct("uuid").alias("devices"))
    steps = by_hour.select("hour", F.inline(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")),
                                                    F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step")))))
    so_far = Window.partitionBy("hour").orderBy("at")
    active = steps.groupBy("hour", "at").agg(F.sum("step").alias("step")).withColumn("active", F.sum("step").over(so_far))
    peaks = active.groupBy("hour").agg(F.max(F.struct("active", (-F.col("at")).alias("earliest"))).alias("peak"))
    return devices.join(peaks, "hour").select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"), "devices", F.col("peak.active").alias("peak"),
        F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_at"))


def click_to_apply_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users haven't applied so many seconds after their first click on a post (Kaplan-Meier estimate).

    A user and post without an apply are open: they count for as long as the archive
    reaches, and not at all after that. ``at_risk`` counts those not yet applied or lost
    from sight, ``applied`` those that apply after exactly that time.
    """
    msgs = journey_messages(spark, tables_dir)
    end = msgs.agg(F.max(F.floor(F.unix_micros("timestamp") / 1_000_000))).first()[0]
    feed = feed_from_messages(msgs).filter(usable("user_id") & usable("post_id")).withColumn("t", counting_seconds(F.col("time")))
    timed = checkpointed(feed.filter(F.col("t") <= F.lit(end)).select(*PAIR, is_apply().alias("is_apply"), "t").distinct())
    starts = timed.filter("NOT is_apply").groupBy(*PAIR).agg(F.min("t").alias("start"))
    first = timed.filter("is_apply").join(starts, PAIR).filter("t >= start").groupBy(*PAIR).agg(F.min("t").alias("done"))
    cases = starts.join(first, PAIR, "left").select(
        (F.coalesce("done", F.lit(end)) - F.col("start")).alias("seconds"), F.col("done").isNotNull().alias("is_done"))
    counts = checkpointed(cases.groupBy("seconds").agg(F.count(F.lit(1)).alias("cases"), F.count_if("is_done").alias("applied"))
                          .withColumn("day", F.floor(F.col("seconds") / DAY)))
    # Sums and products run within days; what the other days add is one row each.
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    after = counts.groupBy("day").agg(F.sum("cases").alias("cases")).select("day", F.coalesce(F.sum("cases").over(later), F.lit(0)).alias("after"))
    rest_of_day = Window.partitionBy("day").orderBy(F.desc("seconds"))
    at_risk = counts.join(F.broadcast(after), "day").withColumn("at_risk", F.sum("cases").over(rest_of_day) + F.col("after")).filter("applied > 0")
    stay = checkpointed(at_risk.withColumn("stay", 1 - F.col("applied") / F.col("at_risk")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = stay.groupBy("day").agg(F.product("stay").alias("stay")).select("day", F.coalesce(F.product("stay").over(earlier), F.lit(1.0)).alias("before"))
    return stay.join(F.broadcast(before), "day").select(
        "seconds", "at_risk", "applied", (F.product("stay").over(Window.partitionBy("day").orderBy("seconds")) * F.col("before")).alias("not_applied"))


def page_removal_effects(spark: SparkSession, tables_dir: str, gap: int = DEFAULT_GAP) -> DataFrame:
    """What share of the visits that lead to an apply would be lost without each page.

    Visits are read as a Markov chain over pages, from a start to an apply or to leaving.
    ``removal_effect`` compares the chance of an apply with that when all who reach the page
    leave instead; ``credit`` shares out the effects so that they add up to 1. Spark counts the steps
    from page to page; only that table, whose size depends on the number of pages, is solved in one place.
    """
    outcomes = session_funnel(spark, tables_dir, gap).select("uuid", "session_start", "converted")
    visits = checkpointed(visit_pages(spark, tables_dir, gap).join(outcomes, ["uuid", "session_start"]).select("pages", "converted"))
    # Pages get a mark, so that none can be taken for the start or an end.
    end = F.when(F.col("converted"), "applied").otherwise("left")
    states = visits.select(F.concat(F.array(F.lit("start")), F.transform("pages", lambda page: F.concat(F.lit("page "), page)), F.array(end)).alias("states"))
    steps = F.explode(F.arrays_zip(F.expr("slice(states, 1, size(states) - 1)").alias("source"), F.expr("slice(states, 2, size(states) - 1)").alias("target")))
    counts = states.select(steps.alias("step")).groupBy("step.source", "step.target").agg(F.count(F.lit(1)).alias("n")).collect()
    effects = _removal_effects({(r.source, r.target): r.n for r in counts})
    schema = "page string, removal_effect double, credit double"
    total = sum(effects.values())
    rows = [(state.removeprefix("page "), round(effect, 6), round(effect / total, 6)) for state, effect in effects.items()]
    sessions = visits.select(F.explode(F.array_distinct("pages")).alias("page")).groupBy("page").agg(F.count(F.lit(1)).alias("sessions"))
    return sessions.join(F.broadcast(spark.createDataFrame(rows, schema)), "page").select("page", "sessions", "removal_effect", "credit")


def _removal_effects(steps: dict[tuple[str, str], int]) -> dict[str, float]:
    """For each page the share of the way from start to apply that leads through it; empty if none leads there."""
    states = {state: i for i, state in enumerate(sorted({source for source, _ in steps}))}
    onward, applied = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (source, target), n in steps.items():
        if target in states:
            onward[states[source], states[target]] = n
        elif target == "applied":
            applied[states[source]] = n
    total = np.zeros(len(states))
    np.add.at(total, [states[source] for source, _ in steps], [*steps.values()])
    if not applied.any():
        return {}
    passes = np.linalg.inv(np.eye(len(states)) - onward / total[:, None])  # how often each state is expected from another
    reach, start = passes @ (applied / total), states.pop("start")
    # Those who ever come to a page, times their chance of an apply from there.
    return {page: float(passes[start, i] / passes[i, i] * reach[i] / reach[start]) for page, i in states.items()}
