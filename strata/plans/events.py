"""Jobs over the web shop's events: visits, the purchase funnel, and typed JSON properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators import with_dense_key
from strata.plans.deliveries import progress_root
from strata.plans.jobs import over_folder
from strata.streaming.events import EventLog, arriving_events

FUNNEL = ["signup", "view", "click", "purchase"]


def _running(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` up to and including each row of a densely numbered table.

    Each range partition is scanned by itself and takes over the largest value before it, from a table with one row
    per partition.  So the rows of one key may span any number of tasks.
    """
    upto = Window.partitionBy("_part").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    within = df.withColumn("_value", value).withColumn("_here", F.max("_value").over(upto))
    before = Window.orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    carried = (within.groupBy(F.col("_part").alias("_from")).agg(F.max("_value").alias("_last"))
               .select("_from", F.max("_last").over(before).alias("_carried")))
    return (within.join(F.broadcast(carried), F.col("_part") == F.col("_from"))
            .withColumn(name, F.greatest("_here", "_carried")).drop("_value", "_here", "_from", "_carried"))


def visits(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each user's events grouped into visits: one more than ``gap`` after the user's previous event starts a new one.

    Events without a user or time are left out, and repeated ones count once.
    """
    known = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "event_id", F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("bought")).distinct()
    numbered = with_dense_key(known, "_n", [F.col(c).asc() for c in known.columns], keep_part=True)
    previous = numbered.select((F.col("_n") + 1).alias("_after"), F.col("user_id").alias("_user"), F.col("ts").alias("_ts"))
    begins = F.col("_user").isNull() | (F.col("_user") != F.col("user_id")) | (F.col("ts") > F.col("_ts") + F.expr(f"INTERVAL {gap}"))
    marked = numbered.join(previous, F.col("_n") == F.col("_after"), "left")
    # A visit is known by the number of its first event.
    found = _running(marked, F.when(begins, F.col("_n")), "visit")
    return found.groupBy("visit").agg(
        F.min("user_id").alias("user_id"), F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"),
        F.countDistinct("event_id").alias("events"),
        F.countDistinct(F.when(F.col("bought"), F.col("event_id"))).alias("purchases")).drop("visit")


@over_folder
def user_visits(w):
    """Visits of every user, from events taken in by a stream.

    The stream stores each arriving event once and takes up where its last run stopped.  Visits are read from what
    is stored, so an event that comes late takes its place by time and can join two visits.
    """
    log = EventLog(w.spark, progress_root(w, "stream_events", "events"))
    log.start(arriving_events(w.spark, f"{w.folder.rstrip('/')}/events.parquet*")).awaitTermination()
    return visits(log.events())


def funnel(events: DataFrame, steps: list[str], within_hours: int = 24) -> DataFrame:
    """Users who went through the first n ``steps`` in order, each later than the one before and all within the limit.

    For every event the latest start from which its step can be reached is carried along: a later start leaves more
    time.  A path that ends on some day lies in windows of the limit's length, so each event is looked at together with those
    of its own and the previous window only, and a very active user is spread over many tasks.
    """
    known = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(steps))
    window = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(within_hours * 3_600_000_000))
    placed = (known.select("user_id", "event_type", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"),
                           F.explode(F.array(window, window + 1)).alias("period")).distinct())
    earlier = Window.partitionBy("user_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start0", F.when(F.col("event_type") == steps[0], F.col("at")))
    for i, step in enumerate(steps[1:], 1):
        start = F.max(f"start{i - 1}").over(earlier)
        in_time = (F.col("event_type") == step) & (F.col("at") - start <= within_hours * 3_600_000_000)
        placed = placed.withColumn(f"start{i}", F.when(in_time, start))
    reached = placed.groupBy("user_id").agg(*[F.max(f"start{i}").isNotNull().alias(f"r{i}") for i in range(len(steps))])
    counts = reached.agg(*[F.count_if(f"r{i}").alias(f"n{i}") for i in range(len(steps))])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(step).alias("event_type"), F.col(f"n{i}").alias("users"))
                     for i, step in enumerate(steps)])
    return counts.select(F.inline(rows))


@over_folder
def purchase_funnel(w):
    """Users who get from signing up through viewing and clicking to a purchase within a day."""
    return funnel(w.raw("events"), FUNNEL)


def json_object(text: Column) -> Column:
    """The fields of a text that is one valid JSON object, as a map of VARIANT values; else NULL.

    The parser stops after the first value and would accept what follows it.  The text is therefore read as the first of
    two array items, and the second, which depends on the text, must come through too.
    """
    mark = F.xxhash64(text)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))), "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "bigint") == mark)
    is_object = F.schema_of_variant(F.get(items, 0)).startswith("OBJECT")
    return F.when(whole & is_object, F.try_variant_get(F.get(items, 0), "$", "map<string,variant>"))


def value_type(value: Column) -> Column:
    """JSON type of a VARIANT value."""
    kind = F.regexp_extract(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "^[A-Z]+", 0)
    names = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}
    named = F.lit("number")
    for name, json_name in names.items():
        named = F.when(kind == name, json_name).otherwise(named)
    return named


@over_folder
def event_property_types(w):
    """Types of every property of the events, and whether they drift.

    Stores the events with their properties as typed fields, and those whose text is no JSON object apart.  A new field
    appears by itself.
    """
    parsed = w.raw("events").filter(F.col("props").isNotNull()).withColumn("fields", json_object(F.col("props")))
    stored = w.table("silver", "event_properties").replace(parsed)
    broken = stored.filter(F.col("fields").isNull())
    w.table("quarantine", "event_properties").publish(broken.drop("fields"))
    counted = (stored.select(F.explode("fields").alias("field", "value")).groupBy("field", value_type(F.col("value")).alias("type"))
               .agg(F.count(F.lit(1)).alias("rows")))
    drifting = (counted.filter("type <> 'null'").groupBy(F.col("field").alias("_field")).agg((F.count(F.lit(1)) > 1).alias("drifts")))
    typed = (counted.join(drifting, F.col("field") == F.col("_field"), "left")
             .select("field", "type", "rows", F.coalesce("drifts", F.lit(False)).alias("drifts")))
    invalid = broken.agg(F.count(F.lit(1)).alias("rows")).filter("rows > 0")
    return typed.union(invalid.select(F.lit(None).cast("string"), F.lit("invalid"), "rows", F.lit(False)))
