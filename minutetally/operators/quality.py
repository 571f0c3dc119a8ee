"""Data quality checks on a topic's messages, their publishers and the resulting counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.functions import payloads
from minutetally.functions.times import HOUR, MINUTE, floor_time, micros_between
from minutetally.functions.timestamps import ParseMode, parse_timestamp
from minutetally.operators.counts import (
    count_by_type,
    event_minute,
    minute_to_bucket,
    sum_where,
)
from minutetally.operators.events import (
    EVENT_COLUMNS,
    is_valid_event,
    parse_messages,
    extract_payload_fields,
)
from minutetally.plans.fences import prevent_filter_pushdown
from minutetally.plans.quantiles import exact_quantile, with_cumulative_weights


def rejection_reason() -> Column:
    """Return the first validation failure for a ``parse_messages`` row, or null if it is valid."""
    return (
        F.when(is_valid_event(), None)
        .when(payloads.is_blank(F.col("payload")), "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.isnull("event_id"), "bad_id")
        .when(F.isnull("event_ts"), "bad_timestamp")
        .otherwise("bad_type")
    )


def recover_counts(messages: DataFrame) -> DataFrame:
    """Count the events that can be recovered from invalid messages with two safe repairs.

    Arrays of events are exploded, and a space between a timestamp's date and time becomes ``T``.
    """
    payload = F.col("payload")
    candidates = (
        parse_messages(messages)
        .filter(~is_valid_event())
        .select(
            F.explode(
                F.coalesce(payloads.extract_array_objects(payload), F.array(payload))
            )
        )
        .toDF("payload")
    )
    repaired_timestamp = F.regexp_replace("timestamp_text", r"^(.{10}) ", "$1T")
    parsed = extract_payload_fields(candidates).withColumn(
        "event_ts", parse_timestamp(repaired_timestamp)
    )
    recovered_events = prevent_filter_pushdown(parsed, *EVENT_COLUMNS).filter(
        is_valid_event()
    )
    return count_by_type(recovered_events).withColumnRenamed("event_count", "recovered")


def compute_publisher_health(messages: DataFrame) -> DataFrame:
    """Report total and invalid messages, signs of clock skew and exact median delay per publisher."""
    delay = F.col("delay")
    delay_counts = (
        parse_messages(messages)
        .withColumn(
            "delay", F.when(is_valid_event(), micros_between("event_ts", "arrival_ts"))
        )
        .groupBy("publisher_id", "delay")
        .agg(F.count("*").alias("messages"))
    )
    valid_count = F.when(delay.isNotNull(), F.col("messages")).otherwise(0)
    cumulative_counts = with_cumulative_weights(
        delay_counts, ["publisher_id"], value="delay", weight=valid_count
    )
    return cumulative_counts.groupBy("publisher_id").agg(
        F.sum("messages").alias("messages"),
        sum_where(delay.isNull(), "messages").alias("dropped"),
        sum_where(delay < 0, "messages").alias("ahead"),
        sum_where(delay > HOUR, "messages").alias("over_an_hour"),
        exact_quantile("delay", 50).alias("median_delay_us"),
    )


def _arrival_range_aggregates() -> list[Column]:
    return [
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    ]


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile schema drift: message count and arrival range per top-level field and JSON type.

    Messages are first grouped by normalized payload, so the few distinct ones are each parsed once.
    """
    payload = F.col("payload")
    payload_schemas = (
        messages.filter(payloads.starts_with_bracket(payload, "{"))
        .groupBy(payloads.normalize_payload(payload).alias("outline"))
        .agg(
            F.count("*").alias("messages"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .withColumn("fields", payloads.field_kinds(F.col("outline")))
    )
    fields = F.col("fields")
    field_names = F.col("fields.field_name")
    deduplicated_fields = F.filter(
        fields,
        lambda field, index: ~F.array_contains(
            F.slice(field_names, index + 2, F.size(fields)), field["field_name"]
        ),
    )
    has_duplicate_names = F.size(F.array_distinct(field_names)) < F.size(fields)
    return (
        payload_schemas.select(
            "*",
            F.inline(
                F.when(has_duplicate_names, deduplicated_fields).otherwise(fields)
            ),
        )
        .groupBy("field_name", "json_kind")
        .agg(F.sum("messages").alias("messages"), *_arrival_range_aggregates())
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Find event IDs that are counted more than once, with metrics that identify the cause.

    More ``deliveries`` than ``messages`` indicates broker redelivery, more ``messages`` than
    ``contents`` a publisher retry, and multiple ``contents`` ID reuse. Each level is partially
    aggregated before its shuffle, so a placeholder ID shared by many events does not cause skew.
    """
    shared_aggregates = [
        F.sum("deliveries").alias("deliveries"),
        *_arrival_range_aggregates(),
    ]
    message_stats = events.groupBy(*EVENT_COLUMNS, "message_id").agg(
        F.count("*").alias("deliveries"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    content_stats = message_stats.groupBy(*EVENT_COLUMNS).agg(
        F.count("*").alias("messages"), *shared_aggregates
    )
    return (
        content_stats.groupBy("event_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("contents"),
            *shared_aggregates
        )
        .filter(F.col("deliveries") > 1)
        .select(
            "event_id",
            "deliveries",
            "messages",
            "contents",
            "first_arrival",
            "last_arrival",
        )
    )


def audit_delivery(sent_events: DataFrame, counted_events: DataFrame) -> DataFrame:
    """Count the sent events that were lost, counted once or duplicated, per hour and type.

    Sent events are matched to counted events on ID, type and minute. Both sides are unioned and
    counted by that key in one aggregation, which avoids a many-to-many join.
    """
    match_key = ["event_id", "event_type", event_minute()]
    logged_events = sent_events.select(*EVENT_COLUMNS).dropna().distinct()
    is_logged = F.col("is_logged")
    match_count = F.col("matches")
    return (
        logged_events.select(*match_key, F.lit(True).alias("is_logged"))
        .unionByName(counted_events.select(*match_key, F.lit(False).alias("is_logged")))
        .groupBy("event_id", "event_type", "minute")
        .agg(
            F.count_if(is_logged).alias("logged"),
            F.count_if(~is_logged).alias("matches"),
        )
        .filter(F.col("logged") > 0)
        .groupBy(floor_time("minute", HOUR).alias("hour_start"), "event_type")
        .agg(
            F.sum("logged").alias("sent"),
            sum_where(match_count == 0, "logged").alias("lost"),
            sum_where(match_count == 1, "logged").alias("once"),
            sum_where(match_count > 1, "logged").alias("repeated"),
        )
    )


def compute_compat_corrections(messages: DataFrame) -> DataFrame:
    """Compute the corrections to add to compat-mode counts to get the ISO-mode counts."""
    minute_columns = [
        floor_time(parse_timestamp(F.col("timestamp_text"), mode), MINUTE).alias(
            mode.value
        )
        for mode in ParseMode
    ]
    minutes_by_mode = (
        prevent_filter_pushdown(
            extract_payload_fields(messages), "event_id", "event_type"
        )
        .dropna(subset=["event_id", "event_type"])
        .select("event_type", *minute_columns)
        .unpivot("event_type", [mode.value for mode in ParseMode], "reading", "minute")
    )
    totals = (
        prevent_filter_pushdown(minutes_by_mode, "minute")
        .dropna(subset="minute")
        .groupBy("minute", "event_type")
        .agg(
            F.count_if(F.col("reading") == ParseMode.COMPAT.value).alias(
                "compat_count"
            ),
            F.count_if(F.col("reading") == ParseMode.ISO.value).alias("iso_count"),
        )
        .withColumn("correction", F.col("iso_count") - F.col("compat_count"))
    )
    return minute_to_bucket(totals.filter(F.col("correction") != 0))
