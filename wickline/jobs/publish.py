"""Producer that publishes polled exchange responses to the candle topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from wickline.operators.messages import encode_messages, parse_polls
from wickline.sources.kafka import KafkaTopic
from wickline.sources.reports import report_rejects
from wickline.sources.scratch import materialize
from wickline.sources.table import Table


def _flag_late_polls(
    parsed_polls: DataFrame, last_published_id: int, topic_table: Table, tag: str
) -> DataFrame:
    """For polls up to `last_published_id`, drop those already published and flag the rest with a `fault`."""
    is_late = col("poll_id") <= last_published_id
    min_late_id = parsed_polls.filter(is_late).agg(F.min("poll_id")).first()[0]
    if min_late_id is None:
        return parsed_polls
    published_ids = (
        topic_table.read(before=tag)
        .filter(col("message_id") >= min_late_id)
        .selectExpr("message_id as poll_id")
    )
    unpublished_polls = parsed_polls.join(published_ids, "poll_id", "anti")
    return materialize(
        unpublished_polls.withColumn(
            "fault", coalesce("fault", when(is_late, "landed late"))
        )
    )


def publish_polls(
    polls: DataFrame,
    topic_table: Table,
    failure_table: Table,
    kafka_topic: KafkaTopic | None = None,
    tag: str = "",
    last_published_id: int | None = None,
) -> int:
    """Publish one message per successful poll to a `stores.TOPIC` table and optionally Kafka, and return the count.

    Failed polls go to a `stores.FAILED_POLLS` table. The topic's files are sorted by symbol and poll ID, so each
    symbol's messages stay in poll order across files. To preserve that order, a poll with an ID at or below
    `last_published_id` is treated as failed unless it is already in the topic.
    """
    parsed_polls = materialize(parse_polls(polls).distinct())
    if last_published_id is not None:
        parsed_polls = _flag_late_polls(
            parsed_polls, last_published_id, topic_table, tag
        )
    report_rejects(
        parsed_polls.filter("fault is not null"), failure_table, "failed polls", tag
    )
    sorted_polls = parsed_polls.repartitionByRange(
        "symbol", "poll_id"
    ).sortWithinPartitions("symbol", "poll_id")
    if kafka_topic and not topic_table.has_commit(tag):
        kafka_topic.send(encode_messages(parsed_polls))
    return topic_table.append(encode_messages(sorted_polls), tag)
