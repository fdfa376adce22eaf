"""Queries over the raw change streams: decoding, quarantine, routing and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.current import latest_per_key, restrict_to
from ..schemas import REPORT_KEY, SCOPE
from ..sources import messages as msg
from ..sources.tables import read_reports, read_table


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_changes")


def decode_change_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields and the case-insensitive row image of every message."""
    d = msg.decode_envelopes(changes(spark, tables_dir))
    return d.select(
        "kafka_partition", "kafka_offset", "readable", "source_table", "op_type",
        "op_ts", "current_ts", "pos", "image",
    )


DECODED_REPORT_COLUMNS = [
    "kafka_partition", "kafka_offset", "pos", "id", "center_id", "plan_id", "spec_id", "times_id",
    "item_id", "batch_id", "lab_id", "item_type", "item_precision", "report_data", "method_id",
    "ins_id", "ins_brands_id", "reagent_brands_id", "cal_material_brands_id", "lab_name",
]


def decoded_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed report rows of all accepted messages, offsets carried."""
    acc = msg.accepted(msg.classify_reports(changes(spark, tables_dir)))
    return msg.report_rows(acc, carry=["kafka_partition", "kafka_offset"])


def decode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted insert messages as typed report rows; repeats kept."""
    return decoded_reports(spark, tables_dir).select(*DECODED_REPORT_COLUMNS)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected message with its first reason, for quarantine."""
    rej = msg.rejected(msg.classify_reports(changes(spark, tables_dir)))
    return rej.select("kafka_partition", "kafka_offset", "reason", "value")


def route_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages per destination table."""
    acc = msg.accepted(msg.classify_reports(changes(spark, tables_dir)))
    return acc.groupBy(msg.destination().alias("destination")).agg(F.count(F.lit(1)).alias("messages"))


def touched_scopes_of(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("messages"))


def touched_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (plan, spec, round, analyte) among accepted messages, with counts."""
    return touched_scopes_of(decoded_reports(spark, tables_dir)).select(*SCOPE, "messages")


HISTORY_COLUMNS = ["id", "center_id", "plan_id", "spec_id", "times_id", "item_id", "batch_id",
                   "lab_id", "report_data", "pos"]


def touched_scope_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the touched scopes; ids match exactly."""
    scopes = decoded_reports(spark, tables_dir).select(*SCOPE).distinct()
    store = read_reports(spark, tables_dir, HISTORY_COLUMNS)
    return restrict_to(store, scopes, SCOPE).select(*HISTORY_COLUMNS)


def message_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (field, raw name) in readable images: rows and NULL values."""
    d = msg.decode_envelopes(changes(spark, tables_dir)).where(
        F.col("readable") & F.col("raw_image").isNotNull()
    )
    fields = d.select(F.explode("raw_image").alias("raw_name", "value"))
    return fields.groupBy(F.lower("raw_name").alias("field"), "raw_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def duplicate_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, distinct records, distinct texts and distinct positions, before any write.

    The counts nest (a record has one text, a text one position), so they
    come from three successive groupings instead of three distinct
    aggregates over copies of the input, and each distinct text is parsed
    once.
    """
    c = changes(spark, tables_dir)
    records = c.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_copies"))
    texts = records.groupBy("value").agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_records"))
    decoded = msg.decode_envelopes(texts)
    positions = decoded.groupBy(F.when(F.col("readable"), F.col("pos")).alias("_pos")).agg(
        F.sum("_rows").alias("_rows"), F.sum("_records").alias("_records"), F.count(F.lit(1)).alias("_texts")
    )
    return positions.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum("_texts"), F.lit(0)).cast("long").alias("distinct_values"),
        F.count("_pos").alias("distinct_positions"),
    )


def latest_messages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` readable messages with the highest position (a top-n preview).

    Each distinct (pos, text) pair has a position, so the top ``n`` pairs lie
    within the top ``n`` distinct positions: those are found first from the
    positions alone, and only their messages are de-duplicated and sorted.
    """
    d = msg.decode_envelopes(changes(spark, tables_dir)).where(F.col("readable") & F.col("pos").isNotNull())
    top_positions = d.select("pos").distinct().orderBy(F.desc("pos")).limit(n)
    candidates = d.join(F.broadcast(top_positions), "pos", "left_semi")
    first = candidates.groupBy("pos", "value").agg(
        F.min(F.struct("kafka_partition", "kafka_offset", "op_type")).alias("_f")
    )
    return (
        first.orderBy(F.desc("pos"), "_f.kafka_partition", "_f.kafka_offset")
        .limit(n)
        .select("pos", F.col("_f.op_type").alias("op_type"), "value")
    )


def stream_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range and record count per topic and partition."""
    return changes(spark, tables_dir).groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("from_offset"),
        (F.max("kafka_offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


INSERT_COLUMNS = [*REPORT_KEY, "report_data", "pos"]


def insert_new_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows unchanged plus decoded reports whose key the store lacks."""
    cand = latest_per_key(decoded_reports(spark, tables_dir).select(*INSERT_COLUMNS), REPORT_KEY, "pos")
    store = read_reports(spark, tables_dir, INSERT_COLUMNS)
    new = cand.join(store.select(*REPORT_KEY), REPORT_KEY, "left_anti")
    return store.withColumn("from_changes", F.lit(False)).unionByName(
        new.withColumn("from_changes", F.lit(True))
    )


BATCH_BREAKDOWNS = [("lot", "batch_id"), ("instrument", "lab_ins_id"), ("method", "method_id"),
                    ("reagent", "reagent_name_id")]


def batch_statistics_of(accepted_messages: DataFrame) -> DataFrame:
    """Statistics of decoded messages alone, by lot, instrument, method and reagent.

    Repeated deliveries count once: rows are distinct over the whole image.
    """
    img = accepted_messages.select(
        "image", F.lit(None).cast("string").alias("pos"),
        F.array_sort(F.map_entries("image")).alias("_entries"),
    ).dropDuplicates(["_entries"])
    rows = msg.report_rows(img).where(
        (F.col("item_type") == 1) & F.col("report_data").isNotNull() & (F.col("report_data") != 999)
    )
    pairs = F.array(*[
        F.struct(F.lit(name).alias("breakdown"), F.col(c).cast("long").alias("value"))
        for name, c in BATCH_BREAKDOWNS
    ])
    tagged = rows.select("spec_id", "item_id", "report_data", F.explode(pairs).alias("_b")).select(
        "spec_id", "item_id", "report_data", "_b.breakdown", "_b.value"
    )
    return tagged.groupBy("spec_id", "item_id", "breakdown", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("report_data").alias("mean"),
        F.stddev_samp("report_data").alias("sd"),
        F.max("report_data").alias("max_x"),
        F.min("report_data").alias("min_x"),
    )


def batch_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the change stream taken as one batch."""
    acc = msg.accepted(msg.classify_reports(changes(spark, tables_dir)))
    return batch_statistics_of(acc)
