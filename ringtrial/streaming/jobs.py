"""Structured Streaming jobs: report ingest, statistics refresh, evaluation refresh, running counts.

Every job is a ``foreachBatch`` around the same batch functions that the
batch queries use, so a stream and a batch over the same input agree.
Progress is committed to the checkpoint only after ``foreachBatch``
returns, that is after every table write of the micro-batch, so a stopped
job resumes where it stopped.  All writes are keyed and idempotent (latest
``pos`` wins, tie to the stored row; replace-within-scope; merge), so a
micro-batch replayed after a failure changes nothing.  No watermark is set:
a late message still recomputes its whole scope from the store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import evaluation as ev
from ..operators import statistics as st
from ..operators.current import VALID_COLUMNS, current_valid, release_pinned, restrict_to
from ..schemas import CHANGE_STREAM_SCHEMA, REPORT_KEY, SCOPE
from ..session import remove_run_folder, run_folder
from ..sources import messages as msg
from ..sources import sinks, snapshots
from ..sources.tables import read_table

# The report store is laid out by programme and round, so a micro-batch
# rewrites only the partitions its messages touch.
STORE_PARTITIONS = ["plan_id", "times_id"]


def read_change_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Change messages from files arriving in a folder, with the fixed message schema."""
    reader = spark.readStream.schema(CHANGE_STREAM_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Change messages from Kafka topics, in the same five columns as the file stream.

    Needs the Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("topic"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def offset_audit(batch: DataFrame) -> DataFrame:
    """Topic, partition, first and one-past-last offset and record count of a batch."""
    return batch.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("from_offset"),
        (F.max("kafka_offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


@dataclass
class Tables:
    """Where a job keeps its tables; all live in folders every executor can reach."""

    store: str
    quarantine: str
    statistics: str | None = None
    offsets: str | None = None
    routed: str | None = None
    rules: str | None = None
    group_statistics: str | None = None
    lab_scores: str | None = None
    pass_rates: str | None = None
    progress: str | None = None


# Report ingest ----------------------------------------------------------------------------


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: Tables,
                 staging: str) -> DataFrame | None:
    """Quarantines rejected messages and upserts accepted reports into the store.

    Returns the accepted report rows (persisted), or None for an empty batch.
    """
    classified = msg.classify_reports(batch).persist()
    try:
        if classified.isEmpty():
            return None
        position = ["topic", "kafka_partition", "kafka_offset"]
        sinks.keep_records(spark, tables.quarantine, msg.rejected(classified).select(*position, "reason", "value"))
        if tables.offsets:
            sinks.keep_records(spark, tables.offsets, offset_audit(batch), "from_offset")
        if tables.routed:
            sinks.keep_records(spark, tables.routed, msg.accepted(classified).select(
                msg.destination().alias("destination"), *position, "pos", "value"))
        rows = msg.report_rows(msg.accepted(classified))
        schema = snapshots.latest(spark, tables.store).schema
        staged_rows = f"{staging}/accepted"
        rows.select(*[c for c in schema.names if c in rows.columns]).write.parquet(staged_rows)
        accepted_rows = spark.read.parquet(staged_rows)
        if accepted_rows.isEmpty():
            return None
        sinks.rewrite_partitions(
            spark, tables.store, lambda old: sinks.upsert_latest(old, accepted_rows, REPORT_KEY, "pos"),
            accepted_rows, STORE_PARTITIONS, spark.createDataFrame([], schema),
        )
        return accepted_rows
    finally:
        classified.unpersist()


def init_store(store: DataFrame, path: str) -> None:
    """Create the store table from stored reports, partitioned by programme and round."""
    snapshots.replace_partitions(store.sparkSession, path, store, STORE_PARTITIONS)


def _batch_folder(spark: SparkSession, job: str, batch_id: int) -> str:
    return f"{run_folder(spark, job)}/batch-{batch_id}"


def _staged(job: str, work: Callable[[SparkSession, DataFrame, int, str], None]):
    """A foreachBatch function that gives ``work`` a fresh staging folder and drops it on success.

    On failure the folder stays for inspection; the retried batch gets a new one.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = _batch_folder(spark, job, batch_id)
        try:
            work(spark, batch, batch_id, staging)
        finally:
            release_pinned()
        remove_run_folder(spark, staging.rsplit("/", 1)[0])

    return run


def start_report_ingest(changes: DataFrame, tables: Tables, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Mirror the change stream into the report store."""
    def work(spark, batch, batch_id, staging):
        ingest_batch(spark, batch, batch_id, tables, staging)

    return _start(changes, _staged("ingest", work), checkpoint, trigger, "report_ingest")


def _start(stream: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, name: str) -> StreamingQuery:
    w = stream.writeStream.queryName(f"{name}_{abs(hash(checkpoint)) % 10_000}") \
        .option("checkpointLocation", checkpoint).foreachBatch(run)
    w = w.trigger(**(trigger or {"processingTime": "60 seconds"}))
    return w.start()


# Statistics refresh -----------------------------------------------------------------------


def statistics_of_scopes(store: DataFrame, scopes: DataFrame) -> DataFrame:
    """Statistics-table rows of every cell inside ``scopes``, from the full store history."""
    history = restrict_to(store, scopes, SCOPE)
    return st.statistics_table(current_valid(history, VALID_COLUMNS))


def statistics_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: Tables,
                     staging: str) -> None:
    """Ingest, then recompute and replace the statistics of every touched scope."""
    accepted_rows = ingest_batch(spark, batch, batch_id, tables, staging)
    if accepted_rows is None:
        return
    scopes = accepted_rows.select(*SCOPE).distinct()
    store = snapshots.read(spark, tables.store, snapshots.parts_of(scopes, STORE_PARTITIONS))
    staged = f"{staging}/statistics_new"
    statistics_of_scopes(store, scopes).write.parquet(staged)
    fresh = spark.read.parquet(staged)
    sinks.replace_results(spark, tables.statistics, fresh, scopes, SCOPE)


def start_statistics_refresh(changes: DataFrame, tables: Tables, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Ingest report changes and keep the statistics table current for the touched scopes."""
    def work(spark, batch, batch_id, staging):
        statistics_batch(spark, batch, batch_id, tables, staging)

    return _start(changes, _staged("statistics", work), checkpoint, trigger, "statistics_refresh")


# Evaluation refresh -----------------------------------------------------------------------

EVAL_ROW_COLUMNS = [
    "center_id", "plan_id", "spec_id", "times_id", "item_id", "batch_id", "lab_id", "report_data",
    "item_precision", "batch_name", "lab_name", "lab_spell",
]
REQUEST_KEY = ["group_id", "times_id", "item_id"]


def evaluation_batch(spark: SparkSession, requests: DataFrame, members: DataFrame, tables: Tables,
                     staging: str) -> None:
    """Evaluate the requests of one batch, unless a newer rule was applied to their key before."""
    rules = msg.decode_requests(requests)
    known = tables.rules and snapshots.latest(spark, tables.rules)
    if known:
        applied = snapshots.read(spark, tables.rules).select(*REQUEST_KEY, F.col("pos").alias("_applied"))
        rules = rules.join(applied, REQUEST_KEY, "left").where(
            F.col("_applied").isNull() | (F.col("pos") > F.col("_applied"))
        ).drop("_applied")
    staged_rules = f"{staging}/rules"
    rules.write.parquet(staged_rules)
    rules = spark.read.parquet(staged_rules)
    if rules.isEmpty():
        return
    evaluate(spark, rules, members, tables, staging)
    if tables.rules:
        # Recorded last: a batch that fails before this point is evaluated again.
        merged = sinks.upsert_latest(snapshots.read(spark, tables.rules), rules, REQUEST_KEY, "pos") if known else rules
        snapshots.put_part(spark, tables.rules, "rules", merged)


def evaluate(spark: SparkSession, rules: DataFrame, members: DataFrame, tables: Tables, staging: str) -> None:
    """Publish statistics, scores, pass rates and progress of the keys in ``rules`` from the store as it is now.

    Only the rounds of these keys are read.  Each table is replaced within the
    keys, so targets and groups that no longer exist disappear, and each
    progress marker is written after the table that it reports.
    """
    store = snapshots.read(spark, tables.store, snapshots.parts_with(spark, tables.store, rules, "times_id"))
    wanted = rules.select("times_id", "item_id").distinct()
    results = current_valid(restrict_to(store, wanted, ["times_id", "item_id"]), EVAL_ROW_COLUMNS)
    staged_rows = f"{staging}/rows"
    restrict_to(ev.attach_groups(results, members), rules, REQUEST_KEY).write.parquet(staged_rows)
    outputs = ev_outputs(spark.read.parquet(staged_rows), rules)
    keys = rules.select(*REQUEST_KEY)
    for stage, name in enumerate(("group_statistics", "lab_scores", "pass_rates"), 1):
        table = getattr(tables, name)
        sinks.replace_results(spark, table, outputs[name], keys, REQUEST_KEY)
        written = restrict_to(snapshots.read(spark, table, snapshots.parts_of(sinks.in_blocks(keys), ["round_block"])), keys, REQUEST_KEY)
        marks = written.select(*ev.PROGRESS_KEY).distinct().withColumn("progress", F.lit(stage))
        sinks.replace_results(spark, tables.progress, marks, keys.withColumn("progress", F.lit(stage)), [*REQUEST_KEY, "progress"])


def ev_outputs(rows: DataFrame, rules: DataFrame) -> dict[str, DataFrame]:
    from ..plans.evaluation import evaluation_outputs
    return evaluation_outputs(rows, rules)


def start_evaluation_refresh(requests: DataFrame, tables: Tables, members: Callable[[SparkSession], DataFrame],
                             checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Evaluate each request in the micro-batch where it arrives.

    ``members`` is called once per micro-batch, so membership changes are
    picked up (it may read a relational table through ``read_jdbc``).
    """
    def work(spark, batch, batch_id, staging):
        evaluation_batch(spark, batch, members(spark), tables, staging)

    return _start(requests, _staged("evaluation", work), checkpoint, trigger, "evaluation_refresh")


def touched_rules(rules: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """The rules whose round and analyte occur together in an accepted report message."""
    return restrict_to(rules, accepted_rows, ["times_id", "item_id"])


def start_reevaluation(changes: DataFrame, tables: Tables, members: Callable[[SparkSession], DataFrame],
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Ingest report changes and evaluate again every group that they touch, by the rules applied before.

    Published pass rates so follow corrected and late results.  It writes the
    same tables as ``start_evaluation_refresh``; let the two take turns, as a
    table has one writer at a time.
    """
    def work(spark, batch, batch_id, staging):
        accepted_rows = ingest_batch(spark, batch, batch_id, tables, staging)
        if accepted_rows is None or not snapshots.latest(spark, tables.rules):
            return
        touched_rules(snapshots.read(spark, tables.rules), accepted_rows).write.parquet(f"{staging}/touched")
        touched = spark.read.parquet(f"{staging}/touched")
        if not touched.isEmpty():
            evaluate(spark, touched, members(spark), tables, staging)

    return _start(changes, _staged("reevaluation", work), checkpoint, trigger, "reevaluation")


def membership_table(tables_dir: str) -> Callable[[SparkSession], DataFrame]:
    """Membership read from a folder of tables at each call."""
    return lambda spark: read_table(spark, tables_dir, "group_members")


# Statistics of each micro-batch alone ---------------------------------------------------


def start_batch_statistics(changes: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, statistics of its own accepted reports by lot, instrument, method and reagent.

    ``batch`` names the offsets that a micro-batch covers, so a replayed one
    replaces its rows, and another checkpoint adds its own.
    """
    from ..plans.messages import batch_statistics_of

    def run(batch: DataFrame, batch_id: int) -> None:
        # One row per topic and partition of the stream.
        covered = sorted(tuple(r) for r in offset_audit(batch).collect())
        name = " ".join(f"{topic}:{part}:{first}-{until}" for topic, part, first, until, _ in covered)
        if name:
            out = batch_statistics_of(msg.accepted(msg.classify_reports(batch)))
            snapshots.put_part(batch.sparkSession, path, name, out.withColumn("batch", F.lit(name)))

    return _start(changes, run, checkpoint, trigger, "batch_statistics")


# Running counts ---------------------------------------------------------------------------


def report_count_keys(changes: DataFrame) -> DataFrame:
    """(center_id, plan_id, spec_id) of each readable message with an image; any op_type."""
    d = msg.decode_envelopes(changes).where(F.col("readable") & F.col("image").isNotNull())
    return d.select(*[msg.as_integer(msg.image_field(k)).alias(k) for k in ("center_id", "plan_id", "spec_id")])


def tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """Pieces of each line split at single spaces; empty pieces dropped, text kept exactly."""
    return lines.select(F.explode(F.split(F.col(value), " ")).alias("token")).where(F.col("token") != "")


def with_seeds(counts: DataFrame, keys: Sequence[str], seeds: DataFrame | None,
               count_col: str) -> DataFrame:
    """Running counts plus seed counts per key; keys only in the seeds keep their seed."""
    if seeds is None:
        return counts
    keys = list(keys)
    both = counts.select(*keys, F.col(count_col).alias("_n")).unionByName(
        seeds.select(*keys, F.col(seeds.columns[-1]).cast("long").alias("_n"))
    )
    return both.groupBy(*keys).agg(F.sum("_n").alias(count_col))


def start_running_counts(keyed: DataFrame, keys: Sequence[str], count_col: str, table: str,
                         checkpoint: str, seeds: DataFrame | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running count per key, kept in the stream's state store and mirrored to ``table``.

    The aggregation runs in update mode: each micro-batch delivers the new
    totals of the keys it touched, and only these are written.  As totals only
    grow, a key's largest is its present one (``running_totals``).  Now and then
    the written totals are merged.  Seeds are added to every total.
    """
    keys = list(keys)
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    seeded = None if seeds is None else seeds.select(*keys, F.col(seeds.columns[-1]).cast("long").alias(count_col))

    def work(spark: SparkSession, batch: DataFrame, batch_id: int, staging: str) -> None:
        now = snapshots.latest(spark, table)
        if seeded is not None and not now:
            snapshots.put_part(spark, table, "seeds", seeded)
        totals = batch
        if seeded is not None:
            totals = batch.alias("b").join(seeded.withColumnRenamed(count_col, "_seed").alias("s"), _eq(keys), "left").select(
                *[F.col(f"b.{k}").alias(k) for k in keys], (F.col(f"b.{count_col}") + F.coalesce("_seed", F.lit(0))).alias(count_col))
        snapshots.put_part(spark, table, f"{checkpoint} {batch_id}", totals)
        if now and len(now.folders) >= MERGED_BATCHES:
            parts = snapshots.latest(spark, table).folders
            snapshots.put_part(spark, table, "merged", running_totals(spark, table, keys, count_col), parts)

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_staged("counts", work))
    w = w.trigger(**(trigger or {"processingTime": "60 seconds"}))
    return w.start()


# Micro-batches whose totals lie side by side before they are merged.
MERGED_BATCHES = 50


def running_totals(spark: SparkSession, table: str, keys: Sequence[str], count_col: str) -> DataFrame:
    """The present total of each key in a table of running counts."""
    return snapshots.read(spark, table).groupBy(*keys).agg(F.max(count_col).alias(count_col))


def _eq(keys: Sequence[str]):
    cond = None
    for k in keys:
        c = F.col(f"b.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    return cond
