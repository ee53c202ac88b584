"""Streaming forms of the jobs.

Each job reads its topics as streams from the oldest record and runs until
everything available is processed (``trigger(availableNow=True)``).  Results
come back from what the query wrote: a file sink's committed files, or the
micro-batch folders of :func:`streamtable.streaming.runner.run_batches`,
folded where the output mode emits updates.  Several jobs stop after their
first micro-batch and resume from the checkpoint, which shows that a restart
neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.config import session_conf, work_folder
from streamtable.operators.tables import changelog_fold, latest_by_key
from streamtable.operators.windows import tumbling_count
from streamtable.plans import messages as M
from streamtable.plans import orders as O
from streamtable.plans import pageviews as PV
from streamtable.plans import tweets as TW
from streamtable.plans import warehouses as W
from streamtable.plans.common import table_path, topic_text
from streamtable.sources.offsets import OFFSETS_PER_TRIGGER, read_offsets_stream
from streamtable.sources.tables import StoredTable
from streamtable.sources.topics import distinct_records, read_topic, read_topic_stream, stream_path, with_text
from streamtable.streaming.asof import END_OF_INPUT_MS, as_of_stream, control_schema, end_of_input, event_groups, state_partitions
from streamtable.streaming.revisions import Revisions
from streamtable.streaming.runner import emitted, last_result, run_batches, run_file_sink, run_updates
from streamtable.streaming.table_join import table_join_stream

PROFILE_COLUMNS = ["registertime", "gender", "regionid", "timestamp"]
#: Files each topic source takes per micro-batch.
FILES_PER_TRIGGER = 100
# Other streams with a lateness bound take no such limit unless the caller sets one: a
# watermark moves between micro-batches, and files of a stored topic need not be
# in time order, so records of files read later would be dropped as late.


def topic_stream(spark: SparkSession, data_dir: str, name: str, per_trigger: int | None = None,
                 distinct: bool = True) -> DataFrame:
    s = read_topic_stream(spark, table_path(data_dir, name), per_trigger)
    return with_text(distinct_records(s) if distinct else s)


def table_stream(spark: SparkSession, data_dir: str, name: str, per_trigger: int | None = None) -> DataFrame:
    """A table that is not a topic dump, read continuously with its own columns."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(per_trigger))
    return reader.parquet(stream_path(path))


# ----------------------------------------------------------------- scans


def topic_stream_scan(spark: SparkSession, data_dir: str,
        offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """The messages topic read continuously; stopped after its first
    micro-batch and resumed from the checkpoint.

    Copies of a record are dropped where its offset is read, so no seen ids are kept.
    """
    folder = work_folder(spark, "topic_stream_scan")

    def query() -> DataFrame:
        records = read_offsets_stream(spark, table_path(data_dir, "message_log"), limit=offsets_per_trigger)
        return with_text(records).select(
            "partition", "offset", "timestamp", F.col("key_text").alias("key"),
            F.col("value_text").alias("value"))

    run_file_sink(query(), "parquet", folder + "/out", folder + "/checkpoint", stop_after_first=True)
    run_file_sink(query(), "parquet", folder + "/out", folder + "/checkpoint", until_idle=True)
    return spark.read.parquet(folder + "/out")


# ----------------------------------------------------------------- users


def user_versions_stream(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    # Picking the highest offset is insensitive to copies, so no dedupe state.
    return PV.profile_versions(topic_stream(spark, data_dir, "user_profiles", files_per_trigger,
                                            distinct=False))


def users_changelog_stream(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The user table's updates as a changelog (update mode), folded.

    Each micro-batch emits one row per touched key with its current latest
    version, a delete as a row flagged ``deleted`` with null fields.
    """
    updates = latest_by_key(user_versions_stream(spark, data_dir, files_per_trigger), ["userid"], ["offset"],
                            PROFILE_COLUMNS + ["deleted"])
    folder = work_folder(spark, "users_changelog_stream")
    run = run_batches(updates, folder + "/out", folder + "/checkpoint", mode="update")
    table = changelog_fold(emitted(spark, run), ["userid"], ["_epoch"], PROFILE_COLUMNS, "deleted")
    return table.select("userid", "registertime", "gender", "regionid",
                        F.col("timestamp").alias("updated_at"))


def users_table_upsert(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stored latest-profile table maintained by upserting each micro-batch.

    A micro-batch writes only to the parts of the table that hold its users.
    Deletes stay in the stored table with their offset, so a late copy of an older
    profile does not bring a user back.  The query stops after its first batch and
    resumes from its checkpoint.
    """
    folder = work_folder(spark, "users_table")
    versions = user_versions_stream(spark, data_dir, files_per_trigger).select("userid", *PROFILE_COLUMNS, "offset", "deleted")
    parts = spark.sparkContext.defaultParallelism if spark.sparkContext.master.startswith("local") else 64
    table = StoredTable(folder + "/table", versions.schema, ["userid"], ["offset"], "deleted", parts)
    table.upsert(spark.createDataFrame([], versions.schema), 0)

    for first in (True, False):
        run_updates(versions, lambda batch, epoch: table.upsert(batch, epoch + 1), folder + "/checkpoint", "append", first)
    return table.read(spark).select("userid", "registertime", "gender", "regionid", F.col("timestamp").alias("updated_at"))


def users_table_handover(spark: SparkSession, data_dir: str, since: str = "2026-11-02 12:00:00",
        offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """The user table, loaded in one go up to a time and kept by a stream from there on.

    Per partition, the first offset whose record time reaches ``since`` (UTC) is
    handed over: what lies before it is loaded and stored as the table, and the
    stream starts exactly there.  It stops after its first micro-batch and resumes
    from its checkpoint.  ``live`` tells users whose latest record was streamed.
    """
    path = table_path(data_dir, "user_profiles")
    records = read_topic(spark, path)
    reached = F.min(F.when(F.col("timestamp") >= F.lit(since).cast("timestamp"), F.col("offset")))
    folder = work_folder(spark, "users_handover")
    records.groupBy("partition").agg(F.coalesce(reached, F.max("offset") + 1).alias("start")).write.parquet(folder + "/handover")
    handover = spark.read.parquet(folder + "/handover")
    columns = [*PROFILE_COLUMNS, "offset", "deleted"]
    before = with_text(records.join(F.broadcast(handover), "partition").where("offset < start").select(records.columns))
    latest_by_key(PV.profile_versions(before), ["userid"], ["offset"], columns).write.parquet(folder + "/loaded")

    def changes() -> DataFrame:
        return PV.profile_versions(with_text(read_offsets_stream(spark, path, handover, offsets_per_trigger))) \
            .select("userid", *columns)

    run = run_batches(changes(), folder + "/out", folder + "/checkpoint", stop_after_first=True)
    run = run_batches(changes(), folder + "/out", folder + "/checkpoint", run=run, until_idle=True)
    both = spark.read.parquet(folder + "/loaded").withColumn("live", F.lit(False)).unionByName(
        emitted(spark, run).drop("_epoch").withColumn("live", F.lit(True)))
    table = latest_by_key(both, ["userid"], ["offset"], [*PROFILE_COLUMNS, "live"], deleted="deleted")
    return table.select("userid", "registertime", "gender", "regionid", F.col("timestamp").alias("updated_at"), "live")


def tweet_users_changelog_stream(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The tweet archive's embedded user table kept by a stream (update mode).

    The archive's files are read as a stream.  Each micro-batch emits, for
    every user id it touched, the user object last in archive order so far;
    the state is one row per user id, and the grouping combines map-side, so
    a user with many tweets adds no shuffle weight.  Stopped after its first
    micro-batch and resumed from the checkpoint; the folded changelog is the
    table the batch job builds.
    """
    archive = table_stream(spark, data_dir, "tweet_archive", files_per_trigger).select("file", "line_no", "line")
    updates = latest_by_key(TW.embedded_users(archive), ["user_id"], TW.ARCHIVE_ORDER, ["user_json"])
    folder = work_folder(spark, "tweet_users_changelog_stream")
    run = run_batches(updates, folder + "/out", folder + "/checkpoint", mode="update",
                      stop_after_first=True)
    run = run_batches(updates, folder + "/out", folder + "/checkpoint", mode="update", run=run)
    return TW.user_fields(latest_by_key(emitted(spark, run), ["user_id"], ["_epoch"], ["user_json"]))


# ----------------------------------------------------------------- page views


def late_view_revision(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Views per minute as a stream with no watermark (update mode), folded:
    a late record revises its own window."""
    views = PV.conforming_views(topic_stream(spark, data_dir, "pageviews", files_per_trigger))
    counts = tumbling_count(views, "timestamp", "1 minute", [], "views")
    folder = work_folder(spark, "late_view_revision")
    run = run_batches(counts, folder + "/out", folder + "/checkpoint", mode="update")
    return latest_by_key(emitted(spark, run), ["window_start"], ["_epoch"], ["window_end", "views"])


def page_traffic_rollup(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Each page's hourly views and busiest minute, built from minute counts that late views revise.

    One stream counts views per page and minute and publishes every revised count
    with the withdrawal of the old one; it stops after its first micro-batch and
    resumes.  A second stream adds the revisions up.  An hour keeps the counts of
    its sixty minutes, so its greatest can fall as well as rise.
    """
    folder = work_folder(spark, "page_traffic_rollup")
    local = spark.sparkContext.master.startswith("local")
    counts = tumbling_count(PV.conforming_views(topic_stream(spark, data_dir, "pageviews", files_per_trigger)),
                            "timestamp", "1 minute", ["pageid"], "views").drop("window_end")
    revisions = Revisions(counts, ["window_start", "pageid"], folder, spark.sparkContext.defaultParallelism if local else 64)
    for first in (True, False):
        run_updates(counts, revisions.publish, folder + "/counts-checkpoint", stop_after_first=first)

    revised = spark.readStream.schema(revisions.schema).option("maxFilesPerTrigger", str(files_per_trigger)) \
        .parquet(revisions.folder).withColumn("minute", F.minute("window_start"))
    minutes = F.array(*(F.sum(F.when(F.col("minute") == m, F.col("sign") * F.col("views")).otherwise(0)) for m in range(60)))
    hours = revised.groupBy(F.date_trunc("hour", "window_start").alias("window_start"), "pageid").agg(minutes.alias("minutes"))
    run = run_batches(hours, folder + "/hours", folder + "/hours-checkpoint", mode="update")
    table = latest_by_key(emitted(spark, run), ["window_start", "pageid"], ["_epoch"], ["minutes"])
    peak = F.array_max("minutes")
    return table.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "pageid",
        F.aggregate("minutes", F.lit(0).cast("long"), lambda a, b: a + b).alias("views"),
        F.size(F.filter("minutes", lambda m: m > 0)).cast("long").alias("active_minutes"), peak.alias("peak_views"),
        F.timestamp_seconds(F.unix_seconds("window_start") + 60 * (F.array_position("minutes", peak) - 1)).alias("peak_start"))


def json_file_export(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The enriched view stream written as JSON-lines files and read back.

    The enriched views are persisted as topic ``pageviews_enriched``; a
    checkpointed JSON file sink streams that topic, stopping after its first
    micro-batch and resuming, and the folder is read with declared types.
    """
    folder = work_folder(spark, "json_file_export")
    PV.publish_views(PV.enriched_views(spark, data_dir), folder + "/pageviews_enriched", "pageviews_enriched")

    def query() -> DataFrame:
        rec = read_topic_stream(spark, folder + "/pageviews_enriched", files_per_trigger)
        return rec.select(F.from_json(rec["value"].cast("string"), PV.ENRICHED_SCHEMA).alias("r")
                          ).select("r.*")

    run_file_sink(query(), "json", folder + "/out", folder + "/checkpoint", stop_after_first=True)
    run_file_sink(query(), "json", folder + "/out", folder + "/checkpoint")
    return spark.read.schema(PV.ENRICHED_SCHEMA).json(folder + "/out")


def enrichment_stream(spark: SparkSession, data_dir: str, control: str, files_per_trigger: int,
                       lateness: str = "3 hours") -> DataFrame:
    views = PV.conforming_views(topic_stream(spark, data_dir, "pageviews", files_per_trigger,
                                             distinct=False))
    views = views.withColumnRenamed("userid", "view_userid")
    versions = PV.profile_versions(topic_stream(spark, data_dir, "user_profiles", files_per_trigger,
                                                distinct=False))
    versions = versions.select(F.col("userid").alias("p_userid"), "timestamp",
                               F.col("partition").alias("p_partition"),
                               F.col("offset").alias("p_offset"), "registertime",
                               "gender", "regionid", "deleted")
    ctl = spark.readStream.schema(control_schema()).parquet(control)
    backlog = PV.conforming_views(topic_text(spark, data_dir, "pageviews", distinct=False))
    out = as_of_stream(views, versions, ctl, "view_userid", "p_userid", "timestamp", "timestamp",
                       ["partition", "offset"], ["p_offset"],
                       ["partition", "offset", "t", "pageid"], ["p_userid", "gender", "regionid", "deleted"],
                       lateness=lateness, how="left",
                       groups=event_groups(backlog, "userid", control + "-groups"))
    live = F.col("_matched") & ~F.col("deleted")
    return out.select("partition", "offset", F.timestamp_millis("t").alias("timestamp"),
                      F.when(live, F.col("p_userid")).alias("userid"), "pageid",
                      F.when(live, F.col("regionid")).alias("regionid"),
                      F.when(live, F.col("gender")).alias("gender"))


def control_folder(spark: SparkSession, folder: str) -> str:
    control = folder + "/control"
    spark.createDataFrame([], control_schema()).write.parquet(control)
    return control


def pageview_enrichment_stream(spark: SparkSession, data_dir: str,
        files_per_trigger: int | None = None) -> DataFrame:
    """The as-of enrichment run live over both topics (append mode).

    Views are held until both inputs have passed their time, so a late
    profile version still applies to the views it precedes.  Once the topics
    are drained, an end-of-input control row flushes the views still held.
    """
    folder = work_folder(spark, "pageview_enrichment_stream")
    control = control_folder(spark, folder)
    query = enrichment_stream(spark, data_dir, control, files_per_trigger).select(*PV.ENRICHED_COLUMNS)
    run = run_batches(query, folder + "/out", folder + "/checkpoint", mode="append",
                      state_partitions=state_partitions(spark, control + "-groups"))
    end_of_input(spark, control)
    query = enrichment_stream(spark, data_dir, control, files_per_trigger).select(*PV.ENRICHED_COLUMNS)
    run = run_batches(query, folder + "/out", folder + "/checkpoint", mode="append", run=run)
    return emitted(spark, run).drop("_epoch")


def _message_author_stream(spark: SparkSession, data_dir: str, control: str,
                           files_per_trigger: int) -> DataFrame:
    msgs = M.timed_messages(topic_stream(spark, data_dir, "message_log", files_per_trigger, distinct=False))
    msgs = msgs.withColumn("t", F.unix_millis("timestamp"))
    versions = M.author_profile_versions(topic_stream(spark, data_dir, "author_updates", files_per_trigger,
                                                      distinct=False))
    ctl = spark.readStream.schema(control_schema()).parquet(control)
    backlog = M.timed_messages(topic_text(spark, data_dir, "message_log", distinct=False))
    out = as_of_stream(msgs, versions, ctl, "user_id", "a_id", "timestamp", "a_time",
                       ["partition", "offset"], ["a_partition", "a_offset"],
                       ["partition", "offset", "t", "user_id", "created_at"],
                       ["a_partition", "a_offset", "name", "screen_name", "followers_count"], how="inner",
                       groups=event_groups(backlog, "user_id", control + "-groups"))
    return M.as_of_author_output(out.withColumn("timestamp", F.timestamp_millis("t")))


def message_author_as_of_stream(spark: SparkSession, data_dir: str,
        files_per_trigger: int | None = None) -> DataFrame:
    """Live messages joined to their author's profile as of each message's
    record time, over both topics as streams (append mode).

    A message is held until both topics have passed its time, so an author
    version that arrives late still applies to the messages it precedes.
    Once the topics are drained, an end-of-input control row flushes the
    messages still held.  The result equals the batch as-of join.
    """
    folder = work_folder(spark, "message_author_as_of_stream")
    control = control_folder(spark, folder)
    joined = _message_author_stream(spark, data_dir, control, files_per_trigger)
    run = run_batches(joined, folder + "/out", folder + "/checkpoint", mode="append",
                      state_partitions=state_partitions(spark, control + "-groups"))
    end_of_input(spark, control)
    run = run_batches(_message_author_stream(spark, data_dir, control, files_per_trigger),
                      folder + "/out", folder + "/checkpoint", mode="append", run=run)
    return emitted(spark, run).drop("_epoch")


#: Spark flags any stateful operator after one that may emit rows behind the
#: watermark.  The count after the enrichment groups by a time column without
#: a watermark, so nothing downstream drops those rows as late.
_CHAINED_STATE_CHECK = "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"


def region_counts_resume(spark: SparkSession, data_dir: str,
        files_per_trigger: int | None = None) -> DataFrame:
    """Region window counts over the live enrichment, stopped after the first
    micro-batch and resumed from the checkpoint; the folded counts keep the
    groups above one view."""
    folder = work_folder(spark, "region_counts_resume")
    control = control_folder(spark, folder)

    def run(prev=None, first=False):
        e = enrichment_stream(spark, data_dir, control, files_per_trigger)
        q = tumbling_count(e, "timestamp", "30 seconds", ["gender", "regionid"], "numusers")
        with session_conf(spark, _CHAINED_STATE_CHECK, "false"):
            return run_batches(q, folder + "/out", folder + "/checkpoint", mode="update",
                               stop_after_first=first, run=prev,
                               state_partitions=state_partitions(spark, control + "-groups"))

    r = run(first=True)
    r = run(r)
    end_of_input(spark, control)
    r = run(r)
    counts = latest_by_key(emitted(spark, r), ["window_start", "gender", "regionid"], ["_epoch"],
                           ["window_end", "numusers"])
    return counts.where(F.col("numusers") > 1).select(
        "window_start", "window_end", "gender", "regionid", "numusers")


def region_counts_append(spark: SparkSession, data_dir: str,
        files_per_trigger: int | None = None, lateness: str = "3 hours") -> DataFrame:
    """Region window counts emitted once per closed window, with bounded state.

    Two chained queries: the live enrichment writes enriched views to a file
    sink, in the order it releases them (by event time); a second query reads
    that folder as a stream with a watermark and counts per 30-second window
    in append mode, so each window is written once, when it closes, and its
    state is dropped.  An end-of-input control row closes the last windows.
    """
    folder = work_folder(spark, "region_counts_append")
    control = control_folder(spark, folder)
    enriched = enrichment_stream(spark, data_dir, control, files_per_trigger)
    run_file_sink(enriched, "parquet", folder + "/enriched", folder + "/enriched-checkpoint",
                  state_partitions=state_partitions(spark, control + "-groups"))
    end_of_input(spark, control)
    enriched = enrichment_stream(spark, data_dir, control, files_per_trigger)
    run_file_sink(enriched, "parquet", folder + "/enriched", folder + "/enriched-checkpoint")

    # Every committed file per trigger: the files of one released batch share
    # its time range, which may be wider than the lateness.
    views = (spark.readStream.schema(enriched.schema).parquet(folder + "/enriched")
             .select(F.lit("e").alias("_kind"), "timestamp", "gender", "regionid"))
    ctl = spark.readStream.schema(control_schema()).parquet(control).select(
        "_kind", F.col("_ts").alias("timestamp"), F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("string").alias("regionid"))
    # The control row is removed after the watermark has seen it; the filter
    # names the event-time column, so it is not moved below the watermark.
    end = F.timestamp_millis(F.lit(END_OF_INPUT_MS))
    timed = views.unionByName(ctl).withWatermark("timestamp", lateness).where(F.col("timestamp") < end)
    counts = tumbling_count(timed, "timestamp", "30 seconds", ["gender", "regionid"], "numusers")
    closed = counts.where(F.col("numusers") > 1)
    run_file_sink(closed, "parquet", folder + "/counts", folder + "/counts-checkpoint")
    return spark.read.parquet(folder + "/counts")


# ----------------------------------------------------------------- orders


def order_shipment_join_stream(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The order-shipment interval join over both topics as streams, with no
    lateness limit (append mode; both sides kept as state)."""
    o = O.orders(topic_stream(spark, data_dir, "new_orders", files_per_trigger))
    s = O.shipments(topic_stream(spark, data_dir, "shipments", files_per_trigger))
    folder = work_folder(spark, "order_shipment_join_stream")
    run_file_sink(O.pair_orders_shipments(o, s), "parquet", folder + "/out", folder + "/checkpoint")
    return spark.read.parquet(folder + "/out")


def order_shipment_join_bounded(spark: SparkSession, data_dir: str,
        offsets_per_trigger: int = OFFSETS_PER_TRIGGER, lateness: str = "3 hours") -> DataFrame:
    """The order-shipment interval join with watermarks on both streams.

    With both record times watermarked, Spark drops an order or shipment from
    the join state once no record within the hour can still arrive, so state
    holds only the last hour plus ``lateness`` of each side.  Records later
    than ``lateness`` are dropped.  Both topics are read by offset, so the times
    of a micro-batch lie close together however the records lie in files.
    """
    def timed(name: str) -> DataFrame:
        return with_text(read_offsets_stream(spark, table_path(data_dir, name), limit=offsets_per_trigger))

    o = O.orders(timed("new_orders")).withWatermark("timestamp", lateness)
    s = O.shipments(timed("shipments")).withWatermark("timestamp", lateness)
    folder = work_folder(spark, "order_shipment_join_bounded")
    run_file_sink(O.pair_orders_shipments(o, s), "parquet", folder + "/out", folder + "/checkpoint", until_idle=True)
    return spark.read.parquet(folder + "/out")


# ----------------------------------------------------------------- warehouses


def warehouse_join_changelog(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The warehouse table-table join as a stream of revisions, folded."""
    loc = W.location_versions(topic_stream(spark, data_dir, "warehouse_locations", files_per_trigger,
                                                 distinct=False))
    size = W.size_versions(topic_stream(spark, data_dir, "warehouse_sizes", files_per_trigger,
                                            distinct=False))
    changes = table_join_stream(loc, size, "warehouse_id", "offset", "deleted",
                                ["city", "country"], ["square_footage"])
    folder = work_folder(spark, "warehouse_join_changelog")
    run = run_batches(changes, folder + "/out", folder + "/checkpoint", mode="update")
    return changelog_fold(emitted(spark, run), ["warehouse_id"], ["_epoch"],
                          ["city", "country", "square_footage"], "_deleted")


# ----------------------------------------------------------------- catalog


def register_relations(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Names the decoded page-view stream ``pageviews_original`` and the user
    table ``users_original``."""
    views = PV.conforming_views(topic_stream(spark, data_dir, "pageviews", files_per_trigger))
    views.select("viewtime", "userid", "pageid").createOrReplaceTempView("pageviews_original")
    PV.users_latest(spark, data_dir).select("registertime", "gender", "regionid", "userid") \
        .createOrReplaceTempView("users_original")


def answer(spark: SparkSession, statement: str, mode: str = "append") -> DataFrame:
    """The result of any SELECT over registered names.

    A statement that reads a stream runs as a stream over all it holds; one that
    groups a stream needs ``mode="complete"``.
    """
    result = spark.sql(statement)
    if not result.isStreaming:
        return result
    folder = work_folder(spark, "answer")
    run = run_batches(result, folder + "/out", folder + "/checkpoint", mode=mode)
    return last_result(spark, run) if mode == "complete" else emitted(spark, run).drop("_epoch")


PAGE_AUDIENCE = """
SELECT v.pageid, u.regionid, u.gender, count(*) AS views
FROM pageviews_original v LEFT JOIN users_original u ON v.userid = u.userid
GROUP BY v.pageid, u.regionid, u.gender"""


def sql_page_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per page and the viewers' current region and gender, asked in SQL by name."""
    register_relations(spark, data_dir)
    return answer(spark, PAGE_AUDIENCE, mode="complete")


def _same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two frames hold the same rows, by their number and sum of hashes."""
    sums = [df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in (left, right)]
    return sums[0] == sums[1]


def named_relations(spark: SparkSession, data_dir: str,
        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Registers the decoded page-view stream and the user table under names
    that SQL can query, and lists what is registered.

    Both are then read by name, and a difference from the decoded input raises.
    A scratch name is registered and dropped to show that a dropped name is
    no longer listed.
    """
    register_relations(spark, data_dir, files_per_trigger)
    decoded = {"pageviews_original": PV.views_once(spark, data_dir, "viewtime", "userid", "pageid").drop("partition", "offset"),
               "users_original": PV.users_latest(spark, data_dir).select("registertime", "gender", "regionid", "userid")}
    for name, rows in decoded.items():
        if not _same_rows(answer(spark, f"SELECT * FROM {name}"), rows):
            raise RuntimeError(f"{name} does not answer with its decoded input")
    users = decoded["users_original"]
    users.createOrReplaceTempView("users_scratch")
    spark.catalog.dropTempView("users_scratch")
    listed = []
    for t in spark.catalog.listTables():
        if t.name.lower() not in ("pageviews_original", "users_original"):
            continue
        rel = spark.table(t.name)
        cols = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in rel.schema.fields)
        listed.append((t.name.lower(), "stream" if rel.isStreaming else "table", cols))
    return spark.createDataFrame(listed, "name STRING, kind STRING, columns STRING")
