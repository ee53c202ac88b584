"""Page views enriched with user profiles.

Page views arrive as delimited ``viewtime,userid,pageid`` text on a keyless
topic; user profiles arrive as JSON on a topic keyed by user id, where a null
value deletes the user.  The jobs decode both, join each view to the profile
current at the view's record time (a left as-of join), and derive filters and
tumbling-window counts from the enriched stream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtable.config import work_folder
from streamtable.functions import json as J
from streamtable.functions.time import epoch_ms
from streamtable.operators import decode
from streamtable.operators.fold import reduce_by_key
from streamtable.operators.joins import as_of_join
from streamtable.operators.records import first_n
from streamtable.operators.tables import latest_by_key
from streamtable.operators.windows import count_having, tumbling_count
from streamtable.plans.common import topic_text
from streamtable.sources.sinks import publish_json, read_avro, read_published_json, write_avro

#: Page-view values by position.
VIEW_FIELDS = [("viewtime", "bigint"), ("userid", "string"), ("pageid", "string")]
#: User-profile values: field path and kind.
PROFILE_FIELDS = {"registertime": "integer", "gender": "string", "regionid": "string"}

#: Profile fields that successive versions may add to.
MERGED_FIELDS = ["registertime", "gender", "regionid", "interests", "zipcode", "city"]

ENRICHED_COLUMNS = ["partition", "offset", "userid", "pageid", "regionid", "gender"]
ENRICHED_SCHEMA = ("partition INT, offset BIGINT, userid STRING, pageid STRING, "
                   "regionid STRING, gender STRING")


def view_records(records: DataFrame) -> DataFrame:
    """Page-view records with their decoded fields, ``fits`` and ``reason``."""
    d = decode.delimited(F.col("value_text"), VIEW_FIELDS)
    return records.select("topic", "partition", "offset", "timestamp", "value_text",
                          *[c.alias(n) for n, c in d.fields.items()],
                          d.fits.alias("fits"), d.reason.alias("reason"))


def conforming_views(records: DataFrame) -> DataFrame:
    """Views that fit the delimited schema, with ``t`` the record time in ms."""
    return (view_records(records).where("fits")
            .select("partition", "offset", "timestamp", epoch_ms(F.col("timestamp")).alias("t"),
                    "viewtime", "userid", "pageid"))


def profile_versions(records: DataFrame, more: Mapping[str, Column] | None = None) -> DataFrame:
    """User-profile versions keyed by the record key, with ``more`` columns read from ``_json``.

    A null value is a delete.  Values that are not JSON objects or carry a
    field of the wrong kind are skipped: they are not versions at all.
    Records with a null key are ignored.
    """
    d = decode.json_fields(F.col("value_text"), PROFILE_FIELDS, F.col("_json"))
    deleted = F.col("value").isNull()
    keyed = J.with_parsed(records.where(F.col("key").isNotNull()), F.col("value_text"))
    return (keyed
            .select(F.col("key_text").alias("userid"), "partition", "offset", "timestamp",
                    *[F.when(~deleted, c).alias(n) for n, c in d.fields.items()],
                    *[F.when(~deleted, c).alias(n) for n, c in (more or {}).items()],
                    deleted.alias("deleted"), d.fits.alias("_fits"))
            .where(F.col("deleted") | F.col("_fits")).drop("_fits"))


def enrich(views: DataFrame, versions: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Each view joined to its user's version current at the view's record time.

    The version is the greatest by (record time, offset) at or before the view;
    with none, or a delete, the profile columns are NULL.  The result keeps the
    view's own columns and adds ``p_``-prefixed profile columns; ``userid`` is
    the matched version's key.  ``counted`` is as in :func:`as_of_join`.
    """
    v = versions.select(*[F.col(c).alias("p_" + c) for c in versions.columns])
    joined = as_of_join(views.withColumnRenamed("userid", "view_userid"), v,
                        event_key="view_userid", version_key="p_userid",
                        event_time="timestamp", version_time="p_timestamp",
                        tiebreak=["p_offset"], how="left",
                        counted=None if counted is None else counted.withColumnRenamed("userid", "view_userid"))
    live = ~F.coalesce(F.col("p_deleted"), F.lit(True))
    return joined.select(
        "partition", "offset", "timestamp", "t", "viewtime", "view_userid", "pageid",
        F.when(live, F.col("p_userid")).alias("userid"),
        F.when(live, F.col("p_regionid")).alias("regionid"),
        F.when(live, F.col("p_gender")).alias("gender"),
        F.when(live, F.col("p_partition")).alias("profile_partition"),
        F.when(live, F.col("p_offset")).alias("profile_offset"),
        F.when(live, F.col("p_registertime")).alias("registertime"))


def enriched_views(spark: SparkSession, data_dir: str) -> DataFrame:
    views = conforming_views(topic_text(spark, data_dir, "pageviews"))
    versions = profile_versions(topic_text(spark, data_dir, "user_profiles", distinct=False))
    # Finding frequent users does not need copies dropped, which shuffles all records.
    return enrich(views, versions, conforming_views(topic_text(spark, data_dir, "pageviews", distinct=False)))


def publish_views(enriched: DataFrame, path: str, topic: str) -> None:
    """Persists enriched views as a topic; each record keeps the time of its view."""
    publish_json(enriched, path, topic, timestamp=F.col("timestamp"), columns=ENRICHED_COLUMNS)


def views_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Conforming views with ``partition``, ``offset`` and ``columns``, copies dropped.

    Only the decoded columns asked for are shuffled to find the copies, never
    the raw values.
    """
    views = conforming_views(topic_text(spark, data_dir, "pageviews", distinct=False))
    return views.select("partition", "offset", *columns).distinct()


# ----------------------------------------------------------------- jobs


def decode_delimited_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views decoded by position into typed columns; misfits dropped."""
    return views_once(spark, data_dir, "timestamp", "viewtime", "userid", "pageid")


def pageview_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view records that do not fit, with the rule each one breaks.

    The failing records are written to a quarantine folder and read back;
    conforming records are untouched.
    """
    bad = (view_records(topic_text(spark, data_dir, "pageviews")).where(~F.col("fits"))
           .select("partition", "offset", F.col("value_text").alias("value"), "reason"))
    folder = work_folder(spark, "pageview_quarantine")
    bad.write.parquet(folder)
    return spark.read.parquet(folder)


def pageview_first_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Page ids of the first ``n`` views by (record time, partition, offset)."""
    views = views_once(spark, data_dir, "timestamp", "pageid")
    top = first_n(views, n, ["timestamp", "partition", "offset"])
    return top.select("rank", "partition", "offset", "pageid")


def page_window_counts(spark: SparkSession, data_dir: str, size: str = "60 seconds") -> DataFrame:
    """Views per page and tumbling window of record time."""
    views = views_once(spark, data_dir, "timestamp", "pageid")
    return tumbling_count(views, "timestamp", size, ["pageid"], "views")


def repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user, page and minute where the pair was seen more than once.

    The windowed table is written as Avro and read back from the files.
    """
    views = views_once(spark, data_dir, "timestamp", "userid", "pageid")
    counts = tumbling_count(views, "timestamp", "1 minute", ["userid", "pageid"], "visits")
    folder = work_folder(spark, "repeat_visits")
    write_avro(count_having(counts, "visits", 1), folder)
    return read_avro(spark, folder)


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's views grouped into visits that end after 30 minutes without one.

    Views of one half-hour of the clock always share a visit, so they are first
    reduced to one row per user and half-hour.  Only those rows are put in order,
    which keeps users with very many views small.
    """
    views = views_once(spark, data_dir, "timestamp", "userid", "pageid").where("userid is not null")
    view = F.struct("timestamp", "partition", "offset", "pageid")
    parts = views.groupBy("userid", F.window("timestamp", "30 minutes").alias("half_hour")).agg(
        F.min(view).alias("entry"), F.max(view).alias("exit"), F.count("*").alias("views"))
    in_order = Window.partitionBy("userid").orderBy("entry")
    starts = parts.withColumn("starts", F.coalesce(
        F.col("entry.timestamp") > F.lag("exit.timestamp").over(in_order) + F.expr("INTERVAL 30 MINUTES"), F.lit(True)))
    visits = starts.withColumn("visit", F.sum(F.col("starts").cast("int")).over(in_order)).groupBy("userid", "visit").agg(
        F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("views").alias("views"))
    return visits.select("userid", F.col("entry.timestamp").alias("visit_start"), F.col("exit.timestamp").alias("visit_end"),
                         "views", F.col("entry.pageid").alias("entry_page"), F.col("exit.pageid").alias("exit_page"))


def pageview_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched view stream, persisted as topic ``pageviews_enriched``
    (JSON values) and read back from it."""
    folder = work_folder(spark, "pageviews_enriched")
    publish_views(enriched_views(spark, data_dir), folder, "pageviews_enriched")
    return read_published_json(spark, folder, ENRICHED_SCHEMA)


def female_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched views whose gender is exactly ``FEMALE``, persisted as
    stream ``pageviews_female``."""
    female = enriched_views(spark, data_dir).where(F.col("gender") == "FEMALE")
    folder = work_folder(spark, "pageviews_female")
    publish_views(female, folder, "pageviews_female")
    return read_published_json(spark, folder, ENRICHED_SCHEMA)


def female_pageviews_r8_r9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female enriched views in regions matching ``%_8`` or ``%_9``
    (SQL LIKE), written to topic ``pageviews_enriched_r8_r9``."""
    female = enriched_views(spark, data_dir).where(F.col("gender") == "FEMALE")
    region = female.where(F.col("regionid").like("%_8") | F.col("regionid").like("%_9"))
    folder = work_folder(spark, "pageviews_enriched_r8_r9")
    publish_views(region, folder, "pageviews_enriched_r8_r9")
    return read_published_json(spark, folder, ENRICHED_SCHEMA)


def region_counts(enriched: DataFrame) -> DataFrame:
    """Enriched views per gender, region and 30-second window, above one."""
    counts = tumbling_count(enriched, "timestamp", "30 seconds", ["gender", "regionid"], "numusers")
    return count_having(counts, "numusers", 1)


def pageview_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which gender and region groups had more than one view in each
    30-second window.  The windowed table is written as Avro and read back."""
    folder = work_folder(spark, "pageview_region_counts")
    write_avro(region_counts(enriched_views(spark, data_dir)), folder)
    return read_avro(spark, folder)


def pageview_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view with its own fields and the profile version it matched."""
    e = enriched_views(spark, data_dir)
    return e.select("partition", "offset", F.col("t").alias("view_ms"),
                    F.col("view_userid").alias("userid"), "pageid", "profile_partition",
                    "profile_offset", "registertime", "gender", "regionid")


def latest_profiles(records: DataFrame) -> DataFrame:
    """The user table: per key the highest-offset version, deletes applied."""
    versions = profile_versions(records)
    return latest_by_key(versions, ["userid"], ["offset"],
                         ["registertime", "gender", "regionid", "timestamp"],
                         deleted="deleted").withColumnRenamed("timestamp", "updated_at")


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest profile; last to arrive wins, deletes applied."""
    return latest_profiles(topic_text(spark, data_dir, "user_profiles", distinct=False)).select(
        "userid", "registertime", "gender", "regionid", "updated_at")


def merge_profiles(earlier: Column, later: Column) -> Column:
    """One profile from two successive ones: later fields count, missing ones keep the earlier value.

    A delete forgets all that came before it.
    """
    fields = [F.coalesce(later[f], F.when(~later["forgets"], earlier[f])).alias(f) for f in MERGED_FIELDS]
    return F.struct(*fields, (later["versions"] + F.when(later["forgets"], 0).otherwise(earlier["versions"])).alias("versions"),
                    later["timestamp"].alias("timestamp"), later["deleted"].alias("deleted"),
                    (earlier["forgets"] | later["forgets"]).alias("forgets"))


def users_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each present user's successive profiles merged field by field, and how many there were."""
    j = F.col("_json")
    versions = profile_versions(topic_text(spark, data_dir, "user_profiles", distinct=False), {
        "interests": J.text_list(j, "interests"), "zipcode": J.text_or_missing(j, "contactinfo.zipcode"),
        "city": J.text_or_missing(j, "contactinfo.city")}).distinct()
    counted = versions.withColumn("versions", (~F.col("deleted")).cast("long")).withColumn("forgets", F.col("deleted"))
    merged = reduce_by_key(counted, ["userid"], ["offset", "partition"], [*MERGED_FIELDS, "versions", "timestamp", "deleted", "forgets"],
                           merge_profiles)
    return merged.where("NOT deleted").select("userid", *MERGED_FIELDS, "versions", F.col("timestamp").alias("updated_at"))
