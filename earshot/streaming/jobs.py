"""Streaming jobs. Each takes source folders where table files arrive and an output folder.

Every job runs to the end of the available input with an ``availableNow``
trigger and returns its current result read back from its sink. Run it
again with the same output folder and it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot import schemas
from earshot.operators import payloads, staging, weather
from earshot.operators.staging import COPY_ORDER
from earshot.session import materialize, use_utc
from earshot.sources import landing
from earshot.sources.warehouse import Warehouse
from earshot.streaming.common import (
    latest_per_key, prefer_rocksdb_state, read_changes, run_until_drained, start, stream_table, write_changes,
)

PLAY_COLUMNS = [f.name for f in schemas.PLAYS.fields]


def stream_land_play_payloads(spark: SparkSession, payload_dir: str, out_root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate payloads as they arrive; land accepted plays and quarantine the rest.

    Two file sinks with their own checkpoints: each keeps a log of the
    files it committed, so a restart neither loses nor repeats a payload.
    Validation is stateless, so nothing is dropped for lateness.
    """
    use_utc(spark)
    checked = payloads.with_checks(stream_table(spark, payload_dir, "play_payloads", max_files_per_trigger))
    landed = payloads.landed_plays(checked).withColumn("arrival_date", F.to_date("arrived_at"))
    rejected = payloads.quarantined_payloads(checked).withColumn("received_date", F.to_date("received_at"))
    q1 = start(landed.select(*[f.name for f in landing.LANDED.fields]), f"{out_root}/_checkpoints/plays",
               output_mode="append", sink_path=f"{out_root}/plays", partition_by=["arrival_date", "source"])
    q2 = start(rejected.select(*[f.name for f in landing.QUARANTINE.fields]), f"{out_root}/_checkpoints/quarantine",
               output_mode="append", sink_path=f"{out_root}/quarantine", partition_by=["received_date"])
    run_until_drained(q1)
    run_until_drained(q2)
    return spark.read.schema(landing.LANDED).parquet(f"{out_root}/plays").select(*payloads.LANDED_COLUMNS)


def stream_dedup_plays(spark: SparkSession, plays_dir: str, out_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the earliest copy per play id as copies arrive, in any order and however late.

    A streaming ``min(struct)`` per id keeps one row of state per id; in
    update mode each micro-batch emits only ids whose kept copy changed,
    which are stored as that batch's changes.
    """
    use_utc(spark)
    prefer_rocksdb_state(spark)
    plays = stream_table(spark, plays_dir, "plays", max_files_per_trigger)
    others = [c for c in PLAY_COLUMNS if c != "id" and c not in COPY_ORDER]
    kept = plays.groupBy("id").agg(F.min(F.struct(*COPY_ORDER, *others)).alias("_row"))
    kept = kept.select("id", *[F.col(f"_row.{c}").alias(c) for c in COPY_ORDER + others]).select(*PLAY_COLUMNS)
    changes = f"{out_root}/changes"
    q = start(kept, f"{out_root}/_checkpoint", lambda df, bid: write_changes(df, changes, bid))
    run_until_drained(q)
    return latest_per_key(read_changes(spark, changes, schemas.PLAYS), ["id"])


def stream_location_hour_buckets(spark: SparkSession, plays_dir: str, out_root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each new (cell, UTC hour) once, as plays land; a late play adds only an unseen hour.

    Streaming deduplication keeps one state row per bucket ever seen (the
    set is bounded by cells x hours) and the file sink commits exactly once.
    """
    use_utc(spark)
    prefer_rocksdb_state(spark)
    plays = stream_table(spark, plays_dir, "plays", max_files_per_trigger)
    buckets = plays.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        weather.grid_bucket("latitude").alias("lat_bucket"),
        weather.grid_bucket("longitude").alias("lon_bucket"),
        weather.hour_bucket("played_at").alias("time_bucket"),
    ).dropDuplicates(["lat_bucket", "lon_bucket", "time_bucket"])
    q = start(buckets, f"{out_root}/_checkpoint", output_mode="append", sink_path=f"{out_root}/buckets")
    run_until_drained(q)
    return spark.read.schema("lat_bucket double, lon_bucket double, time_bucket string").parquet(f"{out_root}/buckets")


def stream_weather_ingest(spark: SparkSession, responses_dir: str, out_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Store each cell-day's earliest-fetched answer as hourly rows, replacing it if an earlier one arrives.

    State is one chosen answer per cell-day; a micro-batch rewrites the
    hourly rows only of the cell-days whose choice changed. Each change also
    stores a row without an hour, so an answer with empty lists replaces the
    rows of a later one.
    """
    use_utc(spark)
    prefer_rocksdb_state(spark)
    answers = stream_table(spark, responses_dir, "weather_responses", max_files_per_trigger).where(
        F.col("hourly").isNotNull())
    chosen = answers.groupBy(*weather.CELL_DAY).agg(
        F.min(F.struct("fetched_at", "response_id", "hourly")).alias("_a")
    ).select(*weather.CELL_DAY, "_a.response_id", "_a.hourly")
    changes = f"{out_root}/changes"

    def handle(df: DataFrame, batch_id: int) -> None:
        hours = weather.explode_hourly_weather(df).drop("response_id")
        write_changes(hours.unionByName(df.select(*weather.CELL_DAY), allowMissingColumns=True), changes, batch_id)

    run_until_drained(start(chosen, f"{out_root}/_checkpoint", handle))
    return latest_per_key(read_changes(spark, changes, schemas.BRONZE_WEATHER), weather.CELL_DAY).where(
        F.col("hour").isNotNull())


HOURLY_DELTA = "hour_start timestamp, d_plays long, d_ms long, d_ms_count long"
# What decides which copy of a play is kept and how long it lasted; values after these in the order change neither.
HOURLY_COPY = COPY_ORDER[:COPY_ORDER.index("duration_ms") + 1]


def _hourly_deltas(plays: DataFrame) -> DataFrame:
    """What each micro-batch adds to the hours: an id whose kept copy changed leaves its old hour and enters its new one.

    The state of an id is its copies with the time of the micro-batch that brought them. Those
    of the current one tell what is new; a replayed micro-batch has the same time again.
    """
    copies = plays.select("id", F.struct(F.struct(*HOURLY_COPY).alias("copy"), F.current_timestamp().alias("came")).alias("seen"))
    seen = copies.groupBy("id").agg(F.collect_set("seen").alias("seen")).withColumn("now", F.current_timestamp())
    kept = seen.select(
        F.array_min("seen.copy").alias("kept"),
        F.array_min(F.filter("seen", lambda s: s.came != F.col("now")).getField("copy")).alias("before"))

    def delta(copy: str, sign: int) -> Column:
        length = F.col(f"{copy}.duration_ms")
        return F.struct(
            F.date_trunc("hour", F.col(f"{copy}.played_at")).alias("hour_start"), F.lit(sign).cast("long").alias("d_plays"),
            (F.coalesce(length, F.lit(0)) * sign).cast("long").alias("d_ms"),
            F.when(length.isNull(), 0).otherwise(sign).cast("long").alias("d_ms_count"))

    changed = kept.where(~F.col("kept").eqNullSafe(F.col("before")))
    left = F.when(F.col("before").isNotNull(), delta("before", -1))
    return changed.select(F.inline(F.array_compact(F.array(left, delta("kept", 1)))))


def stream_hourly_plays(spark: SparkSession, plays_dir: str, out_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays and minutes per UTC hour over deduplicated plays, kept current as copies land.

    State per play id holds its copies. When an earlier copy arrives,
    the id is retracted from its old hour and added to its new one, so each
    id counts once, in the hour of its kept copy. Each micro-batch stores
    its per-hour deltas; the table is their sum.
    """
    from earshot.functions.measures import minutes_from_ms_sum

    use_utc(spark)
    prefer_rocksdb_state(spark)
    plays = stream_table(spark, plays_dir, "plays", max_files_per_trigger)
    deltas = _hourly_deltas(plays)
    changes = f"{out_root}/changes"

    def handle(df: DataFrame, batch_id: int) -> None:
        per_hour = df.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in ("d_plays", "d_ms", "d_ms_count")])
        write_changes(per_hour, changes, batch_id)

    run_until_drained(start(deltas, f"{out_root}/_checkpoint", handle))
    totals = read_changes(spark, changes, T.StructType.fromDDL(HOURLY_DELTA)).groupBy("hour_start").agg(
        F.sum("d_plays").alias("plays"), F.sum("d_ms").alias("_ms"), F.sum("d_ms_count").alias("_n"))
    return totals.where(F.col("plays") > 0).select(
        "hour_start", F.col("plays").cast("bigint").alias("plays"),
        F.when(F.col("_n") > 0, minutes_from_ms_sum(F.col("_ms"))).alias("minutes"),
    )


ANSWER_TYPE = "struct<lat_bucket:double,lon_bucket:double,fetched_at:timestamp,response_id:bigint," \
              "hourly:struct<time:array<string>,temperature_2m:array<double>,apparent_temperature:array<double>," \
              "precipitation:array<double>,weather_code:array<bigint>,wind_speed_10m:array<double>>,date:date>"


def _maintain_enriched(spark: SparkSession, out_root: str, codes: DataFrame, with_artist_mart: bool):
    from earshot.operators import enrich, marts

    wh = Warehouse(spark, out_root)
    wh.ensure_tables()

    def handle(df: DataFrame, batch_id: int) -> None:
        df.persist()
        plays = df.where(F.col("kind") == "play").select("play.*")
        # A replayed batch finds its plays merged already; the enriched table still tells the dates they left.
        shown = read_enriched(spark, out_root).join(plays.select("id").distinct(), "id", "left_semi")
        left_dates = [r.play_date for r in shown.select("play_date").distinct().collect()]
        play_dates = wh.merge_plays(plays)
        weather_dates = wh.merge_answers(df.where(F.col("kind") == "weather").select("answer.*"))
        dates = sorted({*left_dates, *play_dates, *weather_dates})
        if dates:
            merged = wh.merged_plays().where(F.col("play_date").isin(dates)).drop("play_date")
            hours = weather.explode_hourly_weather(wh.answers().where(F.col("date").isin(dates))).drop("response_id")
            enriched = enrich.enrich_plays(staging.stage_plays(merged), hours, codes)
            wh.replace_dates("silver/enriched", enriched, "play_date", dates)
            if with_artist_mart:
                changed = read_enriched(spark, out_root).where(F.col("play_date").isin(dates))
                _update_artists(wh, marts.artist_days(changed), dates, batch_id)
        df.unpersist()

    return handle


ARTIST_DAYS = ("artist_name string, track_id string, weather_category string, time_of_day string, plays long, duration_ms long, "
               "temperature_f decimal(34,6), temperatures long, first_played timestamp, last_played timestamp, play_date date")
ARTISTS = ("artist_name string, total_plays long, unique_tracks long, total_minutes double, avg_temp_f double, "
           "most_common_weather string, most_common_time_of_day string, first_played timestamp, last_played timestamp")


def _update_artists(wh: Warehouse, days: DataFrame, dates: list, batch_id: int) -> None:
    """Replace the artists' parts of ``dates`` and write the mart rows of the artists whose parts changed.

    Other artists' rows are not computed. The changed artists are noted before
    any part is replaced, so a replayed batch still knows them.
    """
    from earshot.operators import marts

    spark = wh.spark
    names = T.StructType.fromDDL("artist_name string")
    noted = read_changes(spark, wh.path("silver/changed_artists"), names).where(F.col("batch_id") == batch_id).select("artist_name")
    wh.ensure_table("silver/artist_days", T.StructType.fromDDL(ARTIST_DAYS))
    stored = wh.read("silver/artist_days", T.StructType.fromDDL(ARTIST_DAYS))
    days = materialize(days.select(*stored.columns), "artist-days")
    before = stored.where(F.col("play_date").isin(dates))
    differing = before.exceptAll(days).unionByName(days.exceptAll(before)).select("artist_name").union(noted).distinct()
    write_changes(materialize(differing, "changed-artists"), wh.path("silver/changed_artists"), batch_id)
    wh.replace_dates("silver/artist_days", days, "play_date", dates)
    changed = read_changes(spark, wh.path("silver/changed_artists"), names).where(F.col("batch_id") == batch_id).select("artist_name")
    rows = marts.plays_by_artist_from_days(
        wh.read("silver/artist_days", T.StructType.fromDDL(ARTIST_DAYS)).join(changed, "artist_name", "left_semi"))
    # An artist without plays left gets a row without figures.
    write_changes(changed.join(rows, "artist_name", "left"), wh.path("gold/artist_changes"), batch_id)


def read_enriched(spark: SparkSession, out_root: str) -> DataFrame:
    from earshot.operators.enrich import ENRICHED_COLUMNS

    try:
        return spark.read.parquet(f"{out_root}/silver/enriched").select(*ENRICHED_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ENRICHED_COLUMNS))


def _plays_and_answers(spark: SparkSession, plays_dir: str, responses_dir: str, max_files: int | None) -> DataFrame:
    plays = stream_table(spark, plays_dir, "plays", max_files).select(
        F.lit("play").alias("kind"), F.struct(*PLAY_COLUMNS).alias("play"), F.lit(None).cast(ANSWER_TYPE).alias("answer"))
    answers = stream_table(spark, responses_dir, "weather_responses", max_files).select(
        F.lit("weather").alias("kind"),
        F.lit(None).cast(schemas.PLAYS.simpleString()).alias("play"),
        F.struct("lat_bucket", "lon_bucket", "fetched_at", "response_id", "hourly", "date").alias("answer"),
    )
    return plays.unionByName(answers)


def stream_enrich_plays(spark: SparkSession, plays_dir: str, responses_dir: str, codes: DataFrame, out_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the enriched fact current as plays and weather answers arrive, in either order.

    Each micro-batch merges new plays into the id-deduplicated table and new
    answers into the per-cell-day answer table, both partitioned by date,
    then recomputes the enriched rows of just the play dates it touched. A
    play whose weather arrives later is rewritten with it; plays without
    weather keep NULL weather columns.
    """
    use_utc(spark)
    stream = _plays_and_answers(spark, plays_dir, responses_dir, max_files_per_trigger)
    run_until_drained(start(stream, f"{out_root}/_checkpoint", _maintain_enriched(spark, out_root, codes, False),
                            output_mode="append"))
    return read_enriched(spark, out_root)


def stream_plays_by_artist(spark: SparkSession, plays_dir: str, responses_dir: str, codes: DataFrame,
                           out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the artist mart current from the enriched stream.

    Each artist's plays are summed up by day. A micro-batch replaces the days it
    touched and computes only the mart rows of artists whose days changed.
    """
    use_utc(spark)
    stream = _plays_and_answers(spark, plays_dir, responses_dir, max_files_per_trigger)
    run_until_drained(start(stream, f"{out_root}/_checkpoint", _maintain_enriched(spark, out_root, codes, True),
                            output_mode="append"))
    changes = read_changes(spark, f"{out_root}/gold/artist_changes", T.StructType.fromDDL(ARTISTS))
    return latest_per_key(changes, ["artist_name"]).where("total_plays is not null")
