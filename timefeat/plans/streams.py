"""Stream-fed feature views: decoded message streams and pushed events, kept current.

Each ``*_job`` runs its streams to completion over what is available now
(``availableNow``), then returns the feature table as readers see it. Its tables
and checkpoints lie in the folder ``run``: a job that gets the folder of an earlier
run takes in only what has arrived since, one without starts a new folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.session import utc_jobs
from timefeat import session
from timefeat import timeutil as tu
from timefeat.functions import columns as fc
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import Agg
from timefeat.operators.continuous import continuous_features
from timefeat.plans import ads
from timefeat.sinks import periods
from timefeat.sources import landing, streams as st
from timefeat.sources import tables as tb
from timefeat.streaming import archive as sa
from timefeat.streaming import jobs as sj
from timefeat.streaming import versions
from timefeat.streaming.keyed import continuous_rows

ROW_ID = "_row_id"
CUTOFF = "2024-07-01"


# ---------------------------------------------------------------- decoding
def records_stream(spark: SparkSession, folder: str, start_after=None) -> DataFrame:
    """Raw stream records as a stream from the first retained record, or from ``start_after`` (arrival time)."""
    s = st.file_stream(spark, folder, "stream_records", st.RECORD_SCHEMA)
    if start_after is not None:
        s = s.where(F.col("arrival_ts") >= tu.lit_ts(start_after))
    return s


def start_after(spark, folder, run, position: str = "earliest"):
    """Arrival time a stream starts after: None for ``earliest``; for ``latest``,
    the newest arrival present when the run first started, kept in the run
    folder so that restarts resume from the same point."""
    if position == "earliest":
        return None
    if position != "latest":
        raise ValueError("position is 'earliest' or 'latest'")
    marker = f"{run}/start_position"
    if not st.is_dir(spark, marker):
        raw = spark.read.schema(st.RECORD_SCHEMA).parquet(tb.table_path(folder, "stream_records"))
        raw.agg(F.max("arrival_ts").alias("after")).write.parquet(marker)
    after = spark.read.parquet(marker).first()["after"]
    return None if after is None else tu.instant_micros(after) + 1


def decode_transactions_into(spark, folder, run, position: str = "earliest") -> str:
    """Decode the transaction stream from ``position`` ('earliest' replays all retained
    records; 'latest' takes only records arriving after the first start)."""
    records = records_stream(spark, folder, start_after(spark, folder, run, position))
    sj.await_all(sj.decode_stream(records, st.decode_transactions, st.TRANSACTION_OUTPUT, f"{run}/transactions", f"{run}/ck/decode_transactions"))
    return f"{run}/transactions"


def decode_impressions_into(spark, folder, run, position: str = "earliest") -> str:
    records = records_stream(spark, folder, start_after(spark, folder, run, position))
    sj.await_all(sj.decode_stream(records, st.decode_impressions, st.IMPRESSION_OUTPUT, f"{run}/impressions", f"{run}/ck/decode_impressions"))
    return f"{run}/impressions"


def decode_transaction_stream_job(spark, folder, run=None, position="earliest"):
    """The transaction message stream decoded into typed rows; undecodable records quarantined.

    In production start with ``position='latest'``, which takes the newest records only.
    """
    run = run or session.run_dir(spark, "decode_transactions")
    return _txn_log(spark, decode_transactions_into(spark, folder, run, position))()


def decode_impression_stream_job(spark, folder, run=None, position="earliest"):
    """The ad impression message stream decoded into typed rows; undecodable records quarantined."""
    run = run or session.run_dir(spark, "decode_impressions")
    return _impression_rows(spark, decode_impressions_into(spark, folder, run, position))


def _archive(spark, events, columns, unique, run, table) -> str:
    """Keep the catalog table *table* (by default one named after the run folder) current from decoded events; returns its name."""
    table = table or f"archive_{hashlib.sha256(run.encode()).hexdigest()[:16]}"
    date = F.date_format("timestamp", "yyyy-MM-dd").alias("datestr")
    events = events.select("sequence_number", *columns, date)
    sa.dated_table(spark, table, f"{run}/archive", events.schema, "datestr")
    sa.archive(spark, events, table, unique, "sequence_number", "timestamp", "datestr", f"{run}/ck/archive")
    return table


# ---------------------------------------------------------------- transaction stream views
def _txn_log(spark, path):
    return lambda: st.decoded_rows(spark, path, st.decode_transactions, st.TRANSACTION_OUTPUT)


def _txn_events(spark, path) -> DataFrame:
    return st.decoded_rows(spark, path, st.decode_transactions, st.TRANSACTION_OUTPUT, stream=True)


def _impression_rows(spark, path, stream=False) -> DataFrame:
    return st.decoded_rows(spark, path, st.decode_impressions, st.IMPRESSION_OUTPUT, stream)


def one_per_transaction(df: DataFrame) -> DataFrame:
    return tb.dedupe_by(df, "transaction_id")


def amount_text(df: DataFrame) -> DataFrame:
    return df.withColumn("amt", fc.decimal_text(F.col("amt")))


AGGREGATION_FEATURES = [
    Agg("amt", "sum", "1h"), Agg("amt", "mean", "1h"), Agg("amt", "count", "1h"), Agg("amt", "min", "1h"),
    Agg("amt", "max", "1h"), Agg("amt", "stddev_pop", "1h"), Agg("amt", "stddev_samp", "1h"),
    Agg("amt", "var_pop", "1h"), Agg("amt", "var_samp", "1h"), Agg("amt", "approx_percentile", "1h", percentile=0.5),
    Agg("amt", "first", "1h", n=2), Agg("amt", "last", "1h"), Agg("amt", "last", "1h", n=2),
    Agg("merchant", "first_distinct", "1h", n=2), Agg("merchant", "last_distinct", "1h", n=2),
]
AMOUNT_METRICS = [Agg("amt", f, w) for w in ("1h", "1d", "3d") for f in ("sum", "mean")]
RECENT = [Agg("amt", "last_distinct", "1h", n=10)]
CONTINUOUS_COUNTS = [Agg("transaction", "count", w) for w in ("1m", "30m", "1h")]


def _run_transaction_tiles(spark, folder, run, interval, aggs, prepare=lambda d: d) -> str:
    """Decode the transaction stream into ``run`` and keep its tiles current; returns the tile folder."""
    decoded = decode_transactions_into(spark, folder, run)

    def tiles_of(df):
        return tl.tile_table(prepare(one_per_transaction(df)), ["user_id"], "timestamp", interval, aggs, tiebreak="transaction_id")

    sj.await_all(sj.tile_stream(
        _txn_events(spark, decoded), _txn_log(spark, decoded), tiles_of, ["user_id"], "timestamp", interval,
        f"{run}/tiles", f"{run}/ck/tiles",
    ))
    return f"{run}/tiles"


def _tiled_transaction_view(spark, folder, name, interval, aggs, prepare=lambda d: d, run=None):
    run = run or session.run_dir(spark, name)
    tiles = versions.current_rows(spark, _run_transaction_tiles(spark, folder, run, interval, aggs, prepare), ["user_id", tl.TILE])
    return tl.features_from_tiles(tiles, ["user_id"], interval, aggs)


def user_transaction_aggregation_features_job(spark, folder, run=None):
    """Fifteen one-hour amount and merchant aggregates per user, every five minutes, from the stream."""
    return _tiled_transaction_view(spark, folder, "aggregation_features", "5m", AGGREGATION_FEATURES, run=run)


def user_transaction_amount_metrics_job(spark, folder, run=None, lateness=sa.LATENESS):
    """Amount metrics per user and 10-minute tile, kept current from the transaction stream.

    Tiles are held in Spark's state for ``lateness`` after an event's time; tiles that get later records are
    recomputed from the decoded log. ``run`` names a run folder to resume from its checkpoints.
    """
    run = run or session.run_dir(spark, "amount_metrics")
    decoded = decode_transactions_into(spark, folder, run)
    tiled = (["user_id"], "timestamp", "10m")

    def tiles_of(df):
        return tl.tile_table(one_per_transaction(df), *tiled, AMOUNT_METRICS, tiebreak="transaction_id")

    query = sj.stateful_tile_stream(
        _txn_events(spark, decoded), *tiled, AMOUNT_METRICS, f"{run}/tiles", f"{run}/ck/tiles", watermark=lateness, dedupe=["transaction_id"]
    )
    sj.await_all(query)
    sj.await_all(sj.late_tile_stream(
        _txn_events(spark, decoded), sa.watermark_of(query), _txn_log(spark, decoded), tiles_of, *tiled, f"{run}/tiles", f"{run}/ck/late"
    ))
    return tl.features_from_tiles(versions.current_rows(spark, f"{run}/tiles", ["user_id", tl.TILE]), ["user_id"], "10m", AMOUNT_METRICS)


def user_recent_transactions_job(spark, folder, run=None):
    """Per user and 10-minute tile, the last ten distinct amounts as text within the hour before it."""
    return _tiled_transaction_view(spark, folder, "recent_transactions", "10m", RECENT, amount_text, run=run)


def _continuous_transaction_view(spark, folder, name, aggs, prepare=lambda d: d, run=None, lateness=sa.LATENESS):
    """Rows per streamed transaction, from state that is kept per user for the longest window and ``lateness``."""
    run = run or session.run_dir(spark, name)
    decoded = decode_transactions_into(spark, folder, run)
    ready = lambda df: prepare(df).withColumn("transaction", F.lit(1))
    log = lambda: ready(_txn_log(spark, decoded)())
    return continuous_rows(
        spark, ready(_txn_events(spark, decoded)), log, ["user_id"], "timestamp", "transaction_id", aggs, f"{run}/rows", f"{run}/ck", lateness
    )


def user_continuous_transaction_count_job(spark, folder, run=None):
    """Per-transaction counts over trailing 1m, 30m, 1h. ``run`` names a run folder to resume from its checkpoints."""
    f = _continuous_transaction_view(spark, folder, "continuous_count", CONTINUOUS_COUNTS, run=run)
    return f.select("transaction_id", "user_id", "timestamp", *[a.feature_name("continuous") for a in CONTINUOUS_COUNTS])


def user_transaction_amount_metrics_continuous_job(spark, folder, run=None):
    """Per streamed transaction, the user's amount sum and mean over 1 hour, 1 day and 3 days ending at it."""
    f = _continuous_transaction_view(spark, folder, "amount_metrics_continuous", AMOUNT_METRICS, run=run)
    return f.select("transaction_id", "user_id", "timestamp", *[a.feature_name("continuous") for a in AMOUNT_METRICS])


def user_transaction_aggregation_features_continuous_job(spark, folder, run=None):
    """The fifteen one-hour aggregates per streamed transaction, over the hour ending at it."""
    f = _continuous_transaction_view(spark, folder, "aggregation_continuous", AGGREGATION_FEATURES, run=run)
    return f.select("transaction_id", "user_id", "timestamp", *[a.feature_name("continuous") for a in AGGREGATION_FEATURES])


def user_recent_transactions_continuous_job(spark, folder, run=None):
    """Per streamed transaction, the user's last ten distinct amounts as text within the hour ending at it."""
    f = _continuous_transaction_view(spark, folder, "recent_continuous", RECENT, amount_text, run=run)
    return f.select("transaction_id", "user_id", "timestamp", *[a.feature_name("continuous") for a in RECENT])


def last_transaction_amount_stream_job(spark, folder, run=None, table=None):
    """Latest amount per user from the stream, by event time, whatever the arrival order.

    The catalog table ``table`` keeps every transaction once, by event date, for as-of reads at any past time.
    """
    run = run or session.run_dir(spark, "last_amount_stream")
    decoded = decode_transactions_into(spark, folder, run)
    cols = ["user_id", "timestamp", "transaction_id", "amt"]
    table = _archive(spark, _txn_events(spark, decoded), cols, cols, run, table)
    known = spark.table(table).where(F.col("user_id").isNotNull())
    return sj.latest_by_key(known, ["user_id"], ["timestamp", "transaction_id"], ["amt"]).select("user_id", "timestamp", "amt")


def user_amount_metrics_current_job(spark, folder, run=None):
    """Amount metrics per user with windows ending at the tile after the newest event (leading edge).

    The stored snapshot is replaced on each update.
    """
    run = run or session.run_dir(spark, "amount_metrics_current")
    decoded = decode_transactions_into(spark, folder, run)
    step = tu.micros("10m")

    def tiles_of(df):
        return tl.tile_table(one_per_transaction(df), ["user_id"], "timestamp", "10m", AMOUNT_METRICS)

    sj.await_all(sj.tile_stream(
        _txn_events(spark, decoded), _txn_log(spark, decoded), tiles_of, ["user_id"], "timestamp", "10m", f"{run}/tiles", f"{run}/ck/tiles"
    ))
    tiles = versions.current_rows(spark, f"{run}/tiles", ["user_id", tl.TILE])
    newest = _txn_log(spark, decoded)().agg(F.max(tu.ts_us("timestamp")).alias("e")).first()["e"]
    if newest is None:
        return tl.features_from_tiles(tiles.where(F.lit(False)), ["user_id"], "10m", AMOUNT_METRICS)
    edge = newest - newest % step + step
    lo_tile = (edge - tu.micros("3d")) // step + 1
    tiles = tiles.where(F.col(tl.TILE) >= F.lit(lo_tile))
    anchors = tiles.select("user_id").distinct().withColumn(tl.TILE, F.lit(edge // step))
    wf = tl.window_features(tiles, ["user_id"], "10m", AMOUNT_METRICS, anchors=anchors)
    names = [a.feature_name("10m") for a in AMOUNT_METRICS]
    current = wf.where(F.col(tl.ANCHOR)).select("user_id", tu.us_ts(F.col(tl.TILE) * F.lit(step)).alias("timestamp"), *names)
    periods.write_snapshot(spark, current, f"{run}/current")
    return periods.read_periods(spark, f"{run}/current")


def _window_start(first):
    """Time from which events can still count in a three-day window that ends at ``first`` or later."""
    return tu.instant_micros(first) - tu.micros("3d")


def user_amount_metrics_with_backfill_job(spark, folder, cutoff=CUTOFF, first="2024-06-28", last="2024-07-03", run=None):
    """History tiles from the batch table before the cutoff, live tiles from the stream from it on."""
    run = run or session.run_dir(spark, "amount_metrics_backfill")
    decoded = decode_transactions_into(spark, folder, run)
    cut = tu.lit_ts(cutoff)
    history = tb.time_range(tb.read(spark, folder, "card_transactions"), "timestamp", _window_start(first), cutoff)
    hist_tiles = tl.tile_table(one_per_transaction(history), ["user_id"], "timestamp", "10m", AMOUNT_METRICS)

    def tiles_of(df):
        return tl.tile_table(one_per_transaction(df), ["user_id"], "timestamp", "10m", AMOUNT_METRICS)

    live_log = _txn_log(spark, decoded)
    sj.await_all(sj.tile_stream(
        _txn_events(spark, decoded).where(F.col("timestamp") >= cut), lambda: live_log().where(F.col("timestamp") >= cut),
        tiles_of, ["user_id"], "timestamp", "10m", f"{run}/tiles", f"{run}/ck/tiles",
    ))
    live = versions.current_rows(spark, f"{run}/tiles", ["user_id", tl.TILE])
    f = tl.features_from_tiles(hist_tiles.unionByName(live.select(*hist_tiles.columns)), ["user_id"], "10m", AMOUNT_METRICS)
    return f.where((F.col("timestamp") >= tu.lit_ts(first)) & (F.col("timestamp") <= tu.lit_ts(last)))


# ---------------------------------------------------------------- impression stream views
IMPRESSION_SCHEMA = ", ".join(
    f"{c} {t}" for c, t in [
        ("clicked", "bigint"), ("auction_id", "string"), ("num_ads_bid", "bigint"), ("ad_id", "bigint"), ("ad_campaign_id", "bigint"),
        ("partner_domain_name", "string"), ("content_keyword", "string"), ("ad_content_id", "bigint"), ("ad_group_id", "string"),
        ("ad_display_placement", "string"), ("ad_destination_domain_id", "bigint"), ("partner_id", "bigint"), ("is_pwa", "boolean"),
        ("user_uuid", "string"), ("timestamp", "timestamp"), ("datestr", "string"),
    ]
)


def _with_row_id(df: DataFrame) -> DataFrame:
    """A stable id for rows without one: their file and position, the same in stream and batch reads."""
    return df.withColumn(ROW_ID, F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")))


def _impressions_stream(spark, folder):
    return st.file_stream(spark, folder, "ad_impressions", IMPRESSION_SCHEMA)


def _impressions_log(spark, folder):
    return lambda: spark.read.schema(IMPRESSION_SCHEMA).parquet(tb.table_path(folder, "ad_impressions"))


def impression_stream_archive_job(spark, folder, run=None, table=None, unique=tuple(tb.IMPRESSION_COLUMNS), start=None, end=None):
    """Every impression of the message stream once, in a catalog table partitioned by event date.

    Impressions that are equal in the columns ``unique`` are one impression sent again; without columns all records are kept.
    ``table`` names the catalog table. ``start`` and ``end`` limit what is returned; only their dates are read.
    """
    run = run or session.run_dir(spark, "impression_archive")
    decoded = decode_impressions_into(spark, folder, run)
    table = _archive(spark, _impression_rows(spark, decoded, stream=True), tb.IMPRESSION_COLUMNS, list(unique), run, table)
    return tb.catalog_table(spark, table, start=start, end=end, date_col="datestr").select(*tb.IMPRESSION_COLUMNS, "datestr")


def _hourly_impression_view(spark, folder, name, keys, tiles_fn, aggs, run=None):
    run = run or session.run_dir(spark, name)
    events = ads.impression_events(_impressions_stream(spark, folder))
    log = _impressions_log(spark, folder)
    sj.await_all(sj.tile_stream(
        events, lambda: ads.impression_events(log()), tiles_fn, keys, "timestamp", "1h", f"{run}/tiles", f"{run}/ck/tiles"
    ))
    tiles = versions.current_rows(spark, f"{run}/tiles", keys + [tl.TILE])
    return tl.features_from_tiles(tiles, keys, "1h", aggs)


def user_impression_counts_job(spark, folder, run=None):
    """Impressions per ad user over 1 hour, 1 day and 3 days, hourly, from the impression stream."""
    return _hourly_impression_view(spark, folder, "impression_counts", ["user_id"], ads.user_impression_counts_tiles, ads.IMPRESSION_AGGS, run)


def user_ad_impression_counts_job(spark, folder, run=None):
    """Impressions per (ad user, ad) over 1 hour, 1 day and 3 days, hourly, from the impression stream."""
    return _hourly_impression_view(spark, folder, "ad_impression_counts", ["user_id", "ad_id"], ads.user_ad_impression_counts_tiles, ads.IMPRESSION_AGGS, run)


def user_click_counts_job(spark, folder, run=None):
    """Declared click counts (non-null values) per ad user over 1 hour, 1 day and 3 days, hourly."""
    return _hourly_impression_view(spark, folder, "click_counts", ["user_id"], ads.user_click_counts_tiles, ads.CLICK_COUNT_AGGS, run)


def user_click_sum_job(spark, folder, run=None):
    """Clicks per ad user over 1 hour, 1 day and 3 days, hourly."""
    return _hourly_impression_view(spark, folder, "click_sum", ["user_id"], ads.user_click_sum_tiles, ads.CLICK_SUM_AGGS, run)


def user_impression_counts_with_backfill_job(spark, folder, cutoff=CUTOFF, first="2024-06-28", last="2024-07-03", run=None):
    """History tiles from the impressions table before the cutoff, live tiles from the decoded stream from it on."""
    run = run or session.run_dir(spark, "impression_counts_backfill")
    decoded = decode_impressions_into(spark, folder, run)
    cut = tu.lit_ts(cutoff)
    hist = ads.impression_events(tb.time_range(tb.read(spark, folder, "ad_impressions"), "timestamp", _window_start(first), cutoff))
    hist_tiles = ads.user_impression_counts_tiles(hist)
    live_events = ads.impression_events(_impression_rows(spark, decoded, stream=True).where(F.col("timestamp") >= cut))
    live_log = lambda: ads.impression_events(_impression_rows(spark, decoded).where(F.col("timestamp") >= cut))
    sj.await_all(sj.tile_stream(
        live_events, live_log, ads.user_impression_counts_tiles, ["user_id"], "timestamp", "1h", f"{run}/tiles", f"{run}/ck/tiles"
    ))
    live = versions.current_rows(spark, f"{run}/tiles", ["user_id", tl.TILE])
    f = tl.features_from_tiles(hist_tiles.unionByName(live.select(*hist_tiles.columns)), ["user_id"], "1h", ads.IMPRESSION_AGGS)
    return f.where((F.col("timestamp") >= tu.lit_ts(first)) & (F.col("timestamp") <= tu.lit_ts(last)))


def content_keyword_click_counts_job(spark, folder, run=None):
    """Per impression, click values of its keyword over the minute and five minutes ending then."""
    run = run or session.run_dir(spark, "keyword_click_counts")
    events = _with_row_id(_impressions_stream(spark, folder))
    log = _impressions_log(spark, folder)

    def rows_of(df):
        return ads.content_keyword_click_counts(df, carry=(ROW_ID,)).select(ROW_ID, "content_keyword", "timestamp", "auction_id", "ad_id", "clicked_count_1m_continuous", "clicked_count_5m_continuous")

    sj.await_all(sj.continuous_stream(
        events, lambda: _with_row_id(log()), rows_of, ["content_keyword"], "timestamp", "5m", [ROW_ID], f"{run}/rows", f"{run}/ck/rows"
    ))
    return versions.current_rows(spark, f"{run}/rows", [ROW_ID]).drop(ROW_ID)


# ---------------------------------------------------------------- pushed events
CLICK_PUSH_SCHEMA = "user_id string, timestamp timestamp, clicked bigint"
KEYWORD_PUSH_SCHEMA = "content_keyword string, timestamp timestamp, clicked bigint"


def user_click_counts_pushed_job(spark, folder, run=None):
    """Per pushed click event, the user's click values over the hour, day and three days ending then."""
    run = run or session.run_dir(spark, "pushed_click_counts")
    events = _with_row_id(st.file_stream(spark, folder, "user_click_pushes", CLICK_PUSH_SCHEMA))
    log = lambda: _with_row_id(spark.read.schema(CLICK_PUSH_SCHEMA).parquet(tb.table_path(folder, "user_click_pushes")))

    def rows_of(df):
        aggs = [Agg("clicked", "count", w) for w in ads.HOURLY_WINDOWS]
        return continuous_features(df.select(ROW_ID, "user_id", "timestamp", "clicked"), ["user_id"], "timestamp", aggs)

    sj.await_all(sj.continuous_stream(events, log, rows_of, ["user_id"], "timestamp", "3d", [ROW_ID], f"{run}/rows", f"{run}/ck/rows"))
    return versions.current_rows(spark, f"{run}/rows", [ROW_ID]).drop(ROW_ID)


def keyword_clicks_latest_job(spark, folder, backfill_start="2023-01-01", backfill_end=CUTOFF, run=None):
    """Latest pushed click per keyword: a manual backfill of history plus the push stream.

    Each run replaces the backfilled range, also with pushes that landed late; the stream
    appends the pushes outside it. Keep the range when continuing a run.
    """
    run = run or session.run_dir(spark, "keyword_clicks_latest")
    cols = ["content_keyword", "timestamp", "clicked"]
    pushed = tb.read(spark, folder, "keyword_click_pushes").where(F.col("content_keyword").isNotNull()).select(*cols)
    periods.write_snapshot(spark, tb.time_range(pushed, "timestamp", backfill_start, backfill_end), f"{run}/history")
    outside = (F.col("timestamp") < tu.lit_ts(backfill_start)) | (F.col("timestamp") >= tu.lit_ts(backfill_end))
    events = st.file_stream(spark, folder, "keyword_click_pushes", KEYWORD_PUSH_SCHEMA).where(outside)
    sj.await_all(sj.latest_value_stream(events, ["content_keyword"], "timestamp", cols, f"{run}/table", f"{run}/ck/table"))
    rows = periods.read_periods(spark, f"{run}/history")
    if st.is_dir(spark, f"{run}/table"):
        rows = rows.unionByName(spark.read.schema(KEYWORD_PUSH_SCHEMA).parquet(f"{run}/table"))
    return sj.latest_by_key(rows, ["content_keyword"], ["timestamp", "clicked"], [])


def land_keyword_click_pushes_job(spark, folder):
    """Pushed keyword clicks checked against their schema and landed in an append-only table."""
    run = session.run_dir(spark, "land_keyword_clicks")
    landing.land(tb.read(spark, folder, "keyword_click_pushes"), KEYWORD_PUSH_SCHEMA, ["content_keyword", "timestamp"], f"{run}/landed", f"{run}/quarantine")
    return spark.read.schema(KEYWORD_PUSH_SCHEMA).parquet(f"{run}/landed")


def land_user_click_pushes_job(spark, folder):
    """Pushed user clicks checked against their schema and landed in an append-only table."""
    run = session.run_dir(spark, "land_user_clicks")
    landing.land(tb.read(spark, folder, "user_click_pushes"), CLICK_PUSH_SCHEMA, ["user_id", "timestamp"], f"{run}/landed", f"{run}/quarantine")
    return spark.read.schema(CLICK_PUSH_SCHEMA).parquet(f"{run}/landed")


# ---------------------------------------------------------------- feature tables
LOGIN_SCHEMA = "user_id string, timestamp timestamp, user_login_count_7d bigint, user_login_count_30d bigint"
USER_EMBEDDING_SCHEMA = "user_id string, timestamp timestamp, user_embedding array<double>"
AD_EMBEDDING_SCHEMA = "ad_id bigint, timestamp timestamp, ad_embedding array<double>"


def _ingest(spark, folder, source, schema, keys, name, table):
    """Add the pushed rows that the feature table at ``table`` (a new one if None) does not hold yet."""
    table = table or f"{session.run_dir(spark, name)}/table"
    landing.ingest(spark, tb.read(spark, folder, source), schema, keys, table)
    return spark.read.parquet(table)


def ingest_user_login_counts_job(spark, folder, table=None):
    """Login-count rows checked and appended to a feature table, idempotently."""
    return _ingest(spark, folder, "user_login_counts", LOGIN_SCHEMA, ["user_id", "timestamp"], "login_counts", table)


def ingest_user_embeddings_job(spark, folder, table=None):
    """User embedding rows checked and appended to a feature table, idempotently."""
    return _ingest(spark, folder, "user_embedding_rows", USER_EMBEDDING_SCHEMA, ["user_id", "timestamp"], "user_embeddings", table)


def ingest_ad_embeddings_job(spark, folder, table=None):
    """Ad embedding rows checked and appended to a feature table, idempotently."""
    return _ingest(spark, folder, "ad_embedding_rows", AD_EMBEDDING_SCHEMA, ["ad_id", "timestamp"], "ad_embeddings", table)


# ---------------------------------------------------------------- range scans
def transactions_range_scan_job(spark, folder, start="2024-03-01", end="2024-04-01"):
    """Card transactions of a time range, read only from landing partitions that can hold them."""
    t = tb.card_transactions_range(tb.read(spark, folder, "card_transactions"), start, end)
    return t.select(*tb.TRANSACTION_COLUMNS)


def impressions_range_scan_job(spark, folder, start="2024-02-10", end=None):
    """Ad impressions between optional bounds, pruned by the date partition."""
    return tb.impressions_range(tb.read(spark, folder, "ad_impressions"), start, end).select(*tb.IMPRESSION_COLUMNS)


utc_jobs(globals())
