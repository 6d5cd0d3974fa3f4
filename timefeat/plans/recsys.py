"""Session-recommendation feature views over article interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.operators import tiles as tl
from timefeat.session import utc_jobs
from timefeat.operators.aggregates import Agg
from timefeat.sources import tables as tb


def session_events(spark: SparkSession, folder: str) -> DataFrame:
    """Session events with their declared schema; ``ts`` becomes a UTC timestamp."""
    return tb.session_events(spark, folder)


def article_sessions(events: DataFrame) -> DataFrame:
    """Approximate distinct sessions per article over 30 days, daily."""
    aggs = [Agg("session", "approx_count_distinct", "30d")]
    return tl.tile_features(events, ["aid"], "ts", "1d", aggs)


def article_interactions(events: DataFrame) -> DataFrame:
    """30-day interaction counts per article, split by interaction type, daily."""
    return tl.secondary_key_counts(events, ["aid"], "type", "ts", "1d", "30d", "interaction_count_30d_1d")


def session_approx_count_articles(events: DataFrame) -> DataFrame:
    """Approximate distinct articles per session over 1, 3 and 7 days, daily."""
    aggs = [Agg("aid", "approx_count_distinct", w) for w in ("1d", "3d", "7d")]
    return tl.tile_features(events, ["session"], "ts", "1d", aggs)


def recommender_features(spine: DataFrame, events: DataFrame) -> DataFrame:
    """Article and session features for (aid, session, timestamp) spine rows."""
    a_aggs = [Agg("session", "approx_count_distinct", "30d")]
    s_aggs = [Agg("aid", "approx_count_distinct", w) for w in ("1d", "3d", "7d")]
    s = tl.lookup(spine, tl.tile_table(events, ["aid"], "ts", "1d", a_aggs), ["aid"], "1d", a_aggs, "article_sessions")
    return tl.lookup(s, tl.tile_table(events, ["session"], "ts", "1d", s_aggs), ["session"], "1d", s_aggs, "session_approx_count_articles")


def session_events_scan_job(spark, folder):
    """Session events with the declared schema and epoch seconds as timestamps."""
    return session_events(spark, folder)


def article_sessions_job(spark, folder):
    """Approximate distinct sessions per article over 30 days, daily."""
    return article_sessions(session_events(spark, folder))


def article_interactions_job(spark, folder):
    """30-day interaction counts per article split by interaction type, daily."""
    return article_interactions(session_events(spark, folder))


def session_approx_count_articles_job(spark, folder):
    """Approximate distinct articles per session over 1, 3 and 7 days, daily."""
    return session_approx_count_articles(session_events(spark, folder))


def recommender_feature_service_job(spark, folder):
    """Feed requests with article and session approximate distinct counts."""
    spine = tb.read(spark, folder, "scoring_requests").where(F.col("kind") == "feed").select("request_id", "session", "aid", "timestamp")
    return recommender_features(spine, session_events(spark, folder))


utc_jobs(globals())
