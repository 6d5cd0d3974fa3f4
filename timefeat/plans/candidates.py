"""Candidates for ranking models: the ads closest to each user and the articles related to each article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timefeat import timeutil as tu
from timefeat.operators import nearest, together
from timefeat.session import utc_jobs
from timefeat.sources import tables as tb

ADS_PER_USER = 10
ARTICLES_PER_ARTICLE = 20
EMBEDDING_TTL = "10d"


def user_top_ads(users: DataFrame, ads: DataFrame, k: int = ADS_PER_USER, block: int = nearest.BLOCK) -> DataFrame:
    """Per ad user and UTC midnight, the *k* ads whose embeddings are most similar to the user's.

    Both sides count with the latest embedding pushed by then, for 10 days. A latest embedding that is null, zero or not
    finite leaves its user without ads, or its ad out.
    """
    found = nearest.most_similar(
        nearest.midnight_versions(users, "user_id", "user_embedding", EMBEDDING_TTL),
        nearest.midnight_versions(ads, "ad_id", "ad_embedding", EMBEDDING_TTL),
        k, "user_id", "ad_id", "user_embedding", "ad_embedding", within="day", block=block,
    )
    midnight = tu.us_ts(F.col("day") * F.lit(tu.US_PER_DAY))
    return found.select("user_id", midnight.alias("timestamp"), "rank", "ad_id", "cosine_similarity")


def related_articles(events: DataFrame, k: int = ARTICLES_PER_ARTICLE, chunk: int = together.CHUNK) -> DataFrame:
    """For each article, the *k* articles that share the most shopping sessions with it, whatever the kind of event."""
    return together.best_partners(events, "session", "aid", k, "related_aid", "session_count", chunk)


def user_top_ads_job(spark, folder):
    """Daily ad candidates per ad user, by embedding similarity."""
    return user_top_ads(tb.read(spark, folder, "user_embedding_rows"), tb.read(spark, folder, "ad_embedding_rows"))


def related_articles_job(spark, folder):
    """Related articles, by shared shopping sessions."""
    return related_articles(tb.read(spark, folder, "session_events", tb.SESSION_EVENTS_SCHEMA))


utc_jobs(globals())
