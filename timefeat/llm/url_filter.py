"""URL filtering against prefix rules and a list of blocked URLs.

Both lists are looked up alike. A blocked Bloom filter of fixed size holds the keys
of all listed entries and drops nearly every URL that is on neither list; an exact
hash join of what passes removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32,768 blocks of 256 bits: 1 MB of bits, whatever the length of the lists.
FILTER_BLOCKS = 1 << 15
_WORDS = 4
# Parameters that say how a visitor came to a page and do not change the page.
_TRACKING = r"(?i)(^|&)(utm_[^=&]*|gclid|dclid|fbclid|msclkid|yclid|mc_cid|mc_eid)(=[^&]*)?(?=&|$)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """What follows the first ``?`` after the host up to ``#`` or the end, without tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^(?>.*?://)[^?#]*\?([^#]*)", 1)
    return F.coalesce(F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "^&+", ""), F.lit(""))


def canonical_url(host: Column, path: Column, query: Column) -> Column:
    """Host without ``www.``, path without closing slashes, and query: one text for the spellings of a page's address."""
    page = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""))
    return F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))


def _bits(key: Column) -> list[Column]:
    """One bit for each word of a filter block."""
    h = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int"))
        for i in range(_WORDS)
    ]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def blocked_bloom_filter(keys: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Rows (block, w0..w3) over the single column *key*; at most *blocks* rows."""
    words = [b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("key")))]
    return (
        keys.select(_block(F.col("key"), blocks).alias("block"), *words)
        .groupBy("block")
        .agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(_WORDS)])
    )


def possible_members(rows: DataFrame, bloom: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """The *rows* whose *key* may be in the filter. The filter is broadcast: it has *blocks* rows at most."""
    hit = F.lit(True)
    for i, b in enumerate(_bits(F.col("key"))):
        hit = hit & (F.col(f"w{i}").bitwiseAND(b) != 0)
    return (
        rows.withColumn("block", _block(F.col("key"), blocks))
        .join(F.broadcast(bloom), "block")
        .filter(hit)
        .select(*rows.columns)
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    blocks: int = FILTER_BLOCKS,
) -> DataFrame:
    """Allow or block every URL of *pages*.

    *rules* has (host, path, verdict): a rule fits its host and all subdomains when the
    URL's path starts with the rule's. The longest fitting rule decides; of rules that
    are equally long, the one with the longer host. Without a fitting rule a URL is
    blocked when *blocked_urls* (column *url*) lists it in any spelling that
    ``canonical_url`` makes equal, else allowed.

    Returns (page_id, host, path, rule, verdict), one row for each input row. A null URL
    or one without ``://`` has an empty host and path and is allowed unless a rule fits.
    Null ids and repeated rows are kept as they are. Empty lists allow everything. Other
    columns are not read. Rules with a null host, path or verdict are left out.
    """
    parts = lambda url: [host_of(url).alias("host"), path_of(url).alias("path"), query_of(url).alias("query")]
    page_key = F.concat(F.lit("url "), canonical_url(F.col("host"), F.col("path"), F.col("query")))
    urls = pages.select(F.col(id_col).alias("page_id"), *parts(F.col(url_col)))
    rules = rules.select("host", "path", "verdict").dropna()
    labels = F.size(F.split("host", r"\."))
    # The lengths that rules have, not their number, decide how many keys a URL is looked up by.
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("chars")).distinct().collect()
    entries = rules.select(
        F.concat(F.lit("rule "), "host", "path").alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("chars"),
            F.length("host").alias("host_chars"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("entry"),
    ).unionByName(
        blocked_urls.select(*parts(F.col("url")))
        .filter("host != ''")
        .select(
            page_key.alias("key"),
            F.struct(
                F.lit(-1).alias("chars"),
                F.lit(-1).alias("host_chars"),
                F.lit(None).cast("string").alias("rule"),
                F.lit("block").alias("verdict"),
            ).alias("entry"),
        )
        .distinct()
    )
    keys = [page_key] + [
        F.when(
            (labels >= s.labels) & (F.length("path") >= s.chars),
            F.concat(F.lit("rule "), F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)),
        )
        for s in shapes
    ]
    looked_up = urls.select("host", "path", "query", F.explode(F.array(*keys)).alias("key")).filter("key is not null")
    found = (
        possible_members(looked_up, blocked_bloom_filter(entries.select("key"), blocks), blocks)
        .distinct()
        .join(entries, "key")
        .groupBy("host", "path", "query")
        .agg(F.max("entry").alias("entry"))
    )
    return urls.join(found, ["host", "path", "query"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("entry.rule").alias("rule"),
        F.coalesce("entry.verdict", F.lit("allow")).alias("verdict"),
    )
