"""Message-stream sources and payload decoders.

Decoders work the same on a batch or a streaming DataFrame of raw records
``(stream_name, partition_key, sequence_number, arrival_ts, data)``. Each
returns all records with a ``_good`` flag; good ones carry typed columns,
the others go to a quarantine table with their raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.functions import columns as fc
from timefeat.sources import tables as tb

TRANSACTIONS_STREAM = "transactions"
IMPRESSIONS_STREAM = "ad-impressions-2"
RECORD_SCHEMA = "stream_name string, partition_key string, sequence_number string, arrival_ts timestamp, data binary"

TRANSACTION_TEXT = ["user_id", "transaction_id", "category", "amt", "is_fraud", "merchant", "merch_lat", "merch_long", "timestamp"]
IMPRESSION_TEXT = [
    "clicked", "auction_id", "num_ads_bid", "ad_id", "ad_campaign_id", "partner_domain_name", "content_keyword",
    "ad_content_id", "ad_group_id", "ad_display_placement", "ad_destination_domain_id", "partner_id", "is_pwa",
    "user_uuid", "timestamp", "datestr",
]
IMPRESSION_LONGS = ["clicked", "num_ads_bid", "ad_id", "ad_campaign_id", "ad_content_id", "ad_destination_domain_id", "partner_id"]
QUARANTINE_COLUMNS = ["sequence_number", "stream_name", "partition_key", "arrival_ts", "data"]

# Accepted event-time spellings (UTC): "yyyy-MM-dd HH:mm:ss[.f...]" and
# "yyyy-MM-ddTHH:mm:ss[.f...]Z".
SPACE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
ISO_Z_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A table read as a stream of its files, whether stored as a folder or one file."""
    path = tb.table_path(folder, name)
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _text_struct(fields: list[str]) -> str:
    return ", ".join(f"`{f}` string" for f in fields)


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def json_object(data: Column, fields: list[str]) -> Column:
    """The text fields of a payload that is one JSON object and nothing else; otherwise null.

    Read as the only element of an array, so that text after the object makes it invalid.
    """
    found = F.from_json(F.concat(F.lit("["), data.cast("string"), F.lit("]")), f"array<struct<{_text_struct(fields).replace('` ', '`: ')}>>")
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def finite_double(text: Column) -> Column:
    """A double, or null for text that is not a finite number."""
    v = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def integral(text: Column) -> Column:
    return text.try_cast("long")


def event_time(text: Column, allow_iso_z: bool) -> Column:
    ok = text.rlike(SPACE_TIME)
    if allow_iso_z:
        ok = ok | text.rlike(ISO_Z_TIME)
    norm = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(ok, norm.try_cast("timestamp"))


def decode_transactions(records: DataFrame) -> DataFrame:
    """Typed transaction rows from raw records, with a ``_good`` flag."""
    r = records.where(F.col("stream_name") == TRANSACTIONS_STREAM)
    j = json_object(F.col("data"), TRANSACTION_TEXT)
    r = r.withColumn("_j", j)
    ts = event_time(F.col("_j.timestamp"), allow_iso_z=True)
    out = r.select(
        *QUARANTINE_COLUMNS,
        F.col("_j.user_id").alias("user_id"),
        F.col("_j.transaction_id").alias("transaction_id"),
        F.col("_j.category").alias("category"),
        finite_double(F.col("_j.amt")).alias("amt"),
        integral(F.col("_j.is_fraud")).alias("is_fraud"),
        F.col("_j.merchant").alias("merchant"),
        finite_double(F.col("_j.merch_lat")).alias("merch_lat"),
        finite_double(F.col("_j.merch_long")).alias("merch_long"),
        ts.alias("timestamp"),
    )
    return out.withColumn("_good", F.col("timestamp").isNotNull())


TRANSACTION_OUTPUT = ["sequence_number", "arrival_ts"] + TRANSACTION_TEXT


def decode_impressions(records: DataFrame) -> DataFrame:
    """Typed impression rows from raw records (``datestr`` dropped), with a ``_good`` flag."""
    r = records.where(F.col("stream_name") == IMPRESSIONS_STREAM)
    r = r.withColumn("_j", json_object(F.col("data"), IMPRESSION_TEXT))
    cols = []
    for f in IMPRESSION_TEXT:
        c = F.col(f"_j.{f}")
        if f == "datestr":
            continue
        if f in IMPRESSION_LONGS:
            c = integral(c)
        elif f == "is_pwa":
            c = fc.parse_boolean(c)
        elif f == "timestamp":
            c = event_time(c, allow_iso_z=False)
        cols.append(c.alias(f))
    out = r.select(*QUARANTINE_COLUMNS, *cols)
    return out.withColumn("_good", F.col("timestamp").isNotNull())


IMPRESSION_OUTPUT = ["sequence_number", "arrival_ts"] + [f for f in IMPRESSION_TEXT if f != "datestr"]


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("_good")).select(*QUARANTINE_COLUMNS)


# Partition column of a decoded log.
GOOD = "good"


def with_quarantine(decoded: DataFrame, columns: list[str]) -> DataFrame:
    """Good and bad records in one table: typed *columns*, and the raw payload of bad ones only."""
    raw = {"data": F.when(~F.col("_good"), F.col("data")).alias("data")}
    names = [*columns, *[c for c in QUARANTINE_COLUMNS if c not in columns]]
    return decoded.select(*[raw.get(c, F.col(c)) for c in names], F.col("_good").alias(GOOD))


def decoded_rows(spark: SparkSession, path: str, decoder, columns: list[str], stream: bool = False) -> DataFrame:
    """The good records of a decoded log, as a table or as a stream."""
    schema = with_quarantine(decoder(spark.createDataFrame([], RECORD_SCHEMA)), columns).schema
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).parquet(path).where(F.col(GOOD)).select(*columns)


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """The records of a decoded log that could not be decoded, with their raw payload."""
    schema = f"{RECORD_SCHEMA}, {GOOD} boolean"
    return spark.read.schema(schema).parquet(path).where(~F.col(GOOD)).select(*QUARANTINE_COLUMNS)
