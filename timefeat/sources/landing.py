"""Landing pushed events and ingesting precomputed feature rows.

Producers push typed rows. A batch is first checked against the declared
schema: a missing column or a type that cannot be cast safely fails the
whole batch. Rows with a null key or time cannot be served and are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timefeat.sources.streams import is_dir


class SchemaMismatch(ValueError):
    """A pushed batch does not fit the declared schema."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    if isinstance(src, T.NullType):
        return True
    if isinstance(dst, T.LongType) or isinstance(dst, T.IntegerType):
        return isinstance(src, _INTEGRAL)
    if isinstance(dst, T.DoubleType) or isinstance(dst, T.FloatType):
        return isinstance(src, _NUMERIC)
    if isinstance(dst, T.StringType):
        return isinstance(src, T.StringType)
    if isinstance(dst, T.TimestampType):
        return isinstance(src, (T.TimestampType, T.TimestampNTZType, T.DateType))
    if isinstance(dst, T.BooleanType):
        return isinstance(src, T.BooleanType)
    if isinstance(dst, T.ArrayType):
        return isinstance(src, T.ArrayType) and _castable(src.elementType, dst.elementType)
    return src == dst


def conform(df: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Project the declared columns with their declared types, or raise ``SchemaMismatch``."""
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in st.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _castable(have[f.name], f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, not castable to {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def _required(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def land(df: DataFrame, schema, required: list[str], landing_path: str, quarantine_path: str) -> None:
    """Append conforming rows to an append-only landing table; rows missing a key or time go to quarantine.

    The landing table is plain Parquet, so consumers read it as a stream with
    ``readStream.schema(schema).parquet(landing_path)``.
    """
    rows = conform(df, schema).withColumn("_ok", _required(required))
    rows.cache()
    try:
        rows.where(F.col("_ok")).drop("_ok").write.mode("append").parquet(landing_path)
        rows.where(~F.col("_ok")).drop("_ok").write.mode("append").parquet(quarantine_path)
    finally:
        rows.unpersist()


def ingest(spark: SparkSession, df: DataFrame, schema, keys: list[str], table_path: str) -> None:
    """Append feature rows not yet stored, one per (keys); re-ingesting the same rows changes nothing.

    Exact repeats collapse; rows with a null key or time are rejected.
    """
    rows = conform(df, schema).where(_required(keys)).dropDuplicates(keys)
    if is_dir(spark, table_path):
        existing = spark.read.schema(rows.schema).parquet(table_path)
        rows = rows.join(existing.select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(table_path)
