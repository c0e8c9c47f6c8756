"""Schema inference for JSON Lines whose fields are not known beforehand.

Fields are counted level by level: the first pass sees the keys of each line, the next
one those of the objects found there, and so on until a level holds no object.  Each
pass is one aggregation with a map-side partial step; no line leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.sources.jsonl import strict_record

FIELDS_SCHEMA = "keys array<string>, type string, present bigint, nulls bigint, missing bigint"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
PLAIN_TYPES = {"string": T.StringType(), "boolean": T.BooleanType(), "bigint": T.LongType(), "double": T.DoubleType()}


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let objects that repeat a key be parsed (the last value counts); the session's setting comes back afterwards."""
    before = spark.conf.get(REPEATED_KEYS, None)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REPEATED_KEYS)
        else:
            spark.conf.set(REPEATED_KEYS, before)


def _kind(value: Column) -> Column:
    """Type of a JSON value: one of string, boolean, bigint, double, array, struct; null for JSON null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "BIGINT": "bigint", "ARRAY": "array", "OBJECT": "struct", "VOID": None}
    chosen = F.when(F.lit(False), F.lit(None).cast("string"))
    for found, kind in kinds.items():
        chosen = chosen.when(name == found, F.lit(kind))
    return chosen.otherwise("double")


def _objects(lines: DataFrame, line: str) -> DataFrame:
    """``value``: the object of every line that is exactly one valid JSON object."""
    line_hash = F.xxhash64(line).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), line_hash, F.lit('"]')))
    parsed = lines.select(line_hash.alias("hash"), pair.alias("pair"))
    whole = parsed.filter(F.try_variant_get("pair", "$[1]", "string") == F.col("hash"))
    values = whole.select(F.array().cast("array<string>").alias("keys"), F.try_variant_get("pair", "$[0]", "variant").alias("value"))
    return values.filter(_kind(F.col("value")) == "struct")


def infer_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every field of the JSON objects in ``lines``, with its type and how often it is there.

    ``keys`` leads to the field from the outside in; fields of nested objects are listed
    too, arrays are not opened.  ``present`` counts the lines that hold the field,
    ``nulls`` those where it is JSON null, ``missing`` the other lines.  Whole numbers of 64
    bits are ``bigint``, all others ``double``; a field of both is ``double``, and any other
    mixture, or nothing but nulls, ``string``.  Lines that are not exactly one JSON object
    do not count.  The result has one row per field of the schema.
    """
    spark = lines.sparkSession
    found = []
    with _repeated_keys_allowed(spark):
        level = _objects(lines, line)
        total = level.count()
        while True:
            inner = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).toDF("pos", "key", "inner"))
            values = inner.select(F.concat("keys", F.array("key")).alias("keys"), F.col("inner").alias("value"))
            values = values.withColumn("kind", _kind(F.col("value")))
            counted = values.groupBy("keys").agg(
                F.count("*").alias("present"), F.count_if(F.col("kind").isNull()).alias("nulls"), F.collect_set("kind").alias("kinds")
            )
            fields = counted.collect()  # one row per field of the schema
            for f in fields:
                kinds = set(f["kinds"])
                kind = kinds.pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"
                found.append((f["keys"], kind, f["present"], f["nulls"], total - f["present"]))
            if not any("struct" in f["kinds"] for f in fields):
                return spark.createDataFrame(found, FIELDS_SCHEMA)
            level = values.filter("kind = 'struct'").select("keys", "value")


def record_schema(fields: DataFrame) -> T.StructType:
    """The record type that :func:`infer_fields` describes.

    Arrays hold the JSON text of their elements.  Spark does not tell names apart by
    case, so of two such names only the first in code-point order becomes a column.
    """
    kinds = {tuple(f["keys"]): f["type"] for f in fields.collect()}

    def struct(parent: tuple) -> T.StructType:
        out = {}
        for keys in sorted(k for k in kinds if k[:-1] == parent):
            kind = kinds[keys]
            if kind == "array":
                data_type = T.ArrayType(T.StringType())
            elif kind == "struct":
                data_type = struct(keys)
                data_type = data_type if data_type.fields else T.StringType()
            else:
                data_type = PLAIN_TYPES[kind]
            out.setdefault(keys[-1].lower(), T.StructField(keys[-1], data_type))
        return T.StructType(list(out.values()))

    return struct(())


def read_records(lines: DataFrame, schema: T.StructType, line: str = "line", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Each line's ``record`` with the given schema, null where the line is not a JSON object."""
    record = strict_record(F.col(line), schema)
    named = F.struct(*[record[f.name].alias(f.name) for f in schema.fields]) if schema.fields else F.lit(None).cast("string")
    return lines.select(*keep, F.when(record.isNotNull(), named).alias("record"))
