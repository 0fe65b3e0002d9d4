"""Event archives: the loaded table and raw hourly JSON files.

The archive schema is declared, never inferred: inference costs a full pass
over the input and drifts with the data.  Rows sharing an ``id`` are repeated
deliveries of one event and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUSH_EVENT = "PushEvent"

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "actor",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("login", T.StringType()),
                    T.StructField("display_login", T.StringType()),
                    T.StructField("url", T.StringType()),
                    T.StructField("avatar_url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "repo",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("push_id", T.LongType()),
                    T.StructField("size", T.IntegerType()),
                    T.StructField("distinct_size", T.IntegerType()),
                    T.StructField("ref", T.StringType()),
                    T.StructField("head", T.StringType()),
                    T.StructField("before", T.StringType()),
                    T.StructField(
                        "commits",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("sha", T.StringType()),
                                    T.StructField(
                                        "author",
                                        T.StructType(
                                            [
                                                T.StructField("email", T.StringType()),
                                                T.StructField("name", T.StringType()),
                                            ]
                                        ),
                                    ),
                                    T.StructField("message", T.StringType()),
                                    T.StructField("distinct", T.BooleanType()),
                                ]
                            )
                        ),
                    ),
                    T.StructField("action", T.StringType()),
                    T.StructField("ref_type", T.StringType()),
                    T.StructField("number", T.LongType()),
                ]
            ),
        ),
        T.StructField("public", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("org", T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())])),
    ]
)

# created_at in the JSON files is ISO-8601 UTC text such as 2026-03-02T00:27:55Z.
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'"
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

# White space trimmed around a raw line: space, tab, line feed, carriage
# return, form feed and vertical tab.
JSON_WHITESPACE = " \t\n\r\f\x0b"


def distinct_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Project the needed columns, then keep one row per event id.

    Rows sharing an id are identical copies, so de-duplicating the projected
    rows is the same as keeping one row per id, and it plans as a hash
    aggregate instead of a sort.  Projecting first keeps the shuffle narrow;
    nested fields such as ``actor.login`` are pruned to single Parquet leaves.
    """
    cols = [F.col("id")] + [F.col(c) if isinstance(c, str) else c for c in columns]
    return events.select(*cols).distinct()


def of_type(events: DataFrame, event_type: str = PUSH_EVENT) -> DataFrame:
    """Events whose type equals ``event_type`` exactly (case-sensitive)."""
    return events.where(F.col("type") == F.lit(event_type))


def read_json_events(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType = ARCHIVE_SCHEMA
) -> DataFrame:
    """Read JSON-lines archives (globs and gzip allowed) with a declared schema.

    Blank lines are skipped.  Adds ``corrupt``: true when a line is not one
    JSON object, in which case every field is null.  A field whose value has
    the wrong type is null and does not make the line corrupt.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    text = F.trim("value", F.lit(JSON_WHITESPACE))
    wrapped = computed_once(lines.select(text.alias("text")).where("text != ''"), "wrapped", _with_mark(F.col("text")))
    is_object, value = _lone_object(F.col("text"), F.col("wrapped"))
    judged = wrapped.select("text", is_object.alias("ok"), value.alias("value"))
    return parse_objects(judged, schema).withColumn("corrupt", ~F.col("ok")).drop("ok")


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that later filters read instead of repeating.

    A filter moves below a plain projection and takes a copy of the whole
    expression along for every field it tests; it stays above a generator.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def parse_objects(judged: DataFrame, schema: T.StructType = ARCHIVE_SCHEMA) -> DataFrame:
    """Replace ``text`` and its VARIANT ``value`` by the fields of ``schema``.

    All fields are null where ``ok`` is false.  Other columns stay in front.
    """
    others = [c for c in judged.columns if c not in ("text", "value")]
    event = F.from_json(F.when(F.col("ok"), F.col("text")), schema, {"timestampNTZFormat": CREATED_AT_FORMAT})
    parsed = computed_once(judged, "event", event).withColumn("value", F.when(F.col("ok"), F.col("value")))
    fields = [_text_where_text(F.col(f"event.{f.name}"), f.dataType, f"$.{f.name}").alias(f.name) for f in schema.fields]
    return parsed.select(*others, *fields)


def _text_where_text(column: Column, data_type: T.DataType, path: str) -> Column:
    """``column`` with null for text fields that hold a number or anything
    else but text in the parsed ``value``, also inside structs."""
    if isinstance(data_type, T.StringType):
        kind = F.schema_of_variant(F.try_variant_get("value", path, "variant"))
        return F.when(kind == "STRING", column)
    if isinstance(data_type, T.StructType):
        fields = [_text_where_text(column.getField(f.name), f.dataType, f"{path}.{f.name}").alias(f.name) for f in data_type.fields]
        return F.when(column.isNotNull(), F.struct(*fields))
    return column


def flatten_for_leaderboards(events: DataFrame) -> DataFrame:
    """The fields leaderboards use, as flat columns."""
    return events.select(
        "id",
        "type",
        F.col("actor.login").alias("login"),
        F.col("repo.name").alias("repo_name"),
        "created_at",
        F.col("payload.size").alias("push_size"),
        "corrupt",
    )


def single_json_object(text: Column) -> tuple[Column, Column]:
    """(is one JSON object, its parsed VARIANT value) for trimmed text.

    The text is parsed as the first element of ``[text,mark]``, where the mark
    is a hash of the text: a lone object starts with a brace and yields exactly
    these two elements, while two objects, trailing text or a truncated object
    do not, even though a bare parse would stop after the first value.  An
    object that repeats a key is not valid.
    """
    return _lone_object(text, _with_mark(text))


def _with_mark(text: Column) -> Column:
    """``[text,mark]``, parsed."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _lone_object(text: Column, wrapped: Column) -> tuple[Column, Column]:
    value = F.variant_get(wrapped, "$[0]", "variant")
    is_object = (
        text.startswith("{")
        & (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.coalesce(is_object, F.lit(False)), value


def archive_line_reason(line: Column) -> Column:
    """Why a raw archive line is unusable, or null when it is usable.

    Usable: after trimming, one JSON object with text ``id`` and ``type``, an
    object ``actor`` and ``created_at`` as ISO-8601 UTC text.  Reasons:
    'blank', 'not_json', 'missing_field'.  Types are read from the parsed
    VARIANT value, so a number where text is required is caught.
    """
    text = F.trim(line, F.lit(JSON_WHITESPACE))
    is_object, v = single_json_object(text)

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.variant_get(v, path, "variant"))

    created = F.variant_get(v, "$.created_at", "string")
    fields_ok = (
        (kind("$.id") == "STRING")
        & (kind("$.type") == "STRING")
        & kind("$.actor").startswith("OBJECT")
        & (kind("$.created_at") == "STRING")
        & created.rlike(ISO_UTC_PATTERN)
        & F.regexp_replace(created, "Z$", "").try_cast("timestamp_ntz").isNotNull()
    )
    return (
        F.when(text == "", F.lit("blank"))
        .when(~is_object, F.lit("not_json"))
        .when(~F.coalesce(fields_ok, F.lit(False)), F.lit("missing_field"))
    )


def classify_archive_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null for usable lines) to raw archive lines."""
    return lines.withColumn("reason", archive_line_reason(F.col(line_col)))
