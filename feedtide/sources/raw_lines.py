"""Parsing of raw feed lines: JSON posts mixed with notices, keep-alives and malformed records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import is_blank
from feedtide.operators.frames import conformed, evaluated_once
from feedtide.sources.schemas import SCHEMAS

POST = "post"
KEEP_ALIVE = "keep_alive"
NOTICE_KINDS = ("delete", "limit")


class JsonField(NamedTuple):
    """A field's path in the JSON payload and its expected SQL type."""

    parent: str
    path: str
    sql_type: str


POST_FIELDS = {
    "post_id": JsonField("post_id", "$", "BIGINT"),
    "ts": JsonField("ts", "$", "TIMESTAMP"),
    "user_id": JsonField("user", "$.user_id", "BIGINT"),
    "screen_name": JsonField("user", "$.screen_name", "STRING"),
    "followers": JsonField("user", "$.followers", "BIGINT"),
    "verified": JsonField("user", "$.verified", "BOOLEAN"),
    "lat": JsonField("geo", "$.lat", "DOUBLE"),
    "lon": JsonField("geo", "$.lon", "DOUBLE"),
    "lang": JsonField("lang", "$", "STRING"),
    "text": JsonField("text", "$", "STRING"),
}
NOTICE_FIELDS = {
    "deleted_post_id": JsonField("delete", "$.post_id", "BIGINT"),
    "deleted_user_id": JsonField("delete", "$.user_id", "BIGINT"),
    "missed": JsonField("limit", "$.missed", "BIGINT"),
}

# Types used to parse the top-level fields. Both accept any JSON value, so a type mismatch does not
# mark the whole line as malformed.
_TOP_LEVEL_FIELD_TYPES = {
    "post_id": "VARIANT",
    "ts": "STRING",
    "user": "VARIANT",
    "geo": "VARIANT",
    "lang": "STRING",
    "text": "STRING",
    "delete": "VARIANT",
    "limit": "VARIANT",
}
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line's ``payload`` into typed post and notice columns and add its ``kind``.

    The kind is the first match among ``keep_alive``, ``malformed``, ``delete``, ``limit``,
    ``bad_id``, ``bad_user``, ``bad_time``, ``no_text`` and ``post``. Invalid payloads never raise.
    """
    body = F.col("body")
    kind = (
        F.when(
            body.isNull(),
            F.when(is_blank("payload"), KEEP_ALIVE).otherwise("malformed"),
        )
        .when(_is_non_null_variant(body["delete"]), "delete")
        .when(_is_non_null_variant(body["limit"]), "limit")
        .when(F.col("post_id").isNull(), "bad_id")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("text").isNull(), "no_text")
        .otherwise(POST)
    )
    fields = {
        name: _extract_typed_field(body, field)
        for name, field in (POST_FIELDS | NOTICE_FIELDS).items()
    }
    return (
        evaluated_once(lines_df, document=_parse_wrapped_payload(F.col("payload")))
        .withColumn("body", _extract_single_object(F.col("document"), F.col("payload")))
        .withColumns(fields)
        .withColumn("kind", kind)
        .drop("document", "body")
    )


def has_string_text() -> Column:
    """Check whether ``text`` is a JSON string. :func:`parse_lines` stringifies other types."""
    return (
        F.schema_of_variant(F.from_json("payload", "text VARIANT")["text"]) == "STRING"
    )


def extract_posts(lines_df: DataFrame) -> DataFrame:
    """Extract the valid posts from raw lines, conformed to the ``posts`` schema."""
    has_geo = F.coalesce("lat", "lon").isNotNull()
    extra_columns = {
        "author": F.struct("screen_name", "followers", "verified"),
        "geo": F.when(has_geo, F.struct("lat", "lon")),
        "reply_to_id": F.lit(None),
        "repost_of_id": F.lit(None),
    }
    posts_df = parse_lines(lines_df).filter(F.col("kind") == POST)
    return conformed(posts_df.withColumns(extra_columns), SCHEMAS["posts"])


def _parse_wrapped_payload(payload: Column) -> Column:
    """Wrap the payload in an outer object with a trailing checksum (``seal``) and parse it.

    Spark's parser ignores anything after the first JSON value. Inside the wrapper, trailing
    content either fails the parse or stops the parser from reaching the checksum.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {sql_type}" for name, sql_type in _TOP_LEVEL_FIELD_TYPES.items()
    )
    wrapped = F.format_string('{"values":[%s],"seal":%s}', payload, F.xxhash64(payload))
    schema = f"values ARRAY<STRUCT<{fields_ddl}>>, seal BIGINT, damaged STRING"
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _extract_single_object(document: Column, payload: Column) -> Column:
    """Return the parsed payload if it is exactly one well-formed JSON object, otherwise null.

    The parser recovers from some errors, so a matching checksum alone is not enough.
    """
    is_valid = (document["seal"] == F.xxhash64(payload)) & document["damaged"].isNull()
    is_single_object = (F.size(document["values"]) == 1) & payload.rlike(r"\A\s*+\{")
    return F.when(is_valid & is_single_object, F.get(document["values"], 0))


def _is_non_null_variant(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _extract_typed_field(body: Column, field: JsonField) -> Column:
    """Return the typed field value, or null. IDs are not coerced: ``"7"`` and ``7.0`` give null."""
    parent = body[field.parent]
    if field.sql_type == "TIMESTAMP":
        return F.when(parent.rlike(_TIMESTAMP_PATTERN), parent.try_cast("TIMESTAMP"))
    if _TOP_LEVEL_FIELD_TYPES[field.parent] == field.sql_type:
        return parent
    value = F.try_variant_get(parent, field.path, field.sql_type)
    if field.sql_type == "BIGINT":
        json_type = F.schema_of_variant(
            F.try_variant_get(parent, field.path, "VARIANT")
        )
        return F.when(json_type == "BIGINT", value)
    return value
