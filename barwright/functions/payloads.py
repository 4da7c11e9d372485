"""JSON helpers for object store upload notifications and the manifests derived from them."""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    replace,
    struct,
    to_json,
    transform,
    url_encode,
    when,
)

_RECORD_SCHEMA = (
    "struct<s3: struct<bucket: struct<name: string>, object: struct<key: string>>>"
)
_MANIFEST_SCHEMA = "array<struct<bucket: string, key: string>>"
_NONCE = f"n{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_notification_objects(payload: Column) -> Column:
    """Return one unmodified ``(bucket, key)`` per record, in order, including incomplete ones.

    The array is empty if there are no records, and null if the payload is not a valid JSON object.
    """
    sentinel = json.dumps({"Records": [{"s3": {"object": {"key": _NONCE}}}]})
    return _parse_strict_json(
        payload, f"struct<Records: array<{_RECORD_SCHEMA}>>", sentinel, _extract_objects
    )


def parse_manifest_keys(manifest: Column) -> Column:
    """Return the object keys in a manifest, or null if it is not a valid JSON array."""
    sentinel = json.dumps([{"key": _NONCE}])
    return _parse_strict_json(
        manifest, _MANIFEST_SCHEMA, sentinel, lambda objects: objects["key"]
    )


def is_complete(announced: Column) -> Column:
    """Check whether an object from a notification has a non-empty bucket and key."""
    return (announced["bucket"] != "") & (announced["key"] != "")


def parse_valid_objects(payload: Column) -> Column:
    """Return the objects that have a bucket and a key, or an empty array for a malformed payload."""
    return coalesce(F.filter(parse_notification_objects(payload), is_complete), array())


def build_notification_payload(bucket: Column, keys: Column) -> Column:
    """Build the JSON upload notification for an array of object keys, URL-encoding each key."""

    def build_record(key: Column) -> Column:
        encoded_key = replace(url_encode(key), lit("%2F"), lit("/"))
        location = struct(
            struct(bucket.alias("name")).alias("bucket"),
            struct(encoded_key.alias("key")).alias("object"),
        )
        return struct(lit("ObjectCreated:Put").alias("eventName"), location.alias("s3"))

    return to_json(struct(transform(keys, build_record).alias("Records")))


def _parse_strict_json(
    text: Column,
    value_schema: str,
    sentinel: str,
    extract_fn: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value of ``value_schema`` and apply ``extract_fn``; null if invalid.

    ``from_json`` ignores trailing content after a complete value, so the text is wrapped in an
    array and followed by an unguessable ``sentinel`` of the same schema. Input that closes the
    array, adds elements or is unterminated displaces the sentinel from index 1 and is rejected.
    """

    def validate_and_extract(envelope: Column) -> Column:
        value, sentinel_candidate = (get(envelope[_NONCE], index) for index in (0, 1))
        is_well_formed = (
            sentinel_candidate == from_json(lit(sentinel), value_schema)
        ) & envelope["fault"].isNull()
        return when(is_well_formed & value.isNotNull(), extract_fn(value))

    envelope_json = concat(lit(f'{{"{_NONCE}":['), text, lit(f",{sentinel}]}}"))
    envelope_schema = f"{_NONCE} array<{value_schema}>, fault string"
    parsed_once = array(from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS))
    return get(transform(parsed_once, validate_and_extract), 0)


def _extract_objects(document: Column) -> Column:
    objects = transform(
        document["Records"],
        lambda record: struct(
            record["s3"]["bucket"]["name"].alias("bucket"),
            record["s3"]["object"]["key"].alias("key"),
        ),
    )
    return coalesce(objects, array())
