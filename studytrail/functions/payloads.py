"""JSON payload parsing for chat messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    get,
    md5,
    schema_of_variant,
    size,
    when,
)

from studytrail.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_payload_text(messages: DataFrame, alias: str, *keys: str) -> DataFrame:
    """Add column ``alias`` with the first string value found among the top-level ``keys``.

    The result is null unless ``payload`` is exactly one valid JSON object. Spark stops parsing
    after the first value, so the payload is wrapped in an envelope whose sentinel field is only
    reached if there is no trailing content. To prevent injection, the payload is embedded both in
    an array and as a field, since no input can escape both contexts. The sentinel holds the
    payload's digest, which the payload can't forge.
    """
    fields = ", ".join(f"{key}: variant" for key in keys)
    digest = md5("payload")
    envelope = from_json(
        format_string(
            '{"body":[%1$s],"again":%1$s,"closed":"%2$s"}', "payload", digest
        ),
        f"body array<struct<{fields}>>, closed string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (col("_envelope.closed") == digest) & (size("_envelope.body") == 1)
    body = get("_envelope.body", 0)
    text = coalesce(*(_string_or_null(body[key]) for key in keys))
    return (
        messages.withColumn("_envelope", evaluate_once(envelope))
        .withColumn(alias, when(is_valid, text))
        .drop("_envelope")
    )


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
