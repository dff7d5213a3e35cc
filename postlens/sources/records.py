"""Parse landed records against declared schemas. Invalid records get a rejection reason and never fail the job.

Both parsers keep every record and add ``status``, ``reason`` and the schema's columns, which are
null unless the status is ``ok``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from postlens.functions.posts import ID_PREFIX, add_id_prefix, parse_local_timestamp
from postlens.sources.landed import CSV_FIELD

# CSV export fields in column order, each with its data type, validation regex and nullability.
INTEGER_PATTERN = "[+-]?[0-9]+"
EXPORT_TIME_PATTERN = (
    "([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}):([0-9]{2})"
)
EXPORT_FIELDS = {
    "row_index": ("int", INTEGER_PATTERN, False),
    "str_id": ("string", f"{ID_PREFIX}[0-9]+", False),
    "created_at": ("timestamp_ntz", EXPORT_TIME_PATTERN, False),
    "full_text": ("string", None, True),
    "favorite_count": ("bigint", INTEGER_PATTERN, True),
    "retweet_count": ("bigint", INTEGER_PATTERN, True),
}
EXPORT_HEADER_PREFIX = ",str_id,"

# Each JSON status is parsed twice. Variants preserve the JSON type, which a typed field would coerce. However,
# a variant is null for an object with duplicate keys, so checking for presence requires the field as a string.
VALUE_FIELDS = ("id", "created_at", "full_text", "favorite_count", "retweet_count")
STATUS_SCHEMA = ", ".join(
    [
        *(f"{name}: variant" for name in VALUE_FIELDS),
        "user: struct<screen_name: string>",
    ]
)
STATUS_STRING_SCHEMA = ", ".join(
    f"{name}: string" for name in (*VALUE_FIELDS, "user", "retweeted_status")
)
STATUS_TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_exports(records_df: DataFrame) -> DataFrame:
    """Parse CSV export records. Header rows get the status ``header``.

    Spark's CSV parser silently repairs stray and unclosed quotes, so fields are matched with a strict
    regex instead.
    """
    body = col("body")
    is_well_formed = body.rlike(
        rf"\A{CSV_FIELD}(?:,{CSV_FIELD}){{{len(EXPORT_FIELDS) - 1}}}\z"
    )
    raw_fields = regexp_extract_all(concat(lit(","), body), lit(f",({CSV_FIELD})"), 1)
    unquote_sql = """transform(_fields, field -> nullif(
        IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field), ''))"""
    fields_df = records_df.withColumn(
        "_fields", when(is_well_formed, raw_fields)
    ).withColumn("_fields", expr(unquote_sql))

    parsed_cols = {}
    checks = {"not a well-formed record of six fields": expr("_fields IS NOT NULL")}
    for position, (name, (data_type, pattern, nullable)) in enumerate(
        EXPORT_FIELDS.items()
    ):
        raw_value = expr(f"_fields[{position}]")
        parsed_cols[name] = _parse_field(raw_value, data_type, pattern)
        checks[f"bad {name}"] = expr(
            f"{name} IS NOT NULL OR {nullable} AND _fields[{position}] IS NULL"
        )
    validated_df = _validate_records(fields_df, parsed_cols, checks).drop("_fields")
    return validated_df.withColumn(
        "status",
        expr(f"IF(startswith(body, '{EXPORT_HEADER_PREFIX}'), 'header', status)"),
    )


def _parse_field(raw_value: Column, data_type: str, pattern: str | None) -> Column:
    """Cast a field to ``data_type``, returning null if it does not match ``pattern`` or is out of range."""
    if pattern is None:
        return raw_value
    normalized = (
        regexp_replace(raw_value, pattern, "$3-$1-$2 $4:$5:00")
        if data_type == "timestamp_ntz"
        else raw_value
    )
    return when(raw_value.rlike(rf"\A{pattern}\z"), normalized.try_cast(data_type))


def parse_statuses(records_df: DataFrame) -> DataFrame:
    """Parse raw JSON timeline records into the post schema. Timestamps keep their local wall-clock time."""
    # The JSON parser ignores trailing content after the first value. To detect it, wrap the body in an
    # array with a sentinel that the body cannot forge, and require the sentinel to be the second element.
    wrapped_json = expr("""concat('[', body, ',{"id":', xxhash64(body), '}]')""")
    parsed_df = records_df.withColumn(
        "_items",
        from_json(wrapped_json, f"array<struct<{STATUS_SCHEMA}>>", STRICT_JSON_OPTIONS),
    )
    sentinel_check_sql = "array_size(_items) = 2 AND try_cast(get(_items, 1).id AS bigint) = xxhash64(body)"
    parsed_df = parsed_df.withColumn(
        "_post", expr(f"IF({sentinel_check_sql}, get(_items, 0), NULL)")
    )
    parsed_df = parsed_df.withColumn(
        "_raw",
        from_json("body", f"struct<{STATUS_STRING_SCHEMA}>", STRICT_JSON_OPTIONS),
    )
    user_sql = "IF(_post.user.screen_name IS NULL, NULL, from_json(_raw.user, 'screen_name variant'))"
    parsed_df = parsed_df.withColumn("_user", expr(user_sql))

    raw_timestamp = _cast_variant_strict("_post.created_at", "STRING")
    parsed_cols = {
        "str_id": add_id_prefix(_cast_variant_strict("_post.id", "BIGINT")),
        "created_at": when(
            raw_timestamp.rlike(rf"\A{STATUS_TIME_PATTERN}\z"),
            parse_local_timestamp(raw_timestamp),
        ),
        "full_text": _cast_variant_strict("_post.full_text", "STRING"),
        "favorite_count": _cast_variant_strict("_post.favorite_count", "BIGINT"),
        "retweet_count": _cast_variant_strict("_post.retweet_count", "BIGINT"),
        "screen_name": _cast_variant_strict("_user.screen_name", "STRING"),
        "is_retweet": expr("_raw.retweeted_status IS NOT NULL"),
    }
    checks = {
        "not one JSON object": expr("_post IS NOT NULL"),
        "bad id": expr("str_id IS NOT NULL"),
        "bad created_at": expr("created_at IS NOT NULL"),
    }
    for name in ("full_text", "favorite_count", "retweet_count"):
        checks[f"bad {name}"] = expr(f"{name} IS NOT NULL OR _raw.{name} IS NULL")
    return _validate_records(parsed_df, parsed_cols, checks).drop(
        "_items", "_post", "_raw", "_user"
    )


def _cast_variant_strict(variant_col: str, data_type: str) -> Column:
    return expr(
        f"IF(schema_of_variant({variant_col}) = '{data_type}', try_cast({variant_col} AS {data_type}), NULL)"
    )


def _validate_records(
    records_df: DataFrame,
    parsed_cols: Mapping[str, Column],
    checks: Mapping[str, Column],
) -> DataFrame:
    """Add the parsed columns and mark invalid records as rejected, with the first failed check as the reason."""
    failure_reasons = [when(~is_valid, reason) for reason, is_valid in checks.items()]
    reason = coalesce(expr("IF(body IS NULL, 'no body', NULL)"), *failure_reasons)
    validated_df = records_df.withColumns(dict(parsed_cols)).withColumn(
        "reason", reason
    )
    return validated_df.selectExpr(
        *records_df.columns,
        "reason",
        "IF(reason IS NULL, 'ok', 'rejected') AS status",
        *[f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in parsed_cols],
    )
