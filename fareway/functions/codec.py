"""Column expressions of the message codec: JSON payloads and time texts.

Everything here is a built-in Spark expression, so encoding and decoding run
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.schema import SOURCE_SCHEMA, WIRE_SCHEMA

# Wire format of a trip time: whole seconds, plus a six-digit fraction only
# when the fraction is not zero.
# Up to nine fraction digits are read; those beyond microseconds are cut.
_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS] xx"

CORRUPT_FIELD = "_corrupt_record"


def parse_wire_time(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.fraction]' as a UTC instant; NULL otherwise.

    The text carries no zone, so an explicit +0000 offset is appended before
    parsing: the result is the same whatever the session time zone is.
    Unparseable text such as 'NaT' gives NULL instead of an error.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(_PARSE_FORMAT))


def parse_wire_time_ntz(text: Column) -> Column:
    """Parse a wire time back to a zoneless timestamp, as the source stores it."""
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"))


def format_wire_time(ts: Column) -> Column:
    """Format a timestamp as wire text; a fraction, only if non-zero, has six digits.

    A zoneless time keeps its digits in any session time zone, also where that
    zone skips the hour.
    """
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def utc_instant(ts: Column) -> Column:
    """The instant at which clocks in UTC show the zoneless time `ts`."""
    return parse_wire_time(format_wire_time(ts))


def missing_as_null(c: Column) -> Column:
    """NaN and NULL both become NULL (a float field that has no value)."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def encode_payload(trip_id: Column, source_schema: T.StructType = SOURCE_SCHEMA) -> Column:
    """JSON text of one trip: every source field plus trip_id, NULLs written as null.

    Floating point fields turn NaN into null, and the two times become wire text.
    """
    fields = []
    for f in source_schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = format_wire_time(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = missing_as_null(c)
        fields.append(c.alias(f.name))
    fields.append(trip_id.cast("bigint").alias("trip_id"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_payload(text: Column, schema: T.StructType = WIRE_SCHEMA) -> Column:
    """A JSON payload parsed inside a frame of its own: body, end and corrupt field.

    A JSON reader stops after the first value, so text after an object would go
    unseen.  The payload is therefore read as the first field of a larger object,
    whose last field (`_end`) is only reached when the payload is complete.
    Key names are exact; unknown keys are ignored.  A field of the wrong kind is
    NULL on its own and fills the corrupt field.
    """
    framed = T.StructType(
        [
            T.StructField("_body", schema),
            T.StructField("_end", T.BooleanType()),
            T.StructField(CORRUPT_FIELD, T.StringType()),
        ]
    )
    return F.from_json(
        F.concat(F.lit('{"_body":'), text, F.lit(',"_end":true}')),
        framed,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"},
    )


def is_one_object(text: Column) -> Column:
    """Whether a parsed payload (columns `_body`, `_end`) was one complete JSON object.

    Text such as `{...},"x":1` would pass as further fields of the frame.  It needs
    a comma after a closing brace; only such text is read again, as an array,
    where it is either invalid or more than one element.
    """
    alone = ~text.rlike(r"\}\s*,") | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return F.coalesce(F.col("_end") & F.col("_body").isNotNull() & alone, F.lit(False))
