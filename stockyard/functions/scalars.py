"""Scalar Column helpers: date parsing, NaN handling and typed reads of JSON records.

Every helper returns a Column built from built-in functions. The operators assume a UTC session time zone
(see ``stockyard.session``), so a timestamp's date is its UTC calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(ts))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def not_missing(c: ColumnOrName, numeric: bool = True) -> Column:
    """True when a value is present: not NULL and, for numbers, not NaN."""
    c = _col(c)
    return (c.isNotNull() & ~F.isnan(c)) if numeric else c.isNotNull()


def safe_gt(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a > b that is false whenever either side is NULL or NaN (Spark orders NaN above every number)."""
    a, b = _col(a), _col(b)
    return F.coalesce(not_missing(a) & not_missing(b) & (a > b), F.lit(False))


def first_year(label: ColumnOrName) -> Column:
    """The first run of four digits in a period label, as int; NULL when there is none."""
    return F.regexp_extract(_col(label), r"(\d{4})", 1).try_cast("int")


# Period labels of quarterly filings look like 'Mar 29, 2025 (Q2)'; the period end is the text before '('.
PERIOD_END_FORMAT = "MMM d, yyyy"


def period_end(label: ColumnOrName) -> Column:
    """Period end date parsed from a label such as 'Mar 29, 2025 (Q2)'; NULL for labels like 'FY 2025'."""
    text = F.trim(F.substring_index(_col(label), "(", 1))
    return F.try_to_date(text, PERIOD_END_FORMAT)


# Feed dates: RFC 822 with a numeric offset ('Tue, 30 Dec 2025 18:26:31 -0500', '+0000'), RFC 822 with 'GMT',
# and ISO 8601 in UTC ('2025-12-30T22:03:22Z'). The weekday is optional in RFC 822 and is dropped before
# parsing; the 'Z' form is read as UTC wall-clock time (the session time zone is UTC).
RFC822_OFFSET_FORMAT = "d MMM yyyy HH:mm:ss Z"
RFC822_GMT_FORMAT = "d MMM yyyy HH:mm:ss 'GMT'"
ISO8601_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'"


def feed_timestamp(text: ColumnOrName) -> Column:
    """Instant of an RSS pubDate in any of the accepted forms; NULL otherwise."""
    raw = F.trim(_col(text))
    rfc = F.regexp_replace(raw, r"^[A-Za-z]{3},\s*", "")
    return F.coalesce(
        F.try_to_timestamp(rfc, F.lit(RFC822_OFFSET_FORMAT)),
        F.try_to_timestamp(rfc, F.lit(RFC822_GMT_FORMAT)),
        F.try_to_timestamp(raw, F.lit(ISO8601_UTC_FORMAT)),
    )


# ---- JSON records -------------------------------------------------------------------------------------------

def parse_json(payload: ColumnOrName) -> Column:
    """A VARIANT holding the parsed record; NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(payload))


def json_is_object(payload: ColumnOrName, parsed: Column | None = None) -> Column:
    """True when the text parses as a JSON object ('{}' included); arrays, scalars and broken text are false."""
    parsed = parse_json(payload) if parsed is None else parsed
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def _field(parsed: Column, key: str) -> Column:
    return F.try_variant_get(parsed, f"$.{key}", "variant")


def _json_type(parsed: Column, key: str) -> Column:
    return F.schema_of_variant(_field(parsed, key))


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def json_present(parsed: Column, key: str) -> Column:
    """True when the key exists with a non-null value of any JSON type."""
    kind = _json_type(parsed, key)
    return F.coalesce(kind.isNotNull() & (kind != "VOID"), F.lit(False))


def json_text(parsed: Column, key: str) -> Column:
    """The key's value when it is a JSON string, kept exactly; NULL for other types, JSON null or absence."""
    return F.when(_json_type(parsed, key) == "STRING", F.try_variant_get(parsed, f"$.{key}", "string"))


def json_double(parsed: Column, key: str) -> Column:
    """The key's value when it is a JSON number, as double; strings such as "Infinity" give NULL."""
    return F.when(_is_number(_json_type(parsed, key)), F.try_variant_get(parsed, f"$.{key}", "double"))


def json_long_rounded(parsed: Column, key: str) -> Column:
    """The key's value when it is a JSON number, as bigint rounded half away from zero; integers stay exact."""
    kind = _json_type(parsed, key)
    exact = F.try_variant_get(parsed, f"$.{key}", "bigint")
    rounded = F.round(F.try_variant_get(parsed, f"$.{key}", "decimal(38,6)"), 0).try_cast("bigint")
    as_double = F.round(F.try_variant_get(parsed, f"$.{key}", "double"), 0).try_cast("bigint")
    return (F.when(kind == "BIGINT", exact)
            .when(kind.startswith("DECIMAL"), rounded)
            .when(kind.isin("DOUBLE", "FLOAT"), as_double))


def json_array_size(parsed: Column, key: str) -> Column:
    """Length of the key's value when it is a JSON array; NULL otherwise."""
    kind = _json_type(parsed, key)
    return F.when(kind.startswith("ARRAY"),
                  F.json_array_length(F.to_json(_field(parsed, key))))
