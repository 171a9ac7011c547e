"""Strict parsing and formatting of fields in text exports. Malformed values parse to null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

from heliofleet.functions.numeric import ColumnOrName, to_column, finite_or_null

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_DAY_FIRST_PATTERN = rf"\A[0-9]{{2}}([./])[0-9]{{2}}\1{_YEAR_PATTERN} {_HOUR_MINUTE_PATTERN}(:[0-5][0-9])?\z"
_YEAR_FIRST_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_HOUR_MINUTE_PATTERN}:[0-5][0-9]\z"
)
_ISO_TIMESTAMP_PATTERN = rf"\A *{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}([ T]{_HOUR_MINUTE_PATTERN}(:[0-5][0-9](\.[0-9]+)?)?)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Captures a quoted field's content and any trailing text between the closing quote and the next comma.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?([^,]*)'


def parse_plain_number(text: ColumnOrName, decimal: str = ".") -> Column:
    """Parse digits with an optional minus sign and an optional fractional part after the ``decimal`` separator."""
    text = to_column(text)
    normalized = text if decimal == "." else replace(text, lit(decimal), lit("."))
    return when(
        text.rlike(rf"\A-?[0-9]+(?:[{decimal}][0-9]+)?\z"),
        normalized.try_cast("double"),
    )


def day_first_time(text: ColumnOrName) -> Column:
    """Parse a valid dd.MM.yyyy or dd/MM/yyyy date followed by a space and HH:mm or HH:mm:ss."""
    text = to_column(text)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(_DAY_FIRST_PATTERN),
        concat(iso_date, text.substr(11, 9)).try_cast("timestamp_ntz"),
    )


def year_first_time(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss timestamp."""
    text = to_column(text)
    return when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd date, optionally followed by a space or T and HH:mm[:ss[.fraction]]."""
    return when(
        to_column(text).rlike(_ISO_TIMESTAMP_PATTERN),
        trim(text).try_cast("timestamp_ntz"),
    )


def parse_decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return finite_or_null(
        when(
            to_column(text).rlike(_DECIMAL_PATTERN), to_column(text).try_cast("double")
        )
    )


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a comma-delimited line into an array of fields, handling standard CSV quoting."""

    def unquote(field: Column) -> Column:
        content, trailing = (
            regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        text = concat(replace(content, lit('""'), lit('"')), trailing)
        return when(field.startswith('"'), text).otherwise(field)

    line = to_column(line)
    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_QUOTED_FIELD_PATTERN}|[^,]*)"), 1
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def extract_date_from_name(name: ColumnOrName) -> Column:
    """Parse the first eight consecutive digits in a name as a yyyyMMdd date."""
    digits = regexp_extract(name, "[0-9]{8}", 0)
    return concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    ).try_cast("date")


def format_locale_number(value: ColumnOrName, decimal: str = ",") -> Column:
    """Format a number with the given decimal separator and enough precision to round-trip exactly."""
    return replace(to_column(value).cast("string"), lit("."), lit(decimal))


def parse_locale_number(text: ColumnOrName, decimal: str = ",") -> Column:
    """Parse a number with the given decimal separator. Inverse of ``format_locale_number``."""
    return replace(to_column(text), lit(decimal), lit(".")).try_cast("double")


def escape_csv_field(text: ColumnOrName, separator: str = ";") -> Column:
    """Escape text as a CSV field, quoting it only when necessary."""
    text = to_column(text)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.contains(separator) | text.rlike('["\r\n]'), quoted).otherwise(
        text
    )
