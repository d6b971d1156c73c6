r"""PostgreSQL COPY text format: one line per row, tab-delimited fields, `\N` for null, backslash escapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from waymesh.functions.sql import let, quoted

END_OF_DATA = "\\."
_NULL_MARKER = quoted("\\N")
# Backslash escapes for control characters. Any other escaped character is taken literally.
_CONTROL_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
_FIELD_PATTERN = r"(?s)\G((?:[^\t\\]++|\\.)*+)\t"
_TOKEN_PATTERN = r"(?s)[^\\]++|\\(?:[0-7]{1,3}|x\p{XDigit}{1,2}|.)"


def format_copy_line(df: DataFrame) -> Column:
    """Format each row of `df` as a COPY line. Binary columns are hex-encoded, matching PostGIS geometry output."""

    def format_field(name: str, dtype: str) -> str:
        if dtype != "string":
            return f"hex(`{name}`)" if dtype == "binary" else f"string(`{name}`)"
        escaped = f"`{name}`"
        for letter, character in {"\\": "\\", **_CONTROL_ESCAPES}.items():
            escaped = (
                f"replace({escaped}, {quoted(character)}, {quoted(f'\\{letter}')})"
            )
        return escaped

    return concat_ws(
        "\t",
        *(
            expr(f"coalesce({format_field(*column)}, {_NULL_MARKER})")
            for column in df.dtypes
        ),
    )


def parse_copy_fields(line_col: str) -> Column:
    """Parse a COPY line into an array of nullable strings. Return null if the line ends in an incomplete escape."""
    control_cases = " ".join(
        f"WHEN piece = r'\\{letter}' THEN {quoted(text)}"
        for letter, text in _CONTROL_ESCAPES.items()
    )
    decoded_token = rf"""
        CASE WHEN NOT startswith(piece, '\\') THEN piece {control_cases}
             WHEN piece RLIKE '^.[0-7]' THEN string(unhex(right(conv(substr(piece, 2), 8, 16), 2)))
             WHEN piece RLIKE '^.x.' THEN string(unhex(substr(piece, 3)))
             ELSE substr(piece, 2) END"""
    unescaped = f"array_join(transform(regexp_extract_all(field, {quoted(_TOKEN_PATTERN)}, 0), piece -> {decoded_token}), '')"
    decoded_fields = rf"""transform(fields, field ->
        CASE WHEN NOT contains(field, '\\') THEN field WHEN field != {_NULL_MARKER} THEN {unescaped} END)"""
    validated_fields = (
        rf"CASE WHEN array_join(fields, '\t') = {line_col} THEN {decoded_fields} END"
    )
    with_escapes = let(
        "fields",
        rf"regexp_extract_all(concat({line_col}, '\t'), {quoted(_FIELD_PATTERN)})",
        validated_fields,
    )
    return expr(
        rf"if(contains({line_col}, '\\'), {with_escapes}, split({line_col}, '\t'))"
    )
