"""SQL expressions for parsing strings."""

# Matches a comma and the following field: either quoted, with quotes escaped by doubling, or unquoted.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def parse_integer(text: str) -> str:
    """Parse digits with an optional minus sign as a bigint; null on overflow or any other input."""
    return (
        rf"CASE WHEN {text} RLIKE r'\A-?[0-9]+\z' THEN try_cast({text} AS bigint) END"
    )


def parse_count(text: str) -> str:
    """Parse a count, accepting values like ``12.0`` from tools that store counts as floats."""
    return f"try_cast(try_cast({text} AS decimal(38, 6)) AS bigint)"


def parse_degrees(text: str, limit: int) -> str:
    """Parse decimal degrees like ``-093.0185610``; null if malformed or the absolute value exceeds ``limit``."""
    degrees = f"try_cast({text} AS double)"
    return rf"CASE WHEN {text} RLIKE r'\A[+-]?[0-9.]+\z' AND abs({degrees}) <= {limit} THEN {degrees} END"


def split_ids(text: str) -> str:
    """Split a comma-separated string, dropping empty values. Null input yields an empty array."""
    return f"array_remove(split(coalesce({text}, ''), ','), '')"


def join_ids(ids: str) -> str:
    """Join ids with commas, the format map layers use for location lists."""
    return f"array_join({ids}, ',')"


def split_csv(line: str) -> str:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this preserves the actual field count."""
    unquoted = r"""replace(regexp_replace(field, r'\A"|"\z', ''), '""', '"')"""
    regex_split = f"""transform(regexp_extract_all(',' || {line}, r'{_CSV_FIELD_PATTERN}', 1),
                                field -> if(startswith(field, '"'), {unquoted}, field))"""
    return f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))"""
