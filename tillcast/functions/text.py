"""SQL expressions for quoting identifiers and parsing raw CSV lines."""

# A field is either fully double-quoted, with embedded quotes escaped as "", or contains no quotes.
# Possessive quantifiers keep matching linear and non-recursive on lines with thousands of fields.
_CSV_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def full_match(text: str, pattern: str) -> str:
    """Return whether the entire string matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_csv_fields(line: str) -> str:
    """Split a CSV line into fields, unquoting each and then trimming spaces; null if the quoting is malformed."""
    is_well_formed = full_match(
        line, f"(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+"
    )
    unquoted = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN transform(split({line}, ','), field -> trim(field))
        WHEN {is_well_formed}
        THEN transform(regexp_extract_all({line} || ',', r'({_CSV_FIELD_PATTERN}),', 1), field -> trim({unquoted}))
    END"""


def null_if_missing(field: str) -> str:
    """Replace an empty field or ``NA`` with null."""
    return f"IF({field} IN ('', 'NA'), NULL, {field})"
