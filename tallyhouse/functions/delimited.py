"""SQL expressions for parsing CSV lines with an unknown number of fields.

These functions return SQL strings rather than Columns because the catalog's staging views also use them.
The regexes use possessive quantifiers, so they run in linear time and constant stack space on lines of any length.
"""

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_LENIENT_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,]*+'
_STRICT_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")[^,]*+)'


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into unquoted, untrimmed fields. An unclosed quote extends to the end of line."""
    pattern = rf"""r'\A"({_INSIDE_QUOTES})"?'"""
    unquoted = f"""replace(regexp_extract(field, {pattern}), '""', '"') || regexp_replace(field, {pattern}, '')"""
    return f"""CASE
        WHEN contains({line}, '"') THEN transform(
            regexp_extract_all(',' || {line}, r',({_LENIENT_FIELD})'),
            field -> IF(startswith(field, '"'), {unquoted}, field))
        ELSE split({line}, ',')
    END"""


def has_malformed_quotes_sql(line: str) -> str:
    """Return a SQL predicate that detects a quoted field not closed immediately before a comma or the end of line."""
    return f"""(contains({line}, '"') AND {line} NOT RLIKE r'\\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\\z')"""
