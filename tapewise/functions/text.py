"""SQL expressions for strict date parsing and building article text."""

from collections.abc import Collection

from tapewise.functions.sql import literal

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
)

# The article fields to encode, as (prefix, column) pairs.
ARTICLE_PARTS = (
    ("Title: ", "title"),
    (" [SEP] Summary: ", "summary"),
    (" [SEP] Category: ", "category_within_source"),
)


def parse_day(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format. Invalid input returns null."""
    return f"CASE WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


def parse_publication_date(text: str) -> str:
    """Extract the date from a strict ``20251203T141500``-style timestamp, or null if invalid. No time zone is applied."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"CASE WHEN {text} RLIKE r'{COMPACT_TIMESTAMP_PATTERN}' THEN try_cast({iso_date} AS DATE) END"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return rf"btrim({text}, ' \t\r\n')"


def build_article_text(available_columns: Collection[str]) -> str:
    """Concatenate title, summary and category with their prefixes. Nulls and missing columns become empty strings."""
    parts = []
    for prefix, column in ARTICLE_PARTS:
        parts.append(literal(prefix))
        if column in available_columns:
            parts.append(f"coalesce(string({column}), '')")
    return f"concat({', '.join(parts)})"
