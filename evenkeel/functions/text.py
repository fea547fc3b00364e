"""String helpers for trimming, table labels and password redaction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
    zip_with,
)

from evenkeel.functions.expressions import let

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Query parameters of a connection URI that hold a password.
PASSWORD_PARAMETERS = ("password", "pass", "passwd", "pwd", "sslpassword")
MASK = "redacted"

# The lookbehind allows only one match attempt per word, which keeps matching linear on long words.
_SCHEME_PATTERN = r"(?<![A-Za-z0-9+.-])[0-9+.-]*+[A-Za-z][A-Za-z0-9+.-]*+://"
_URI_PATTERN = _SCHEME_PATTERN + r"""(?U:[^\s'"]*[^\s'".,;)\]}])?"""
_URI_PARTS_PATTERN = r"(?s)^([^?]*)([^#]*)(.*)"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this does not allow a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unquote(identifier: Column) -> Column:
    """Strip the enclosing double quotes from a SQL identifier and unescape doubled quotes inside them."""
    length = F.length(identifier)
    is_quoted = identifier.startswith('"') & identifier.endswith('"') & (length > 1)
    unquoted = replace(identifier.substr(lit(2), length - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(identifier)


def table_label(
    schema: Column | str = "schema_name", table: Column | str = "table_name"
) -> Column:
    """Return ``schema.table``, or null if either part is null."""
    return concat(schema, lit("."), table)


def redact_uris(text: Column) -> Column:
    """Mask the passwords of all URIs in a string, leaving everything else unchanged.

    Passwords are masked in the userinfo component and in ``PASSWORD_PARAMETERS``. Trailing punctuation
    is treated as part of the surrounding sentence, not the URI.
    """
    segments = zip_with(
        split(text, _URI_PATTERN),
        regexp_extract_all(text, lit(_URI_PATTERN), 0),
        lambda prefix, uri: concat_ws(
            "", prefix, let(_mask_userinfo_password(uri), _mask_query)
        ),
    )
    return when(text.contains("://"), array_join(segments, "")).otherwise(text)


def _mask_userinfo_password(uri: Column) -> Column:
    return regexp_replace(uri, r"^([^:]*://[^/?#:]*:)[^/?#]*@", f"$1{MASK}@")


def _mask_query(uri: Column) -> Column:
    base, query, fragment = (
        regexp_extract(uri, _URI_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    password_pattern = rf"(^\?|&)({'|'.join(PASSWORD_PARAMETERS)})=[^&]*"
    return concat(
        base, regexp_replace(query, password_pattern, f"$1$2={MASK}"), fragment
    )
