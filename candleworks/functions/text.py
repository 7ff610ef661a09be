"""Surrogate keys, URL and email address parsing, and regular expressions.

Regular expressions use Java syntax, except that ``$`` matches only at the very end of the string.
Supported flags are ``i`` (ignore ASCII case), ``m`` (``^`` and ``$`` match at each line) and ``s``
(``.`` matches line breaks).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, as_column

# Placeholder hashed for null fields. Existing warehouse keys depend on this value.
NULL_KEY_FIELD = "_dbt_utils_surrogate_key_null_"

# URL schemes to strip before extracting a host or path.
WEB_SCHEMES = ("http://", "https://")
APP_SCHEME = "android-app://"

_ESCAPE_CLASS_OR_DOLLAR = re.compile(
    r"\\Q.*?\\E|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$", re.DOTALL
)


def surrogate_key(*fields: Expression, null_text: str = NULL_KEY_FIELD) -> Column:
    """Return the MD5 hash of the fields, cast to strings and joined by ``-``. The result is never null.

    Build keys from strings, integers and dates, because engines format fractional numbers differently.
    """
    if not fields:
        raise ValueError("A key needs at least one field")
    parts = [
        F.coalesce(as_column(field).cast("string"), F.lit(null_text))
        for field in fields
    ]
    return F.md5(F.concat_ws("-", *parts))


def url_host(url: Expression) -> Column:
    """Extract the host and port. Unlike ``parse_url``, this also supports URLs without a scheme."""
    return F.regexp_extract(
        _remove_substrings(url, APP_SCHEME, *WEB_SCHEMES), r"\A[^/?]*", 0
    )


def url_path(url: Expression) -> Column:
    """Extract the path without its leading slash or query. Input with no ``/`` or ``?`` is treated as a path."""
    stripped_url = _remove_substrings(url, *WEB_SCHEMES)
    has_delimiter = stripped_url.contains("/") | stripped_url.contains("?")
    return F.when(
        has_delimiter, F.regexp_extract(stripped_url, r"/([^?]*)", 1)
    ).otherwise(stripped_url)


def url_parameter(url: Expression, name: str) -> Column:
    """Return the undecoded value after the first ``name=``, or null if it is missing or empty.

    The name also matches as a suffix: ``source`` matches ``utm_source``.
    """
    key_pattern = re.escape(f"{name}=")
    value = F.regexp_extract(
        as_column(url), rf"(?s){key_pattern}(.*?)(?:&|{key_pattern}|\z)", 1
    )
    return F.nullif(value, F.lit(""))


def mail_domain(address: Expression) -> Column:
    """Return the email domain, starting with the last ``@``, or null if there is no ``@``."""
    address = as_column(address)
    return F.when(
        address.contains("@"), F.concat(F.lit("@"), F.substring_index(address, "@", -1))
    )


def regex_contains(text: Expression, pattern: str, flags: str = "") -> Column:
    """Return whether the pattern matches anywhere in the text."""
    return as_column(text).rlike(_to_java_regex(pattern, flags))


def regex_position(
    text: Expression,
    pattern: str,
    position: int = 1,
    occurrence: int = 1,
    flags: str = "",
) -> Column:
    """Return the start position of the nth match at or after ``position``, or 0 if there is none.

    Positions are 1-based and count code points, whereas ``regexp_instr`` counts UTF-16 units and finds
    only the first match. If ``occurrence`` is greater than 1, the pattern must not use backreferences.
    """
    if position < 1 or occurrence < 1:
        raise ValueError("position and occurrence count from 1")
    text = as_column(text)
    regex = _to_java_regex(pattern, flags)
    earlier_matches = (
        f"(?>(?s:.*?){regex}){{{occurrence - 1}}}" if occurrence > 1 else ""
    )
    prefix_pattern = rf"\A{earlier_matches}(?s:.*?)(?={regex})"
    prefix = F.get(
        F.regexp_extract_all(F.substr(text, F.lit(position)), F.lit(prefix_pattern), 0),
        0,
    )
    return F.when(text.isNotNull(), F.coalesce(F.length(prefix) + position, F.lit(0)))


def _remove_substrings(text: Expression, *substrings: str) -> Column:
    text = as_column(text)
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def _to_java_regex(pattern: str, flags: str) -> str:
    if set(flags) - set("ims"):
        raise ValueError(f"flags must be among 'i', 'm' and 's', not {flags!r}")
    if "m" not in flags:
        # In Java, $ would also match before a trailing line break.
        pattern = _ESCAPE_CLASS_OR_DOLLAR.sub(
            lambda match: r"\z" if match[0] == "$" else match[0], pattern
        )
    return f"(?{flags}:{pattern})"
