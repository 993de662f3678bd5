"""Column expressions for parsing URLs. Any string is accepted, and nulls propagate."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    when,
)

# Captures host, port, path and query. Scheme, user info and fragment are matched but not captured.
URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*+://)?(?:[^/?#@]*+@)?"
    r"([^/?#]*?)(:[0-9]++)?(/[^?#]*+)?(?:\?([^#]*+))?(?:#.*+)?\z"
)
DEFAULT_PORTS = (":80", ":443")


def escape_whitespace(url: Column) -> Column:
    """Percent-encode spaces, tabs and line breaks so that the URL fits in a single field."""
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a leading `www.`."""
    return regexp_replace(lower(regexp_extract(url, URL_PATTERN, 1)), r"^www\.", "")


def extract_section(url: Column) -> Column:
    """Return the first directory of the path, or an empty string for top-level pages."""
    return regexp_extract(regexp_extract(url, URL_PATTERN, 3), "^/([^/]*)/", 1)


def domain_key(url: Column) -> Column:
    """Return the host labels in reverse order, such as `com,example,blog`."""
    return array_join(reverse(split(extract_host(escape_whitespace(url)), r"\.")), ",")


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key that groups pages by domain, such as `com,example)/a?x=1&y=2`.

    The key ignores the scheme, user info, default ports, query parameter order and fragment.
    """
    port, path, query = (
        regexp_extract(escape_whitespace(url), URL_PATTERN, group)
        for group in (2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        domain_key(url),
        when(port.isin(*DEFAULT_PORTS), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )
