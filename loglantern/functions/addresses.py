"""Normalization of URL paths to routes and client IP addresses to subnets."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_replace,
    regexp_substr,
    substring_index,
    translate,
    trim,
    when,
)

ID_PLACEHOLDER = "{id}"

_ID_SEGMENT_PATTERN = (
    r"(?<=/)(?:[0-9]++|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?=/|\z)"
)
# Fast path: most paths contain only plain words and need no normalization.
_SIMPLE_PATH_PATTERN = r"\A(?:/[a-z][a-z0-9_.]*+)++\z"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}\z"


def normalize_path(endpoint: Column | str = "endpoint") -> Column:
    """Strip the query, fragment, surrounding spaces and extra slashes, and lowercase ASCII."""
    path = trim(substring_index(substring_index(endpoint, "?", 1), "#", 1))
    lowercased = translate(path, string.ascii_uppercase, string.ascii_lowercase)
    return concat(lit("/"), regexp_replace(btrim(lowercased, lit("/")), "//+", "/"))


def extract_route(endpoint: Column | str = "endpoint") -> Column:
    """Return the normalized path with numeric and UUID segments replaced by `{id}`."""
    route = regexp_replace(
        normalize_path(endpoint), _ID_SEGMENT_PATTERN, ID_PLACEHOLDER
    )
    return coalesce(regexp_substr(endpoint, lit(_SIMPLE_PATH_PATTERN)), route)


def extract_subnet(client_ip: Column) -> Column:
    """Return the /24 subnet of an IPv4 address, such as `10.4.7.0/24`, or null if invalid."""
    subnet = concat(substring_index(client_ip, ".", 3), lit(".0/24"))
    return when(client_ip.rlike(_IPV4_PATTERN), subnet)
