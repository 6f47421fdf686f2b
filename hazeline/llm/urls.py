"""Extraction and canonicalization of URL hosts and paths (RFC 3986)."""

import re
import string
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")
_ALLOWED_IN_PATHS = "/%!$&'()*+,;=:@"
# Fast path: nearly all URLs match this pattern and are already canonical.
_CANONICAL_URL_PATTERN = (
    r"^[a-z0-9_-]+(?:\.[a-z0-9_-]+)*/(?:[\w~,=+-][\w~,=+.-]*(?:/|$))*$"
)


def extract_raw_host(url_column: str) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return F.translate(
        _part(url_column, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_raw_path(url_column: str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _part(url_column, 2)


def canonicalize_urls(written: pa.Array) -> pa.Array:
    """Canonicalize an array of raw host + path strings."""
    needs_rewrite = pc.invert(pc.match_substring_regex(written, _CANONICAL_URL_PATTERN))
    rewritten = [
        canonical_url(url) for url in written.filter(needs_rewrite).to_pylist()
    ]
    return pc.replace_with_mask(
        written, needs_rewrite, pa.array(rewritten, written.type)
    )


def canonical_url(written: str) -> str:
    """Canonicalize a raw host + path. As in browsers, backslashes become slashes and tabs and newlines are removed."""
    host, _, path = (
        re.sub("[\t\n\r]", "", written).strip().replace("\\", "/").partition("/")
    )
    return written and canonicalize_host(host) + canonicalize_path(f"/{path}")


def canonicalize_host(authority: str) -> str:
    """Return the percent-decoded, lowercase host without userinfo, port or extra dots, IDNA-encoded if possible."""
    host = unquote(re.sub(r":\d*\Z", "", authority.rpartition("@")[2])).lower()
    host = ".".join(filter(None, re.split("[.。．｡]", host)))
    try:
        return host.encode("idna").decode()
    except UnicodeError:
        return host


def canonicalize_path(path: str) -> str:
    """Normalize percent-encoding (uppercase, and only where needed) and remove empty and dot segments."""

    def normalize_escape(escape: re.Match) -> str:
        character = chr(int(escape[1] or "25", 16))
        return character if character in _UNRESERVED else f"%{ord(character):02X}"

    input_segments = re.sub(
        "%([0-9A-Fa-f]{2})?", normalize_escape, quote(path, _ALLOWED_IN_PATHS)
    ).split("/")
    segments = []
    for segment in input_segments:
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    return "/" + "/".join(segments + [""] * (input_segments[-1] in ("", ".", "..")))


def _part(url_column: str, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url_column, F.lit("")), _URL_PARTS_PATTERN, group_index
    )
