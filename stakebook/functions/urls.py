"""Column expressions for resolving links, parsing filenames from URLs, and extracting URLs from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakebook.functions.text import WHITE_SPACE_CLASS

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*:"

# Splits any URL into three groups: scheme and host, path, and query and fragment.
_URL_PARTS_PATTERN = rf"(?s)^((?:{_SCHEME_PATTERN})?(?://[^/?#]*)?)([^?#]*)(.*)"
_DOT_SEGMENT_PATTERN = (
    rf"^(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+(?=/)[^?#]*/\.\.?(?![^/?#])"
)


def _is_http(url: Column) -> Column:
    return url.startswith("http://") | url.startswith("https://")


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    normalized_url = F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), suffix
    )
    return F.when(url.rlike(_DOT_SEGMENT_PATTERN), normalized_url).otherwise(url)


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` per RFC 3986, with no further normalisation.

    Absolute HTTP(S) URLs are returned unchanged. Any other link resolves to null unless ``base_url`` is an HTTP(S) URL.
    """
    base_dir = F.concat(
        F.regexp_extract(base_url, r"^[^/]*//[^/?#]*+(?:[^?#]*(?=/))?", 0), F.lit("/")
    )
    prefix = (
        F.when(href.rlike(f"^{_SCHEME_PATTERN}"), "")
        .when(href.startswith("//"), F.regexp_extract(base_url, "^[^/]*", 0))
        .when(href.startswith("/"), F.regexp_extract(base_url, _URL_PARTS_PATTERN, 1))
        .otherwise(base_dir)
    )
    return (
        F.when(_is_http(href), href)
        .when(~_is_http(F.coalesce(base_url, F.lit(""))), None)
        .when(
            href.startswith("?"),
            F.concat(F.regexp_extract(base_url, "^[^?#]*", 0), href),
        )
        .when(
            href.startswith("#") | (href == ""),
            F.concat(F.substring_index(base_url, "#", 1), href),
        )
        # Bind the joined URL to a lambda variable via a single-element array, so it is evaluated only once.
        .otherwise(
            F.transform(F.array(F.concat(prefix, href)), _remove_dot_segments)[0]
        )
    )


def path_name(url: Column | str) -> Column:
    """Return the URL's last non-empty path segment, without query or fragment; empty if there is none."""
    return F.substring_index(
        F.rtrim(F.regexp_extract(url, _URL_PARTS_PATTERN, 2), F.lit("/")), "/", -1
    )


def extract_file_urls(text: Column | str, extension: Column | str) -> Column:
    """Extract absolute URLs containing ``extension``, each truncated after its last occurrence. Case-insensitive."""
    urls = F.regexp_extract_all(
        text, F.lit(rf'(?i)https?://[^{WHITE_SPACE_CLASS}<>"]++'), 0
    )
    file_url_pattern = F.concat(
        F.lit("(?isu)^https?://.+"), F.regexp_replace(extension, r"\p{Punct}", r"\\$0")
    )
    return F.array_compact(
        F.transform(urls, lambda url: F.regexp_substr(url, file_url_pattern))
    )
