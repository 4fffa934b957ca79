"""Column expressions for parsing and normalizing URLs and extracting page aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tillhouse.llm.columns import bind, lower_ascii, text_or_empty

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAMETER = r"^(?:utm_\w+|fbclid|gclid|msclkid)(?:=|$)"
# Comments and scripts are matched only to skip the tags inside them.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_IS_CANONICAL = r"""(?is)^link\b.*\srel\s*=\s*["']?\s*canonical\b"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_IS_REFRESH = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_REFRESH_TARGET = (
    r"""(?i)\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)


def extract_host(url: Column) -> Column:
    """Return the lowercased host (from the first `://` to `/`, `?` or `#`), or empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to `?` or `#`), or empty if there is no `://`."""
    return _extract_url_part(url, 2)


def host_suffixes(host: Column) -> Column:
    """Return the host and all of its parent domains."""
    return bind(
        split(host, r"\."),
        lambda labels: transform(
            labels,
            lambda _, index: array_join(F.slice(labels, index + 1, size(labels)), "."),
        ),
    )


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Strips the scheme, user info, `www.`, default port, dot segments, trailing slash, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", ""
    )
    path = aggregate(
        split(extract_path(url), "/"), array().cast("array<string>"), apply_segment
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), r"^(?=.)", "?")
    return when(
        _extract_url_part(url, 1) != "",
        concat(host, lit("/"), array_join(path, "/"), query),
    )


def extract_alias_targets(url: Column, html: Column) -> Column:
    """Return the absolute URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = when(
            tag.rlike(_IS_CANONICAL), regexp_extract(tag, _CANONICAL_TARGET, 1)
        )
        raw_target = raw_target.when(
            tag.rlike(_IS_REFRESH), regexp_extract(tag, _REFRESH_TARGET, 1)
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    tags = regexp_extract_all(text_or_empty(html), lit(_LINK_OR_META_TAG), 1)
    targets = F.filter(transform(tags, extract_target), lambda target: target != "")
    return array_distinct(transform(targets, lambda target: resolve_url(url, target)))


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve `target` to an absolute URL, or null if it is relative and `base` has no host."""
    scheme = regexp_substr(base, lit(r"^[^/?#]*:(?=//)"))
    origin = regexp_substr(base, lit(r"^[^/?#]*://[^/?#]*"))
    base_dir = regexp_replace(extract_path(base), r"/[^/]*$", "")
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(scheme, target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, extract_path(base), target))
        .when(target.startswith("#") | (target == ""), base)
        .otherwise(concat(origin, base_dir, lit("/"), target))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(text_or_empty(url), _HOST_PATH_QUERY, group)
