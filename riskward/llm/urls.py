"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

from riskward.llm.frames import bind

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only to skip the tags inside them.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)

# Referral-tracking query parameters, and subdomains that mirror the main site.
TRACKING_PARAMETERS = "utm_[a-z]+|ref|fbclid|gclid|msclkid"
MIRROR_SUBDOMAINS = "www|m|mobile|amp"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``), or an empty string."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to ``?``, ``#`` or the end), or an empty string."""
    return _extract_url_part(url, 2)


def extract_address(url: Column) -> Column:
    """Return the host, path and query, without the scheme, default port or fragment. Null if there is no host."""
    host = regexp_replace(extract_host(url), ":(80|443)$", "")
    path = regexp_replace(extract_path(url), r"^\z", "/")
    return when(host != "", concat(host, path, _extract_url_part(url, 3)))


def normalise_address(address: Column) -> Column:
    """Strip the mirror subdomain, tracking parameters, index file and trailing slash from an address."""
    for pattern, replacement in [
        (rf"^(?:{MIRROR_SUBDOMAINS})\.(?=[^/]*\.)", ""),
        (f"(?<=[?&])(?:{TRACKING_PARAMETERS})=[^&]*&?", ""),
        ("[?&]$", ""),
        (r"^([^?]*/)index\.html?(?=\?|$)", "$1"),
        (r"^([^/]*/[^?]+)/(?=\?|$)", "$1"),
    ]:
        address = regexp_replace(address, pattern, replacement)
    return address


def extract_canonical_and_refresh_urls(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_attribute(tag: Column, name: str) -> Column:
        value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
        return regexp_replace(value, r"""^["']\s*|["']$""", "")

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_redirect = tag.ilike("meta%") & extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        redirect_url = regexp_extract(
            extract_attribute(tag, "content"), r"""(?i)url\s*=\s*["']?([^"']*)""", 1
        )
        reference = when(is_canonical, extract_attribute(tag, "href")).when(
            is_redirect, redirect_url
        )
        return replace(trim(reference), lit("&amp;"), lit("&"))

    return F.filter(
        transform(regexp_extract_all(html, lit(_HTML_TAG_PATTERN), 1), extract_target),
        lambda target: target != "",
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a reference against the ``base`` URL. Returns null for ``mailto:`` and similar schemes."""
    reference_path, suffix = (
        regexp_extract(reference, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = regexp_extract(concat(lit("/"), extract_path(base)), "(?s)^/?(.*/)", 1)
    merged_path = when(reference_path.startswith("/"), reference_path).otherwise(
        concat(base_dir, reference_path)
    )

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = regexp_extract(path, "(?s)^(.*)/", 1)
        return (
            when(segment == "..", parent)
            .when(segment == ".", path)
            .otherwise(concat(path, lit("/"), segment))
        )

    path = aggregate(split(substr(merged_path, lit(2)), "/"), lit(""), resolve_segment)
    origin = concat(lit("https://"), extract_host(base))
    return (
        when(
            reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"),
            when(reference.rlike("^[^:]*://"), reference),
        )
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .when(reference.startswith("#"), base)
        .when(reference_path == "", concat(origin, extract_path(base), suffix))
        .otherwise(concat(origin, path, suffix))
    )


def extract_domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the domain suffixes of a host, including the host itself, that have at most ``max_labels`` labels."""

    def build_suffixes(labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    return bind(split(host, r"\."), build_suffixes)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
