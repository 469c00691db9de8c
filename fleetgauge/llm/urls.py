"""Column expressions for parsing and normalizing URLs. Non-HTTP(S) input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"(?is)^\s*+https?://(?:[^/?#]*@)?(\[[^\]/]++\]|[^/?#:\s]++)(?::(\d*+))?([^?#]*+)\??([^#]*+)"
_HOST, _PORT, _PATH, _QUERY = range(1, 5)

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_\w+|fbclid|gclid|mc_cid|mc_eid|msclkid)(?:=|$)"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    return F.nullif(F.lower(_extract_url_part(url, _HOST)), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL so that variants web archives treat as one resource compare equal.

    Drops the scheme, user info, a leading ``www.``, ports 80 and 443, the fragment and tracking
    parameters. Lowercases the host and sorts the remaining query parameters.
    """
    query_params = F.filter(
        F.split(F.rtrim(_extract_url_part(url, _QUERY)), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.concat(
        F.regexp_replace(extract_host(url), r"^www\.|\.$", ""),
        F.regexp_replace(
            F.concat(F.lit(":"), _extract_url_part(url, _PORT)), r"^:(?:80|443)?$", ""
        ),
        F.regexp_replace(F.rtrim(_extract_url_part(url, _PATH)), "^$", "/"),
        F.regexp_replace(F.array_join(F.sort_array(query_params), "&"), "^(?=.)", "?"),
    )
