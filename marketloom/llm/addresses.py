"""Web addresses in one canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters that tell where a visitor came from, not what page is wanted.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid|sessionid"


def canonical_url(url: Column) -> Column:
    """Equal for addresses of one page: scheme, ``www.``, fragment, tracking parameters and last slash go.

    The host is in lower case without a default port, parameters are in order.
    An address without a host is null.
    """
    trimmed = F.trim(url)
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:[Ww]{3}\.)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
    host = F.regexp_replace(F.lower(F.regexp_extract(trimmed, pattern, 1)), r":(80|443)$|\.$", "")
    path = F.regexp_replace(F.regexp_extract(trimmed, pattern, 2), r"/+$", "")
    kept = F.filter(
        F.split(F.regexp_extract(trimmed, pattern, 3), "&"),
        lambda p: (p != "") & ~F.lower(p).rlike(f"^({TRACKING})(=|$)"),
    )
    query = F.array_join(F.array_sort(kept), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))
