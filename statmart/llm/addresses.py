"""URL normalisation, so that equivalent forms of a URL can't bypass a blocklist."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.sql_text import let_binding

# Matches an optional scheme and userinfo, the host, an optional port, the path and the query.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#\s]*)[^?#]*\??([^#\s]*)"
)


def parse_url_parts(url: str, max_segments: int = 2**30) -> Column:
    """Parse a URL into a struct of host ``labels``, leading path ``segments`` and query ``parameters``.

    The host is lowercased and converted to ASCII with IDNA 2003. Percent escapes are decoded, except for
    escaped separators, ``.`` and ``..`` are resolved, and empty segments are dropped. The parameters are
    sorted and deduplicated. A null URL produces three empty arrays.
    """
    host, path, query = (
        f"regexp_extract(ifnull({url}, ''), r'{_URL_PATTERN}', {n})" for n in (1, 2, 3)
    )
    ascii_host = r"if(host RLIKE r'\P{ASCII}', try_reflect('java.net.IDN', 'toASCII', host, 1), NULL)"
    canonical_host = let_binding(
        let_binding(host, "part", _percent_decode("part")),
        "host",
        f"lower(ifnull({ascii_host}, host))",
    )
    decoded_segments = (
        rf"transform(split({path}, r'[/\\]'), part -> {_percent_decode('part')})"
    )
    segments = let_binding(
        decoded_segments, "steps", _resolve_dot_segments("steps", max_segments)
    )
    parameters = f"transform(array_remove(split({query}, '&'), ''), part -> {_percent_decode('part')})"
    return F.expr(rf"""struct(
        array_remove(split({canonical_host}, r'\.'), '') AS labels,
        {segments} AS segments,
        sort_array(array_distinct({parameters})) AS parameters)""")


def _percent_decode(part: str) -> str:
    """Build SQL that decodes unnecessary escapes in a URL part. Parts with invalid UTF-8 are unchanged."""
    sanitised = rf"replace(regexp_replace({part}, r'%(?!\p{{XDigit}}{{2}})', '%25'), '+', '%2B')"
    decoded = f"url_decode({sanitised})"
    for separator in "%/?&":
        decoded = f"replace({decoded}, '{separator}', '%{ord(separator):X}')"
    validated = let_binding(
        decoded, "decoded", rf"if(contains(decoded, '\uFFFD'), {part}, decoded)"
    )
    return f"if(contains({part}, '%'), {validated}, {part})"


def _resolve_dot_segments(segments: str, max_segments: int) -> str:
    """Build SQL for a resolved path's leading segments. Scans in reverse, counting those ``..`` removes."""
    resolved = f"""aggregate(
        reverse({segments}),
        struct(0 AS undone, CAST(array() AS array<string>) AS kept),
        (path, step) -> struct(
            CASE step WHEN '..' THEN path.undone + 1 WHEN '.' THEN path.undone
                 ELSE greatest(path.undone - 1, 0)
            END AS undone,
            if(path.undone > 0 OR step IN ('', '.', '..'), path.kept,
               slice(array(step) || path.kept, 1, {max_segments})) AS kept)).kept"""
    fast_path = f"slice(array_remove({segments}, ''), 1, {max_segments})"
    return f"if(arrays_overlap({segments}, array('.', '..')), {resolved}, {fast_path})"
