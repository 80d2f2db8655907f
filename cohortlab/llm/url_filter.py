"""URL allowlists and blocklists, stored as a trie over reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import SettingsError, SizeLimitError

ALLOW, BLOCK = "allow", "block"
MAX_RULE_BYTES = 32 << 20
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"

# Trie nodes map host labels or path segments to children. Neither can contain a slash, so "/" is a
# safe key for a node's payload: a host's path trie, or a path's rules keyed by last-segment prefix.
PATH_ROOT_KEY = "/"


def classify_urls(
    pages: DataFrame, allow: Iterable[str], block: Iterable[str], default: str = ALLOW
) -> DataFrame:
    """Classify each row's ``url``, adding or overwriting ``host, path, rule, verdict``.

    A rule such as ``example.net/en/`` matches that host and its subdomains by path prefix;
    ``example.net`` matches any path and ``/ads/`` any host. The longest match takes precedence,
    first by host labels, then by path. A rule on both lists blocks. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows are classified
    independently, regardless of URL length or duplicates, and empty input gives empty output.
    No shuffle is required.
    """
    if default not in (ALLOW, BLOCK):
        raise SettingsError(
            f"The default verdict is {ALLOW!r} or {BLOCK!r}, not {default!r}."
        )
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(allow, block))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        matches = [
            longest_match(root, host, path) or (None, default) for host, path in urls
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host = F.translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)
    rule_match = match_rules("host", "path")
    parsed_df = pages.withColumns({"host": host, "path": _url_part(2)})
    return parsed_df.withColumns(
        {"rule": rule_match["rule"], "verdict": rule_match["verdict"]}
    )


def build_trie(allow: Iterable[str], block: Iterable[str]) -> dict:
    """Build one trie from both lists, rejecting input over the ``MAX_RULE_BYTES`` broadcast cap."""
    root: dict = {}
    n_bytes = 0
    for verdict, rules in ((ALLOW, allow), (BLOCK, block)):
        for rule in rules:
            n_bytes += len(rule.encode())
            if n_bytes > MAX_RULE_BYTES:
                raise SizeLimitError(f"The URL lists exceed {MAX_RULE_BYTES:,} bytes.")
            host, slash, rest = rule.partition("/")
            *segments, segment_prefix = (slash + rest).split("/")
            labels = host.encode().lower().decode().split(".")[::-1] if host else []
            node = root
            for key in (*labels, PATH_ROOT_KEY, *segments, PATH_ROOT_KEY):
                node = node.setdefault(key, {})
            node[segment_prefix] = (rule, verdict)
    return root


def longest_match(root: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the longest match as ``(rule, verdict)``. Cost scales with the URL, not the lists."""
    node = root
    best = _match_path(root.get(PATH_ROOT_KEY), path)
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        best = _match_path(node.get(PATH_ROOT_KEY), path) or best
    return best


def _match_path(node: dict | None, path: str) -> tuple[str, str] | None:
    best = None
    for segment in path.split("/") if node else ():
        best = _longest_prefix(node.get(PATH_ROOT_KEY, {}), segment) or best
        if (node := node.get(segment)) is None:
            break
    return best


def _longest_prefix(rules: dict, segment: str) -> tuple[str, str] | None:
    """Find the longest match by scanning the rules or the segment's prefixes, whichever is fewer."""
    if len(rules) <= len(segment):
        matches = filter(segment.startswith, rules)
    else:
        matches = filter(
            rules.__contains__, (segment[:n] for n in range(len(segment) + 1))
        )
    return rules.get(max(matches, key=len, default=None))


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS_PATTERN, group)
