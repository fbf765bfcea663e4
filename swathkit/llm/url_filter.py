"""URL filtering with host and path-prefix rules, and a page blocklist that may be too large to broadcast."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.llm.bloom import BlockedBloomFilter
from swathkit.llm.frames import nest_row, materialize, text_or_empty, unnest_row
from swathkit.operators.lookup import Lookup
from swathkit.runtime import with_columns_evaluated_once

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"
# Distinguishes blocklist keys from rule keys: no host or path contains this character.
_PAGE_KEY_PREFIX = "#"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return _lower_ascii(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, ``www.``, default port, duplicate and trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|$)", "")
    query_params = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.when(
        host != "",
        F.concat(host, path, F.lit("?"), F.array_join(F.sort_array(query_params), "&")),
    )


def _page_key(url: Column) -> Column:
    return F.concat(F.lit(_PAGE_KEY_PREFIX), canonical_url(url))


def _lookup_keys(
    url: Column,
    host: Column,
    path: Column,
    host_depths: Sequence[int],
    path_lengths: Sequence[int],
) -> Column:
    """Return a URL's lookup keys: its page key, and each combination of host suffix and path prefix."""

    def keys_for_depth(depth: Column) -> Column:
        host_suffix = F.call_function("substring_index", host, F.lit("."), -depth)
        return F.transform(
            F.lit(path_lengths).cast("array<int>"),
            lambda length: F.concat(host_suffix, F.left(path, length)),
        )

    rule_keys = F.flatten(
        F.transform(F.lit(host_depths).cast("array<int>"), keys_for_depth)
    )
    return F.array_distinct(F.array_compact(F.array_append(rule_keys, _page_key(url))))


def _build_lookup_table(rules: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Union the rules and the blocklist, deduplicated by key. Rules also carry their host label count and path length."""
    host = F.substring_index("rule", "/", 1)
    path = F.substr("rule", F.length(host) + 1)
    rule_entries = rules.filter(
        (host != "") & F.col("verdict").isin("allow", "block")
    ).select(
        F.concat(_lower_ascii(host), path).alias("key"),
        (F.col("verdict") == "block").alias("blocks"),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
    )
    page_entries = blocked_urls.select(
        _page_key(F.col("url")).alias("key"), F.lit(True).alias("blocks")
    ).dropna()
    all_entries = rule_entries.unionByName(page_entries, allowMissingColumns=True)
    return all_entries.groupBy("key", "depth", "length").agg(
        F.max("blocks").alias("blocks")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame,
    *,
    bits_per_key: float = 16,
    max_filter_bytes: int = 128 << 20,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, blocklist flag ``listed``, and ``verdict``.

    ``rules`` has a ``rule`` such as ``example.com/news/`` and its ``verdict``, allow or block. A rule matches its host
    and all subdomains by path prefix. The longest match wins, and block wins ties. If no rule matches, a page is
    blocked if its :func:`canonical_url` equals that of a ``url`` in ``blocked_urls``, and is otherwise allowed.

    Both lists are loaded into one blocked Bloom filter of at most ``max_filter_bytes``. Rows with no filter hit are
    never shuffled. The distinct candidate keys are hash-joined to the lists to remove false positives, and confirmed
    matches are joined back with hot sites and pages salted. The filter size therefore affects cost, never the result.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows are kept and get the
    same verdict. List rows with nulls, no host or an unknown verdict are ignored. Empty lists allow everything, and
    empty input produces empty output. The added columns replace any of the same name.
    """
    entries = materialize(_build_lookup_table(rules, blocked_urls), "url-entries")
    host_depths, path_lengths = entries.agg(
        F.collect_set("depth"), F.collect_set("length")
    ).first()
    bloom = BlockedBloomFilter.of(entries, bits_per_key, max_filter_bytes)

    url = F.col("url")
    df = with_columns_evaluated_once(
        nest_row(pages, url=text_or_empty(url_column)),
        host=url_host(url),
        path=url_path(url),
    )
    df = with_columns_evaluated_once(
        df,
        keys=_lookup_keys(url, F.col("host"), F.col("path"), host_depths, path_lengths),
    )
    df = with_columns_evaluated_once(df, possible=bloom.possible(F.col("keys"))).drop(
        "keys"
    )

    bloom_hits = materialize(
        df.select("url", F.explode("possible").alias("key")).distinct(), "url-hits"
    )
    matched_entries = entries.select("key", "blocks").join(
        bloom_hits.select("key").distinct().hint("shuffle_hash"), "key"
    )
    is_page_key = F.col("key").startswith(_PAGE_KEY_PREFIX)
    url_matches = (
        Lookup.of(matched_entries, ["key"])
        .join_to(bloom_hits, "url")
        .groupBy("url")
        .agg(
            F.max(
                F.when(
                    ~is_page_key,
                    F.struct(F.length("key").alias("length"), "blocks", "key"),
                )
            ).alias("best"),
            F.max(is_page_key).alias("listed"),
        )
    )
    candidates = df.filter(F.size("possible") > 0).withColumn(
        "spread", F.xxhash64(F.col("row").cast("string"))
    )
    joined_candidates = Lookup.of(url_matches, ["url"]).join_to(
        candidates, "spread", "left"
    )
    all_pages = joined_candidates.unionByName(
        df.filter(F.size("possible") == 0), allowMissingColumns=True
    )

    is_listed = F.coalesce("listed", F.lit(False))
    verdict = F.when(F.coalesce("best.blocks", is_listed), "block").otherwise("allow")
    rule = F.col("best.key")
    return unnest_row(
        all_pages,
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )
