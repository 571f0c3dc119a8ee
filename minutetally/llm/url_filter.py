"""Classify URLs using a small set of host and path rules and a block list of any size."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.llm.bloom import build_bloom_filter, probe_bloom_filter
from minutetally.llm.frames import ascii_lower
from minutetally.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid|ref)(=|$)"


class Rule(NamedTuple):
    """Allow or block the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, or an empty string if the URL is null or lacks ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Return the raw path, or an empty string if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    raw_params = F.split(_extract_url_part(url, 3), "&")
    params = F.filter(
        raw_params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    base_url = F.concat(host, F.rtrim(url_path(url), F.lit("/")))
    return F.when(_extract_url_part(url, 1) != "", F.concat_ws("?", base_url, query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Iterable[Rule] = (),
    bits_per_key: int = 16,
) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to the block list.

    A page is ``listed`` if ``block_list`` has a ``url`` with the same canonical form. A Bloom
    filter rules out most pages map-side. Only candidate matches are shuffled, into a hash join that
    removes the false positives.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (host and path,
    or null), ``verdict`` and ``listed``. Block rules take precedence over allow rules of equal
    length. A null or hostless URL matches nothing and is allowed. The block list is deduplicated,
    extra columns are ignored, and an empty list blocks nothing.
    """
    canonical = canonical_url(F.col("url")).alias("canonical")
    blocked_urls = materialize(
        block_list.select(canonical).distinct().dropna(), "block-list"
    )
    bloom = build_bloom_filter(
        blocked_urls.select(F.xxhash64("canonical")), bits_per_key
    )

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[probe_bloom_filter(bloom.value, hashes.to_numpy())] = True
        return pa.array(is_candidate)

    url = F.col("url")
    host = url_host(url).alias("host")
    path = url_path(url).alias("path")
    parsed = pages.select("page_id", host, path, canonical)
    candidate_url = F.when(might_contain(F.xxhash64("canonical")), F.col("canonical"))
    prefiltered = materialize(
        parsed.withColumn("canonical", candidate_url), "screened-urls"
    )
    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    candidates = prefiltered.filter("canonical IS NOT NULL").join(
        lookup, "canonical", "left"
    )
    all_pages = candidates.unionByName(
        prefiltered.filter("canonical IS NULL"), allowMissingColumns=True
    )

    rule = _longest_matching_rule(rules)
    is_listed = F.col("listed").isNotNull()
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW))
    return all_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.ifnull(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    cases = []
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    for verdict, host, path in sorted_rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict}")
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
        )
        cases.append(F.when(host_matches & F.col("path").startswith(path), rule_struct))
    return F.coalesce(*cases, F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>"))
