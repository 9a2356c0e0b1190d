"""Allow or block pages by URL, using explicit rules and falling back to link graph scores.

A URL's host runs from its first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII
letters lowercased. Its path runs from there to the next ``?``, ``#`` or the end. Both are empty if
the URL is null or has no ``://``. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.frames import pack_rows, unpack_rows
from larder.llm.host_trust import score_hosts
from larder.operators.joins import join_lookup

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Also match comments and scripts, so that links inside them are skipped.
_LINKED_HOST_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"""|<a(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
    max_distrust: float = 0.02,
) -> DataFrame:
    """Classify pages by adding these columns, replacing existing columns of the same name:

    - ``host`` and ``path``.
    - ``rule``: the name of the longest matching rule, or null. Block rules win ties.
    - ``trust`` and ``distrust``: the host's scores from ``score_hosts``, 0 if no walk reaches it.
    - ``verdict``: ``allow`` or ``block``, from the matching rule. If no rule matches, a page is
      blocked when its host's distrust exceeds its trust by more than ``max_distrust``.

    A host is a trusted seed if rules allow most of its pages, and a blocked seed if they block most.
    ``seeds`` supplies additional seeds, with columns ``host`` and ``trusted``. Every row gets a
    verdict, including duplicates. Pages without a host are allowed, and pages without HTML
    contribute no links.
    """
    parsed_df = pack_rows(
        pages,
        host=extract_host(F.col(url_col)),
        path=_extract_url_part(F.col(url_col), 2),
    )
    with_rule_df = parsed_df.withColumn(
        "rule", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    all_seeds = _derive_seed_hosts(with_rule_df)
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(_ascii_lower(F.col("host")), "trusted")
        )
    host_scores = score_hosts(extract_host_edges(pages, url_col, html_col), all_seeds)

    salted_df = with_rule_df.withColumn("origin", F.spark_partition_id())
    scored_df = join_lookup(
        salted_df, host_scores, ["host"], "left", spread_by=["path", "origin"]
    )
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    is_allowed = F.coalesce("rule.allow", distrust - trust <= max_distrust)
    return unpack_rows(
        scored_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        trust=trust,
        distrust=distrust,
        verdict=F.when(is_allowed, "allow").otherwise("block"),
    )


def extract_host_edges(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return a (``source``, ``target``) host edge for each page and external host it links to."""
    linked_hosts = F.array_distinct(
        F.regexp_extract_all(html_col, F.lit(_LINKED_HOST_PATTERN), 1)
    )
    edges = pages.select(
        extract_host(F.col(url_col)).alias("source"),
        F.explode(linked_hosts).alias("target"),
    )
    edges = edges.withColumn("target", _ascii_lower(F.col("target")))
    return edges.filter("source != '' AND target != '' AND source != target")


def extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.allow, rule.name)
    ):
        host_matches = F.concat(F.lit("."), host).endswith(
            _ascii_lower(F.lit(f".{rule.host}"))
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow")
        )
        candidates.append(
            F.when(host_matches & path.startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, allow: boolean>")
    )


def _derive_seed_hosts(with_rule_df: DataFrame) -> DataFrame:
    host_flags = (
        with_rule_df.filter("host != ''")
        .groupBy("host")
        .agg(
            (2 * F.count_if(F.col("rule.allow")) > F.count("*")).alias("trusted"),
            (2 * F.count_if(~F.col("rule.allow")) > F.count("*")).alias("blocked"),
        )
    )
    return host_flags.filter("trusted OR blocked").select("host", "trusted")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
