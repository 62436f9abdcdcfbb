"""Filter pages by URL allow/block rules, propagating blocks to every alias of the same page.

Uses only DataFrame operations. Rules are matched with joins, so this scales to millions of rules.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    nvl,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from riskward.llm import urls
from riskward.llm.components import connected_components
from riskward.operators.joins import lookup_join, salted_lookup_join
from riskward.runtime.scratch import materialize_to_parquet


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return only the id, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_via`` of each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains by
    path prefix. The longest matching rule (host plus path) takes precedence, and ties resolve to allow.

    A page with no matching rule is blocked if a rule blocks any of its aliases; ``blocked_via`` is the
    lexicographically smallest such alias. An explicit allow always applies but does not propagate, so a page cannot
    unblock itself by linking to an allowed site. Aliases are grouped transitively, across chains and cycles of any
    length and through addresses that were never fetched, using:

    - canonical links and refresh redirects in the page,
    - ``redirects`` (``source``, ``target``) from crawler logs, and
    - for a page that declares neither, an implicit link to its normalised address (``urls.normalise_address``).

    ``alias_group`` is the smallest address in the group. A URL that is null or lacks ``://`` has an empty host and
    path and no aliases, and is allowed. Null or empty HTML yields no links, and long HTML is not truncated. Duplicate
    pages are preserved. Rules without a host or verdict are ignored, and a null rule path is treated as empty.
    """
    url = col(url_col).cast("string")
    targets = urls.extract_canonical_and_refresh_urls(col(html_col).cast("string"))
    links = array_compact(
        transform(
            targets, lambda target: urls.extract_address(urls.resolve_url(url, target))
        )
    )
    pages = materialize_to_parquet(
        pages.select(
            col(id_col).alias("id"),
            urls.extract_host(url).alias("host"),
            urls.extract_path(url).alias("path"),
            urls.extract_address(url).alias("address"),
            links.alias("links"),
        )
    )
    implicit_links = array(urls.normalise_address(col("address")))
    edges = pages.select(
        "address",
        explode(when(size("links") > 0, col("links")).otherwise(implicit_links)),
    )
    if redirects is not None:
        source = col("source")
        target = urls.resolve_url(col("source"), col("target"))
        edges = edges.union(
            redirects.select(urls.extract_address(source), urls.extract_address(target))
        )
    alias_groups = connected_components(edges).toDF("address", "alias_group")

    matcher = _RuleMatcher(rules)
    aliases = alias_groups.union(
        alias_groups.select("alias_group", "alias_group").distinct()
    )
    alias_url = concat(lit("://"), "address")
    aliases = matcher.apply(
        aliases.withColumns(
            {"host": urls.extract_host(alias_url), "path": urls.extract_path(alias_url)}
        ),
        "address",
    )
    blocked_groups = (
        aliases.filter("NOT allows")
        .groupBy("alias_group")
        .agg(F.min("address").alias("blocked_via"))
    )

    pages_with_groups = salted_lookup_join(
        matcher.apply(pages.drop("links"), "id"), alias_groups, ["address"], "id"
    )
    pages_with_groups = materialize_to_parquet(
        pages_with_groups.withColumn("alias_group", nvl("alias_group", "address"))
    )
    pages_with_blocks = salted_lookup_join(
        pages_with_groups, materialize_to_parquet(blocked_groups), ["alias_group"], "id"
    )
    is_allowed = nvl("allows", col("blocked_via").isNull())
    return pages_with_blocks.select(
        col("id").alias(id_col),
        *("host", "path", "rule"),
        when(is_allowed, "allow").otherwise("block").alias("verdict"),
        "alias_group",
        when(col("rule").isNull(), col("blocked_via")).alias("blocked_via"),
    )


class _RuleMatcher:
    def __init__(self, rules: DataFrame):
        self.rules = rules.filter(
            "host != '' AND verdict IN ('allow', 'block')"
        ).select(
            translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
                "domain"
            ),
            nvl("path", lit("")).alias("prefix"),
            (col("verdict") == "allow").alias("allows"),
        )
        self.rules = materialize_to_parquet(
            self.rules.groupBy("domain", "prefix").agg(
                bool_or("allows").alias("allows")
            )
        )
        self.most_labels = (
            self.rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
        )

    def apply(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add the best matching ``rule`` and its ``allows`` flag to rows with ``host`` and ``path``.

        Each path is expanded only to the prefix lengths used by its domains' rules, and the prefix is part of the
        join key. This avoids a cross product on sites with many pages and many rules.
        """
        prefix_lengths = self.rules.groupBy("domain").agg(
            collect_set(F.length("prefix")).alias("lengths")
        )
        domains = explode(
            urls.extract_domain_suffixes(col("host"), self.most_labels)
        ).alias("domain")
        probes = lookup_join(
            df.select(id_col, "host", "path", domains),
            prefix_lengths,
            ["domain"],
            id_col,
        )
        probes = probes.withColumn(
            "prefix", explode(transform("lengths", lambda length: left("path", length)))
        )
        matches = lookup_join(probes, self.rules, ["domain", "prefix"], id_col).dropna(
            subset="allows"
        )
        rule = concat("domain", "prefix")
        best_rule = F.max(struct(F.length(rule), "allows", rule.alias("rule"))).alias(
            "best"
        )
        best_matches = (
            matches.groupBy("host", "path")
            .agg(best_rule)
            .select("host", "path", "best.rule", "best.allows")
        )
        return salted_lookup_join(
            df, materialize_to_parquet(best_matches), ["host", "path"], id_col
        )
