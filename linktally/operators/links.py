"""Extract registrable domains from link URLs.

URLs are free text, so hosts are extracted by regex: ``parse_url`` rejects spaces in paths and underscores in hosts.
Only lowercase ``http://`` and ``https://`` are recognized as schemes; any other URL is assumed to start with its host.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    contains,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    when,
)

from linktally.functions.columns import TRIMMED_SQL, WHITESPACE
from linktally.operators.partitioning import BYTES_PER_FIELD, lookup_join
from linktally.sources.storage import ensure_checkpoint_dir

SCHEME = r"\A(?:https?://)?+"

# Common second-level labels under country-code TLDs, as in bbc.co.uk.
REGISTRY_LABELS = ("co", "com", "net", "org", "gov", "edu", "ac")

# Number of labels a registrable domain has in addition to the rule's suffix, by rule kind.
EXTRA_LABELS = {"exception": 0, "plain": 1, "wildcard": 2}


def with_domain(
    links: DataFrame, rules: DataFrame, include_private: bool = False
) -> DataFrame:
    """Add ``domain``, the registrable domain (public suffix plus one label) of the host in ``url``.

    A ``plain`` rule defines a public suffix, a ``wildcard`` extends its suffix by any one label, and an ``exception``
    overrides a wildcard to mark its suffix as registrable. Exceptions take precedence, followed by the longest match.
    The domain is null if no rule matches, no label precedes the suffix, or a label is empty. Private rules come from
    hosting providers: without them, all of a provider's sites map to one domain.

    Each host suffix (last label, last two labels, etc.) is looked up in the rules, which avoids shuffling the links.
    """
    if not include_private:
        rules = rules.filter(~col("is_private"))
    suffix_depth = size(split("suffix", r"\."))
    length_aggs = [
        F.max(when(col("kind") == kind, suffix_depth + extra_labels)).alias(kind)
        for kind, extra_labels in EXTRA_LABELS.items()
    ]
    row_bytes = octet_length("suffix") + 4 * BYTES_PER_FIELD
    observation = Observation()
    ensure_checkpoint_dir(rules.sparkSession)
    domain_lengths = (
        rules.groupBy("suffix")
        .agg(*length_aggs)
        .observe(
            observation,
            F.max(suffix_depth).alias("depth"),
            F.sum(row_bytes).alias("size"),
        )
        .checkpoint()
    )
    max_depth = observation.get["depth"] or 1
    size_in_bytes = observation.get["size"] or 0

    raw_host = regexp_extract("url", SCHEME + r"(?:[^/?#@]*+@)*+([^/?#:]*)", 1)
    host = lower(rtrim(btrim(raw_host, lit(WHITESPACE)), lit(".")))
    # Pack the input columns into a struct to avoid name collisions with the temporary columns.
    hosts = links.select(
        struct(*links.drop("domain").columns).alias("link"), host.alias("host")
    )
    hosts = hosts.withColumns({"longest": lit(None), "excepted": lit(None)})

    wildcard = when(col("host") != col("suffix"), col("wildcard"))
    best_match = {
        "longest": greatest("longest", "plain", wildcard),
        "excepted": coalesce("excepted", "exception"),
    }
    for depth in range(1, max_depth + 1):
        hosts = hosts.withColumn("suffix", substring_index("host", ".", -depth))
        hosts = (
            lookup_join(hosts, domain_lengths, "suffix", size_in_bytes)
            .withColumns(best_match)
            .drop("suffix", *EXTRA_LABELS)
        )

    # Prepend a dot so that the empty-label check also rejects hosts with too few labels.
    dot = lit(".")
    candidate = call_function(
        "substring_index", concat(dot, "host"), dot, -coalesce("excepted", "longest")
    )
    domain = when(~contains(concat(dot, "name"), lit("..")), col("name"))
    return hosts.withColumn("name", candidate).select("link.*", domain.alias("domain"))


def heuristic_domain(url: Column | str) -> Column:
    """Approximate the registrable domain without suffix rules, returning null if the result is empty.

    Strips ``www.`` and keeps the last two labels, or three if the second-level label is in ``REGISTRY_LABELS``. Ports
    and user info are not stripped, and IP addresses get no special handling.
    """
    authority = lower(regexp_extract(url, SCHEME + r"(?i:www\.)?+([^/?#]*)", 1))
    domain_pattern = (
        rf"(?:\A|\.)((?:[^.]*+\.(?:(?:{'|'.join(REGISTRY_LABELS)})\.)?)?[^.]*+)\z"
    )
    return nullif(regexp_extract(authority, domain_pattern, 1), lit(""))


_AUTHORITY_SQL = "regexp_extract(regexp_replace(url, '^https?://', ''), '^[^/?#]*')"
_HOST_SQL = TRIMMED_SQL.format(
    text=f"string_split(string_split({_AUTHORITY_SQL}, '@')[-1], ':')[1]"
)

# DuckDB SQL that adds the registrable domain of url to each row of the {links} relation.
WITH_DOMAIN_SQL = f"""(
    WITH hosts AS (SELECT DISTINCT url, lower(rtrim({_HOST_SQL}, '.')) AS host FROM {{links}}),
    matches AS (
        SELECT url, string_split(host, '.') AS labels, kind, len(string_split(suffix, '.')) AS depth
        FROM hosts JOIN suffix_rules ON ends_with(host, '.' || suffix) OR (host = suffix AND kind <> 'wildcard')
        WHERE NOT is_private),
    covers AS (
        SELECT url, labels,
               coalesce(max(depth - 1) FILTER (kind = 'exception'), max(depth + (kind = 'wildcard')::INT)) AS cover
        FROM matches GROUP BY ALL),
    names AS (SELECT url, labels[len(labels) - cover:] AS name FROM covers WHERE len(labels) > cover)
    SELECT l.*, CASE WHEN NOT list_contains(name, '') THEN array_to_string(name, '.') END AS domain
    FROM {{links}} l LEFT JOIN names USING (url))"""

_LABELS_SQL = (
    rf"string_split(regexp_replace(lower({_AUTHORITY_SQL}), '^www\.', ''), '.')"
)
HEURISTIC_DOMAIN_SQL = f"""nullif(array_to_string(
    if(len({_LABELS_SQL}) >= 3 AND {_LABELS_SQL}[-2] IN {REGISTRY_LABELS}, {_LABELS_SQL}[-3:], {_LABELS_SQL}[-2:]),
    '.'), '')"""
