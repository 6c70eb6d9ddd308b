"""Link frequency and story score reports by domain."""

import logging
import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    char_length,
    col,
    count_distinct,
    desc,
    equal_null,
    format_string,
    greatest,
    isnotnull,
    lit,
    log10,
    lower,
    min_by,
    nullif,
    percentile,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    rpad,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from linktally.functions.columns import (
    SCORE_MEANS_SQL,
    TRIMMED_SQL,
    VALID_STORIES_SQL,
    WHITESPACE,
    is_valid_story,
)
from linktally.operators.links import (
    HEURISTIC_DOMAIN_SQL,
    SCHEME,
    WITH_DOMAIN_SQL,
    heuristic_domain,
    with_domain,
)
from linktally.operators.partitioning import ensure_min_partitions
from linktally.sources import schemas
from linktally.sources.schemas import CSV_READ, CSV_WRITE
from linktally.sources.storage import (
    ensure_checkpoint_dir,
    escape_glob,
    path_exists,
    read_in_order,
)

log = logging.getLogger(__name__)

REPORT_HEADING = (
    "Linked domains, most frequent first",
    "Input:          {input_file}",
    "Method:         {method_used}",
    "Total links:    {total_urls_processed:,}",
    "Valid links:    {valid_domains_extracted:,}",
    "Invalid links:  {invalid_urls:,}",
    "Unique domains: {unique_domains_found:,}",
    "-" * 59,
)
REPORT_NAME_WIDTH = 40
# A malformed URL can leave a line break in its domain. Domains never contain '?', so it is a safe escape character.
REPORT_ESCAPES = {"\n": "?n", "\r": "?r"}


def read_url_csv(
    spark: SparkSession, path: str, quoted_line_breaks: bool = True
) -> DataFrame:
    """Read URLs from an ``id,url`` CSV file or directory. Fails fast if the path or the ``url`` column is missing.

    URLs may contain line breaks, and multiline CSV is not splittable, so each file is read by a single task. If the
    input has none, set ``quoted_line_breaks=False`` to read large files in parallel.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"No CSV file at {path}")
    header = spark.read.csv(escape_glob(path), header=True).columns
    if "url" not in header:
        raise ValueError(f"The CSV at {path} has no url column, only {header}")

    # Spark applies a CSV schema by position, so order the fields to match the header. Undeclared columns are strings.
    declared_fields = {
        field.name: field for field in StructType.fromDDL(schemas.URL_EXPORT)
    }
    schema = StructType(
        [declared_fields.get(name, StructField(name, StringType())) for name in header]
    )
    reader = (
        spark.read.schema(schema)
        .options(**CSV_READ)
        .option("multiLine", quoted_line_breaks)
    )
    return reader.csv(escape_glob(path)).select("url")


def analyse_links(
    spark: SparkSession,
    csv_path: str,
    method: str = "suffix_rules",
    rules_path: str | None = None,
    output_dir: str | None = None,
    outputs: Sequence[str] = ("frequencies", "summary", "report"),
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Count the domains in a CSV of URLs, and export their frequencies, a summary and a text report.

    ``method`` is ``suffix_rules``, which requires the rule table at ``rules_path``, or ``heuristic``. ``output_dir``
    defaults to the input's parent directory. Blank and unresolved URLs count as invalid and are excluded from
    percentages. Returns ``(domain, frequency, percentage)``.

    Each file is read by a single task unless ``quoted_line_breaks`` is False, which requires URLs without line breaks.
    """
    if method not in ("suffix_rules", "heuristic"):
        raise ValueError(f"The method is suffix_rules or heuristic, not {method}")
    if method == "suffix_rules" and not rules_path:
        raise ValueError(
            "The method suffix_rules needs a rules_path; without one, choose heuristic"
        )
    output_dir = output_dir or posixpath.dirname(csv_path.rstrip("/")) or "."
    ensure_checkpoint_dir(spark)

    links = ensure_min_partitions(read_url_csv(spark, csv_path, quoted_line_breaks))
    links = links.select(btrim("url", lit(WHITESPACE)).alias("url"))
    if method == "suffix_rules":
        links = with_domain(
            links, spark.read.schema(schemas.SUFFIX_RULES).parquet(rules_path)
        )
    else:
        links = links.withColumn("domain", heuristic_domain("url"))

    # Checkpoint so that all outputs reuse a single scan and sort. Invalid URLs are counted under the null domain.
    frequency = col("frequency")
    is_valid = isnotnull("domain")
    counts = links.groupBy("domain").agg(F.count("*").alias("frequency"))
    counts = counts.orderBy(desc("frequency"), "domain").checkpoint()
    total_count, valid_count, domain_count, top_domain, top_count = counts.agg(
        zeroifnull(F.sum(frequency)),
        zeroifnull(F.sum(when(is_valid, frequency))),
        F.count("domain"),
        min_by("domain", when(is_valid, struct(-frequency, "domain"))),
        F.max(when(is_valid, frequency)),
    ).first()
    summary = {
        "input_file": csv_path,
        "total_urls_processed": total_count,
        "valid_domains_extracted": valid_count,
        "invalid_urls": total_count - valid_count,
        "unique_domains_found": domain_count,
        "method_used": method,
        "top_domain": top_domain or "N/A",
        "top_domain_count": top_count or 0,
    }
    log.info("Domain analysis: %s", summary)

    # Use decimal arithmetic so that percentages consistently round half up.
    domains = counts.filter(is_valid)
    exact_percentage = try_divide(
        frequency.cast("decimal(19, 0)") * 100, lit(valid_count).cast("decimal(19, 0)")
    )

    if "frequencies" in outputs:
        frequencies = domains.withColumn(
            "percentage", exact_percentage.cast("decimal(7, 4)")
        )
        frequencies.write.mode("overwrite").options(**CSV_WRITE).csv(
            f"{output_dir}/domain_frequencies.csv"
        )

    if "summary" in outputs:
        metrics = spark.createDataFrame(
            pa.table(
                {"metric": list(summary), "value": list(map(str, summary.values()))}
            )
        )
        metrics.coalesce(1).write.mode("overwrite").options(**CSV_WRITE).csv(
            f"{output_dir}/domain_summary.csv"
        )

    if "report" in outputs:
        padded_domain = rpad(
            "domain", greatest(char_length("domain"), lit(REPORT_NAME_WIDTH)), " "
        )
        for line_break, escape in REPORT_ESCAPES.items():
            padded_domain = replace(padded_domain, lit(line_break), lit(escape))
        percent = exact_percentage.cast("decimal(5, 2)").cast("string")
        lines = domains.select(
            format_string("%s %,8d (%6s%%)", padded_domain, frequency, percent)
        )
        heading = spark.createDataFrame(
            pa.table({"line": [line.format(**summary) for line in REPORT_HEADING]})
        )
        heading.coalesce(1).union(lines).write.mode("overwrite").text(
            f"{output_dir}/domain_report.txt"
        )

    return domains.withColumn(
        "percentage", try_divide(frequency * 100, lit(valid_count))
    )


def read_domain_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the domain lines from the text report in ``report_dir``, numbered from 1 in file order."""
    lines, _ = read_in_order(spark, f"{report_dir}/domain_report.txt", "\n")
    line = col("value")
    for line_break, escape in REPORT_ESCAPES.items():
        line = replace(line, lit(escape), lit(line_break))
    line_number = col("place") + (1 - len(REPORT_HEADING))
    return lines.filter(line_number > 0).select(
        line_number.alias("line_number"), line.alias("line")
    )


def import_suffix_list(spark: SparkSession, list_path: str, data_dir: str) -> DataFrame:
    """Parse a Public Suffix List file and write it to the ``suffix_rules`` table in ``data_dir``."""
    lines, line_count = read_in_order(spark, list_path, "\n")
    (private_start,) = (
        lines.filter(col("value").contains("===BEGIN PRIVATE DOMAINS==="))
        .agg(F.min("place"))
        .first()
    )

    rule = lower(regexp_extract("value", r"\S+", 0))
    kind = (
        when(rule.startswith("!"), "exception")
        .when(rule.startswith("*."), "wildcard")
        .otherwise("plain")
    )
    suffix_rules = lines.filter((rule != "") & ~rule.startswith("//")).select(
        regexp_replace(rule, r"^(\*\.|!)", "").alias("suffix"),
        kind.alias("kind"),
        (col("place") > (line_count if private_start is None else private_start)).alias(
            "is_private"
        ),
    )

    suffix_rules.write.mode("overwrite").parquet(f"{data_dir}/suffix_rules.parquet")
    return spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )


def top_domains(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` domains by frequency, with their percentage of all valid URLs."""
    ensure_checkpoint_dir(spark)
    links = spark.read.schema(schemas.URL_EXPORT).parquet(
        f"{data_dir}/url_export.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    resolved = with_domain(
        links.select(btrim("url", lit(WHITESPACE)).alias("url")), suffix_rules
    )
    counts = (
        resolved.groupBy("domain")
        .agg(F.count("*").alias("frequency"))
        .checkpoint()
        .filter(isnotnull("domain"))
    )
    valid_count = counts.agg(F.sum("frequency")).scalar()

    # The unpartitioned window runs after the limit, so it processes at most k rows.
    sort_cols = [desc("frequency"), "domain"]
    top_k = counts.orderBy(*sort_cols).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("rank"),
        "domain",
        "frequency",
        (100 * col("frequency") / valid_count).alias("percentage"),
    )


def domain_method_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs for which the heuristic and the suffix rules disagree, grouped by the two resulting domains."""
    links = spark.read.schema(schemas.URL_EXPORT).parquet(
        f"{data_dir}/url_export.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    return (
        with_domain(
            links.select(btrim("url", lit(WHITESPACE)).alias("url")), suffix_rules
        )
        .select(
            col("domain").alias("rule_domain"),
            heuristic_domain("url").alias("heuristic_domain"),
        )
        .filter(~equal_null("rule_domain", "heuristic_domain"))
        .groupBy("rule_domain", "heuristic_domain")
        .agg(F.count("*").alias("url_count"))
    )


def domain_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scores of valid stories by domain. Stories without a domain are grouped under null.

    Stories are pre-aggregated by score, so the exact median needs only one row per score, even for the largest domain.
    """
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    score_counts = (
        with_domain(items.filter(is_valid_story()), suffix_rules)
        .groupBy("domain", "score")
        .count()
    )

    score, count = col("score"), col("count")
    return score_counts.groupBy("domain").agg(
        F.sum(count).alias("total_count"),
        (F.sum(score * count) / F.sum(count)).alias("avg_score"),
        (F.sum(log10(score) * count) / F.sum(count)).alias("avg_log_10_score"),
        percentile(score, 0.5, count).alias("median_score"),
        F.max(score).alias("max_score"),
    )


def site_owner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stories by domain and first path segment, which identifies the owner on shared hosting sites."""
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    return (
        with_domain(items.filter(is_valid_story()), suffix_rules)
        .filter(isnotnull("domain"))
        .groupBy(
            "domain",
            regexp_extract("url", SCHEME + r"[^/?#]*+/([^/?#]*)", 1).alias(
                "first_segment"
            ),
        )
        .agg(
            F.count("*").alias("total_count"),
            count_distinct("author").alias("author_count"),
            avg("score").alias("avg_score"),
            avg(log10("score")).alias("avg_log_10_score"),
        )
    )


def file_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stories by the file extension in their URL, such as ``pdf``. URLs with none are grouped under null."""
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    extension = regexp_extract(
        "url",
        r"\A(?://|[A-Za-z]+://)?+[^/?#]*+/[^?#]*\.([A-Za-z0-9]{1,5})(?:[?#]|\z)",
        1,
    )
    return (
        items.filter(is_valid_story())
        .groupBy(lower(extension).alias("file_type"))
        .agg(
            F.count("*").alias("total_count"),
            avg("score").alias("avg_score"),
            avg(log10("score")).alias("avg_log_10_score"),
        )
        .withColumn("file_type", nullif("file_type", lit("")))
    )


# Equivalent DuckDB SQL queries.

_TRIMMED_LINKS_SQL = f"(SELECT {TRIMMED_SQL.format(text='url')} AS url FROM url_export)"
STORIES_WITH_DOMAIN_SQL = WITH_DOMAIN_SQL.format(links=VALID_STORIES_SQL)

LINK_DOMAINS_SQL = f"""(
    SELECT domain AS rule_domain, {HEURISTIC_DOMAIN_SQL} AS heuristic_domain
    FROM {WITH_DOMAIN_SQL.format(links=_TRIMMED_LINKS_SQL)})"""

DOMAIN_FREQUENCIES_SQL = f"""
SELECT rule_domain AS domain, count(*) AS frequency, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM {LINK_DOMAINS_SQL} WHERE rule_domain IS NOT NULL GROUP BY rule_domain"""

GUESSED_DOMAIN_FREQUENCIES_SQL = f"""
SELECT heuristic_domain AS domain, count(*) AS frequency, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM {LINK_DOMAINS_SQL} WHERE heuristic_domain IS NOT NULL GROUP BY heuristic_domain"""

TOP_DOMAINS_SQL = f"""
SELECT row_number() OVER (ORDER BY frequency DESC, domain)::INT AS rank, *
FROM ({DOMAIN_FREQUENCIES_SQL}) QUALIFY rank <= 20"""

DOMAIN_METHOD_DIFFERENCES_SQL = f"""
SELECT *, count(*) AS url_count FROM {LINK_DOMAINS_SQL}
WHERE rule_domain IS DISTINCT FROM heuristic_domain GROUP BY ALL"""

DOMAIN_SCORE_SUMMARY_SQL = f"""
SELECT domain, count(*) AS total_count, {SCORE_MEANS_SQL}, median(score) AS median_score, max(score) AS max_score
FROM {STORIES_WITH_DOMAIN_SQL} GROUP BY ALL"""

SITE_OWNER_SUMMARY_SQL = f"""
SELECT domain, split_part(regexp_extract(regexp_replace(url, '^https?://', ''), '^[^?#]*'), '/', 2) AS first_segment,
       count(*) AS total_count, count(DISTINCT author) AS author_count, {SCORE_MEANS_SQL}
FROM {STORIES_WITH_DOMAIN_SQL} WHERE domain IS NOT NULL GROUP BY ALL"""

FILE_TYPE_SUMMARY_SQL = rf"""
SELECT CASE WHEN contains(rest, '/') THEN nullif(lower(regexp_extract(rest, '\.([A-Za-z0-9]{{1,5}})$', 1)), '') END
           AS file_type, count(*) AS total_count, {SCORE_MEANS_SQL}
FROM (SELECT score, regexp_extract(regexp_replace(url, '^([A-Za-z]+:)?//', ''), '^[^?#]*') AS rest
      FROM {VALID_STORIES_SQL})
GROUP BY ALL"""
