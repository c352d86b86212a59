"""Web-log analytics over documents, page ranks and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmill.functions import sql
from flowmill.functions.text import alnum_tokens
from flowmill.operators.joins import join_colocated, save_bucketed
from flowmill.operators.ranking import top_k
from flowmill.session import scratch_path
from flowmill.sources.tables import load

KEYWORDS = [" editors ", " oscillations "]


def contains_all(col: str, keywords: list[str]):
    """Every keyword is a case-sensitive substring of ``col``."""
    cond = F.lit(True)
    for k in keywords:
        cond = cond & F.col(col).contains(k)
    return cond


def visit_year(col: str = "visit_date"):
    return F.split(F.col(col), "-", -1)[0].try_cast("int")


def unvisited_pages_of(docs: DataFrame, ranks: DataFrame, visits: DataFrame,
                       keywords: list[str] = KEYWORDS, min_rank: int = 40, year: int = 2007) -> DataFrame:
    """Rank rows above ``min_rank`` whose document holds every keyword and
    whose url had no visit in ``year``; repeated rank rows stay repeated."""
    good_docs = docs.where(contains_all("body", keywords)).select("url")
    visited = visits.where(visit_year() == year).select("url")
    return (ranks.where(F.col("page_rank") > min_rank)
            .join(good_docs, "url", "left_semi")
            .join(visited, "url", "left_anti")
            .select("page_rank", "url", "avg_duration"))


def unvisited_pages(spark: SparkSession, root: str) -> DataFrame:
    return unvisited_pages_of(load(spark, root, "web_docs"), load(spark, root, "web_ranks"),
                              load(spark, root, "web_visits"))


UNVISITED_PAGES_SQL = """
SELECT page_rank, url, avg_duration FROM web_ranks r
WHERE page_rank > 40
  AND url IN (SELECT url FROM web_docs WHERE contains(body, ' editors ') AND contains(body, ' oscillations '))
  AND url NOT IN (SELECT url FROM web_visits WHERE TRY_CAST(split_part(visit_date, '-', 1) AS INTEGER) = 2007)
"""


def page_visit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Visits, revenue and distinct visitor ips per known page."""
    docs = load(spark, root, "web_docs").select("page_id", "url")
    visits = load(spark, root, "web_visits")
    return (visits.join(docs, "url")
            .groupBy("page_id", "url")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("ad_revenue").alias("ad_revenue"),
                 F.count_distinct("ip").alias("distinct_ips")))


PAGE_VISIT_STATS_SQL = """
SELECT d.page_id, d.url, count(*) AS visits, sum(v.ad_revenue) AS ad_revenue, count(DISTINCT v.ip) AS distinct_ips
FROM web_visits v JOIN web_docs d USING (url) GROUP BY d.page_id, d.url
"""


def visits_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Visits and revenue per year of the parsed, non-padded ``y-M-d`` visit dates."""
    v = load(spark, root, "web_visits")
    parsed = v.select(F.when(F.col("visit_date").rlike(r"^[0-9]{1,9}-[0-9]{1,2}-[0-9]{1,2}$"),
                             F.try_to_date("visit_date", "y-M-d")).alias("d"), "ad_revenue")
    return (parsed.where(F.col("d").isNotNull())
            .groupBy(F.year("d").alias("year"))
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("ad_revenue").alias("ad_revenue"),
                 F.min("d").alias("first_visit"), F.max("d").alias("last_visit")))


VISITS_PER_YEAR_SQL = """
WITH p AS (SELECT CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE) AS d, ad_revenue FROM web_visits)
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS visits, sum(ad_revenue) AS ad_revenue,
       min(d) AS first_visit, max(d) AS last_visit FROM p WHERE d IS NOT NULL GROUP BY 1
"""


def empty_field(df: DataFrame, c: str):
    """Null, or for strings empty after trimming white space."""
    if dict(df.dtypes)[c] == "string":
        return F.col(c).isNull() | F.regexp_like(F.col(c), F.lit(r"^\s*$"))
    return F.col(c).isNull()


def empty_field_counts(df: DataFrame) -> DataFrame:
    """One row per column with the number of rows where it is empty."""
    counts = df.agg(*[F.count_if(empty_field(df, c)).alias(c) for c in df.columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).alias("empty_values")) for c in df.columns]))
    return counts.select(stacked.alias("s")).select("s.column_name", "s.empty_values")


def rows_without_empty_fields(df: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | empty_field(df, c)
    return df.where(~cond)


def visit_empty_fields(spark: SparkSession, root: str) -> DataFrame:
    return empty_field_counts(load(spark, root, "web_visits"))


VISIT_EMPTY_FIELDS_SQL = r"""
UNPIVOT (SELECT
  count(*) FILTER (WHERE ip IS NULL OR regexp_full_match(ip, '\s*')) AS ip,
  count(*) FILTER (WHERE url IS NULL OR regexp_full_match(url, '\s*')) AS url,
  count(*) FILTER (WHERE visit_date IS NULL OR regexp_full_match(visit_date, '\s*')) AS visit_date,
  count(*) FILTER (WHERE ad_revenue IS NULL) AS ad_revenue,
  count(*) FILTER (WHERE user_agent IS NULL OR regexp_full_match(user_agent, '\s*')) AS user_agent,
  count(*) FILTER (WHERE country_code IS NULL OR regexp_full_match(country_code, '\s*')) AS country_code,
  count(*) FILTER (WHERE search_word IS NULL OR regexp_full_match(search_word, '\s*')) AS search_word,
  count(*) FILTER (WHERE duration IS NULL) AS duration
FROM web_visits) ON COLUMNS(*) INTO NAME column_name VALUE empty_values
"""


def high_rank_revenue_by_country(spark: SparkSession, root: str, min_rank: int = 40,
                                 keyword: str = "editors") -> DataFrame:
    """Visit revenue per country for urls ranked above ``min_rank`` whose text has ``keyword``."""
    ranked = load(spark, root, "web_ranks").where(F.col("page_rank") > min_rank).select("url")
    mentioned = load(spark, root, "web_docs").where(F.col("body").contains(keyword)).select("url")
    qualifying = ranked.join(mentioned, "url", "left_semi")
    return (load(spark, root, "web_visits").join(qualifying, "url", "left_semi")
            .groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("ad_revenue").alias("ad_revenue")))


HIGH_RANK_REVENUE_BY_COUNTRY_SQL = """
SELECT country_code, count(*) AS visits, sum(ad_revenue) AS ad_revenue FROM web_visits
WHERE url IN (SELECT url FROM web_ranks WHERE page_rank > 40)
  AND url IN (SELECT url FROM web_docs WHERE contains(body, 'editors'))
GROUP BY country_code
"""


def colocated_visit_rank_join(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Visits joined to ranks by url on tables stored bucketed and sorted by url.

    Both tables are written once with the same bucket count; the join and the
    per-url aggregate then read matching buckets together with no exchange.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = scratch_path(spark, "bucketed-web")
    save_bucketed(load(spark, root, "web_visits"), "web_visits_by_url", "url", n, f"{base}/visits")
    save_bucketed(load(spark, root, "web_ranks"), "web_ranks_by_url", "url", n, f"{base}/ranks")
    joined = join_colocated(spark, "web_visits_by_url", "web_ranks_by_url", "url")
    return joined.groupBy("url").agg(F.count(F.lit(1)).alias("visits"),
                                     F.avg("page_rank").alias("mean_rank"),
                                     F.sum("ad_revenue").alias("revenue"))


COLOCATED_VISIT_RANK_JOIN_SQL = """
SELECT url, count(*) AS visits, avg(page_rank) AS mean_rank, sum(ad_revenue) AS revenue
FROM web_visits JOIN web_ranks USING (url) GROUP BY url
"""

SEARCH_TERM = "Oscillations"


def page_term_search(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Pages with a whole-token, case-insensitive match of ``term`` and the hit count."""
    docs = load(spark, root, "web_docs")
    hits = F.size(F.filter(alnum_tokens(F.col("body")), lambda t: F.lower(t) == F.lower(F.lit(term))))
    return (docs.select("page_id", "url", hits.cast("long").alias("hits"))
            .where(F.col("hits") > 0))


PAGE_TERM_SEARCH_SQL = r"""
SELECT page_id, url, CAST(len(list_filter(regexp_extract_all(body, '[\p{L}\p{Nd}]+'),
  lambda t: lower(t) = 'oscillations')) AS BIGINT) AS hits
FROM web_docs WHERE len(list_filter(regexp_extract_all(body, '[\p{L}\p{Nd}]+'), lambda t: lower(t) = 'oscillations')) > 0
"""

VISIT_COLUMNS = ["ip", "url", "visit_date", "ad_revenue", "user_agent", "country_code", "search_word", "duration"]


def top_revenue_visits(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    order = [F.col("ad_revenue").desc(), F.col("url"), F.col("ip"), F.col("visit_date"), F.col("search_word")]
    best = top_k(load(spark, root, "web_visits"), order, k)
    return best.select("position", *VISIT_COLUMNS)


TOP_REVENUE_VISITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ad_revenue DESC, url, ip, visit_date, search_word) AS INTEGER) AS position,
  ip, url, visit_date, ad_revenue, user_agent, country_code, search_word, duration
FROM web_visits ORDER BY ad_revenue DESC, url, ip, visit_date, search_word LIMIT 20
"""


def sample_per_key(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Up to ``k`` rows per key without replacement, reproducible for a seed.

    Rows are ordered by a seeded hash of all their columns.  The filter on
    ``row_number() <= k`` lets Spark keep only ``k`` candidates per key in
    each task before the shuffle, so a key with a third of the rows sends
    only ``k`` rows per task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    w = Window.partitionBy(key).orderBy(h)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def visit_sample_per_country(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    return sample_per_key(load(spark, root, "web_visits"), "country_code", k, seed).select(*VISIT_COLUMNS)


def unranked_visited_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visited urls that have no rank row."""
    return (load(spark, root, "web_visits").select("url")
            .subtract(load(spark, root, "web_ranks").select("url")))


UNRANKED_VISITED_URLS_SQL = "SELECT url FROM web_visits EXCEPT SELECT url FROM web_ranks"


def all_known_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every url of documents, ranks or visits once, with how many tables know it."""
    tagged = None
    for i, name in enumerate(["web_docs", "web_ranks", "web_visits"]):
        part = load(spark, root, name).select("url", F.lit(i).alias("src")).distinct()
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("url").agg(F.count(F.lit(1)).cast("int").alias("sources"))


ALL_KNOWN_URLS_SQL = """
SELECT url, CAST(count(*) AS INTEGER) AS sources FROM (
  SELECT DISTINCT url, 0 AS s FROM web_docs UNION ALL SELECT DISTINCT url, 1 FROM web_ranks
  UNION ALL SELECT DISTINCT url, 2 FROM web_visits) GROUP BY url
"""


def page_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` words of every page that are frequent there and rare on other pages, in SQL with the library's tokenizer."""
    sql.register(spark)
    docs = load(spark, root, "web_docs").select("page_id", "body")
    return spark.sql("""
        WITH counts AS (
          SELECT page_id, word, count(*) AS occurrences FROM {docs}, LATERAL page_words(body) GROUP BY page_id, word),
        lengths AS (SELECT page_id, sum(occurrences) AS tokens FROM counts GROUP BY page_id),
        spread AS (SELECT word, count(*) AS pages FROM counts GROUP BY word),
        scored AS (
          SELECT page_id, word, occurrences, pages, occurrences / tokens * ln((SELECT count(*) FROM {docs}) / pages) AS score
          FROM counts JOIN lengths USING (page_id) JOIN spread USING (word))
        SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY round(score, 9) DESC, word) AS position,
               word, occurrences, pages, score
        FROM scored""", docs=docs).where(F.col("position") <= k)


PAGE_KEYWORDS_SQL = r"""
WITH t AS (SELECT page_id, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}]+'))) AS word FROM web_docs),
c AS (SELECT page_id, word, count(*) AS occurrences FROM t GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS pages, sum(occurrences) OVER (PARTITION BY page_id) AS tokens FROM c),
x AS (SELECT *, occurrences / tokens * ln((SELECT count(*) FROM web_docs) / pages) AS score FROM s)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY round(score, 9) DESC, word) AS position, word, occurrences, pages, score
FROM x QUALIFY position <= 5
"""
