"""Data-quality and coverage reports over the log, the labels and the scoring ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import (
    AGE_BUCKETS,
    MAKER_ALIASES,
    canonical,
    nan_to_null,
    normalise_region,
    utc_date,
    weekday,
)
from visitlens.functions.hosts import host_labels
from visitlens.operators.datasets import SHORT_USERS_CTE, full_variant_users, short_variant_users
from visitlens.operators.enrich import first_location
from visitlens.sources.tables import VISIT_COLUMNS

#: a visit is late when it arrives more than this many days after its date
LATE_AFTER_DAYS = 2
#: hosts longer than this many characters are reported as long
LONG_HOST_CHARS = 100


def duplicate_visit_rows(visits: DataFrame) -> DataFrame:
    """Rows delivered more than once (all 14 columns equal, nulls and NaN equal).

    Whole rows are held and compared only where ``visit_seq`` occurs more than once."""
    repeated = (visits.groupBy(F.col("visit_seq").alias("_seq")).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1))
    return (visits.join(repeated, F.col("visit_seq").eqNullSafe(F.col("_seq")), "left_semi")
            .groupBy(*VISIT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("visit_seq", "user_id", "copies"))


DUPLICATE_VISIT_ROWS_SQL = """
SELECT visit_seq, user_id, count(*) AS copies FROM visits GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(VISIT_COLUMNS))


def late_visit_arrivals(visits: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per visit date: rows, late rows (arrived more than two days after the date) and delays."""
    delay = F.datediff(utc_date("loaded_at"), F.col("date"))
    return (visits.select("date", delay.alias("_d"))
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_d") > late_after_days).alias("late_rows"),
                 F.max("_d").cast("int").alias("max_delay_days"))
            .select("date", "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share"),
                    "max_delay_days"))


LATE_VISIT_ARRIVALS_SQL = """
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 2) AS late_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 2) / count(*) AS late_share,
       CAST(max(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_delay_days
FROM visits GROUP BY date
"""

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: four dot-separated decimal numbers from 0 to 255, nothing else
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"


def host_issues(host) -> "F.Column":
    """Names of the unusual forms of a host: null, no_dot, ipv4, upper_case, trailing_dot,
    punycode, non_ascii, long."""
    h = F.col(host) if isinstance(host, str) else host
    checks = [
        ("null", h.isNull()),
        ("no_dot", ~h.contains(".")),
        ("ipv4", h.rlike(IPV4_PATTERN)),
        ("upper_case", h.rlike("[A-Z]")),
        ("trailing_dot", h.endswith(".")),
        ("punycode", F.exists(host_labels(h), lambda x: F.lower(x).startswith("xn--"))),
        ("non_ascii", h.rlike(r"[^\x00-\x7F]")),
        ("long", F.char_length(h) > LONG_HOST_CHARS),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flags, lambda x: x.isNotNull())


def host_format_audit(visits: DataFrame) -> DataFrame:
    """Rows, users and distinct hosts per unusual host form; a row can have several."""
    pairs = visits.groupBy("user_id", "url_host").agg(F.count(F.lit(1)).alias("_rows"))
    issues = pairs.select("user_id", "url_host", "_rows",
                          F.explode(host_issues("url_host")).alias("issue"))
    return issues.groupBy("issue").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("url_host").alias("hosts"))


HOST_FORMAT_AUDIT_SQL = r"""
WITH i AS (
  SELECT user_id, url_host, unnest(list_filter([
      CASE WHEN url_host IS NULL THEN 'null' END,
      CASE WHEN NOT contains(url_host, '.') THEN 'no_dot' END,
      CASE WHEN regexp_full_match(url_host, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN 'ipv4' END,
      CASE WHEN regexp_matches(url_host, '[A-Z]') THEN 'upper_case' END,
      CASE WHEN ends_with(url_host, '.') THEN 'trailing_dot' END,
      CASE WHEN regexp_matches(lower(url_host), '(^|\.)xn--') THEN 'punycode' END,
      CASE WHEN regexp_matches(url_host, '[^\x00-\x7F]') THEN 'non_ascii' END,
      CASE WHEN length(url_host) > 100 THEN 'long' END], lambda x: x IS NOT NULL)) AS issue
  FROM visits)
SELECT issue, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(DISTINCT url_host) AS hosts
FROM i GROUP BY issue
"""


def label_audit(targets: DataFrame, visits: DataFrame) -> DataFrame:
    """Targets rows per label state, and how many of them have visits."""
    age = nan_to_null(F.col("age").try_cast("double"))
    age_state = F.when(age.isNull(), "null").when(age <= 18, "under_19")
    for bucket, low, high in AGE_BUCKETS:
        cond = age >= low if high is None else age.between(low, high)
        age_state = age_state.when(cond, f"bucket_{bucket}")
    age_state = age_state.otherwise("no_bucket")
    male = F.col("is_male")
    male_state = (F.when(male.isNull(), "null").when(male.isin("0", "1", "NA"), male)
                  .otherwise("other"))
    seen = visits.select("user_id").distinct().withColumn("_seen", F.lit(1))
    rows = targets.join(seen, "user_id", "left").select(
        F.explode(F.array(F.struct(F.lit("is_male").alias("field"), male_state.alias("state")),
                          F.struct(F.lit("age").alias("field"), age_state.alias("state"))))
        .alias("_s"), "_seen")
    return (rows.groupBy("_s.field", "_s.state")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("_seen").alias("with_visits")))


LABEL_AUDIT_SQL = """
WITH t AS (SELECT t.*, (t.user_id IN (SELECT user_id FROM visits)) AS seen FROM targets t),
s AS (
  SELECT 'is_male' AS field,
         CASE WHEN is_male IS NULL THEN 'null' WHEN is_male IN ('0', '1', 'NA') THEN is_male
              ELSE 'other' END AS state, seen FROM t
  UNION ALL
  SELECT 'age', CASE WHEN age IS NULL OR isnan(age) THEN 'null' WHEN age <= 18 THEN 'under_19'
              WHEN age >= 19 AND age <= 25 THEN 'bucket_1' WHEN age >= 26 AND age <= 35 THEN 'bucket_2'
              WHEN age >= 36 AND age <= 45 THEN 'bucket_3' WHEN age >= 46 AND age <= 55 THEN 'bucket_4'
              WHEN age >= 56 AND age <= 65 THEN 'bucket_5' WHEN age >= 66 THEN 'bucket_6'
              ELSE 'no_bucket' END, seen FROM t)
SELECT field, state, count(*) AS n, count(*) FILTER (WHERE seen) AS with_visits
FROM s GROUP BY field, state
"""


def daily_activity_profile(visits: DataFrame) -> DataFrame:
    """Rows, requests and active users per day and part of day (null part a group)."""
    return (visits.groupBy("date", "part_of_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("request_cnt").cast("long").alias("requests"),
                 F.count_distinct("user_id").alias("users"))
            .select("date", "part_of_day", weekday("date").alias("weekday"),
                    "rows", "requests", "users"))


DAILY_ACTIVITY_PROFILE_SQL = """
SELECT date, part_of_day, CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(*) AS rows,
       CAST(sum(request_cnt) AS BIGINT) AS requests, count(DISTINCT user_id) AS users
FROM visits GROUP BY date, part_of_day
"""


def region_label_profile(visits: DataFrame, targets: DataFrame) -> DataFrame:
    """Labelled users per normalised home region: counts, male share and mean age."""
    home = first_location(visits).select(
        "user_id", normalise_region("region_name").alias("region_name"))
    users = targets.join(home, "user_id")
    age = nan_to_null(F.col("age").try_cast("double"))
    return (users.groupBy("region_name")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("is_male") == "1").alias("male"),
                 F.count_if(F.col("is_male") == "0").alias("female"),
                 F.avg(age).alias("mean_age"))
            .select("region_name", "users", "male", "female",
                    F.try_divide(F.col("male").cast("double"),
                                 F.nullif(F.col("male") + F.col("female"), F.lit(0)))
                    .alias("male_share"),
                    "mean_age"))


REGION_LABEL_PROFILE_SQL = """
WITH h AS (SELECT user_id, replace(replace(arg_min(struct_pack(r := region_name), visit_seq).r,
                  'область', 'обл.'), 'Республика ', '') AS region_name
           FROM visits GROUP BY user_id)
SELECT region_name, count(*) AS users,
       count(*) FILTER (WHERE is_male = '1') AS male,
       count(*) FILTER (WHERE is_male = '0') AS female,
       count(*) FILTER (WHERE is_male = '1')
         / nullif(count(*) FILTER (WHERE is_male IN ('0', '1')), 0) AS male_share,
       avg(CASE WHEN NOT isnan(age) THEN age END) AS mean_age
FROM targets JOIN h USING (user_id) GROUP BY region_name
"""


def device_price_by_maker(visits: DataFrame) -> DataFrame:
    """Rows, users, models and price range per maker, aliases merged (null maker a group)."""
    price = nan_to_null("price")
    return (visits.select(canonical("cpe_manufacturer_name", MAKER_ALIASES).alias("maker"),
                          "user_id", "cpe_model_name", price.alias("_p"))
            .groupBy("maker")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("cpe_model_name").alias("models"),
                 F.avg("_p").alias("mean_price"),
                 F.min("_p").alias("min_price"),
                 F.max("_p").alias("max_price")))


DEVICE_PRICE_BY_MAKER_SQL = """
WITH v AS (SELECT CASE WHEN cpe_manufacturer_name = 'Huawei Device Company Limited' THEN 'Huawei'
                       ELSE cpe_manufacturer_name END AS maker, user_id, cpe_model_name,
                  CASE WHEN NOT isnan(price) THEN price END AS p FROM visits)
SELECT maker, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(DISTINCT cpe_model_name) AS models, avg(p) AS mean_price,
       min(p) AS min_price, max(p) AS max_price
FROM v GROUP BY maker
"""


def prediction_coverage_report(visits: DataFrame, submit_ids: DataFrame,
                               vocabulary: DataFrame) -> DataFrame:
    """For each scoring id: which variant will serve it (short, full) or why none can."""
    full = full_variant_users(visits)
    short = short_variant_users(visits, vocabulary, full)
    rows = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    out = (submit_ids.select("user_id")
           .join(rows, "user_id", "left")
           .join(full.withColumn("_full", F.lit(True)), "user_id", "left")
           .join(short.withColumn("_short", F.lit(True)), "user_id", "left"))
    source = (F.when(F.col("_short"), "short").when(F.col("_full"), "full")
              .when(F.col("_rows").isNull(), "no_visits").otherwise("incomplete"))
    return out.select("user_id", source.alias("source"),
                      F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"))


PREDICTION_COVERAGE_REPORT_SQL = "WITH " + SHORT_USERS_CTE + """,
r AS (SELECT user_id, count(*) AS n FROM visits GROUP BY user_id)
SELECT s.user_id,
       CASE WHEN s.user_id IN (SELECT user_id FROM short_users) THEN 'short'
            WHEN s.user_id IN (SELECT user_id FROM full_users) THEN 'full'
            WHEN r.n IS NULL THEN 'no_visits' ELSE 'incomplete' END AS source,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rows
FROM submit_ids s LEFT JOIN r USING (user_id)
"""


def host_first_seen(visits: DataFrame) -> DataFrame:
    """Per host: first visit date, first load day (UTC), days with visits, rows and users.

    Hosts that first appear late in the log are the ones a vocabulary fitted on older
    loads misses, so this sizes how often the vocabulary needs refreshing.
    """
    return (visits.where(F.col("url_host").isNotNull())
            .groupBy("url_host")
            .agg(F.min("date").alias("first_date"),
                 F.min(utc_date("loaded_at")).alias("first_load_date"),
                 F.count_distinct("date").alias("days"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("users")))


HOST_FIRST_SEEN_SQL = """
SELECT url_host, min(date) AS first_date,
       min(CAST(CAST(loaded_at AS TIMESTAMP) AS DATE)) AS first_load_date,
       count(DISTINCT date) AS days, count(*) AS rows, count(DISTINCT user_id) AS users
FROM visits WHERE url_host IS NOT NULL GROUP BY url_host
"""
