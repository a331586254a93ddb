"""Enrichment of each user's home location from the place lookups, and lookup checks.

A user's location is the region and city of their first log row (smallest
``visit_seq``), taken with ``min_by`` so that a heavy user is reduced map-side. The
lookups are small keyed tables: each is de-duplicated to one row per key (a key
with conflicting values counts as missing) and broadcast after a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import decimal_comma, nan_to_null, normalise_region
from visitlens.operators.joins import bounded_broadcast, unique_lookup

#: population given to a city missing from the population lookup
DEFAULT_POPULATION = 50.0
#: most rows of a lookup that are broadcast; a larger lookup is joined by shuffle
MAX_LOOKUP_ROWS = 1_000_000


def first_location(visits: DataFrame) -> DataFrame:
    """``(user_id, region_name, city_name)`` of each user's row with the smallest ``visit_seq``.

    Null places are kept as they are; copies of a row share its ``visit_seq``.
    """
    return (visits.groupBy("user_id")
            .agg(F.min_by(F.struct("region_name", "city_name"), "visit_seq").alias("_loc"))
            .select("user_id", "_loc.region_name", "_loc.city_name"))


def user_demography(visits: DataFrame, city_population: DataFrame, city_income: DataFrame,
                    region_income: DataFrame, region_age: DataFrame,
                    default_population: float = DEFAULT_POPULATION) -> DataFrame:
    """Population, income and regional age statistics of each user's first location.

    Cities match by exact name, regions by the normalised log spelling. Income is the
    city's, else the region's, else null. Null keys match nothing.
    """
    users = first_location(visits).withColumn("region_name", normalise_region("region_name"))
    pop = unique_lookup(city_population, "city", ["population"]).select(
        F.col("city").alias("_pop_city"), F.col("population").cast("double").alias("_pop"))
    inc = unique_lookup(city_income, "city_name", ["zp"]).select(
        F.col("city_name").alias("_inc_city"), decimal_comma("zp").alias("_city_income"))
    reg = unique_lookup(region_income, "reg", ["zp_reg"]).select(
        F.col("reg").alias("_reg"), decimal_comma("zp_reg").alias("region_income"))
    age = unique_lookup(region_age, "region", ["mean_age", "median_age"]).select(
        F.col("region").alias("_age_region"),
        F.col("mean_age").cast("double").alias("mean_age"),
        F.col("median_age").cast("double").alias("median_age"))
    out = (users
           .join(bounded_broadcast(pop, MAX_LOOKUP_ROWS),
                 F.col("city_name") == F.col("_pop_city"), "left")
           .join(bounded_broadcast(inc, MAX_LOOKUP_ROWS),
                 F.col("city_name") == F.col("_inc_city"), "left")
           .join(bounded_broadcast(reg, MAX_LOOKUP_ROWS),
                 F.col("region_name") == F.col("_reg"), "left")
           .join(bounded_broadcast(age, MAX_LOOKUP_ROWS),
                 F.col("region_name") == F.col("_age_region"), "left"))
    return out.select(
        "user_id", "region_name", "city_name",
        F.coalesce(F.col("_pop"), F.lit(float(default_population))).alias("population"),
        F.coalesce(F.col("_city_income"), F.col("region_income")).alias("income"),
        "region_income", "mean_age", "median_age")


_NUM = ("CASE WHEN regexp_full_match(replace({x}, ',', '.'), "
        "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace({x}, ',', '.') AS DOUBLE) END")

USER_DEMOGRAPHY_SQL = f"""
WITH f AS (
  SELECT user_id, arg_min(struct_pack(r := region_name, c := city_name), visit_seq) AS loc
  FROM visits GROUP BY user_id),
u AS (SELECT user_id,
             replace(replace(loc.r, 'область', 'обл.'), 'Республика ', '') AS region_name,
             loc.c AS city_name FROM f),
pop AS (SELECT city, min(population) AS population
        FROM (SELECT DISTINCT city, population FROM city_population)
        GROUP BY city HAVING count(*) = 1),
inc AS (SELECT city_name, min(zp) AS zp
        FROM (SELECT DISTINCT city_name, zp FROM city_income)
        GROUP BY city_name HAVING count(*) = 1),
reg AS (SELECT reg, min(zp_reg) AS zp_reg
        FROM (SELECT DISTINCT reg, zp_reg FROM region_income)
        GROUP BY reg HAVING count(*) = 1),
age AS (SELECT region, min(mean_age) AS mean_age, min(median_age) AS median_age
        FROM (SELECT DISTINCT region, mean_age, median_age FROM region_age)
        GROUP BY region HAVING count(*) = 1)
SELECT u.user_id, u.region_name, u.city_name,
       coalesce(CAST(pop.population AS DOUBLE), 50.0) AS population,
       coalesce({_NUM.format(x='inc.zp')}, {_NUM.format(x='reg.zp_reg')}) AS income,
       {_NUM.format(x='reg.zp_reg')} AS region_income,
       age.mean_age, age.median_age
FROM u
LEFT JOIN pop ON pop.city = u.city_name
LEFT JOIN inc ON inc.city_name = u.city_name
LEFT JOIN reg ON reg.reg = u.region_name
LEFT JOIN age ON age.region = u.region_name
"""

#: (table name, key column, value columns, columns holding numbers as text)
LOOKUP_SPECS = (
    ("city_population", "city", ("population",), ()),
    ("city_income", "city_name", ("zp",), ("zp",)),
    ("region_income", "reg", ("zp_reg",), ("zp_reg",)),
    ("region_age", "region", ("mean_age", "median_age"), ()),
)
#: lookups keyed by the normalised region spelling, checked against the log's regions
REGION_KEYED = {"region_income": "reg", "region_age": "region"}


def lookups_validation(visits: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Issues in the place lookups, one row per ``(table_name, key_value, issue)``.

    ``duplicate_row``: a whole row repeats; ``ambiguous_key``: the key has two or more
    distinct value sets; ``bad_number``: a number-as-text value is not a decimal number
    after ``,`` becomes ``.``; ``unused_key``: a region key that no normalised log region
    equals.
    """
    parts = []
    log_regions = (visits.select(normalise_region("region_name").alias("_r"))
                   .where(F.col("_r").isNotNull()).distinct())
    for table_name, key, values, numbers in LOOKUP_SPECS:
        if table_name not in lookups:
            continue
        df = lookups[table_name]
        cols = df.columns
        name = F.lit(table_name)
        dup = (df.groupBy(*cols).count().where(F.col("count") > 1)
               .select(name.alias("table_name"), F.col(key).cast("string").alias("key_value"),
                       F.lit("duplicate_row").alias("issue")))
        amb = (df.select(key, *values).distinct().groupBy(key).count()
               .where(F.col("count") > 1)
               .select(name.alias("table_name"), F.col(key).cast("string").alias("key_value"),
                       F.lit("ambiguous_key").alias("issue")))
        parts += [dup, amb]
        for num in numbers:
            parts.append(df.where(decimal_comma(num).isNull())
                         .select(name.alias("table_name"),
                                 F.col(key).cast("string").alias("key_value"),
                                 F.lit("bad_number").alias("issue")))
        if table_name in REGION_KEYED:
            keys = df.select(F.col(key).alias("_r"))
            parts.append(keys.join(log_regions, "_r", "left_anti")
                         .select(name.alias("table_name"), F.col("_r").alias("key_value"),
                                 F.lit("unused_key").alias("issue")))
    return reduce(DataFrame.unionByName, parts).distinct()


_BAD = ("NOT coalesce(regexp_full_match(replace({x}, ',', '.'), "
        "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)")

LOOKUPS_VALIDATION_SQL = f"""
WITH lr AS (SELECT DISTINCT replace(replace(region_name, 'область', 'обл.'), 'Республика ', '') AS r
            FROM visits WHERE region_name IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'city_population' AS table_name, city AS key_value, 'duplicate_row' AS issue
  FROM (SELECT city, population FROM city_population GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'city_income', city_name, 'duplicate_row'
  FROM (SELECT place, city_name, subject, zp FROM city_income GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'region_income', reg, 'duplicate_row'
  FROM (SELECT reg, zp_reg FROM region_income GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'region_age', region, 'duplicate_row'
  FROM (SELECT region, mean_age, median_age FROM region_age GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'city_population', city, 'ambiguous_key'
  FROM (SELECT DISTINCT city, population FROM city_population) GROUP BY city HAVING count(*) > 1
  UNION ALL SELECT 'city_income', city_name, 'ambiguous_key'
  FROM (SELECT DISTINCT city_name, zp FROM city_income) GROUP BY city_name HAVING count(*) > 1
  UNION ALL SELECT 'region_income', reg, 'ambiguous_key'
  FROM (SELECT DISTINCT reg, zp_reg FROM region_income) GROUP BY reg HAVING count(*) > 1
  UNION ALL SELECT 'region_age', region, 'ambiguous_key'
  FROM (SELECT DISTINCT region, mean_age, median_age FROM region_age)
  GROUP BY region HAVING count(*) > 1
  UNION ALL SELECT 'city_income', city_name, 'bad_number' FROM city_income
  WHERE {_BAD.format(x='zp')}
  UNION ALL SELECT 'region_income', reg, 'bad_number' FROM region_income
  WHERE {_BAD.format(x='zp_reg')}
  UNION ALL SELECT 'region_income', reg, 'unused_key' FROM region_income
  WHERE reg NOT IN (SELECT r FROM lr)
  UNION ALL SELECT 'region_age', region, 'unused_key' FROM region_age
  WHERE region NOT IN (SELECT r FROM lr)
)
"""


def unknown_city_report(visits: DataFrame, city_population: DataFrame,
                        city_income: DataFrame) -> DataFrame:
    """Log cities missing from the population or the income lookup, with rows and users."""
    cities = (visits.where(F.col("city_name").isNotNull())
              .groupBy("city_name")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("user_id").alias("users")))
    pop = city_population.select(F.col("city").alias("city_name")).distinct().withColumn(
        "_has_pop", F.lit(True))
    inc = city_income.select("city_name").distinct().withColumn("_has_inc", F.lit(True))
    out = (cities.join(bounded_broadcast(pop, MAX_LOOKUP_ROWS), "city_name", "left")
           .join(bounded_broadcast(inc, MAX_LOOKUP_ROWS), "city_name", "left")
           .select("city_name", "rows", "users",
                   F.col("_has_pop").isNull().alias("missing_population"),
                   F.col("_has_inc").isNull().alias("missing_income")))
    return out.where(F.col("missing_population") | F.col("missing_income"))


UNKNOWN_CITY_REPORT_SQL = """
SELECT city_name, count(*) AS rows, count(DISTINCT user_id) AS users,
       city_name NOT IN (SELECT city FROM city_population) AS missing_population,
       city_name NOT IN (SELECT city_name FROM city_income) AS missing_income
FROM visits WHERE city_name IS NOT NULL
GROUP BY city_name
HAVING city_name NOT IN (SELECT city FROM city_population)
    OR city_name NOT IN (SELECT city_name FROM city_income)
"""


#: texts that give a number: digits, perhaps with a sign and one decimal comma or point
NUMBER_TEXT = r"\A-?[0-9]+([.,][0-9]+)?\z"


def place_reference(lookups: dict[str, DataFrame]) -> DataFrame:
    """``level, name, population, income, mean_age, median_age`` of every city and region.

    A value is the one number that the name's rows agree on; it is null if they give none or several.
    """
    def number(column: str):
        if column.startswith("zp"):
            return F.when(F.col(column).rlike(NUMBER_TEXT), F.replace(column, F.lit(","), F.lit("."))).cast("double")
        return nan_to_null(F.col(column).try_cast("double"))

    measures = ("population", "income", "mean_age", "median_age")
    sources = (("city", "city_population", "city", {"population": "population"}),
               ("city", "city_income", "city_name", {"income": "zp"}),
               ("region", "region_income", "reg", {"income": "zp_reg"}),
               ("region", "region_age", "region", {"mean_age": "mean_age", "median_age": "median_age"}))
    rows = [lookups[table].where(F.col(name).isNotNull()).select(
        F.lit(level).alias("level"), F.col(name).alias("name"),
        *[(number(given[m]) if m in given else F.lit(None)).cast("double").alias(m) for m in measures])
        for level, table, name, given in sources]
    return reduce(DataFrame.unionByName, rows).groupBy("level", "name").agg(
        *[F.when(F.min(m) == F.max(m), F.min(m)).alias(m) for m in measures])


PLACE_REFERENCE_SQL = """
WITH r AS (
  SELECT 'city' AS level, city AS name, CASE WHEN NOT isnan(population) THEN population END AS population,
         NULL AS zp, NULL::DOUBLE AS mean_age, NULL::DOUBLE AS median_age FROM city_population
  UNION ALL SELECT 'city', city_name, NULL, zp, NULL, NULL FROM city_income
  UNION ALL SELECT 'region', reg, NULL, zp_reg, NULL, NULL FROM region_income
  UNION ALL SELECT 'region', region, NULL, NULL, CASE WHEN NOT isnan(mean_age) THEN mean_age END,
         CASE WHEN NOT isnan(median_age) THEN median_age END FROM region_age),
n AS (SELECT level, name, population, mean_age, median_age,
             CASE WHEN regexp_full_match(zp, '-?[0-9]+([.,][0-9]+)?') THEN CAST(replace(zp, ',', '.') AS DOUBLE) END AS income
      FROM r WHERE name IS NOT NULL)
SELECT level, name, CASE WHEN count(DISTINCT population) = 1 THEN min(population) END AS population,
       CASE WHEN count(DISTINCT income) = 1 THEN min(income) END AS income,
       CASE WHEN count(DISTINCT mean_age) = 1 THEN min(mean_age) END AS mean_age,
       CASE WHEN count(DISTINCT median_age) = 1 THEN min(median_age) END AS median_age
FROM n GROUP BY level, name
"""
