"""Host tokens, the token vocabulary and per-user TF-IDF weights.

The log is first reduced to rows per ``(user_id, url_host)`` (and per host), so a host
is split once per pair instead of once per row and a heavy user adds one partial
count per task. Tokens carry those row counts as weights from then on. The
vocabulary is bounded by construction (the top ``n`` tokens) and is the only table
broadcast; TF-IDF stays in long form ``(user_id, term, weight)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions import host_tokens

#: size of the token vocabulary kept for TF-IDF
VOCABULARY_SIZE = 2000
#: a term is a maximal run of two or more letters, digits or underscores
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def user_host_rows(visits: DataFrame) -> DataFrame:
    """``user_id, url_host, rows, rating``: rows and requests for non-null hosts, copies counted again.

    Host tokens, the host dictionary and the ratings all follow from this table; give it to their
    functions as ``pairs``, and the log is summed once for all of them."""
    return (visits.where(F.col("url_host").isNotNull()).groupBy("user_id", "url_host")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("request_cnt").alias("rating")))


def user_token_counts(visits: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Occurrences per ``(user_id, token)``: each row gives each label of its host but the last."""
    pairs = pairs if pairs is not None else user_host_rows(visits)
    return (pairs.select("user_id", F.explode(host_tokens("url_host")).alias("token"), "rows")
            .groupBy("user_id", "token").agg(F.sum("rows").alias("n")))


def host_token_counts(visits: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Occurrences of every host token over the whole log, ``(token, n)``."""
    hosts = (visits.where(F.col("url_host").isNotNull()).groupBy("url_host").agg(F.count(F.lit(1)).alias("rows"))
             if pairs is None else pairs.groupBy("url_host").agg(F.sum("rows").alias("rows")))
    return (hosts.select(F.explode(host_tokens("url_host")).alias("token"), "rows")
            .groupBy("token").agg(F.sum("rows").cast("long").alias("n")))


_TOKENS_SQL = """
t AS (SELECT unnest(string_split(url_host, '.')[1:len(string_split(url_host, '.')) - 1])
             AS token, user_id
      FROM visits WHERE url_host IS NOT NULL),
c AS (SELECT token, count(*) AS n FROM t GROUP BY token),
v AS (SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rank FROM c
      QUALIFY rank <= 2000)
"""

HOST_TOKEN_COUNTS_SQL = "WITH " + _TOKENS_SQL + "SELECT token, n FROM c"


def top_host_tokens(token_counts: DataFrame, n: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``n`` most frequent tokens, ties by token in binary order, ranked from 1.

    ``orderBy(...).limit(n)`` runs as a distributed top-k: each task keeps its best
    ``n`` and only those reach the final merge, so the ranking window sees ``n`` rows.
    """
    top = token_counts.orderBy(F.desc("n"), F.asc("token")).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("token"))).cast("int"))


TOP_HOST_TOKENS_SQL = "WITH " + _TOKENS_SQL + "SELECT token, n, CAST(rank AS INTEGER) AS rank FROM v"


def vocabulary_token_counts(visits: DataFrame, vocabulary: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """A user's occurrences of vocabulary tokens, ``(user_id, token, n)``."""
    return user_token_counts(visits, pairs).join(
        F.broadcast(vocabulary.select("token")), "token", "left_semi")


def user_host_documents(visits: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each user's vocabulary token occurrences, sorted and joined by single spaces.

    The per-user list holds one entry per distinct vocabulary token with its count, so
    it is bounded by the vocabulary size; only the final string repeats tokens.
    """
    kept = vocabulary_token_counts(visits, vocabulary)
    entries = F.sort_array(F.collect_list(F.struct("token", "n")))
    repeated = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["token"], e["n"].cast("int"))))
    return (kept.groupBy("user_id")
            .agg(F.array_join(repeated, " ").alias("document"),
                 F.sum("n").cast("long").alias("n_tokens")))


USER_HOST_DOCUMENTS_SQL = "WITH " + _TOKENS_SQL + """
SELECT user_id, string_agg(token, ' ' ORDER BY token) AS document, count(*) AS n_tokens
FROM t SEMI JOIN v USING (token) GROUP BY user_id
"""


def user_terms(kept_tokens: DataFrame) -> DataFrame:
    """Term counts ``(user_id, term, tf)``: lower-cased tokens split into word runs."""
    terms = F.regexp_extract_all(F.lower(F.col("token")), F.lit(TERM_PATTERN), 0)
    return (kept_tokens.select("user_id", F.explode(terms).alias("term"), "n")
            .groupBy("user_id", "term").agg(F.sum("n").alias("tf")))


def tfidf_vocabulary(kept_tokens: DataFrame) -> DataFrame:
    """Terms with document frequency, smoothed IDF and 0-based position in binary order.

    ``N`` counts users with a kept token, including users whose tokens give no term.
    The table has one row per term of the bounded token vocabulary.
    """
    n_docs = kept_tokens.agg(F.count_distinct("user_id").alias("_N"))
    doc_freq = user_terms(kept_tokens).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (doc_freq.crossJoin(F.broadcast(n_docs))
            .select("term", F.col("df").cast("long").alias("df"),
                    (F.log((1 + F.col("_N")) / (1 + F.col("df"))) + 1).alias("idf"),
                    (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
                    .alias("position")))


_TERMS_SQL = _TOKENS_SQL + r""",
k AS (SELECT user_id, token FROM t SEMI JOIN v USING (token)),
tm AS (SELECT user_id, unnest(regexp_extract_all(lower(token), '[\p{L}\p{N}_]{2,}')) AS term
       FROM k),
tf AS (SELECT user_id, term, count(*) AS tf FROM tm GROUP BY ALL),
nd AS (SELECT count(DISTINCT user_id) AS n FROM k),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
idf AS (SELECT term, df, ln((1 + n) / (1 + df)) + 1 AS idf FROM df, nd)
"""

TFIDF_VOCABULARY_SQL = "WITH " + _TERMS_SQL + """
SELECT term, df, idf, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS position
FROM idf
"""


def url_tfidf_features(kept_tokens: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Per-user TF-IDF weights ``(user_id, term, weight)``, L2-normalised per user.

    ``weight = tf * idf / norm``; ``vocabulary`` is the output of :func:`tfidf_vocabulary`
    (computed here when not given). Users whose tokens give no term get no rows.
    """
    vocabulary = vocabulary if vocabulary is not None else tfidf_vocabulary(kept_tokens)
    raw = (user_terms(kept_tokens)
           .join(F.broadcast(vocabulary.select("term", "idf")), "term")
           .select("user_id", "term", (F.col("tf") * F.col("idf")).alias("_raw")))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("user_id")))
    return raw.select("user_id", "term", (F.col("_raw") / norm).alias("weight"))


URL_TFIDF_FEATURES_SQL = "WITH " + _TERMS_SQL + """,
r AS (SELECT user_id, term, tf * idf AS raw FROM tf JOIN idf USING (term))
SELECT user_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY user_id)) AS weight FROM r
"""
