"""Quality rules whose thresholds adapt to each language and source.

Each document gets a few measures of its text. Mergeable quantile sketches of every measure, one
per language and source, give the quartiles there; a document far outside them is rejected.
A group with few documents takes the thresholds of its language, whose sketch is merged from
those of its groups, and a small language those of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.expressions import let
from visitlens.operators.joins import bounded_broadcast
from visitlens.session import cut_lineage

#: shortest text and highest share of words in repeated three-word windows, whatever the group
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: documents that a group needs for thresholds of its own
MIN_GROUP_ROWS = 500
#: quartile distances beyond the upper or below the lower quartile at which a document is rejected
FENCE = 6.0
#: by measure, the least quartile distance; it keeps groups of very even texts from being strict
MEASURES = {"symbol_share": 0.004, "upper_share": 0.02, "duplicate_line_share": 0.1,
            "repeat_share": 0.05, "word_length": 0.5}
#: measures that can also be too low
TWO_SIDED = {"word_length"}
#: groups broadcast at most; more are joined by a shuffle
MAX_BROADCAST_GROUPS = 100_000

_SPACE = r"[\x20\x09-\x0D]"


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice in the text."""
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at"))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))
    twice = let(F.sort_array(windows), lambda s: F.transform(F.filter(s, lambda x, i: F.coalesce(
        F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
        F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["at"]))
    # each window covers three words, or fewer where the next repeated one begins sooner
    return let(F.sort_array(twice), lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each whole text, without the text: ``doc_id, lang, source`` and the measures."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(F.filter(F.split(text, _SPACE + "+", -1), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    measured = docs.select(
        "doc_id", *[(F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string")).alias(c)
                    for c in ("lang", "source")],
        counts.alias("c"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_upper"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), (
            F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("l"))
    share = lambda part, of: F.coalesce(F.try_divide(F.col(part), F.col(of)), F.lit(0.0))
    return measured.select(
        "doc_id", "lang", "source", "c.n_words", "c.word_chars", "n_symbols",
        F.col("l.again").alias("n_dup_lines"), "c.n_repeat_words",
        share("n_symbols", "c.word_chars").alias("symbol_share"),
        share("n_upper", "c.word_chars").alias("upper_share"),
        share("l.again", "l.all").alias("duplicate_line_share"),
        share("c.n_repeat_words", "c.n_words").alias("repeat_share"),
        share("c.word_chars", "c.n_words").alias("word_length"))


def _fences(sketch: str, measure: str, fence: float) -> list[Column]:
    q1, q3 = (F.expr(f"kll_sketch_get_quantile_double({sketch}, {q}D)") for q in (0.25, 0.75))
    reach = F.lit(fence) * F.greatest(q3 - q1, F.lit(MEASURES[measure]))
    return [(q3 + reach).alias(f"{measure}_max"),
            (q1 - reach if measure in TWO_SIDED else F.lit(0.0)).alias(f"{measure}_min")]


def thresholds(measures: DataFrame, min_group_rows: int = MIN_GROUP_ROWS, fence: float = FENCE) -> DataFrame:
    """Limits of every measure for each language and source; nulls are groups of their own."""
    groups = cut_lineage(measures.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES]))
    merged = [F.expr(f"kll_merge_agg_double({m})").alias(m) for m in MEASURES]
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    everything = groups.agg(F.sum("n").alias("n"), *merged)
    limits = lambda df, name, *keys: df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct("n", *[
        x for m in MEASURES for x in _fences(m, m, fence)]).alias(name))
    # one row for all documents and one per language: tables of bounded size
    joined = (groups.select("lang", "source", "n", *MEASURES).transform(lambda g: limits(g, "own", "lang", "source"))
              .join(limits(languages, "language", "lang"), F.col("own_lang").eqNullSafe(F.col("language_lang")))
              .join(F.broadcast(limits(everything, "all")), F.lit(True)))
    chosen = F.when(F.col("own.n") >= min_group_rows, F.col("own")).when(
        F.col("language.n") >= min_group_rows, F.col("language")).otherwise(F.col("all"))
    return joined.select(F.col("own_lang").alias("lang"), F.col("own_source").alias("source"), chosen.alias("limits"))


def quality_rules(docs: DataFrame, min_group_rows: int = MIN_GROUP_ROWS, fence: float = FENCE) -> DataFrame:
    """Measure every document and say whether to keep it.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept`` and ``failed``, the measures outside their thresholds. Words are runs of anything but
    spaces, tabs and line breaks. A null or empty text has no words and fails; missing or null
    languages and sources form groups; repeated rows are judged alike; other columns are ignored.
    """
    measures = cut_lineage(text_measures(docs))
    limits = bounded_broadcast(thresholds(measures, min_group_rows, fence), MAX_BROADCAST_GROUPS)
    m, t = measures.alias("m"), limits.alias("t")
    outside = F.array_compact(F.array(*[
        F.when(~F.col(f"m.{x}").between(F.col(f"limits.{x}_min"), F.col(f"limits.{x}_max")), F.lit(x))
        for x in MEASURES]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (m.join(t, F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), outside.alias("failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)))
