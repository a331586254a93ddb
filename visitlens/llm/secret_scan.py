"""Find credentials in texts: known forms by pattern, unknown ones by how random they look.

Two first-order Markov models of characters, one of random strings and one of ordinary
identifiers, are counted from labelled samples. A long token whose characters are more likely
under the first model is reported; samples that the models have not seen decide how much more.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.expressions import let, pattern_spans, span_list

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: tokens that the character models judge, and characters of the shortest
SHORTEST = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST},}}+={{0,2}}"

#: the characters that the models know; any other counts as the last
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
#: documents that the default training samples are taken from
SAMPLE_DOCS = 100
#: least log-likelihood ratio for each character pair, in natural logarithms, where the samples
#: are too few to choose one
DEFAULT_BOUNDARY = 0.3


def labelled_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Sample strings ``value, is_random, held``: words and compound names of a bounded sample of
    documents, and digests of the same words in the alphabets that credentials use. Those of every
    fourth word are ``held`` back from the counts."""
    texts = (docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
             .orderBy(F.xxhash64("text")).limit(sample_docs))
    words = texts.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"[A-Za-z]{4,}"), F.lit(0)))).alias("w")).distinct()
    held = (F.pmod(F.xxhash64("w"), F.lit(4)) == 0).alias("held")
    # names are put together from words of the same part
    follow = lambda k: F.lower(F.lead("w", k, "name").over(Window.partitionBy("held").orderBy(F.xxhash64("w", F.lit(1)))))
    words = words.select("w", held).select("w", "held", follow(1).alias("x"), follow(2).alias("y"))
    number = F.pmod(F.xxhash64("w", F.lit(2)), F.lit(3000)).cast("string")
    day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.xxhash64("w"), F.lit(12000)).cast("int")), "yyyy-MM-dd")
    low = F.lower("w")
    names = F.array(F.col("w"), F.upper("w"), F.concat_ws("_", low, "x", "y", number), F.concat_ws("-", low, "x", "y", day),
                    F.concat(F.initcap("w"), F.initcap("x"), F.initcap("y"), number), F.upper(F.concat_ws("_", low, "x", "y", number)),
                    F.concat(F.lit("/"), F.concat_ws("/", "w", "x", "y", number)))
    digest = F.sha2("w", 256)
    mixed = F.base64(F.unhex(digest))
    # digits to the base 36, without the first ones, which are not evenly spread
    upper = F.concat(*[F.right(F.conv(F.substring(digest, k, 15), 16, 36), F.lit(10)) for k in (1, 16, 31, 46)])
    keys = F.array(mixed, F.regexp_replace(mixed, "[+/=]", ""), digest, F.upper(digest), upper, F.lower(upper))
    return words.select("held", F.explode(F.array(
        F.struct(names.alias("v"), F.lit(False).alias("is_random")),
        F.struct(keys.alias("v"), F.lit(True).alias("is_random")))).alias("s")).select(
        F.explode("s.v").alias("value"), "s.is_random", "held")


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each character pair, random against ordinary.

    The result has one entry per pair of :data:`ALPHABET`, row by row, so its size is fixed.
    Pairs are smoothed by one count; without samples all are equal and
    below 0. Held samples are not
    counted: all ratios are moved by the same amount, so that 0 parts their two classes best.
    """
    n = len(ALPHABET)
    counts = samples.where("value is not null and not held").select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("value") - 1, F.lit(1))), lambda i: F.substring("value", i, F.lit(2)))).alias("pair")
    ).where(F.length("pair") == 2).groupBy("is_random", "pair").count()
    tables = {True: [[1.0] * n for _ in range(n)], False: [[1.0] * n for _ in range(n)]}
    known = F.regexp_replace("pair", r"[^A-Za-z0-9+/_=-]", "=")
    for r in counts.groupBy("is_random", known.alias("pair")).agg(F.sum("count").alias("n")).collect():
        tables[r["is_random"]][ALPHABET.index(r["pair"][0])][ALPHABET.index(r["pair"][1])] += r["n"]
    ratios = [math.log(a / sum(x)) - math.log(b / sum(y))
              for x, y in zip(tables[True], tables[False]) for a, b in zip(x, y)]
    least = _boundary(samples, ratios)
    return [x - least for x in ratios]


def _boundary(samples: DataFrame, ratios: list[float]) -> float:
    """The randomness that parts held random strings from held ordinary ones with the least sum of
    both error rates; the middle if several do. Strings are cut to the shortest judged length,
    where chance matters most."""
    held = samples.where("held").where(F.length("value") >= SHORTEST).select(
        "is_random", F.floor(randomness(F.substring("value", 1, SHORTEST), ratios) * 100).alias("step"))
    seen = {(r["is_random"], r["step"]): r["count"] for r in held.groupBy("is_random", "step").count().collect()}
    total = {k: sum(n for (r, _), n in seen.items() if r == k) for k in (True, False)}
    if not all(total.values()):
        return DEFAULT_BOUNDARY
    steps = range(min(s for _, s in seen), max(s for _, s in seen) + 2)
    wrong = {at: sum(n / total[r] for (r, s), n in seen.items() if r == (s < at)) for at in steps}
    best = [at for at in steps if wrong[at] <= min(wrong.values()) + 1e-9]
    return (best[0] + best[-1]) / 200


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs."""
    # one constant array: a map lookup in Spark would scan its keys
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in ratios])), "array<double>")
    place = lambda at: F.greatest(F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1))) - 1, F.lit(0))
    return let(table, lambda t: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.char_length(value) - 1, F.lit(1))), F.lit(0.0),
        lambda total, i: total + F.coalesce(F.get(t, place(i) * len(ALPHABET) + place(i + 1)), F.lit(0.0)),
        lambda total: total / F.greatest(F.char_length(value) - 1, F.lit(1))))


def scan_secrets(docs: DataFrame, ratios: list[float] | None = None, min_ratio: float = 0.0) -> DataFrame:
    """Add ``secrets``, an array of ``(start, rank, end, kind, value)`` sorted by start, to ``docs``.

    Kinds are ``assign`` (a name such as password with a value of six characters or more),
    ``access`` (cloud access keys), ``hex`` (24 hexadecimal digits or more) and ``random`` (other
    tokens with letters and digits that the character models take for random). Positions count
    code points, ends are exclusive. A null or empty text has none. ``docs`` keeps its columns;
    one named ``secrets`` is replaced. Without ``ratios`` the models are trained on ``docs``.
    """
    ratios = ratios or train(labelled_samples(docs))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.concat(
        pattern_spans(text, ASSIGN, "assign", 0, lambda v: F.length(v) >= 6, group=2),
        pattern_spans(text, ACCESS, "access", 1), pattern_spans(text, HEX, "hex", 2))
    odd = pattern_spans(text, CANDIDATE, "random", 3, lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")
                        & (randomness(v, ratios) >= min_ratio))
    return docs.withColumn("secrets", let(known, lambda base: F.sort_array(F.concat(base, F.filter(
        odd, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))))))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace the spans in ``secrets`` by ``mark``; overlapping spans become one mark."""
    text = F.col("text").cast("string")
    state = lambda out, at: F.struct(out.alias("out"), at.cast("int").alias("at"))
    masked = F.aggregate("secrets", state(F.lit(""), F.lit(0)), lambda acc, s: F.when(
        s["start"] >= acc["at"], state(F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)), s["end"]))
        .otherwise(state(acc["out"], F.greatest(acc["at"], s["end"]))),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return docs.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(text))


def secret_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id``, the number of spans of each known kind, a digest of the known
    spans and the list of all spans as ``kind:start:end``."""
    found = scan_secrets(docs.select("doc_id", "text"), **options).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    n = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", n("assign"), n("access"), n("hex"), n("random"),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
