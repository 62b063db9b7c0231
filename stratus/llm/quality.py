"""Quality rules whose cutoffs adapt to each language and source, as DataFrame expressions only.

Every document gets a few measures of its words, symbols and lines. Mergeable quantile sketches
(KLL) of each measure per language and source give a middle and a spread; a document far outside
its own group fails. Nothing here leaves the JVM, and the only shuffles carry sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import ROW_KEY, content_key, matching, stored, tidied

c = F.col

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: For each measure: how many spreads above and below the middle a document may lie, and the
#: least distance that counts at all (groups may agree in a measure exactly).
LIMITS = {
    "word_length": (8.0, 8.0, 2.0),
    "symbols_per_word": (8.0, None, 0.2),
    "duplicate_lines": (8.0, None, 0.4),
    "repeated_words": (8.0, None, 0.4),
}

#: Documents of the whole language that count with each source's own, so that small sources lean on it.
PRIOR_DOCUMENTS = 100


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row. A plain column reference inside a
    higher-order function would be computed again for every element."""
    return F.transform(F.array(value), body)[0]


def _shift(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of three words found twice or more among ``words``.

    Every run is hashed and its position put into the low bits; after sorting, equal runs are
    neighbours, and their words are compared to rule out equal hashes of different runs.
    """
    def flagged(state: Column) -> Column:
        words, bits = state["words"], state["bits"]
        runs = F.transform(F.slice(words, 1, F.size(words) - 2), lambda w, i: _shift(
            "shiftleft", F.xxhash64(w, words[i + 1], words[i + 2]), bits).bitwiseOR(i.cast("long")))
        mask = _shift("shiftleft", F.lit(1).cast("long"), bits) - 1

        def same(x: Column, y: Column, mask: Column) -> Column:
            p, q = x.bitwiseAND(mask).cast("int"), y.bitwiseAND(mask).cast("int")
            return ((_shift("shiftright", x, bits) == _shift("shiftright", y, bits)) & (words[p] == words[q])
                    & (words[p + 1] == words[q + 1]) & (words[p + 2] == words[q + 2]))

        def covered(found: Column) -> Column:
            mask, order = found["mask"], found["runs"]
            last = F.size(order) - 1
            hits = F.filter(order, lambda x, i: (
                F.when(i > 0, same(x, order[F.greatest(i - 1, F.lit(0))], mask)).otherwise(False)
                | F.when(i < last, same(x, order[F.least(i + 1, last)], mask)).otherwise(False)))
            places = F.transform(hits, lambda x: x.bitwiseAND(mask))
            return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

        return let(F.struct(F.sort_array(runs).alias("runs"), mask.alias("mask")), covered)

    state = let(words, lambda w: F.struct(w.alias("words"), F.ceil(F.log2(F.size(w) + 1)).cast("int").alias("bits")))
    return let(state, lambda s: F.when(F.size(s["words"]) < 4, F.lit(0)).otherwise(flagged(s))).cast("long")


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of every whole text; null counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_lines (with a word), n_dup_lines (equal
    to an earlier line) and n_repeat_words.
    """
    body = F.coalesce(c(text), F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                           repeated_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (df.withColumns({"_words": counts, "_lines": of_lines})
            .withColumns({"n_words": c("_words.n_words"), "n_repeat_words": c("_words.n_repeat_words"),
                          "n_lines": c("_lines.n_lines"), "n_dup_lines": c("_lines.n_dup_lines"),
                          "word_chars": F.length(F.regexp_replace(body, SPACE, "")).cast("long"),
                          "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long")})
            .drop("_words", "_lines"))


def _sketches(rows: DataFrame) -> DataFrame:
    """One row per language and source: the number of documents and a sketch of every measure."""
    return rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in LIMITS))


def cutoffs(sketches: DataFrame) -> DataFrame:
    """(lang, source) with the lowest and highest allowed value of every measure.

    Quantiles of a source are weighted means of its own and its language's, by their numbers of
    documents. The middle is the median. The spread is its distance to the 10th percentile, so that a group
    may be bad by half without moving its own cutoffs much.
    """
    merged = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in LIMITS))
    rows = sketches.join(merged, sketches.lang.eqNullSafe(merged.lang)).drop(merged.lang)
    bounds = []
    for measure, (above, below, least) in LIMITS.items():
        middle, tenth = ((c("n") * F.kll_sketch_get_quantile_double(measure, F.lit(share))
                          + PRIOR_DOCUMENTS * F.kll_sketch_get_quantile_double(f"all_{measure}", F.lit(share)))
                         / (c("n") + PRIOR_DOCUMENTS) for share in (0.5, 0.1))
        spread = middle - tenth
        bounds.append((middle + F.greatest(F.lit(least), above * spread)).alias(f"high_{measure}"))
        if below is not None:
            bounds.append((middle - F.greatest(F.lit(least), below * spread)).alias(f"low_{measure}"))
    return rows.select("lang", "source", *bounds)


@tidied
def judged(df: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
           source: str = "source") -> DataFrame:
    """The counts of every row's whole text, whether it fails the fixed base rules, and ``kept``.

    Returns id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and kept,
    one row per row. The base asks for 50 words, and at most half of them in repeated runs of
    three. The cutoffs come from all texts that pass it. Null languages and sources are groups of
    their own; a null text counts as empty and fails the base.
    """
    rows = measured(df.select(c(id).alias("id"), c(text).alias("text"), c(lang).alias("lang"),
                              c(source).alias("source"))).drop("text")
    rows = stored(rows.withColumns({
        "base_failed": (c("n_words") < 50) | (100 * c("n_repeat_words") > 50 * c("n_words")),
        "word_length": c("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbols_per_word": c("n_symbols") / F.greatest("n_words", F.lit(1)),
        "duplicate_lines": c("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": c("n_repeat_words") / F.greatest("n_words", F.lit(1))}))
    limits = stored(cutoffs(_sketches(rows.where(~c("base_failed"))))).alias("limits")
    fits = F.lit(True)
    for measure, (_, below, _) in LIMITS.items():
        fits = fits & (c(measure) <= c(f"high_{measure}"))
        if below is not None:
            fits = fits & (c(measure) >= c(f"low_{measure}"))
    rows = rows.alias("rows")
    return (rows.join(limits, c("rows.lang").eqNullSafe(c("limits.lang"))
                      & c("rows.source").eqNullSafe(c("limits.source")), "left")
            .select(c("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~c("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept")))


def passing(df: DataFrame) -> DataFrame:
    """The rows of ``df`` that the rules keep, with all their columns. Every row is judged by its content."""
    rows = df.withColumn(ROW_KEY, content_key("text", "lang", "source"))
    failed = stored(judged(rows, ROW_KEY).where(~c("kept")).select(ROW_KEY).distinct())
    return matching(rows, failed, ROW_KEY, "left_anti").drop(ROW_KEY)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))
