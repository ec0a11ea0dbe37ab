"""Quality rules whose thresholds follow the data of each language and source.

Two fixed rules reject texts that are too short or mostly repetition.  For all others four
ratios are compared with thresholds learnt from quantile sketches: one sketch per language
and source, merged into one per language and one overall.  A group with few documents uses
the thresholds of the next larger one.  A ratio is too high when it lies far above the median
of its group, measured in spreads, so a group without outliers loses nothing.  The spread is
taken from below the median, as twice the distance to the lower quartile: high ratios move
neither, however high they are, until they make up half of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.tables import free_name, read_table, written

SPACES = " \t\n\x0b\f\r"
#: Fewest words, and the largest share of words in repeated word triples, in percent.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Documents that a group needs for thresholds of its own.
LEAST_DOCUMENTS = 500
#: Spreads above the median at which a ratio is too high.
SPREADS = 6.5
#: Each ratio with the least spread that is assumed, so that groups of equals tolerate some variety.
RATIOS = {"symbols": 0.003, "repeated": 0.06, "duplicate_lines": 0.01, "word_length": 0.4}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_counts(docs: DataFrame, name: str) -> DataFrame:
    """`docs` with a struct column `name` of the COUNTS of each whole text.

    Words are separated by ASCII white space.  `n_repeat_words` counts the words inside word
    triples that the text holds twice or more, the first occurrence included.
    """
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    rows = docs.withColumn("_words", F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+")))
    rows = rows.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    triples = F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)))
    rows = rows.withColumn("_triples", F.slice(triples, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    repeats = F.size(F.array_distinct("_triples")) < F.size("_triples")
    placed = F.sort_array(F.transform("_triples", lambda t, i: F.struct(t.alias("t"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(repeats, placed))

    def same(x: Column, i: Column) -> Column:
        before, after = F.get("_placed", i - 1)["t"], F.get("_placed", i + 1)["t"]
        return F.coalesce(x["t"] == before, F.lit(False)) | F.coalesce(x["t"] == after, F.lit(False))

    found = F.sort_array(F.transform(F.filter("_placed", same), lambda x: x["i"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(
        found, start,
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s["n"],
    )
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = rows.withColumn("_lines", lines)
    values = (
        F.size("_words"), F.length(F.array_join("_words", "")), F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        F.size("_lines") - F.size(F.array_distinct("_lines")), covered,
    )
    counts = F.struct(*(F.coalesce(v, F.lit(0)).cast("long").alias(c) for v, c in zip(values, COUNTS)))
    return rows.withColumn(name, counts).select(*docs.columns, name)


def _base_failed(counts: str) -> Column:
    words = F.col(f"{counts}.n_words")
    return (words < LEAST_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MOST_REPEATED * words)


def _ratios(counts: str) -> dict[str, Column]:
    """The RATIOS of texts with words."""
    c = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    return {
        "symbols": c["n_symbols"] / c["word_chars"],
        "repeated": c["n_repeat_words"] / c["n_words"],
        "duplicate_lines": c["n_dup_lines"] / c["n_words"],
        "word_length": c["word_chars"] / c["n_words"],
    }


def _limits(sketches: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """The highest accepted value of each ratio in each group that has enough documents."""

    def limit(ratio: str) -> Column:
        low, median = (F.kll_sketch_get_quantile_double(ratio, F.lit(q)) for q in (0.25, 0.5))
        return (median + SPREADS * F.greatest(2 * (median - low), F.lit(RATIOS[ratio]))).alias(f"{ratio}_{suffix}")

    large = sketches.where(F.col("n") >= LEAST_DOCUMENTS) if keys else sketches.where("n > 0")
    return large.select(*(F.col(k).alias(f"{k}_{suffix}") for k in keys), *map(limit, RATIOS))


def thresholds(counted: DataFrame, counts: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Limits per language and source, per language, and overall.

    `counted` has `lang`, `source` and the struct column `counts`.  Documents that fail the
    fixed rules don't take part.
    """
    ratios = counted.where(~_base_failed(counts)).select(
        "lang", "source", *(r.alias(name) for name, r in _ratios(counts).items())
    )
    keys = ["lang", "source"]
    sketches = written(
        ratios.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)),
        "sketches",
    )
    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS)]
    by_language = sketches.groupBy("lang").agg(*merge)
    return _limits(sketches, keys, "source"), _limits(by_language, ["lang"], "lang"), _limits(sketches.agg(*merge), [], "all")


def with_verdict(counted: DataFrame, counts: str, name: str) -> DataFrame:
    """`counted` with a boolean column `name`: whether the document passes all rules."""
    by_source, by_language, overall = thresholds(counted, counts)
    joined = (
        counted.join(
            by_source,
            counted["lang"].eqNullSafe(by_source["lang_source"]) & counted["source"].eqNullSafe(by_source["source_source"]),
            "left",
        )
        .join(by_language, counted["lang"].eqNullSafe(by_language["lang_lang"]), "left")
    )
    whole = overall.first()
    passes = ~_base_failed(counts)
    for ratio, value in _ratios(counts).items():
        last = F.lit(whole[f"{ratio}_all"] if whole else None).cast("double")
        limit = F.coalesce(by_source[f"{ratio}_source"], by_language[f"{ratio}_lang"], last)
        passes &= F.coalesce(value <= limit, F.lit(True))
    return joined.select(*(counted[c] for c in counted.columns), passes.alias(name))


def judge(docs: DataFrame) -> DataFrame:
    """`doc_id`, the COUNTS, `base_failed` and `kept` for every document.

    A null text has no words and fails.  Null languages and sources are groups of their own;
    repeated rows are judged one by one, and further columns are ignored.
    """
    counted = with_text_counts(docs.select("doc_id", "text", "lang", "source"), "counts").drop("text")
    judged = with_verdict(written(counted, "text-counts"), "counts", "kept")
    return judged.select("doc_id", "counts.*", _base_failed("counts").alias("base_failed"), "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged.

    Only the counts are written, without the texts; rows are told apart by a hash of their
    values, so that null and repeated ids do no harm.
    """
    key = F.xxhash64("doc_id", "text", "lang", "source")
    rows = docs.select("text", "lang", "source", key.alias("_row_key"))
    counted = written(with_text_counts(rows, "_counts").drop("text"), "text-counts")
    name = free_name(docs, "_row_key")
    rejected = with_verdict(counted, "_counts", "_kept").where("not _kept").select(F.col("_row_key").alias(name)).distinct()
    return docs.withColumn(name, key).join(rejected, name, "left_anti").select(docs.columns)


def document_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document of the corpus."""
    return judge(read_table(spark, tables_dir, "documents"))
