"""The language of web pages, from their text, declared language and address.

Labelled documents give each language a distribution of byte triples, and so a page's text a
likelihood under each.  From these alone every page gets a first estimate.  Summed up by
grouped aggregation, the estimates tell how reliable each declared language is, and how
languages are spread over address suffixes, domains and hosts.  A host's prior is smoothed
towards its domain's, that towards its suffix's, and that towards the whole crawl's; a page's
own estimate is taken out first.  Bayes' rule then combines text, declaration and prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.tables import read_table, text_bytes, written

#: Buckets of byte triples.
TRIPLES = 1 << 14
#: Weight of a triple; neighbouring triples share bytes, so each counts for less than one.
TRIPLE_WEIGHT = 0.2
#: Pages' worth of belief in the larger group when a smaller one is smoothed towards it.
SMOOTHING = 5.0
LEVELS = ("suffix", "domain", "host")

MARKUP = re.compile(rb"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*(?:>|\Z)")
DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})\b"
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def triples(text: bytes) -> np.ndarray:
    """Buckets of all byte triples of the lower-cased letters of a text."""
    b = np.frombuffer(b" ".join([b"", *text.translate(LETTERS).split(), b""]), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, dtype=np.int64)
    return ((b[:-2] * 65599 + b[1:-1] * 257 + b[2:]) * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def page_text(html: bytes) -> bytes:
    text = MARKUP.sub(b" ", html)
    return unescape(text.decode("utf-8", "replace")).encode("utf-8", "replace") if b"&" in text else text


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of `lang` in order, and the log probability of each triple in each.

    Rows without text or language teach nothing.  What reaches the driver has a fixed size
    per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text"))):
                own = counts.setdefault(lang, np.zeros(TRIPLES, dtype=np.int64))
                own += np.bincount(triples(text), minlength=TRIPLES)
        for lang, own in counts.items():
            found = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(own[found])],
                names=["lang", "triple", "n"],
            )

    rows = labelled.select("lang", "text").dropna().mapInArrow(run, "lang string, triple long, n long")
    table = rows.groupBy("lang", "triple").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((TRIPLES, len(languages)), 0.5)
    order = {lang: i for i, lang in enumerate(languages)}
    counts[table.column("triple").to_numpy(), [order[x] for x in table.column("lang").to_pylist()]] += table.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(axis=0))


def _text_evidence(pages: DataFrame, tables: np.ndarray) -> DataFrame:
    """Adds `text_score`, a log likelihood per language whose best is zero."""
    shared = pages.sparkSession.sparkContext.broadcast(tables.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for html in text_bytes(batch.column("html")):
                total = shared.value[triples(page_text(html))].sum(axis=0, dtype=np.float64) * TRIPLE_WEIGHT
                scores.append((total - total.max()).tolist())
            kept = [c for c in batch.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(scores, pa.list_(pa.float64()))], names=[*kept, "text_score"]
            )

    return pages.mapInArrow(run, "page_id long, host string, domain string, suffix string, declared string, text_score array<double>")


def _normalised(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    return F.transform(values, lambda x: x / total)


def _sums(pages: DataFrame, key: str, size: int) -> DataFrame:
    """The summed first estimates of each group."""
    sums = F.array(*(F.sum(F.col("first")[i]) for i in range(size)))
    return pages.where(F.col(key).isNotNull()).groupBy(key).agg(sums.alias(f"{key}_sums"))


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """`page_id`, `language`, its `probability`, the `declared` language and `text_language`.

    `labelled` has `text` and `lang`.  A page without text is judged by its declaration and
    address; one without an address by the whole crawl's languages.  Repeated pages are judged
    one by one, equal probabilities go to the first language in order, and further columns are
    ignored.  Without labelled texts every language is null.
    """
    languages, tables = learn_languages(labelled)
    host = F.nullif(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)), F.lit(""))
    known = pages.select(
        F.col("page_id").cast("long").alias("page_id"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"),
        declared.alias("declared"), F.coalesce("html", F.lit("")).alias("html"),
    )
    if not languages:
        null = F.lit(None).cast("string")
        return known.select("page_id", null.alias("language"), F.lit(None).cast("double").alias("probability"), "declared", null.alias("text_language"))
    size = len(languages)
    names = F.array(*map(F.lit, languages))
    rows = written(_text_evidence(known, tables), "text-evidence")
    rows = rows.withColumn("first", _normalised(F.transform("text_score", F.exp)))
    crawl = rows.agg(*(F.coalesce(F.sum(F.col("first")[i]), F.lit(0.0)) for i in range(size))).first()
    total = sum(crawl) + size
    share = [(x + 1) / total for x in crawl]
    prior = F.array(*map(F.lit, share))
    joined = rows
    for level in LEVELS:
        joined = joined.join(_sums(rows, level, size), level, "left")
        others = F.coalesce(F.zip_with(f"{level}_sums", "first", lambda s, x: F.greatest(s - x, F.lit(0.0))), F.array(*[F.lit(0.0)] * size))
        joined = joined.withColumn(f"{level}_prior", _normalised(F.zip_with(others, prior, lambda s, p: s + SMOOTHING * p)))
        prior = F.col(f"{level}_prior")
    joined = joined.join(_sums(rows, "declared", size), "declared", "left")
    # How often pages in each language declare this one; a declaration that is missing says nothing.
    others = F.zip_with("declared_sums", "first", lambda s, x: F.greatest(s - x, F.lit(0.0)))
    reliability = F.transform(others, lambda s, i: (s + 0.5) / (F.element_at(F.array(*map(F.lit, crawl)), i + 1) + 0.5 * (size + 1)))
    evidence = F.zip_with(prior, F.coalesce(reliability, F.array(*[F.lit(1.0)] * size)), lambda p, r: F.log(p) + F.log(r))
    joined = joined.withColumn("score", F.zip_with(evidence, "text_score", lambda e, t: e + t))
    joined = joined.withColumn("posterior", _normalised(F.transform("score", lambda s: F.exp(s - F.array_max("score")))))

    def best(values: str) -> Column:
        return F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))

    without_text = F.array_min("text_score") == 0
    return joined.select(
        "page_id", best("posterior").alias("language"), F.array_max("posterior").alias("probability"), "declared",
        F.when(~without_text, best("text_score")).alias("text_language"),
    )


def page_languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with the labelled documents as teachers."""
    return page_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))
