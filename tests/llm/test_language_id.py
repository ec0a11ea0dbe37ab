"""Languages of made-up pages whose text, declaration and host agree or disagree."""

from __future__ import annotations

import random

import pytest

from tankline.llm import language_id as li

WORDS = {"en": "the and that with from there which would".split(), "de": "der und nicht mit von sich auch wird".split(),
         "fr": "les des est dans pour que une avec".split()}


@pytest.fixture
def labelled(spark):
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(WORDS[lang], k=60)), lang) for lang in WORDS for _ in range(20)]
    return spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string")


def page(rng, lang, declared, words=40):
    text = " ".join(rng.choices(WORDS[lang], k=words)) if words else ""
    attribute = f' lang="{declared}-XX"' if declared else ""
    return f"<!doctype html><HTML{attribute}><script>the and that</script><p>{text}</p><!-- open"


def test_evidence_is_combined(spark, labelled):
    rng = random.Random(4)
    rows, truth = [], {}
    for i in range(150):  # held-out accuracy on pages of single-language hosts
        lang = truth[i] = "en de fr".split()[i % 3]
        rows.append((i, f"https://www.{lang}{i % 4}.example.{lang}/p?q", page(rng, lang, rng.choice([lang, "", "en"]))))
    rows += [
        (200, "http://www.de1.example.de", page(rng, "en", "", 0)),  # only the host speaks
        (201, None, page(rng, "fr", None)), (202, "not an address", None), (203, "//x", page(rng, "de", "zz")),
    ]
    pages = spark.createDataFrame(rows + rows[:2], "page_id long, url string, html string").selectExpr("*", "'x' as host", "1 as first")
    found = li.page_languages(pages, labelled).collect()
    assert len(found) == len(rows) + 2
    got = {r.page_id: r for r in found}
    assert all(got[i].language == lang for i, lang in truth.items())
    assert (got[200].language, got[200].text_language) == ("de", None)
    assert (got[201].language, got[203].language, got[203].declared) == ("fr", "de", "zz")
    assert all(0 < r.probability <= 1 for r in found)


def test_text_after_a_bare_angle_bracket_counts():
    html = b"<!DOCTYPE html><?x y?><P class='q'>a < b, <3 und</P > nicht<br/> <!-- no > --> mit <a href"
    assert li.page_text(html).split() == b"a < b, <3 und nicht mit".split()


def test_empty_tables(spark, labelled):
    pages = spark.createDataFrame([(1, "http://a.b", "x")], "page_id long, url string, html string")
    assert li.page_languages(pages.where("false"), labelled).count() == 0
    (row,) = li.page_languages(pages, labelled.where("false")).collect()
    assert row.language is None
