"""Test each language identification signal in isolation and in combination. Hosts and languages are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, regexp_replace

from oddslake.llm.corpus import read_table
from oddslake.llm.language_id import fit, identify_languages
from oddslake.llm.queries import page_languages
from tests.llm.made_up import pages, random_text, table
from tests.support.results import assert_same_rows, rows, sample_folder

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung ber keit öl",
    "cc": "eau oi ré tion qué",
}


def html(text_lang=None, declared=None, words=40):
    attributes = f' class="x" LANG="{declared}"' if declared else ""
    hidden_text = random_text(1, 300, SYLLABLES["cc"])
    body = (
        random_text(words, words, SYLLABLES[text_lang]) if text_lang else "12 &amp; 34"
    )
    return f"<html{attributes}><script>{hidden_text}</script><!-- {hidden_text} --><nav>{hidden_text}</nav><p>{body}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (lang, random_text(0, 3000, syllables)) for lang, syllables in SYLLABLES.items()
    ]
    training_rows += [(None, "x"), ("", "x"), ("AA", None)]
    return fit(
        table(spark, training_rows, (("lang", pa.string()), ("text", pa.string())))
    )


def test_falls_back_through_text_markup_host_domain_and_suffix_signals(spark, model):
    sites = [("big.example.com", "aa", 60), ("cc.example.com", "cc", 20)]
    sites += [("one.example.bb", "bb", 20), ("www.other.com", "bb", 20)]
    crawl = [
        (0, f"https://{host}/{n}", html(lang, lang))
        for host, lang, count in sites
        for n in range(count)
    ]
    cases = [
        ("https://big.example.com/", html("bb", "aa"), "bb"),
        ("https://big.example.com/", html("bb", words=100_000), "bb"),
        ("https://unseen.test/", html(declared="cc-XX"), "cc"),
        ("HTTP://user@CC.example.com.:80/?a.bb", html(), "cc"),
        ("https://new.other.com/", html(), "bb"),
        ("unseen.bb/page", None, "bb"),
        (None, None, "aa"),
        ("", "<p" * 100_000, None),
    ]
    page_rows = (
        crawl
        + [(n, url, page) for n, (url, page, _) in enumerate(cases, 1)]
        + [(None, None, "")]
    )
    actual = rows(identify_languages(pages(spark, page_rows), model))
    results_by_id = {page_id: rest for page_id, *rest in actual}
    assert len(actual) == len(page_rows) and all(1 / 3 <= row[2] <= 1 for row in actual)
    assert [results_by_id[n][0] for n in range(1, len(cases))] == [
        lang for *_, lang in cases[:-1]
    ]
    signals = [results_by_id[n][2:] for n in (1, 4, None)]
    assert signals == [
        ["bb", "aa", "big.example.com"],
        [None, None, "cc.example.com"],
        [None] * 3,
    ]


def test_excludes_page_from_its_own_prior_and_breaks_ties_alphabetically(spark, model):
    actual_df = identify_languages(
        pages(spark, [(1, "https://a.test/", html())]), model
    )
    assert_same_rows(actual_df, [(1, "aa", 1 / 3, None, None, "a.test")])


def test_custom_and_unclosed_elements_do_not_hide_text(spark, model):
    prefixes = [
        "<nav-bar>x</nav-bar>",
        "<footer-links>",
        "<nav><a>x</a>",
        "<style-guide>",
        "<nav>" * 50_000,
    ]
    page_rows = [
        (n, None, f"{prefix}<p>{random_text(1, 40, SYLLABLES['bb'])}</p>")
        for n, prefix in enumerate(prefixes)
    ]
    assert rows(identify_languages(pages(spark, page_rows), model), "text_lang") == [
        ("bb",)
    ] * len(prefixes)


def test_confidence_matches_reference_bayesian_posterior(spark, model):
    hosts = [
        "a.one.com",
        "a.one.com",
        "b.one.com",
        "two.com",
        "x.three.org",
        "a.one.com",
        "x.three.org",
    ]
    crawl = [
        (hosts[n % 7], ("ka", "oi", "ung", "", "e")[n % 5], (None, "aa", "bb")[n % 3])
        for n in range(23)
    ]
    texts_df = spark.createDataFrame([(text,) for _, text, _ in crawl], "text string")
    likelihoods = np.exp(
        [
            log_likelihoods
            for (log_likelihoods,) in rows(
                texts_df.select(model.log_likelihoods(spark, col("text")))
            )
        ]
    )
    votes = np.array(
        [
            likelihood / likelihood.sum() * bool(text)
            for likelihood, (_, text, _) in zip(likelihoods, crawl)
        ]
    )
    confusion_matrix = np.array(
        [
            votes[[declared == lang for *_, declared in crawl]].sum(axis=0)
            for lang in SYLLABLES
        ]
    )
    confusion_matrix += 5 * (0.8 * np.eye(3) + 0.2 / 3)
    expected = []
    for n, (host, _, declared) in enumerate(crawl):
        prior, labels = np.full(3, 1 / 3), host.split(".")
        for suffix in ("", labels[-1], ".".join(labels[-2:]), host):
            other_votes = votes[
                [
                    other_host.endswith(suffix) and m != n
                    for m, (other_host, *_) in enumerate(crawl)
                ]
            ].sum(axis=0)
            prior = (other_votes + 5 * prior) / (other_votes.sum() + 5)
        declared_likelihood = (
            (confusion_matrix / confusion_matrix.sum(axis=0))[
                list(SYLLABLES).index(declared)
            ]
            if declared
            else 1
        )
        joint = prior * declared_likelihood * likelihoods[n]
        expected.append(
            (n, list(SYLLABLES)[joint.argmax()], float(joint.max() / joint.sum()))
        )
    page_rows = [
        (n, f"//{host}/", f"<html lang='{declared or ''}'>{text}")
        for n, (host, text, declared) in enumerate(crawl)
    ]
    assert_same_rows(
        identify_languages(pages(spark, page_rows), model).select(
            "page_id", "lang", "confidence"
        ),
        expected,
    )


def test_empty_tables(spark, model):
    assert rows(identify_languages(pages(spark, []), model)) == []
    untrained_model = fit(table(spark, []).withColumn("lang", lit("aa")))
    assert rows(
        identify_languages(pages(spark, [(1, None, html("aa"))]), untrained_model),
        "lang",
    ) == [("und",)]


def test_identifies_sample_pages_with_and_without_lang_attribute(spark):
    folder = sample_folder("sf0.01")
    declared_results = rows(
        page_languages(spark, folder), "page_id", "lang", "declared_lang"
    )
    undeclared_df = read_table(spark, folder, "pages").withColumn(
        "html", regexp_replace("html", ' lang="[a-z]+"', "")
    )
    model = fit(read_table(spark, sample_folder("sf0.001"), "documents"))
    undeclared_results = dict(
        rows(identify_languages(undeclared_df, model), "page_id", "lang")
    )
    assert sum(
        lang == true_lang == undeclared_results[page_id]
        for page_id, lang, true_lang in declared_results
    ) > 0.98 * len(declared_results)
