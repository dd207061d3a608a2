"""All URLs in these tests are synthetic."""

import math
import statistics
import zlib
from collections import Counter, defaultdict

import pytest

from dealertally.llm.queries import URL_RULES
from dealertally.llm.url_filter import Rule, apply_rules, filter_urls
from tests.llm.rows import (
    TextGenerator,
    sort_rows,
    table,
    collect_tuples,
    with_colliding_columns,
)

RULES = [Rule("allow", "good.example"), Rule("block", "bad.example")]


def pages(spark, urls):
    return with_colliding_columns(table(spark, "url string", [(url,) for url in urls]))


class MarkovModel:
    """Reference model with Witten-Bell smoothing over contexts of up to four bytes seen at least twice."""

    def __init__(self, urls):
        self._followers = defaultdict(Counter)
        for url in urls:
            for context, symbol in self._steps(url):
                for start in range(5):
                    self._followers[context[start:]][symbol] += 1

    @staticmethod
    def _steps(url):
        padded = ("start",) * 4 + tuple(url.encode()) + ("end",)
        return [(padded[i : i + 4], padded[i + 4]) for i in range(len(padded) - 4)]

    def mean_log_likelihood(self, url):
        total = 0
        for context, symbol in self._steps(url):
            probability = 1 / 257
            for counts in (
                self._followers[context[start:]] for start in range(4, -1, -1)
            ):
                if counts.total() >= 2:
                    probability = (counts[symbol] + len(counts) * probability) / (
                        counts.total() + len(counts)
                    )
            total += math.log(probability)
        return total / len(self._steps(url))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://example.net/es/", "example.com", "", None, None),
        ("://É.example.net/fr/\n#/es/", "É.example.net", "/fr/\n", "net/fr/", "block"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = apply_rules(pages(spark, [case[0] for case in cases]), URL_RULES)
    assert collect_tuples(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    tied_df = apply_rules(
        pages(spark, ["x://a.b/c/"]), [Rule("allow", "a.b"), Rule("block", "b", "/c/")]
    )
    assert collect_tuples(tied_df, "verdict") == [("block",)]


def test_scores_match_reference_markov_models_and_generalise_to_unmatched_urls(spark):
    generators = {
        "good": TextGenerator(1),
        "bad": TextGenerator(2, "xx 777 win -free qz 99"),
    }

    def generate_urls(label, host, count):
        return [
            f"https://{host}/{generators[label].text(5).replace(' ', '/')}"
            for _ in range(count)
        ]

    matched = {
        label: generate_urls(label, f"{label}.example", 120) for label in generators
    }
    unmatched = {
        label: generate_urls(label, "other.example", 30) for label in generators
    }
    edge_cases = [
        None,
        "",
        "no scheme",
        "https://ü.example/😀",
        "https://other.example/" + "ka" * 10_000,
    ]
    all_urls = [
        *matched["good"],
        *matched["bad"],
        *unmatched["good"],
        *unmatched["bad"],
        *edge_cases,
        *matched["bad"][:1] * 200,
    ]
    rows = collect_tuples(
        filter_urls(pages(spark, all_urls), RULES),
        "url",
        "verdict",
        "score",
        "allow_probability",
    )
    verdicts = {url: verdict for url, verdict, *_ in rows}

    allow_model, block_model = (
        MarkovModel({url for url in urls if zlib.crc32(url.encode()) % 5})
        for urls in matched.values()
    )
    assert len(rows) == len(all_urls)
    for url, verdict, score, probability in set(rows):
        if url:
            assert score == pytest.approx(
                allow_model.mean_log_likelihood(url)
                - block_model.mean_log_likelihood(url),
                abs=1e-8,
            )
            assert 0 <= probability <= 1
        else:
            assert (verdict, score, probability) == ("block", None, None)
    assert {verdicts[url] for url in matched["good"] + unmatched["good"]} == {"allow"}
    assert {verdicts[url] for url in matched["bad"] + unmatched["bad"]} == {"block"}


def test_probabilities_match_posterior_of_two_gaussians_fitted_to_held_out_scores(
    spark,
):
    generator = TextGenerator(3)
    rules = [Rule("allow", "example", "/a"), Rule("block", "example", "/b")]
    urls = {
        f"http://example/{prefix}{generator.word() * generator.dice.randint(1, 9)}"
        for prefix in "aabc" * 40
    }
    rows = filter_urls(pages(spark, urls), rules).collect()
    held_out = [
        row for row in rows if row.rule and zlib.crc32(row.url.encode()) % 5 == 0
    ]
    groups = [
        [row.score for row in held_out if row.verdict == verdict]
        for verdict in ("allow", "block")
    ]
    pooled_std = statistics.pstdev(
        score - statistics.mean(group) for group in groups for score in group
    )
    for row in rows:
        weighted_densities = (
            statistics.NormalDist(statistics.mean(group), pooled_std).pdf(row.score)
            * len(group)
            for group in groups
        )
        allow, block = weighted_densities
        assert row.allow_probability == pytest.approx(allow / (allow + block), abs=1e-5)
        assert row.rule or (row.verdict == "allow") == (allow >= block)


def test_unmatched_url_is_allowed_when_only_block_rules_match(spark):
    result_df = filter_urls(
        pages(spark, ["http://bad.example/a", "http://bad.example.org/a"]), RULES
    )
    assert collect_tuples(result_df, "verdict", "allow_probability") == [
        ("allow", 0.5),
        ("block", 0.5),
    ]


def test_empty_input_and_rules_return_no_rows(spark):
    assert filter_urls(pages(spark, []), []).isEmpty()
