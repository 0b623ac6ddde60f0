"""Tests for URL rules and host reputation. All URLs and pages are synthetic."""

import random
import re
import shutil
from html import escape
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from brackish.llm import jobs, page_outcomes, urls
from tests.brute_force import group_by_key
from tests.helpers import assert_rows, final_plan, make_df, collect_rows
from tests.llm.helpers import read_table_rows, with_conflicting_columns


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        ("http://A.Com/X?y/z", "a.com", "/X", "com/", "allow"),
        (
            "http://example.com/en/1#f",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://É.net/fr/http://b.com/",
            "É.net",
            "/fr/http://b.com/",
            "net/fr/",
            "block",
        ),
        (f"://{long_host}/es/\n", long_host, "/es/\n", "net/es/", "block"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("http://a.com?/en/", "a.com", "", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("a.com/x", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = make_df(
        spark, "url string, bad boolean", [(case[0], None) for case in cases]
    )
    tied_rules = [*jobs.URL_RULES, ("allow", "net", "/fr/")]
    classified = urls.classify_urls(
        with_conflicting_columns(pages), urls.create_rule_table(spark, tied_rules)
    )
    columns = ["url", "host", "path", "rule", "verdict", "rules"]
    assert_rows(classified.select(*columns), [(*case, "mine") for case in cases])


def test_host_verdict_depends_on_own_pages_and_related_hosts(spark):
    # host -> (bad page count, good page count, expected verdict)
    hosts = {
        **{f"www.site{n}.org": (1, 39, "allow") for n in range(8)},
        **{f"h{n}.farm.co.uk": (29, 1, "block") for n in range(4)},
        "me@new.farm.co.uk:8080": (0, 0, "block"),
        "shop.fine.co.uk": (0, 60, "allow"),
        "new.fine.co.uk": (0, 0, "allow"),
        "once.site0.org": (1, 0, "allow"),
        "hacked.site1.org": (200, 5, "block"),
        "10.0.0.1": (80, 0, "block"),
        "10.9.0.1": (0, 20, "allow"),
    }
    rows = [
        (f"http://{host}/", outcome)
        for host, (bad_count, good_count, _) in hosts.items()
        for outcome in [True] * bad_count + [False] * good_count + [None]
    ]
    pages = make_df(
        spark, "url string, bad boolean", [*rows, ("http://h0.farm.co.uk/ok", None)]
    )
    classified = urls.classify_urls(
        pages, urls.create_rule_table(spark, [("allow", "farm.co.uk", "/ok")])
    )
    expected = [(host, verdict) for host, (_, _, verdict) in hosts.items()]
    actual = classified.select("host", "verdict").distinct()
    assert_rows(actual, [*expected, ("h0.farm.co.uk", "allow")])


def test_shrinkage_applies_at_every_level_for_single_host(spark):
    outcomes = make_df(
        spark, "host string, bad boolean", [("a.b.c", bad) for bad in (True, True)]
    )
    rate = 3 / 4
    for _ in ("suffix", "domain", "host"):
        rate = (2 + 10 * rate) / 12
    bound = rate - 2 * (rate * (1 - rate) / 13) ** 0.5
    assert_rows(urls.host_reputation(outcomes), [("a.b.c", rate, bound)])


def test_estimate_prior_strength_recovers_true_value(spark):
    rng = np.random.default_rng(6)
    page_counts = rng.integers(0, 60, 4000)
    bad_counts = rng.binomial(page_counts, rng.beta(4, 16, 4000))
    counts = make_df(spark, "n bigint, k bigint", zip(page_counts, bad_counts))
    parent = {
        "parent_n": lit(int(page_counts.sum())),
        "parent_k": lit(int(bad_counts.sum())),
    }
    assert urls.estimate_prior_strength(counts.withColumns(parent)) == pytest.approx(
        20, rel=0.15
    )


def reference_lower_bounds(outcomes):
    """Compute each host's lower bound by hierarchical shrinkage. Assumes three-label hostnames."""

    def get_totals(name):
        flags = [
            bad
            for host, bad in outcomes
            if bad is not None and f".{host}".endswith(name)
        ]
        return len(flags), sum(flags)

    rates = {"": (get_totals("")[1] + 1) / (get_totals("")[0] + 2)}
    for depth in (1, 2, 3):
        names = {"." + ".".join(host.split(".")[-depth:]) for host, _ in outcomes}
        parents = {name: re.sub(r"^\.[^.]+", "", name) for name in names}
        excess = scale = 0
        for (n, k), (parent_n, parent_k) in (
            (get_totals(name), get_totals(parents[name])) for name in names
        ):
            sampling_variance = n and parent_k / parent_n * (
                1 - parent_k / parent_n
            ) * (1 - n / parent_n)
            excess += n and (k - n * parent_k / parent_n) ** 2 / n - sampling_variance
            scale += sampling_variance * (n - 1)
        prior = max(1 / max(excess / scale, 1 / 201) - 1, 2)
        weights = {name: get_totals(name)[0] + prior for name in names}
        rates = {
            n: (get_totals(n)[1] + prior * rates[parents[n]]) / weights[n]
            for n in names
        }
    stddevs = {
        n: (rate * (1 - rate) / (weights[n] + 1)) ** 0.5 for n, rate in rates.items()
    }
    return {
        name[1:]: max(rate - 2 * stddevs[name], 0.0) for name, rate in rates.items()
    }


def test_verdicts_match_reference_rules_and_shrinkage(spark):
    rng, rows = random.Random(7), []
    for domain in map(
        ".".join, product(["example", "a", "b", "c"], ["com", "net", "org"])
    ):
        rate = rng.choice([0.02, 0.4, 0.9])
        for host in (f"{label}.{domain}" for label in ("www", "m", "shop")):
            outcomes = [
                None,
                *(rng.random() < rate for _ in range(rng.choice([0, 3, 40]))),
            ]
            rows += [
                (host, rng.choice(["", "/en/1", "/es/", "/fr"]), bad)
                for bad in outcomes
            ]

    bounds = reference_lower_bounds([(host, bad) for host, _, bad in rows])
    expected = []
    for host, path, _ in rows:
        matching_rules = [
            (host_suffix + path_prefix, verdict)
            for verdict, host_suffix, path_prefix in jobs.URL_RULES
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        fallback = None, "block" if bounds[host] > 0.3 else "allow"
        decision = max(matching_rules, key=lambda rule: len(rule[0]), default=fallback)
        expected.append((host, path, *decision, bounds[host]))
    pages = make_df(
        spark, "url string, bad boolean", [(f"x://{h}{p}", bad) for h, p, bad in rows]
    )
    classified = urls.classify_urls(
        pages, urls.create_rule_table(spark, jobs.URL_RULES)
    )
    assert_rows(classified.select("host", "path", "rule", "verdict", "bound"), expected)


def test_extracts_only_visible_text_from_html(spark):
    cases = {
        "<p>Él <b>said</b>: A &amp; B</p>\n<script>a='</p>'</script>C": "Él said: A & B\nC",
        "A<!-- <p>hidden -->B": "AB",
        "1 < 2<STYLE>" + "x " * 50_000: "1 < 2",
        "<br>": "",
        None: "",
    }
    pages = make_df(spark, "html string", zip(cases))
    assert collect_rows(pages.select(page_outcomes.extract_visible_text("html"))) == [
        *zip(cases.values())
    ]


def test_job_blocks_spam_host_and_allows_unknown_script_host(
    spark, sample_data, tmp_path
):
    for table in ("documents", "labels"):
        shutil.copyfile(f"{sample_data}/{table}.parquet", tmp_path / f"{table}.parquet")
    documents, labels = (
        jobs.read(spark, sample_data, name) for name in ("documents", "labels")
    )
    held_out = (
        documents.join(labels, "doc_id")
        .where(jobs.held_out())
        .select("quality", "text")
    )
    texts = group_by_key(collect_rows(held_out), 1)
    chinese_texts = [
        "今天的天气很好，我们一起去海边测量水温。",
        "研究人员记录了每个站点的盐度和溶解氧。",
    ] * 20
    host_texts = {
        "spam.co.il": texts[0,],
        "news.co.il": texts[1,],
        "zhongwen.org": chinese_texts,
    }
    pages = [
        (f"http://www.{h}/", f"<p>{escape(t)}</p>")
        for h, docs in host_texts.items()
        for t in docs
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    table = make_df(spark, "page_id bigint, url string, html string", rows)
    table.write.parquet(str(tmp_path / "pages.parquet"))

    classified = jobs.url_verdicts(spark, str(tmp_path), long_suffixes=["co.il"])
    expected = zip((f"www.{host}" for host in host_texts), ["block", "allow", "allow"])
    assert_rows(classified.select("host", "verdict").distinct(), expected)


def test_all_sample_pages_are_classified_without_shuffling_html(spark, sample_data):
    classified = jobs.url_verdicts(spark, sample_data)
    assert classified.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert_rows(
        classified.select("page_id"), read_table_rows(sample_data, "pages", "page_id")
    )
    assert "html" not in final_plan(classified)
