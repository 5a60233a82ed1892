import random

from repotide.llm import queries
from repotide.llm.urls import UrlRule, apply_rules, filter_urls, train_url_model
from tests.llm import corpus

PAGES_SCHEMA = "page_id long, url string"
# All URLs here are synthetic test data.
CASES = [
    (None, "", "", None, None),
    ("example.org/es/1", "", "", None, None),
    ("http://example.org", "example.org", "", None, None),
    ("http://example.org?next=/es/", "example.org", "", None, None),
    (
        "HTTP://WWW.Example.ORG/es/1#x",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    (
        "http://example.org/en/19?a=b://c",
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("://org/\n", "org", "/\n", "org/", "allow"),
    ("http://É.example.com/de/", "É.example.com", "/de/", "com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("http://example.com:80/fr/", "example.com:80", "/fr/", None, None),
    ("http://a.org/" + "x/" * 50_000, "a.org", "/" + "x/" * 50_000, "org/", "allow"),
]


def random_url(rng: random.Random, is_spam: bool) -> str:
    host = f"{rng.choice(['news', 'blog', 'shop'])}{rng.randrange(50)}.example"
    tld = "org"
    path = "/".join(corpus.random_prose(rng, 1) for _ in range(rng.randint(1, 3)))
    spam_signal = rng.randrange(3) if is_spam else None
    if spam_signal == 0:
        tld = "invalid"
    elif spam_signal == 1:
        path += f"/{rng.getrandbits(96):x}"
    elif spam_signal == 2:
        path += "?" + "&".join(f"{name}=x" for name in "abcde")
    return f"https://{host}.{tld}/{path}"


def test_longest_matching_rule_takes_precedence(spark):
    pages = corpus.table(
        spark, PAGES_SCHEMA, [(i, case[0]) for i, case in enumerate(CASES)]
    )
    rows = corpus.collect_sorted(apply_rules(pages, queries.URL_RULES), "page_id")
    assert [row[1:] for row in rows] == CASES


def test_model_classifies_held_out_and_edge_case_urls_when_no_rule_matches(spark):
    rng = random.Random(0)
    rows = [
        (random_url(rng, i % 3 == 0), "allow" if i % 3 else "block")
        for i in range(1500)
    ]
    train_df = corpus.table(
        spark, "url string, verdict string", [*rows[:1000], (None, None)]
    )
    model = train_url_model(train_df, max_examples=800, n_trees=5)
    urls = [url for url, _ in rows[1000:]] + [case[0] for case in CASES] * 2
    pages = corpus.with_conflicting_columns(
        corpus.table(spark, PAGES_SCHEMA, list(enumerate(urls)))
    )
    rules = [UrlRule("block", "myexample.org")]
    predictions = corpus.collect_sorted(filter_urls(pages, rules, model), "page_id")
    assert (
        sum(row.verdict == label for row, (_, label) in zip(predictions, rows[1000:]))
        >= 490
    )
    assert all(
        0 <= row.block_score <= 1 and row.verdict in ("allow", "block")
        for row in predictions
    )
    assert [row.verdict for row in predictions if row.rule] == ["block"] * 2
    corpus.assert_preserves_conflicting_columns(predictions)


def test_handles_single_class_or_missing_labels(spark):
    pages = corpus.table(
        spark, PAGES_SCHEMA, [(1, "http://a.org/"), (2, "http://a.net/")]
    )
    for rules, verdict in [([], "allow"), ([UrlRule("block", "org")], "block")]:
        assert [row.verdict for row in filter_urls(pages, rules).collect()] == [
            verdict
        ] * 2
    assert filter_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_model_agrees_with_rules_on_sample_data(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    matched_rows = [row for row in rows if row.rule]
    assert (
        len(rows)
        == len(corpus.read_sample_rows(sample_dir, "pages"))
        > len(matched_rows)
    )
    n_agreements = sum(
        (row.block_score >= 0.5) == (row.verdict == "block") for row in matched_rows
    )
    assert n_agreements >= 0.95 * len(matched_rows)
