"""Tests for validating and parsing raw API responses. The invalid lines are synthetic."""

import json
import random

from repotide import feeds
from repotide.jobs.ingest import ParsedFeeds
from repotide.sources.landed import (
    LINES_SCHEMA,
    validate_lines,
    read_landing_folder,
    scan_feed,
)
from repotide.streaming.landed import LandedLinesStream
from repotide.streaming.replay import replay
from tests.support import at, read_all_files, make_df, collect_rows


def make_response(fields: str = "", fetched_at: str = '"2024-01-01T12:00:00Z"') -> str:
    return f'{{"repo": "a", "fetched_at": {fetched_at}{fields and ", "}{fields}}}'


FORGED_ENVELOPES = [
    make_response() + '],"x":[1',
    make_response() + '],"complete":true} <html>',
    '],"values":[' + make_response(),
    make_response() + ',{"values":true}]}',
]
CASES = {
    "unknown_entity": [("Repos", make_response()), ("releases", None)],
    "malformed": [
        *[("repos", line) for line in (None, "", " ", "null", "7", '"text"', "<html>")],
        *[
            ("repos", make_response() + suffix)
            for suffix in (" x", ",", "]}", "," + make_response(), make_response())
        ],
        *[("repos", line) for line in FORGED_ENVELOPES],
        ("repos", make_response()[:-1]),
        ("repos", f"[{make_response()}]"),
        ("repos", make_response().replace('"', "'")),
        ("repos", make_response('"other": NaN')),
        ("repos", make_response('"fork": "maybe", "other": [1,]')),
    ],
    "api_error": [
        ("repos", '{"error": {"status": 403}}'),
        ("repos", make_response('"error": false')),
        ("repos", make_response('"fork": "maybe", "error": {}')),
    ],
    "bad_type": [
        *[
            ("pulls", make_response(f'"number": {n}'))
            for n in ('"1"', '""', "1.5", "true", "[1]", 2**63)
        ],
        *[
            ("repos", make_response(fetched_at=timestamp))
            for timestamp in (
                "1704110400",
                '"2024-01-01"',
                '"2024-01-01T12:00:00"',
                '""',
                "{}",
            )
        ],
        ("repos", make_response(fetched_at='"2024-02-30T12:00:00Z"')),
        ("repos", '{"fork": 0}'),
        ("issues", make_response('"number": 1, "labels": {"name": "bug"}')),
        ("issues", make_response('"number": 1, "labels": ["bug"]')),
        ("commits", make_response('"sha": "f", "commit": []')),
        (
            "commits",
            make_response('"sha": "f", "commit": {"author": {"date": "last week"}}'),
        ),
        ("traffic", make_response('"views": [null, {"count": "many"}]')),
        (
            "traffic",
            make_response('"views": null, "clones": [{}, {"timestamp": "soon"}]'),
        ),
    ],
    "missing_key": [
        ("repos", "{}"),
        ("repos", make_response().replace("repo", "Repo")),
        ("commits", make_response('"sha": null')),
        ("issues", make_response()),
    ],
    "accepted": [
        ("repos", f" {make_response()}\r"),
        ("repos", make_response().replace("repo", "\\u0072epo")),
        (
            "repos",
            make_response(
                '"error": null, "Fork": "maybe", "unparsed": 1, "number": "n/a"'
            ),
        ),
        (
            "issues",
            make_response(
                '"number": -1, "title": {"any": [1]}, "labels": [null, {"name": 5}]'
            ),
        ),
        ("traffic", make_response('"views": [], "clones": [{}]')),
    ],
}


def test_each_line_gets_first_matching_verdict(spark):
    cases = [
        (*case, verdict)
        for verdict, verdict_cases in CASES.items()
        for case in verdict_cases
    ]
    lines = make_df(
        spark,
        LINES_SCHEMA,
        *[(i, entity, line) for i, (entity, line, _) in enumerate(cases)],
    )
    verdicts = collect_rows(validate_lines(lines), "line_id", "verdict")
    assert [(*cases[line_id][:2], verdict) for line_id, verdict in verdicts] == cases


def test_stream_flags_forged_envelopes_as_malformed(spark, tmp_path):
    lines = make_df(
        spark,
        LINES_SCHEMA,
        *[(i, "repos", line) for i, line in enumerate(FORGED_ENVELOPES)],
    )
    counts = replay(LandedLinesStream(spark, str(tmp_path)), [lines])
    assert collect_rows(counts, "verdict", "n_lines") == [
        ("malformed", len(FORGED_ENVELOPES))
    ]


def test_malformed_detection_matches_strict_json_parser(spark):
    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    rng = random.Random(1)
    fragments = [
        *"[]{},: 1",
        "]}",
        ",{}",
        "null",
        '],"x":[',
        '"complete":true',
        '"values":[',
    ]
    fragments += [
        '"unparsed":null',
        make_response(),
        make_response()[:-1],
        ',"fork":"maybe"',
        ',"x":[',
    ]
    texts = [
        rng.choice(["", make_response(), make_response()[:-1]])
        + "".join(rng.choices(fragments, k=rng.randrange(5)))
        for _ in range(20_000)
    ]
    lines = make_df(
        spark, LINES_SCHEMA, *[(i, "repos", text) for i, text in enumerate(texts)]
    )
    verdicts = collect_rows(validate_lines(lines, [feeds.REPOS]), "line_id", "verdict")
    malformed = {texts[i] for i, verdict in verdicts if verdict == "malformed"}
    assert malformed == {text for text in texts if not is_json_object(text)}


def test_parses_iso_8601_basic_format_and_decimal_comma(spark):
    timestamps = ["20240101T120000Z", "20240101T1730+0530", "2024-01-01T12:00:00,5Z"]
    lines = [
        (i, "repos", make_response(fetched_at=f'"{text}"'))
        for i, text in enumerate(timestamps)
    ]
    records = scan_feed(make_df(spark, LINES_SCHEMA, *lines), feeds.REPOS)
    assert collect_rows(records, "fetched_at") == [
        (at(1),),
        (at(1),),
        (at(1, 12 + 0.5 / 3600),),
    ]


def test_timestamp_offsets_are_normalized_to_utc(spark):
    times = [
        "12:00:00Z",
        "12:00:00.000Z",
        "12:00Z",
        "17:30:00+05:30",
        "04:00-08",
        "14:00+0200",
    ]
    lines = [
        (i, "repos", make_response(fetched_at=f'"2024-01-01T{s}"'))
        for i, s in enumerate(times)
    ]
    records = scan_feed(make_df(spark, LINES_SCHEMA, *lines), feeds.REPOS)
    assert collect_rows(records, "fetched_at") == [(at(1),)] * len(times)


def test_preserves_nested_fields_and_nulls(spark):
    views = '"views": [null, {"timestamp": "2024-01-01T00:00:00Z", "count": 2}], "referrers": []'
    records = scan_feed(
        make_df(spark, LINES_SCHEMA, (1, "traffic", make_response(views))),
        feeds.TRAFFIC,
    )
    entry = {"timestamp": at(1, 0), "count": 2, "uniques": None}
    assert collect_rows(records) == [("a", at(1), [None, entry], None, [], 1)]
    assert records.drop("line_id").dtypes == make_df(spark, feeds.TRAFFIC).dtypes


def test_ingest_is_idempotent_and_keeps_last_duplicate(spark, tmp_path):
    (tmp_path / "landing/repos").mkdir(parents=True)
    lines = [
        make_response('"stargazers_count": 9'),
        "{cut",
        make_response('"stargazers_count": 2'),
    ]
    (tmp_path / "landing/repos/page-1.jsonl").write_text("\n".join(lines))
    raw_lines = read_landing_folder(spark, str(tmp_path / "landing"))
    parsed = ParsedFeeds(spark, str(tmp_path / "parsed"))

    parsed.ingest(raw_lines, "monday")
    before = read_all_files(tmp_path)
    parsed.ingest(raw_lines, "monday")
    assert read_all_files(tmp_path) == before
    assert collect_rows(parsed.quarantine.read(), "line", "verdict") == [
        ("{cut", "malformed")
    ]
    assert collect_rows(parsed.polls()[feeds.REPOS], "stargazers_count") == [(2,)]
