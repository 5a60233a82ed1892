"""DuckDB SQL equivalents of the ``landing`` queries. Assumes a UTC session."""

from repotide.plans.refresh_sql import MERGED_CTES, INVENTORY, TRACKED_CTE

# Validate each node in a line's JSON tree against the expected type for its path.
VALIDATION_CTES = r"""
expected(entities, path, kind) AS (VALUES
    ('.*', 'fetched_at', 'time'),
    ('repos', 'fork', 'BOOLEAN'),
    ('repos', 'stargazers_count|open_issues_count', 'integer'),
    ('issues|pulls', 'number', 'integer'),
    ('issues', 'labels', 'ARRAY'),
    ('issues', 'labels\[\d+\]', 'OBJECT'),
    ('commits', 'commit(\.(author|committer))?', 'OBJECT'),
    ('commits', 'commit\.(author|committer)\.date', 'time'),
    ('traffic', 'views|clones|referrers', 'ARRAY'),
    ('traffic', '(views|clones|referrers)\[\d+\]', 'OBJECT'),
    ('traffic', '(views|clones|referrers)\[\d+\]\.(count|uniques)', 'integer'),
    ('traffic', '(views|clones)\[\d+\]\.timestamp', 'time')
),
answers AS MATERIALIZED (
    SELECT line_id, entity, if(json_valid(line), line, 'null')::JSON AS j FROM landed_lines
),
mistyped AS (
    SELECT line_id
    FROM answers, json_tree(j) AS node
    JOIN expected ON regexp_full_match(entity, entities)
        AND regexp_full_match(node.fullkey[3:], expected.path)
    WHERE node.type != 'NULL' AND NOT CASE kind
        WHEN 'integer' THEN node.type LIKE '%BIGINT' AND try_cast(node.value AS BIGINT) NOT NULL
        WHEN 'time' THEN regexp_matches(node.value ->> '$', 'T.*(Z|[+-][\d:]+)$')
            AND try_cast(node.value ->> '$' AS TIMESTAMPTZ) NOT NULL
        ELSE node.type = kind
    END
),
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN entity NOT IN ('repos', 'issues', 'commits', 'pulls', 'traffic') THEN 'unknown_entity'
        WHEN json_type(j) != 'OBJECT' THEN 'malformed'
        WHEN (j ->> 'error') IS NOT NULL THEN 'api_error'
        WHEN line_id IN (FROM mistyped) THEN 'bad_type'
        WHEN (j ->> 'repo') IS NULL OR (j ->> 'fetched_at') IS NULL
            OR (entity = 'commits' AND (j ->> 'sha') IS NULL)
            OR (entity IN ('issues', 'pulls') AND (j ->> 'number') IS NULL) THEN 'missing_key'
        ELSE 'accepted'
    END AS verdict
    FROM answers
),
accepted AS MATERIALIZED (
    SELECT line_id, entity, j, j ->> 'repo' AS repo, (j ->> 'fetched_at')::TIMESTAMPTZ AS fetched_at
    FROM judged WHERE verdict = 'accepted'
)
"""

_DAILY_TRAFFIC_SCHEMA = (
    """'[{"timestamp": "TIMESTAMPTZ", "count": "BIGINT", "uniques": "BIGINT"}]'"""
)
_REFERRERS_SCHEMA = (
    """'[{"referrer": "VARCHAR", "count": "BIGINT", "uniques": "BIGINT"}]'"""
)
_LABELS_SCHEMA = """'[{"name": "VARCHAR"}]'"""
_COMMIT_SCHEMA = """'{"committer": {"date": "TIMESTAMPTZ"}}'"""

_WITH_RECORDS = f"""
WITH {VALIDATION_CTES},
repo_records AS (
    SELECT repo, fetched_at, (j ->> 'fork')::BOOLEAN AS fork,
        (j ->> 'stargazers_count')::BIGINT AS stargazers_count,
        (j ->> 'open_issues_count')::BIGINT AS open_issues_count, line_id
    FROM accepted WHERE entity = 'repos'
),
pull_records AS (
    SELECT repo, fetched_at, (j ->> 'number')::BIGINT AS number, j ->> 'state' AS state, line_id
    FROM accepted WHERE entity = 'pulls'
),
issue_records AS (
    SELECT repo, fetched_at, (j ->> 'number')::BIGINT AS number, j ->> 'state' AS state,
        j ->> 'title' AS title, from_json(j -> 'labels', {_LABELS_SCHEMA}) AS labels, line_id
    FROM accepted WHERE entity = 'issues'
),
commit_records AS (
    SELECT repo, fetched_at, j ->> 'sha' AS sha, from_json(j -> 'commit', {_COMMIT_SCHEMA}) AS commit,
        line_id
    FROM accepted WHERE entity = 'commits'
),
traffic_records AS (
    SELECT repo, fetched_at, from_json(j -> 'views', {_DAILY_TRAFFIC_SCHEMA}) AS views,
        from_json(j -> 'clones', {_DAILY_TRAFFIC_SCHEMA}) AS clones,
        from_json(j -> 'referrers', {_REFERRERS_SCHEMA}) AS referrers, line_id
    FROM accepted WHERE entity = 'traffic'
)
"""

LINE_VERDICTS = f"""WITH {VALIDATION_CTES}
SELECT line_id, entity, verdict, repo, fetched_at
FROM judged LEFT JOIN accepted USING (line_id, entity)
"""

LANDED_REPOS = f"{_WITH_RECORDS} FROM repo_records"
LANDED_PULLS = f"{_WITH_RECORDS} FROM pull_records"

LANDED_COMMITS = f"""{_WITH_RECORDS}
SELECT repo, fetched_at, sha, commit.committer.date AS committed_at, line_id FROM commit_records
"""

LANDED_ISSUES = f"""{_WITH_RECORDS}
SELECT * EXCLUDE (labels), unnest(if(len(labels) > 0, [l.name FOR l IN labels], [NULL])) AS label
FROM issue_records
"""

LANDED_TRAFFIC_ENTRIES = f"""{_WITH_RECORDS},
daily_lists AS (
    SELECT line_id, repo, fetched_at, unnest(['views', 'clones']) AS feed,
        unnest([views, clones]) AS entries
    FROM traffic_records
)
SELECT line_id, feed, pos::INT AS position, repo, fetched_at, e.timestamp::DATE AS date,
    NULL::VARCHAR AS site, e.count AS hits, e.uniques
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos FROM daily_lists)
WHERE e IS NOT NULL
UNION ALL
SELECT line_id, 'referrers', pos::INT, repo, fetched_at, fetched_at::DATE, e.referrer, e.count,
    e.uniques
FROM (
    SELECT *, unnest(referrers) AS e, generate_subscripts(referrers, 1) AS pos FROM traffic_records
)
WHERE e IS NOT NULL
"""

INVENTORY_AFTER_LANDED_REFRESH = f"""{_WITH_RECORDS},
repo_polls AS (SELECT DISTINCT ON (repo, fetched_at) * FROM repo_records ORDER BY line_id DESC),
traffic_polls AS (
    SELECT DISTINCT ON (repo, fetched_at) * FROM traffic_records ORDER BY line_id DESC
),
commit_polls AS (
    SELECT DISTINCT ON (repo, fetched_at, sha) * FROM commit_records ORDER BY line_id DESC
),
issue_polls AS (FROM issue_records),
pull_polls AS (FROM pull_records),
{TRACKED_CTE},
{MERGED_CTES}
{INVENTORY.format(commits="new_commits")}
"""
