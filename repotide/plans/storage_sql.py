"""DuckDB SQL equivalents of the ``storage`` queries. Assumes a UTC session time zone."""

from repotide.plans.polls_sql import SCOPE_DECISIONS
from repotide.plans.refresh_sql import MERGED_CTES, WITH_MERGED

FREE_TEXT_HISTORIES = """
SELECT 'referrers' AS dataset, date, repo, site AS item, views AS value FROM hist_refs
UNION ALL SELECT 'labels', NULL, repo, label, issue_nr FROM hist_labels
"""

HISTORY_POSITIONS = """
SELECT 'views' AS dataset, row_number() OVER (ORDER BY date, repo) AS position, date, repo,
    NULL::VARCHAR AS label, views AS value
FROM hist_views
UNION ALL
SELECT 'labels', row_number() OVER (ORDER BY repo, label NULLS LAST, issue_nr), NULL, repo, label,
    issue_nr
FROM hist_labels
"""

CLONES_WITH_UNIQUES = """
WITH batch AS (
    SELECT e.uniques, e.count AS clones, repo, e.timestamp::DATE AS date, fetched_at, pos
    FROM (SELECT *, unnest(clones) AS e, generate_subscripts(clones, 1) AS pos FROM traffic_polls)
    WHERE e.timestamp IS NOT NULL
)
SELECT DISTINCT ON (date, repo) date, repo, clones, uniques
FROM (FROM hist_clones UNION ALL BY NAME FROM batch)
ORDER BY fetched_at DESC NULLS LAST, pos DESC
"""

REWRITTEN_DATES = f"""{WITH_MERGED}
SELECT date, date IN (SELECT date FROM polled_views) AS rewritten, count(*) AS n_rows,
    count(*) - count(saved.repo) AS inserted, coalesce(sum(new_views.views), 0)::BIGINT AS views
FROM new_views LEFT JOIN hist_views saved USING (date, repo)
GROUP BY date
"""

PURGED_ROWS = f"""
SELECT dataset, repo, coalesce(decision, 'unlisted') AS reason, count(*) AS removed
FROM (
    SELECT 'commits' AS dataset, repo FROM hist_commits
    UNION ALL SELECT 'views', repo FROM hist_views
    UNION ALL SELECT 'clones', repo FROM hist_clones
    UNION ALL SELECT 'referrers', repo FROM hist_refs
    UNION ALL SELECT 'general', repo FROM hist_general
    UNION ALL SELECT 'labels', repo FROM hist_labels
)
LEFT JOIN ({SCOPE_DECISIONS}) USING (repo)
WHERE decision IS DISTINCT FROM 'tracked'
GROUP BY ALL
"""

BACKFILL_LOG = f"""{WITH_MERGED},
states AS (
    SELECT DISTINCT ON (dataset, date, repo, fetched_at) *
    FROM (
        SELECT 'views' AS dataset, date, repo, views AS n, fetched_at, pos FROM polled_views
        UNION ALL SELECT 'clones', date, repo, clones, fetched_at, pos FROM polled_clones
        UNION ALL SELECT 'views', date, repo, views, NULL, NULL FROM hist_views
        UNION ALL SELECT 'clones', date, repo, clones, NULL, NULL FROM hist_clones
    )
    ORDER BY pos DESC
),
effects AS (
    SELECT dataset, fetched_at, row_number() OVER w = 1 AS is_first,
        n IS DISTINCT FROM lag(n) OVER w AS differs
    FROM states
    WINDOW w AS (PARTITION BY dataset, date, repo ORDER BY fetched_at NULLS FIRST)
)
SELECT dataset, fetched_at, count(*) FILTER (is_first) AS inserted,
    count(*) FILTER (NOT is_first AND differs) AS changed,
    count(*) FILTER (NOT is_first AND NOT differs) AS unchanged,
    (sum(inserted) OVER (PARTITION BY dataset ORDER BY fetched_at NULLS FIRST))::BIGINT
        AS history_rows
FROM effects
GROUP BY dataset, fetched_at
QUALIFY fetched_at IS NOT NULL
"""

_MERGED_ROWS = """
SELECT 'commits' AS dataset, date, repo, NULL::VARCHAR AS label, NULL::BIGINT AS issue_nr,
    commits AS n, NULL::VARCHAR AS rest
FROM new_commits
UNION ALL SELECT 'views', date, repo, NULL, NULL, views, NULL FROM new_views
UNION ALL SELECT 'clones', date, repo, NULL, NULL, clones, NULL FROM new_clones
UNION ALL SELECT 'referrers', date, repo, NULL, NULL, views, site FROM new_refs
UNION ALL SELECT 'labels', NULL, repo, label, issue_nr, NULL, NULL FROM new_labels
UNION ALL SELECT 'general', date, repo, NULL, NULL, stars,
    [open_issues, open_prs, closed_prs, recent_activity]::VARCHAR FROM new_general
"""

RETRACTED_ROWS = f"""
WITH faulty AS (
    SELECT fetched_at FROM repo_polls GROUP BY fetched_at
    QUALIFY row_number() OVER (ORDER BY fetched_at DESC) IN (1, 3)
),
tainted AS ({WITH_MERGED} {_MERGED_ROWS}),
repaired AS (
    WITH tracked AS (
        SELECT DISTINCT * FROM repo_polls ANTI JOIN faulty USING (fetched_at) WHERE fork IS NOT TRUE
    ),
    {MERGED_CTES} {_MERGED_ROWS}
)
SELECT t.dataset, t.date, t.repo, t.label, t.issue_nr,
    if(r.dataset IS NULL, 'deleted', 'restored') AS action, t.n AS old_value, r.n AS new_value
FROM tainted t LEFT JOIN repaired r
    ON t.dataset = r.dataset AND t.repo = r.repo AND t.date IS NOT DISTINCT FROM r.date
    AND t.label IS NOT DISTINCT FROM r.label AND t.issue_nr IS NOT DISTINCT FROM r.issue_nr
WHERE r.dataset IS NULL OR t.n IS DISTINCT FROM r.n OR t.rest IS DISTINCT FROM r.rest
"""

COMMITS_PER_POLL = """
SELECT repo, fetched_at, count(*) AS n_rows, count(DISTINCT sha) AS n_commits,
    max(commit.committer.date) AS last_committed_at,
    coalesce(sum(strlen(commit.message)), 0)::BIGINT AS message_bytes
FROM commit_polls
GROUP BY repo, fetched_at
"""
