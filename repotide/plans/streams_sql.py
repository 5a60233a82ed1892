"""DuckDB SQL for the final results of the ``streams`` queries. Assumes a UTC session time zone."""

from repotide.plans.landing_sql import VALIDATION_CTES
from repotide.plans.refresh_sql import (
    LOOKBACK_PREDICATE,
    INVENTORY,
    UNNEST_LABELS,
    WITH_MERGED,
)
from repotide.plans.reports_sql import CUMULATIVE_CLONES_TEMPLATE, TOP_SITES_TEMPLATE

REFRESHED_INVENTORY = WITH_MERGED + INVENTORY.format(commits="new_commits")
STAMPED_VIEWS = f"{WITH_MERGED} FROM new_views"
REFRESHED_CUMULATIVE_CLONES = WITH_MERGED + CUMULATIVE_CLONES_TEMPLATE.format(
    "new_clones"
)
REFRESHED_TOP_REFERRERS = WITH_MERGED + TOP_SITES_TEMPLATE.format("new_refs")

DISTINCT_DAILY_COMMITS = f"""
SELECT commit.committer.date::DATE AS date, repo, count(DISTINCT sha) AS commits
FROM commit_polls WHERE {LOOKBACK_PREDICATE}
GROUP BY ALL
"""

SLIDING_COMMIT_COUNTS = f"""
WITH commits AS (
    SELECT DISTINCT repo, sha, commit.committer.date AS made FROM commit_polls WHERE {LOOKBACK_PREDICATE}
)
SELECT repo, last_day, count(*) AS commits
FROM (SELECT repo, made::DATE + unnest(range(14))::INT AS last_day FROM commits)
GROUP BY ALL
"""

LABEL_COUNTS_WITH_NEW = f"""
SELECT repo, label, count(DISTINCT issue_nr) AS n_issues,
    n_issues - count(DISTINCT issue_nr) FILTER (is_saved) AS n_new
FROM (
    SELECT repo, label, issue_nr, true AS is_saved FROM hist_labels WHERE label IS NOT NULL
    UNION ALL SELECT repo, {UNNEST_LABELS}, number, false FROM issue_polls WHERE state = 'open'
)
GROUP BY repo, label
"""

PULL_TRANSITIONS = """
SELECT repo, number, fetched_at, if(state = 'closed', 'closed', 'reopened') AS event,
    lag(fetched_at) OVER w AS previous_at
FROM (
    SELECT repo, number, fetched_at, min(state) AS state
    FROM pull_polls WHERE state IN ('open', 'closed') GROUP BY ALL
)
WINDOW w AS (PARTITION BY repo, number ORDER BY fetched_at)
QUALIFY state != lag(state) OVER w
"""

CURRENT_REPO_SUMMARIES = f"""{WITH_MERGED},
newest AS (SELECT repo, max(fetched_at) AS fetched_at FROM repo_polls GROUP BY repo)
SELECT repo, fetched_at, open_issues, stars, open_prs, closed_prs, recent_activity
FROM polled_general JOIN newest USING (repo, fetched_at)
"""

VERDICT_COUNTS = f"""WITH {VALIDATION_CTES}
SELECT entity, verdict,
    if(verdict = 'api_error' AND json_type(j, '$.error.status') LIKE '%BIGINT',
       try_cast(j ->> '$.error.status' AS BIGINT), NULL) AS status,
    count(*) AS n_lines, min(line_id) AS first_line_id
FROM judged GROUP BY ALL
"""
