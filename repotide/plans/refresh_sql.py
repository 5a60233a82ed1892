"""DuckDB SQL equivalents of the ``refresh`` queries. Assumes a UTC session time zone."""

EXCLUDED_REPOS_SQL = "('demo-org/sandbox', 'demo-org/mirror')"

LOOKBACK_PREDICATE = (
    "commit.committer.date BETWEEN fetched_at - INTERVAL 336 HOURS AND fetched_at"
)

TRACKED_CTE = "tracked AS (SELECT DISTINCT * FROM repo_polls WHERE fork IS NOT TRUE)"

UNNEST_LABELS = """
unnest(CASE WHEN len(labels) > 0 THEN [coalesce(lower(l.name), 'unlabeled') FOR l IN labels]
            ELSE ['unlabeled'] END)
"""

# Derive rows from the polls in `tracked` (`polled_*`) and merge into the six histories (`new_*`).
MERGED_CTES = f"""
polled_commits AS (
    SELECT commit.committer.date::DATE AS date, repo, count(DISTINCT sha) AS commits, fetched_at
    FROM commit_polls SEMI JOIN tracked USING (repo, fetched_at)
    WHERE {LOOKBACK_PREDICATE}
    GROUP BY ALL
),
polled_traffic AS (FROM traffic_polls SEMI JOIN tracked USING (repo, fetched_at)),
polled_views AS (
    SELECT e.timestamp::DATE AS date, repo, e.count AS views, fetched_at, pos
    FROM (SELECT *, unnest(views) AS e, generate_subscripts(views, 1) AS pos FROM polled_traffic)
    WHERE e.timestamp IS NOT NULL
),
polled_clones AS (
    SELECT e.timestamp::DATE AS date, repo, e.count AS clones, fetched_at, pos
    FROM (SELECT *, unnest(clones) AS e, generate_subscripts(clones, 1) AS pos FROM polled_traffic)
    WHERE e.timestamp IS NOT NULL
),
polled_refs AS (
    SELECT fetched_at::DATE AS date, repo, e.referrer AS site, e.count AS views, fetched_at, pos
    FROM (
        SELECT *, unnest(referrers) AS e, generate_subscripts(referrers, 1) AS pos
        FROM polled_traffic
    )
    WHERE e IS NOT NULL
),
polled_general AS (
    SELECT repo, open_issues_count AS open_issues, stargazers_count AS stars,
        (SELECT count(DISTINCT number) FROM pull_polls p
         WHERE p.repo = t.repo AND p.fetched_at = t.fetched_at AND state = 'open') AS open_prs,
        (SELECT count(DISTINCT number) FROM pull_polls p
         WHERE p.repo = t.repo AND p.fetched_at = t.fetched_at AND state = 'closed') AS closed_prs,
        (SELECT count(DISTINCT sha) FROM commit_polls c
         WHERE c.repo = t.repo AND c.fetched_at = t.fetched_at AND {LOOKBACK_PREDICATE}
        ) AS recent_activity,
        fetched_at::DATE AS date, fetched_at
    FROM tracked t
),
polled_labels AS (
    SELECT repo, {UNNEST_LABELS} AS label, number AS issue_nr, fetched_at
    FROM issue_polls SEMI JOIN tracked USING (repo, fetched_at)
    WHERE state = 'open'
),
new_commits AS (
    SELECT DISTINCT ON (date, repo) date, repo, commits
    FROM (FROM hist_commits UNION ALL BY NAME FROM polled_commits)
    ORDER BY fetched_at DESC NULLS LAST
),
new_views AS (
    SELECT DISTINCT ON (date, repo) date, repo, views, fetched_at
    FROM (FROM hist_views UNION ALL BY NAME FROM polled_views)
    ORDER BY fetched_at DESC NULLS LAST, pos DESC
),
new_clones AS (
    SELECT DISTINCT ON (date, repo) date, repo, clones
    FROM (FROM hist_clones UNION ALL BY NAME FROM polled_clones)
    ORDER BY fetched_at DESC NULLS LAST, pos DESC
),
new_refs AS (
    SELECT DISTINCT ON (date, repo) date, repo, site, views
    FROM (FROM hist_refs UNION ALL BY NAME FROM polled_refs)
    ORDER BY fetched_at DESC NULLS LAST, pos DESC
),
new_general AS (
    SELECT DISTINCT ON (date, repo) * EXCLUDE (fetched_at)
    FROM (FROM hist_general UNION ALL BY NAME FROM polled_general)
    ORDER BY fetched_at DESC NULLS LAST
),
new_labels AS (FROM hist_labels UNION SELECT repo, label, issue_nr FROM polled_labels)
"""

WITH_MERGED = f"WITH {TRACKED_CTE}, {MERGED_CTES}"

# Summarize the `new_*` histories per dataset and repo. `{commits}` names the commits table.
INVENTORY = """
SELECT dataset, repo, count(*) AS n_rows, sum(n)::BIGINT AS total, max(date) AS last_date
FROM (
    SELECT 'commits' AS dataset, repo, date, coalesce(commits, 0) AS n FROM {commits}
    UNION ALL SELECT 'views', repo, date, coalesce(views, 0) FROM new_views
    UNION ALL SELECT 'clones', repo, date, coalesce(clones, 0) FROM new_clones
    UNION ALL SELECT 'referrers', repo, date, coalesce(views, 0) FROM new_refs
    UNION ALL SELECT 'labels', repo, NULL, NULL FROM new_labels
    UNION ALL SELECT 'general', repo, date,
        list_sum([0, open_issues, stars, open_prs, closed_prs, recent_activity]) FROM new_general
)
GROUP BY ALL
"""

POLL_FACTS = f"""{WITH_MERGED}
SELECT 'commits' AS dataset, repo, fetched_at, date, NULL::VARCHAR AS item, commits AS value
FROM polled_commits
UNION SELECT 'views', repo, fetched_at, date, NULL, views FROM polled_views
UNION SELECT 'clones', repo, fetched_at, date, NULL, clones FROM polled_clones
UNION SELECT 'referrers', repo, fetched_at, date, site, views FROM polled_refs
UNION SELECT 'labels', repo, fetched_at, NULL, label, issue_nr FROM polled_labels
UNION SELECT 'general', repo, fetched_at, date,
    unnest(['open_issues', 'stars', 'open_prs', 'closed_prs', 'recent_activity']),
    unnest([open_issues, stars, open_prs, closed_prs, recent_activity])
FROM polled_general
"""

REFRESHED_COMMITS = f"{WITH_MERGED} FROM new_commits"
REFRESHED_VIEWS = f"{WITH_MERGED} SELECT date, repo, views FROM new_views"
REFRESHED_CLONES = f"{WITH_MERGED} FROM new_clones"
REFRESHED_REFERRERS = f"{WITH_MERGED} FROM new_refs"
REFRESHED_GAUGES = f"{WITH_MERGED} FROM new_general"
REFRESHED_LABELS = f"{WITH_MERGED} FROM new_labels"

REFERRERS_WITH_ALL_SITES = f"""{WITH_MERGED}
SELECT DISTINCT ON (date, repo, site) date, repo, site, views
FROM (FROM hist_refs UNION ALL BY NAME FROM polled_refs)
ORDER BY fetched_at DESC NULLS LAST, pos DESC
"""

COMMITS_OVER_WHOLE_DAYS = f"""{WITH_MERGED},
whole_days AS (
    SELECT commit.committer.date::DATE AS date, repo, count(DISTINCT sha) AS commits, fetched_at
    FROM commit_polls SEMI JOIN tracked USING (repo, fetched_at)
    WHERE commit.committer.date::DATE >= fetched_at::DATE - 14
      AND commit.committer.date <= fetched_at
    GROUP BY ALL
),
corrected AS (
    SELECT DISTINCT ON (date, repo) date, repo, commits
    FROM (FROM hist_commits UNION ALL BY NAME FROM whole_days)
    ORDER BY fetched_at DESC NULLS LAST
)
SELECT date, repo, corrected.commits, new_commits.commits AS default_commits
FROM corrected LEFT JOIN new_commits USING (date, repo)
"""

INVENTORY_AFTER_CHOSEN_REFRESH = f"""
WITH tracked AS (
    SELECT DISTINCT * FROM repo_polls WHERE fork IS NOT TRUE AND repo NOT IN {EXCLUDED_REPOS_SQL}
),
{MERGED_CTES}
{INVENTORY.format(commits="hist_commits")}
"""

LABEL_SYNC_ACTIONS = f"""{WITH_MERGED},
newest AS (
    SELECT repo, max(fetched_at) AS fetched_at
    FROM issue_polls SEMI JOIN tracked USING (repo, fetched_at)
    GROUP BY repo
),
given AS (SELECT repo, label, issue_nr FROM polled_labels JOIN newest USING (repo, fetched_at))
SELECT *, 'inserted' AS action FROM (FROM given EXCEPT FROM hist_labels)
UNION ALL SELECT *, 'kept' FROM (FROM given INTERSECT FROM hist_labels)
UNION ALL SELECT *, if(repo IN (SELECT repo FROM newest), 'deleted', 'untouched')
FROM (FROM hist_labels EXCEPT FROM given)
"""

VIEW_CHANGES = f"""{WITH_MERGED},
readings AS (SELECT DISTINCT ON (date, repo, fetched_at) * FROM polled_views ORDER BY pos DESC)
SELECT date, repo, fetched_at, if(row_number() OVER w = 1, 'insert', 'update') AS change,
    lag(views) OVER w AS old_views, views AS new_views
FROM (FROM hist_views UNION ALL BY NAME FROM readings)
WINDOW w AS (PARTITION BY date, repo ORDER BY fetched_at NULLS FIRST)
QUALIFY fetched_at IS NOT NULL AND (change = 'insert' OR old_views IS DISTINCT FROM new_views)
"""
