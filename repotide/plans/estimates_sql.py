"""DuckDB SQL for the exact results that ``estimates`` approximates. Assumes a UTC session."""

from repotide.plans.trends_sql import ALL_ACTIVITY

HEAVY_REFERRERS = """
SELECT e.referrer AS site, sum(e.count)::BIGINT AS views,
    (sum(sum(e.count)) OVER ())::BIGINT AS total_views
FROM (SELECT unnest(referrers) AS e FROM (SELECT DISTINCT * FROM traffic_polls))
WHERE e.referrer IS NOT NULL AND e.count > 0
GROUP BY site
QUALIFY 100 * views >= total_views
"""

EXACT_COMMITS_PER_DAY = """
SELECT commit.committer.date::DATE AS date, count(*) AS n_rows, count(DISTINCT sha) AS commits,
    count(DISTINCT repo) AS repos
FROM commit_polls WHERE commit.committer.date IS NOT NULL
GROUP BY ALL
"""

EXACT_ACTIVE_REPOS = f"""
WITH active AS (
    SELECT DISTINCT date, repo FROM {ALL_ACTIVITY} WHERE commits > 0 OR views > 0 OR clones > 0
)
SELECT days.date, count(*) FILTER (active.date = days.date) AS active_1d,
    count(DISTINCT repo) AS active_14d
FROM (SELECT DISTINCT date FROM active) days
JOIN active ON active.date BETWEEN days.date - 13 AND days.date
GROUP BY days.date
"""

ALL_SIMILAR_REPOS = """
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY repo) AS n
    FROM (SELECT DISTINCT repo, label FROM hist_labels WHERE label IS NOT NULL)
    QUALIFY n >= 5
)
SELECT a.repo, a.n AS n_labels, b.repo AS match_repo,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM used a JOIN used b USING (label)
GROUP BY a.repo, a.n, b.repo, b.n
HAVING similarity >= 0.5
"""

ISSUE_KINDS_AND_ROLES = """
WITH newest AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY repo, number) AS first_seen
    FROM issue_polls QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY repo, number)
),
issues AS (
    SELECT repo, number, first_seen,
        list_intersect(flatten(list([lower(l.name) FOR l IN labels])),
                       ['bug', 'enhancement', 'documentation', 'question']) AS kinds
    FROM newest GROUP BY ALL
)
SELECT repo, number,
    CASE WHEN len(kinds) IS DISTINCT FROM 1 THEN 'unknown'
         WHEN first_seen < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 'train'
         ELSE 'test' END AS role,
    if(len(kinds) = 1, kinds[1], NULL) AS kind
FROM issues
"""
