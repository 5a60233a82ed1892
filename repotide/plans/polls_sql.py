"""DuckDB SQL equivalents of the ``polls`` queries. Assumes a UTC session time zone."""

from repotide.plans.refresh_sql import (
    EXCLUDED_REPOS_SQL,
    LOOKBACK_PREDICATE,
    REFRESHED_CLONES,
)

SCOPE_DECISIONS = f"""
SELECT DISTINCT ON (repo) repo, fetched_at,
    CASE WHEN fork THEN 'fork' WHEN repo IN {EXCLUDED_REPOS_SQL} THEN 'excluded' ELSE 'tracked' END
        AS decision,
    fork IS NOT TRUE AS tracked_without_list
FROM repo_polls
ORDER BY fetched_at DESC
"""

CATALOG_VERSIONS = """
WITH entries AS (SELECT DISTINCT * FROM repo_polls),
starts AS (
    SELECT repo, fetched_at AS valid_from, fork, stargazers_count AS stars,
        open_issues_count AS open_issues
    FROM entries
    WINDOW w AS (PARTITION BY repo ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1 OR fork IS DISTINCT FROM lag(fork) OVER w
        OR stars IS DISTINCT FROM lag(stars) OVER w
        OR open_issues IS DISTINCT FROM lag(open_issues) OVER w
),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY repo ORDER BY valid_from) AS valid_to FROM starts
)
SELECT repo, valid_from, valid_to, fork, stars, open_issues,
    (SELECT count(*) FROM entries e WHERE e.repo = v.repo AND fetched_at >= valid_from
        AND (valid_to IS NULL OR fetched_at < valid_to)) AS n_polls
FROM versions v
"""

COMMIT_LOG = """
SELECT DISTINCT ON (repo, sha) repo, sha, fetched_at,
    count(DISTINCT fetched_at) OVER (PARTITION BY repo, sha) AS n_polls,
    commit.committer.date AS committed_at, commit.author.date AS authored_at, commit.message
FROM commit_polls
ORDER BY fetched_at DESC
"""

UNSTABLE_COMMITS = """
WITH seen AS (
    SELECT repo, sha, min(commit.committer.date) AS committed_at, min(fetched_at) AS first_seen,
        max(fetched_at) AS last_seen
    FROM commit_polls GROUP BY ALL
)
SELECT seen.*, bool_or(fetched_at < first_seen) AS late, bool_or(fetched_at > last_seen) AS vanished
FROM seen JOIN (SELECT DISTINCT repo, fetched_at FROM commit_polls) USING (repo)
WHERE committed_at BETWEEN fetched_at - INTERVAL 336 HOURS AND fetched_at
GROUP BY ALL
HAVING late OR vanished
"""

FEED_COMPLETENESS = """
WITH deliveries AS (
    SELECT fetched_at, repo, 'issues' AS feed FROM issue_polls
    UNION SELECT fetched_at, repo, 'commits' FROM commit_polls
    UNION SELECT fetched_at, repo, 'pulls' FROM pull_polls
    UNION SELECT fetched_at, repo, 'views' FROM traffic_polls WHERE views IS NOT NULL
    UNION SELECT fetched_at, repo, 'clones' FROM traffic_polls WHERE clones IS NOT NULL
    UNION SELECT fetched_at, repo, 'referrers' FROM traffic_polls WHERE referrers IS NOT NULL
),
entries AS (SELECT DISTINCT fetched_at, repo, fork IS NOT TRUE AS is_expected FROM repo_polls),
runs AS (
    SELECT fetched_at, count(*) FILTER (is_expected) AS expected,
        unnest(['issues', 'commits', 'pulls', 'views', 'clones', 'referrers']) AS feed
    FROM (
        FROM entries UNION ALL BY NAME SELECT fetched_at FROM deliveries
        UNION ALL BY NAME SELECT fetched_at FROM traffic_polls
    )
    GROUP BY fetched_at
)
SELECT fetched_at, feed, expected, count(*) FILTER (is_expected) AS delivered,
    expected - delivered AS silent, count(repo) FILTER (is_expected IS NULL) AS orphans
FROM runs LEFT JOIN deliveries USING (fetched_at, feed) LEFT JOIN entries USING (fetched_at, repo)
GROUP BY fetched_at, feed, expected
"""

FEED_QUALITY = f"""
WITH listed AS (
    SELECT 'commits' AS feed, fetched_at, repo, sha AS id, to_json(c) AS content,
        {LOOKBACK_PREDICATE} AS usable
    FROM commit_polls c
    UNION ALL SELECT 'issues', fetched_at, repo, number, to_json(i), state IN ('open', 'closed')
    FROM issue_polls i
    UNION ALL SELECT 'pulls', fetched_at, repo, number, to_json(p), state IN ('open', 'closed')
    FROM pull_polls p
)
SELECT feed, fetched_at, count(*) AS n_rows, count(DISTINCT (repo, id)) AS n_records,
    count(*) - count(DISTINCT content) AS repeated,
    count(DISTINCT (repo, id)) FILTER (variants > 1) AS conflicting,
    count(*) FILTER (usable IS NOT TRUE) AS unusable
FROM (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY feed, fetched_at, repo, id) AS variants
    FROM listed
)
GROUP BY feed, fetched_at
"""

TRAFFIC_GAPS = """
WITH covered AS (
    SELECT DISTINCT repo, feed, fetched_at::DATE - unnest(range(14))::INT AS day
    FROM (
        SELECT repo, fetched_at, 'views' AS feed FROM traffic_polls WHERE views IS NOT NULL
        UNION SELECT repo, fetched_at, 'clones' FROM traffic_polls WHERE clones IS NOT NULL
    )
)
SELECT repo, feed, day + 1 AS first_lost, lead(day) OVER w - 1 AS last_lost,
    (lead(day) OVER w - day - 1)::INT AS n_days
FROM covered
WINDOW w AS (PARTITION BY repo, feed ORDER BY day)
QUALIFY n_days > 0
"""

RECONCILED_GAUGES = """
SELECT g.date, g.repo, recent_activity,
    coalesce(sum(commits) FILTER (c.date BETWEEN g.date - 13 AND g.date - 1), 0)::BIGINT
        AS inner_commits,
    coalesce(sum(commits), 0)::BIGINT AS outer_commits,
    CASE WHEN recent_activity IS NULL THEN 'unknown'
         WHEN recent_activity > outer_commits THEN 'history_short'
         WHEN recent_activity < inner_commits THEN 'history_over'
         ELSE 'ok' END AS status
FROM hist_general g
LEFT JOIN hist_commits c ON c.repo = g.repo AND c.date BETWEEN g.date - 14 AND g.date
GROUP BY g.date, g.repo, recent_activity
"""

_SHARED_COMMITS_CTES = """
holdings AS (SELECT DISTINCT repo, sha FROM commit_polls),
sharing AS (SELECT DISTINCT a.repo, b.repo AS other FROM holdings a JOIN holdings b USING (sha))
"""

LINEAGE_GROUPS = f"""
WITH RECURSIVE {_SHARED_COMMITS_CTES},
reach AS (
    FROM sharing UNION SELECT r.repo, s.other FROM reach r JOIN sharing s ON s.repo = r.other
)
SELECT repo, min(other) AS group_repo, count(*) AS group_size FROM reach GROUP BY repo
"""

RENAMES = f"""
WITH RECURSIVE {_SHARED_COMMITS_CTES},
lives AS (
    SELECT repo, split_part(repo, '/', 1) AS owner, min(fetched_at) AS first_poll,
        max(fetched_at) AS last_poll
    FROM repo_polls GROUP BY repo
),
successors AS (
    SELECT DISTINCT ON (a.repo) a.repo, b.repo AS successor
    FROM sharing s JOIN lives a ON a.repo = s.repo JOIN lives b ON b.repo = s.other
    WHERE a.owner = b.owner AND b.first_poll > a.last_poll
    ORDER BY b.first_poll, b.repo
),
walk AS (
    SELECT repo, repo AS reached, 0 AS hops FROM lives
    UNION ALL
    SELECT w.repo, successor, hops + 1 FROM walk w JOIN successors s ON s.repo = w.reached
)
SELECT repo, successor, arg_max(reached, hops) AS current_repo, max(hops) AS hops
FROM walk LEFT JOIN successors USING (repo)
GROUP BY ALL
"""

CLONES_ACROSS_RENAMES = f"""
SELECT *,
    if(clones IS NULL, NULL, sum(clones) OVER (PARTITION BY current_repo ORDER BY date))::BIGINT
        AS cum_clones
FROM (
    SELECT coalesce(current_repo, repo) AS current_repo, date, max(clones) AS clones,
        count(*) AS n_names
    FROM ({REFRESHED_CLONES}) LEFT JOIN ({RENAMES}) USING (repo)
    GROUP BY 1, 2
)
"""
