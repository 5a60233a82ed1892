"""DuckDB SQL equivalents of the ``reports`` queries. Assumes a UTC session time zone."""

from repotide.operators.reports import LABEL_COLORS
from repotide.plans.refresh_sql import WITH_MERGED

# In these templates, `{0}` is the source table name.
COMMIT_SHARES_TEMPLATE = """
SELECT date, repo, coalesce(commits, 0) AS commits,
    100.0::DOUBLE * coalesce(commits, 0) / nullif(sum(commits) OVER (PARTITION BY date), 0)
        AS share_pct
FROM {0}
"""

CUMULATIVE_CLONES_TEMPLATE = """
SELECT date, repo, clones,
    if(clones IS NULL, NULL, sum(clones) OVER (PARTITION BY repo ORDER BY date))::BIGINT
        AS cum_clones
FROM {0}
"""

TOP_SITES_TEMPLATE = """
SELECT (row_number() OVER (ORDER BY views DESC, site))::INT AS place, site, views,
    100.0::DOUBLE * views / nullif(sum(views) OVER (), 0) AS share_pct
FROM (
    SELECT site, coalesce(sum(views), 0)::BIGINT AS views
    FROM {0} WHERE site IS NOT NULL
    GROUP BY site ORDER BY 2 DESC, site LIMIT 10
)
"""

_COLOR_CASES = " ".join(
    f"WHEN '{label}' THEN '{color}'" for label, color in LABEL_COLORS.items()
)

TREEMAP_TEMPLATE = f"""
SELECT if(parent = '', name, parent || '/' || name) AS id, parent, name, count(*) AS value,
    if(count(DISTINCT label) = 1, min(label), '(?)') AS category,
    CASE category {_COLOR_CASES} END AS color
FROM (
    SELECT unnest(['', 'Repositories', 'Repositories/' || repo]) AS parent,
        unnest(['Repositories', repo, label]) AS name, label
    FROM {{0}} WHERE label IS NOT NULL
)
GROUP BY parent, name
"""

# In this template, `{0}` is the history table prefix (`hist` or `new`).
_CHART_POINTS_TEMPLATE = f"""
SELECT 'commit_distribution' AS report, repo AS series, date::VARCHAR AS item,
    coalesce(commits, 0) AS value
FROM {{0}}_commits
UNION ALL SELECT 'views', repo, date::VARCHAR, views FROM {{0}}_views
UNION ALL SELECT 'clones', repo, date::VARCHAR, cum_clones
FROM ({CUMULATIVE_CLONES_TEMPLATE.format("{0}_clones")})
UNION ALL SELECT 'referrers', '', site, views FROM ({TOP_SITES_TEMPLATE.format("{0}_refs")})
UNION ALL SELECT 'labels_treemap', parent, name, value FROM ({TREEMAP_TEMPLATE.format("{0}_labels")})
"""

REFRESHED_CHART_POINTS = WITH_MERGED + _CHART_POINTS_TEMPLATE.format("new")
SAVED_CHART_POINTS = _CHART_POINTS_TEMPLATE.format("hist")
COMMIT_SHARES = COMMIT_SHARES_TEMPLATE.format("hist_commits")
REFRESHED_COMMIT_SHARES = WITH_MERGED + COMMIT_SHARES_TEMPLATE.format("new_commits")
CUMULATIVE_CLONES = CUMULATIVE_CLONES_TEMPLATE.format("hist_clones")
TOP_REFERRERS = TOP_SITES_TEMPLATE.format("hist_refs")
LABEL_TREEMAP = TREEMAP_TEMPLATE.format("hist_labels")

COMMIT_STACK = """
SELECT date, repo, n AS commits, (sum(n) OVER w - n)::BIGINT AS stack_low,
    (sum(n) OVER w)::BIGINT AS stack_high
FROM (
    SELECT date, repo, coalesce(commits, 0) AS n, min(date) OVER (PARTITION BY repo) AS since
    FROM hist_commits
)
WINDOW w AS (PARTITION BY date ORDER BY since, repo)
"""

VIEW_LINES = """
SELECT date, repo, views, row_number() OVER (PARTITION BY repo ORDER BY date) AS point_no
FROM hist_views
"""

DENSE_COMMIT_SHARES = f"""
WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT date) FROM hist_commits)) AS date, repo
    FROM (SELECT DISTINCT repo FROM hist_commits)
),
dense AS (FROM grid LEFT JOIN hist_commits USING (date, repo))
{COMMIT_SHARES_TEMPLATE.format("dense")}
"""

REPO_SERIES = f"""
SELECT report, series AS repo, count(*)::INT AS n_points,
    list(item::DATE ORDER BY item::DATE) AS dates, list(value ORDER BY item::DATE) AS counts
FROM ({SAVED_CHART_POINTS})
WHERE report IN ('commit_distribution', 'views', 'clones')
GROUP BY ALL
"""
