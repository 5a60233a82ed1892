"""DuckDB SQL equivalents of the ``trends`` queries. The session time zone must be UTC."""

from repotide.plans.reports_sql import TOP_SITES_TEMPLATE

ALL_ACTIVITY = """(
    FROM hist_commits UNION ALL BY NAME FROM hist_views UNION ALL BY NAME FROM hist_clones
)"""

_TOTALS = """
coalesce(sum(commits), 0)::BIGINT AS commits, coalesce(sum(views), 0)::BIGINT AS views,
coalesce(sum(clones), 0)::BIGINT AS clones
"""

DAILY_ACTIVITY = f"""
SELECT days.*, stars, gauges.date AS stars_date
FROM (SELECT date, repo, {_TOTALS} FROM {ALL_ACTIVITY} GROUP BY date, repo) days
ASOF LEFT JOIN (FROM hist_general WHERE stars IS NOT NULL) gauges
    ON days.repo = gauges.repo AND days.date >= gauges.date
"""

OWNER_ROLLUP = f"""
SELECT ['owner_month', 'owner', 'month', 'all'][grouping(owner, month) + 1] AS level, owner, month,
    {_TOTALS}, count(DISTINCT repo) AS repos
FROM (
    SELECT *, split_part(repo, '/', 1) AS owner, date_trunc('month', date)::DATE AS month
    FROM {ALL_ACTIVITY}
)
GROUP BY CUBE (owner, month)
HAVING count(*) > 0
"""

MONTHLY_STARS = """
SELECT repo, month, stars, lag(month) OVER w AS previous_month, stars - lag(stars) OVER w AS gain,
    100.0::DOUBLE * gain / nullif(lag(stars) OVER w, 0) AS growth_pct
FROM (
    SELECT repo, date_trunc('month', date)::DATE AS month, arg_max(stars, date) AS stars
    FROM hist_general WHERE stars IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY repo ORDER BY month)
"""

VIEWS_AGAINST_COMMITS = """
WITH days AS (
    SELECT repo, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (FROM hist_commits UNION ALL BY NAME FROM hist_views)
    WHERE repo IN (SELECT repo FROM hist_commits INTERSECT SELECT repo FROM hist_views)
    GROUP BY repo
),
fits AS (
    SELECT repo, count(*)::INT AS n_days,
        if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r,
        if(min(x) < max(x), regr_slope(y, x), NULL) AS slope
    FROM (
        SELECT repo, coalesce(commits, 0) AS x, coalesce(views, 0) AS y
        FROM days LEFT JOIN hist_commits USING (repo, date) LEFT JOIN hist_views USING (repo, date)
    )
    GROUP BY repo
)
SELECT repo, n_days, if(abs(r) < 1e-9, 0, r) AS correlation,
    if(abs(slope) < 1e-9, 0, slope) AS views_per_commit
FROM fits
"""

COMMIT_STREAKS = """
WITH steps AS (
    SELECT repo, date, coalesce(date - lag(date) OVER (PARTITION BY repo ORDER BY date) - 1, 0)
        AS pause
    FROM hist_commits WHERE commits > 0
),
runs AS (
    SELECT repo, count(*) AS days, min(date) AS first_day, max(date) AS last_day,
        max(pause) AS pause
    FROM (SELECT *, sum(pause) OVER (PARTITION BY repo ORDER BY date) AS run FROM steps)
    GROUP BY repo, run
)
SELECT repo, sum(days)::BIGINT AS active_days, max(days) AS longest_streak,
    first(first_day ORDER BY days DESC, first_day) AS streak_start,
    max(pause)::INT AS longest_pause,
    ((SELECT max(date) FROM hist_commits) - max(last_day))::INT AS idle_days
FROM runs GROUP BY repo
"""

WEEKLY_LEADERS = """
WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week, repo, coalesce(sum(commits), 0) AS n
    FROM hist_commits GROUP BY ALL
),
placed AS (
    SELECT *, least(row_number() OVER (PARTITION BY week ORDER BY n DESC, repo), 11)::INT AS place,
        sum(n) OVER (PARTITION BY week) AS week_total
    FROM weekly
)
SELECT week, place, if(place <= 10, min(repo), NULL) AS repo, count(*) AS n_repos,
    sum(n)::BIGINT AS commits, 100.0::DOUBLE * sum(n) / nullif(min(week_total), 0) AS share_pct
FROM placed GROUP BY week, place
"""

TRAILING_TRAFFIC = """
WITH both_counts AS (FROM hist_views FULL JOIN hist_clones USING (date, repo))
SELECT a.date, a.repo, coalesce(sum(b.views), 0)::BIGINT AS views_14d,
    coalesce(sum(b.clones), 0)::BIGINT AS clones_14d,
    clones_14d / nullif(views_14d, 0) AS clones_per_view
FROM both_counts a JOIN both_counts b ON a.repo = b.repo AND b.date BETWEEN a.date - 13 AND a.date
GROUP BY a.date, a.repo
"""

WEEKLY_RISERS = """
WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week, repo, coalesce(sum(views), 0)::BIGINT AS views
    FROM hist_views GROUP BY ALL
),
gains AS (
    SELECT a.*, coalesce(b.views, 0) AS previous_views, a.views - coalesce(b.views, 0) AS gain
    FROM weekly a LEFT JOIN weekly b ON a.repo = b.repo AND b.week = a.week - 7
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY gain DESC, repo))::INT AS place, repo,
    views, previous_views, gain
FROM gains WHERE gain > 0
QUALIFY place <= 10
"""

VIEW_SPIKES = """
WITH candidates AS (
    FROM hist_views QUALIFY date >= min(date) OVER (PARTITION BY repo) + 14 AND views >= 10
),
baselines AS (
    SELECT c.date, c.repo, c.views, median(coalesce(h.views, 0))::DOUBLE AS baseline
    FROM (SELECT *, date - unnest(range(1, 15))::INT AS day FROM candidates) c
    LEFT JOIN hist_views h ON h.repo = c.repo AND h.date = c.day
    GROUP BY ALL
)
SELECT *, (
    SELECT first(site ORDER BY r.date) FROM hist_refs r
    WHERE r.repo = b.repo AND r.date BETWEEN b.date AND b.date + 13
) AS site
FROM baselines b WHERE views > 5 * baseline
"""

MONTHLY_TOP_SITES = """
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY month ORDER BY views DESC, site))::INT AS place
    FROM (
        SELECT date_trunc('month', date)::DATE AS month, site,
            coalesce(sum(views), 0)::BIGINT AS views, count(DISTINCT repo) AS repos
        FROM hist_refs WHERE site IS NOT NULL GROUP BY ALL
    )
)
SELECT a.*, b.place AS previous_place
FROM placed a LEFT JOIN placed b ON a.site = b.site AND b.month = a.month - INTERVAL 1 MONTH
WHERE a.place <= 10
"""

CURRENT_TOP_SITES = f"""
WITH newest AS (
    SELECT DISTINCT ON (repo) repo, referrers FROM traffic_polls WHERE referrers IS NOT NULL
    ORDER BY fetched_at DESC
),
entries AS (
    SELECT repo, e.referrer AS site, e.count AS views
    FROM (SELECT repo, unnest(referrers) AS e FROM newest)
)
SELECT place, site, views,
    (SELECT count(DISTINCT repo) FROM entries WHERE entries.site = top.site) AS repos, share_pct
FROM ({TOP_SITES_TEMPLATE.format("entries")}) top
"""
