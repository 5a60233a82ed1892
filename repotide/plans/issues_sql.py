"""DuckDB SQL equivalents of the ``issues`` queries. Assumes a UTC session."""

from repotide.plans.refresh_sql import UNNEST_LABELS
from repotide.plans.reports_sql import TREEMAP_TEMPLATE

_WITH_CURRENT = f"""
WITH newest AS (FROM issue_polls QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY repo)),
current_labels AS (
    SELECT DISTINCT repo, number, {UNNEST_LABELS} AS label FROM newest WHERE state = 'open'
)
"""

CURRENT_LABEL_COUNTS = f"""{_WITH_CURRENT}
SELECT repo, label, count(*) AS n_issues, 100.0::DOUBLE * count(*) / min(n_open) AS share_pct
FROM (SELECT *, count(DISTINCT number) OVER (PARTITION BY repo) AS n_open FROM current_labels)
GROUP BY repo, label
"""

CURRENT_LABEL_TREEMAP = _WITH_CURRENT + TREEMAP_TEMPLATE.format("current_labels")

LABEL_SPELLS = """
WITH sightings AS (
    SELECT repo, number AS issue_nr, fetched_at,
        coalesce(flatten(list([lower(l.name) FOR l IN labels]) FILTER (state = 'open')), []) AS held
    FROM issue_polls GROUP BY ALL
),
holds AS (SELECT repo, issue_nr, fetched_at, unnest(list_distinct(held)) AS label FROM sightings)
SELECT repo, issue_nr, label, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    ended_at, count(*) AS n_polls
FROM (
    SELECT *, (
        SELECT min(s.fetched_at) FROM sightings s
        WHERE s.repo = h.repo AND s.issue_nr = h.issue_nr AND s.fetched_at > h.fetched_at
            AND NOT list_contains(s.held, h.label)
    ) AS ended_at
    FROM holds h
)
GROUP BY ALL
"""

BACKLOG_FLOW = """
WITH backlogs AS (
    SELECT repo, fetched_at,
        coalesce(list(DISTINCT number) FILTER (state = 'open' AND is_pull IS NULL), []) AS numbers
    FROM issue_polls
    LEFT JOIN (SELECT DISTINCT repo, number, true AS is_pull FROM pull_polls) USING (repo, number)
    GROUP BY ALL
)
SELECT repo, fetched_at, len(numbers) AS backlog,
    if(earlier IS NULL, NULL, len(numbers) - len(list_intersect(numbers, earlier))) AS entered,
    len(earlier) - len(list_intersect(numbers, earlier)) AS departed
FROM (SELECT *, lag(numbers) OVER (PARTITION BY repo ORDER BY fetched_at) AS earlier FROM backlogs)
"""

ISSUE_PULL_BREAKDOWN = """
SELECT DISTINCT ON (repo) repo, date,
    if(open_issues - open_prs IS NULL, NULL, greatest(open_issues - open_prs, 0)) AS plain_issues,
    open_prs, closed_prs,
    100.0::DOUBLE * closed_prs / nullif(open_prs + closed_prs, 0) AS closed_pct
FROM hist_general
ORDER BY date DESC
"""

LABEL_PAIRS = """
WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS uses
    FROM (SELECT DISTINCT * FROM hist_labels WHERE label != 'unlabeled')
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_issues,
    count(DISTINCT repo) AS n_repos,
    count(*)::DOUBLE * (SELECT count(DISTINCT (repo, issue_nr)) FROM labelled)
        / min(a.uses * b.uses) AS lift
FROM labelled a JOIN labelled b USING (repo, issue_nr)
WHERE a.label < b.label
GROUP BY a.label, b.label
"""

SURVIVAL_CURVES = """
WITH sightings AS (
    SELECT *, min(fetched_at) FILTER (state = 'open') OVER (PARTITION BY repo, number) AS opened
    FROM issue_polls WHERE state IN ('open', 'closed')
),
items AS (
    SELECT repo, number, opened, max(fetched_at) AS last_seen,
        min(fetched_at) FILTER (state = 'closed' AND fetched_at >= opened) AS closed
    FROM sightings WHERE opened IS NOT NULL
    GROUP BY repo, number, opened
),
ends AS (
    SELECT repo, if(p.number IS NULL, 'issue', 'pull') AS kind,
        (coalesce(closed, last_seen)::DATE - opened::DATE)::INT AS days,
        count(closed) AS n_closed, count(*) - count(closed) AS n_censored
    FROM items LEFT JOIN (SELECT DISTINCT repo, number FROM pull_polls) p USING (repo, number)
    GROUP BY ALL
)
SELECT *, product(1 - n_closed / at_risk) OVER (PARTITION BY repo, kind ORDER BY days) AS open_share
FROM (
    SELECT repo, kind, days,
        (sum(n_closed + n_censored) OVER (PARTITION BY repo, kind ORDER BY days DESC))::BIGINT
            AS at_risk,
        n_closed, n_censored
    FROM ends
)
"""
