"""Plain SQL statements of some audits, over the landed tables as named views.

They state what the DataFrame operators compute in a second, independent form,
and the tests compare the two.
"""

# Landed ids delivered on more than one row, and whether all copies are equal.
DUPLICATE_DELIVERIES_SQL = """
SELECT 'odds_snapshots' AS source, snapshot_id AS id, COUNT(*) AS copies,
       COUNT(DISTINCT (sport_key, event_id, captured_at, landed_at, body)) = 1 AS identical
FROM odds_snapshots GROUP BY snapshot_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'event_listings', listing_id, COUNT(*),
       COUNT(DISTINCT (sport_key, captured_at, landed_at, body)) = 1
FROM event_listings GROUP BY listing_id HAVING COUNT(*) > 1
"""

# Every team code of every league for each season 2018-2024, with its page path.
PAGE_GRID_SQL = """
SELECT t.sport_key, t.team, s.season,
       '/teams/' || t.team || '/' || CAST(s.season AS VARCHAR) || '.htm' AS path
FROM (SELECT DISTINCT sport_key, sports_ref_name AS team FROM team_aliases) t
CROSS JOIN (SELECT CAST(range AS INTEGER) AS season FROM range(2018, 2025)) s
"""

# Manifest pages without a successful fetch, and good pages outside the manifest.
MISSING_SCORE_PAGES_SQL = """
WITH grid AS (
  SELECT DISTINCT a.sport_key, a.sports_ref_name AS team, CAST(s.range AS INTEGER) AS season
  FROM team_aliases a CROSS JOIN range(2018, 2025) s
), fetched AS (
  SELECT sport_key, team, season,
         COUNT(*) FILTER (WHERE http_status = 200) AS ok,
         COUNT(*) FILTER (WHERE http_status <> 200) AS failed
  FROM score_pages GROUP BY sport_key, team, season
)
SELECT g.sport_key, g.team, g.season, 'not_fetched' AS issue,
       COALESCE(f.failed, 0) AS failed_fetches
FROM grid g LEFT JOIN fetched f USING (sport_key, team, season)
WHERE COALESCE(f.ok, 0) = 0
UNION ALL
SELECT f.sport_key, f.team, f.season, 'not_in_lookup', f.failed
FROM fetched f LEFT JOIN grid g USING (sport_key, team, season)
WHERE g.team IS NULL AND f.ok > 0
"""
