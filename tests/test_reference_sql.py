import duckdb
import pytest

from spreadbook.operators import quality, reference_sql, teams
from spreadbook.sources.landed import landed_path, read_landed


def duck(root, sql):
    con = duckdb.connect()
    for t in ("odds_snapshots", "event_listings", "team_aliases", "score_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landed_path(root, t)}')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audits_match_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    dup = quality.duplicate_deliveries(read_landed(spark, root, "odds_snapshots"),
                                       read_landed(spark, root, "event_listings"))
    assert sorted(map(tuple, dup.collect())) == duck(root, reference_sql.DUPLICATE_DELIVERIES_SQL)
    lookup = teams.team_lookup(read_landed(spark, root, "team_aliases"))
    grid = teams.page_grid(lookup)
    assert sorted(map(tuple, grid.collect())) == duck(root, reference_sql.PAGE_GRID_SQL)
    missing = teams.missing_score_pages(grid, read_landed(spark, root, "score_pages"))
    assert sorted(map(tuple, missing.collect())) == duck(root, reference_sql.MISSING_SCORE_PAGES_SQL)
