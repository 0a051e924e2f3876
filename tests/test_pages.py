import datetime as dt

from pyspark.sql import functions as F

from spreadbook.sources import pages
from spreadbook.sources.landed import LANDED_SCHEMAS


def cells(values, first_tag="th"):
    out = [f"<{first_tag}>{values[0]}</{first_tag}>"]
    out += [f"<td>{v}</td>" for v in values[1:]]
    return "<tr>" + "".join(out) + "</tr>"


def game(week, date, time, venue, opp, pf, pa, ot=""):
    return cells([week, "Sun", date, time, '<a href="/b.htm">boxscore</a>', "W", ot, "1-0",
                  venue, f'<a href="/t.htm">{opp}</a>', pf, pa] + [""] * 13)


def page(rows, extra_first_table=True):
    # A made-up schedule page: a stats table, a commented-out table, then the games.
    head = "<table><tr><th>Player</th></tr><tr><th>x</th><td>1</td></tr></table>" \
        if extra_first_table else ""
    comment = "<!-- <table><tr><td>hidden</td></tr></table> -->"
    header = "<tr>" + "".join("<th>h</th>" for _ in range(25)) + "</tr>"
    return f"<html><body>{head}{comment}<table id='games'>{header}{''.join(rows)}</table></body></html>"


def landed(spark, html_pages):
    rows = [(i + 1, "lg", "aaa", 2021, "/teams/aaa/2021.htm",
             dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i), status, html)
            for i, (status, html) in enumerate(html_pages)]
    return spark.createDataFrame(rows, LANDED_SCHEMAS["score_pages"])


def test_cells_flags_and_kickoffs(spark):
    rows = [
        game("1", "September 12", "1:00PM ET", "", "Rock &amp; Roll", "24", "20", "OT"),
        game("2", "September 19", "4:25PM ET", "@", "Caf&#233; Club", "", ""),
        game("3", "September 26", "8:20PM ET", "N", "Neutral", "Canceled", "Canceled"),
        cells(["4", "", "", "", "", "", "", "", "", "Bye Week"] + [""] * 15),
        cells(["", "", "Playoffs"] + [""] * 22),
        game("Wild Card", "January 2", "4:25PM ET", "", "Late Game", "10", "7"),
        cells(["5", "Sun", "October 3"]),
    ]
    df = landed(spark, [(200, page(rows))])
    out = {r["week_no"]: r for r in pages.ingest_score_pages(df).collect()}
    assert set(out) == {"1", "2", "3", "Wild Card"}
    assert out["1"]["is_home_team"] is True and out["1"]["overtime"] is True
    assert out["2"]["is_home_team"] is False and out["3"]["is_home_team"] is False
    assert out["1"]["opponent"] == "Rock & Roll"
    assert out["2"]["opponent"] == "Café Club"
    assert out["2"]["team_score"] is None
    assert out["1"]["kickoff_datetime"] == dt.datetime(2021, 9, 12, 17, 0)
    assert out["Wild Card"]["kickoff_datetime"] == dt.datetime(2022, 1, 2, 21, 25)
    assert out["1"]["kickoff_timezone"] == "UTC"
    bad = pages.quarantined_pages(df).collect()
    assert [(r["reason"], r["row_number"]) for r in bad] == [("cell_count", 7)]


def test_page_rows_skip_header_rows_and_latest_fetch_wins(spark):
    rows = [game("1", "September 12", "1:00PM ET", "", "A", "24", "20")]
    newer = [game("1", "September 12", "1:00PM ET", "", "A", "31", "20")]
    df = landed(spark, [(200, page(rows)), (200, page(newer)), (429, "Too many requests"),
                        (200, "<html>no tables</html>")])
    raw = pages.score_page_rows(df).where(F.col("page_id") == 1).collect()
    assert [r["row_number"] for r in raw] == [1]
    assert raw[0]["cell_count"] == 25
    # Pages 1, 2 and 4 are successful fetches of one team-season; page 4, the latest, has no games.
    scores = pages.ingest_score_pages(df).collect()
    assert scores == []
    reasons = sorted(r["reason"] for r in pages.quarantined_pages(df).collect())
    assert reasons == ["http_status", "no_games_table"]


def test_ambiguous_and_unreadable_times(spark):
    rows = [game("1", "Septembr 12", "1:00PM ET", "", "A", "1", "2"),
            game("2", "November 7", "1:30AM ET", "", "B", "1", "2")]
    out = {r["week_no"]: r["kickoff_datetime"]
           for r in pages.ingest_score_pages(landed(spark, [(200, page(rows))])).collect()}
    assert out["1"] is None
    assert out["2"] is not None
