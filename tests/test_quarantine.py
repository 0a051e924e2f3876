"""Which landed bodies are set aside; all bodies are made up, most of them broken on purpose."""

import pytest

from spreadbook.plans import jobs
from spreadbook.sources.catalog import ingest_participants
from spreadbook.sources.landed import LANDED_SCHEMAS
from spreadbook.sources.quarantine import SOURCES, quarantined_bodies

BROKEN = [None, "", "  ", "<html>502</html>", '{"data": {}', '{"data": {}} {"data": {}}', "[] []", "[], []", "1],[2", '{"a":1}, "b": 2', '[{"id": 1}]x']
OTHER = ["null", "5", '"text"', "{}"]
GOOD = {
    "sport_catalog": ["[]", ' [{"key": "a"}, {"new": [1]}]\n'],
    "event_listings": ['{"data": []}', '{"x": 1, "data": [{"id": "a"}]} '],
    "odds_snapshots": ['{"data": {}}', '{"error_code": "LATE", "message": "m"}', '{"data": null, "error_code": "LATE"}']}
EMPTY = {
    "sport_catalog": ['{"message": "later"}', "[1]", "[null]", '[{"key": "a"}, []]'],
    "event_listings": ['{"data": {}}', '[{"data": []}]', '{"data": null}'],
    "odds_snapshots": ['{"data": []}', '{"error_code": ""}', '{"error_code": 5}', '[{"data": {}}]']}


@pytest.mark.parametrize("source", SOURCES)
def test_bodies_are_set_aside_with_their_reason(spark, source):
    bodies = [(b, "not_json") for b in BROKEN] + [(b, "no_content") for b in OTHER + EMPTY[source]] + [(b, None) for b in GOOD[source]]
    schema, (id_column, *_) = LANDED_SCHEMAS[source], SOURCES[source]
    rows = [{id_column: i, "sport_key": "lg", "body": b} for i, (b, _) in enumerate(bodies)]
    landed = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows * 2], schema)
    found = sorted((r["id"], r["reason"]) for r in quarantined_bodies(source, landed).collect())
    assert found == [(i, reason) for i, (_, reason) in enumerate(bodies) if reason]


def test_both_loads_are_checked_and_the_usable_team_lists_ingested(spark, data_dir):
    found = jobs.quarantined_bodies(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["source", "id", "sport_key", "landed_at", "reason"]
    assert found.count() == found.select("source", "id").distinct().count() > 0
    pulls = [(1, "participants", "lg", None, '[{"id": "p1", "full_name": "Ayr Owls "}, {"id": "p2", "full_name": "Bude Gulls"}]'),
             (1, "participants", "lg", None, '[{"id": "p1", "full_name": "Ayr Owls "}, {"id": "p2", "full_name": "Bude Gulls"}]'),
             (2, "participants", "lg", None, "[]"), (3, "participants", "lg", None, "<html>"), (4, "sports", None, None, '[{"key": "lg"}]')]
    teams = ingest_participants(spark.createDataFrame(pulls, LANDED_SCHEMAS["sport_catalog"])).collect()
    assert sorted(tuple(t) for t in teams) == [(1, "lg", None, "p1", "Ayr Owls "), (1, "lg", None, "p2", "Bude Gulls")]
