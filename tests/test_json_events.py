"""JSON archives: one row for each line, whatever it holds."""

from __future__ import annotations

from tidemark.sources.events import classify_archive_lines, read_json_events


def test_lines_are_judged_one_by_one(spark, tmp_path):
    # The events are made up for the test, the broken ones too.
    good = '{"id":"1","type":"PushEvent","actor":{"login":"a"},"created_at":"2026-03-02T00:27:55Z"}'
    lines = [good, good + good, good + " junk", f"[{good},{good}]", "[]", good + ",0] junk", "", good.replace('"1"', "10"), good[:40]]
    (tmp_path / "x.json").write_text("\n".join(lines) + "\n")
    rows = [(r.id, r.actor and r.actor.login, r.type, r.corrupt) for r in read_json_events(spark, str(tmp_path / "x.json")).collect()]
    bad = (None, None, None, True)
    assert rows == [("1", "a", "PushEvent", False), bad, bad, bad, bad, bad, (None, "a", "PushEvent", False), bad]
    raw = spark.createDataFrame([(x,) for x in lines], "line string")
    reasons = [r.reason for r in classify_archive_lines(raw).collect()]
    assert reasons == [None, *["not_json"] * 5, "blank", "missing_field", "not_json"]


def test_filters_do_not_parse_a_line_again(spark, tmp_path):
    (tmp_path / "x.json").write_text('{"id":"1","type":"PushEvent","actor":{"login":"ann"}}\n')
    events = read_json_events(spark, str(tmp_path / "x.json")).where("not corrupt and id is not null and type = 'PushEvent'")
    plan = events.select("id", "actor.login")._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("parseJson("), plan.count("from_json(")) == (1, 1)
