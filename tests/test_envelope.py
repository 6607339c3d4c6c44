"""Classification and explosion of API response bodies."""

from __future__ import annotations

# Made-up response bodies: good, empty, truncated and deliberately broken envelopes.
ROWS = [
    (1, 200, '[{"pages":1},[{"country":{"id":"AA","value":"Aland"},"date":"2020","value":1.5}]]', "ok", 1),
    (2, 200, '[{"pages":1},[{"country":{"value":"Aland"},"date":"2019","value":null}]]', "ok", 1),
    (3, 200, '[{"pages":1},[]]', "ok", 0),
    (4, 200, '[{"pages":0},null]', "envelope", 0),
    (5, 200, '[{"message":"bad code"}]', "envelope", 0),
    (6, 200, "<html>", "envelope", 0),
    (7, 200, '[{"pages":2},[{"country":{"value":"Aland"},"date":"2018","value":3}]]', "truncated", 1),
    (8, 503, "unavailable", "status", 0),
    (9, 200, None, "envelope", 0),
    (10, 200, '[{},[{"country":{"value":"\\u00c5land"},"date":"2017","value":4}]]', "ok", 1),
    (11, 200, '{"pages":1}', "envelope", 0),
    (12, 200, '[{"pages":1},"[1]"]', "envelope", 0),
    (13, 404, '[{"pages":1},[]]', "status", 0),
]


def frame(spark):
    return spark.createDataFrame(
        [(i, 1, "CODE", "url", s, b) for i, s, b, _, _ in ROWS],
        "response_id long, batch_id long, indicator_code string, url string, status int, body string",
    )


def test_status_modes(spark):
    from panelforge.functions.envelope import status_accepted

    df = spark.createDataFrame([(200,), (204,), (301,), (404,), (503,), (None,)], "status int")
    got = df.select("status", status_accepted("status", "strict").alias("s"), status_accepted("status", "lenient").alias("l"))
    rows = {r.status: (r.s, r.l) for r in got.collect()}
    assert rows == {200: (True, True), 204: (False, True), 301: (False, True), 404: (False, False),
                    503: (False, False), None: (False, False)}
