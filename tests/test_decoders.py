"""Strict JSON decoding: payloads made up for the tests, one for each way to be wrong."""

import pytest

from tests.tables import BASE_MS, ts, write_table
from tidewater.plans import sessions, topics

LOG = [
    ('{"guid":1,"eventId":"e","eventTime":5}', (1, "e", 5, False)),
    (' \t{"guid":1}\r\n', (1, None, None, False)),
    ('{"guid":1,"guid":2}', (2, None, None, False)),
    ('{"guid":"1","eventId":7,"eventTime":"5"}', (None, None, None, False)),
    ('{"guid":null,"eventTime":1.5,"eventTimes":3}', (None, None, None, False)),
    ("{}", (None, None, None, False)),
    ('{"guid":1}{"guid":1}', (None, None, None, True)),
    ('{"guid":1},{"guid":1}', (None, None, None, True)),
    ('{"guid":1} x }', (None, None, None, True)),
    ('{"guid":1}] }', (None, None, None, True)),
    ('{"guid":1', (None, None, None, True)),
    ('[{"guid":1}]', (None, None, None, True)),
    ("7", (None, None, None, True)),
    ("", (None, None, None, True)),
    (None, (None, None, None, True)),
]


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    write_table(spark, folder, "session_log", [(i, ts(BASE_MS), payload) for i, (payload, _) in enumerate(LOG)])
    return folder


def test_client_log_decodes_only_whole_objects(spark, log_dir):
    got = sessions.parse_json(spark, log_dir).orderBy("recv_seq").collect()
    assert [(r.guid, r.event_id, r.event_time, r.corrupt) for r in got] == [want for _, want in LOG]


def test_client_log_reasons(spark, log_dir):
    got = {r.recv_seq: r.reason for r in sessions.session_log_validate(spark, log_dir).collect()}
    reasons = [None, "missing_event", "missing_event", "bad_time", "missing_guid", "missing_guid"]
    assert got == dict(enumerate(reasons + ["malformed"] * (len(LOG) - len(reasons))))


def test_friends_keep_json_types(spark, tmp_path):
    friends = '[{"name":5,"info":{"addr":"here","gender":1}},{"name":"n","info":"x"},7,null,{}]'
    payloads = ['{"id":1,"friends":%s}' % friends, '{"id":2,"friends":{"name":"n"}}', '{"id":3,"friends":[]}']
    write_table(spark, str(tmp_path), "user_topic", [(0, i, ts(BASE_MS), None, p) for i, p in enumerate(payloads)])
    got = [r.friends for r in topics.user_profile_decode(spark, str(tmp_path)).orderBy("id").collect()]
    assert got == [[(None, ("here", None)), ("n", None), None, None, (None, None)], None, []]
