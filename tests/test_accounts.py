"""Test request batching and reply processing for the account service. All replies are synthetic."""

import math

import pytest

from rookwatch.operators import accounts
from rookwatch.operators.cohorts import create_cohort
from rookwatch.operators.games import explode_sides
from tests.compare import collect_by_key, collect_dicts
from tests.rows import at, game, make_games_df, make_replies_df, make_reply

MARKED_ACCOUNT_JSON = '{"username": "ann", "tosViolation": true}'
REPLY_BODY_CASES = {
    f"[{MARKED_ACCOUNT_JSON}]": [("ann", True)],
    f" [\n{MARKED_ACCOUNT_JSON} , {MARKED_ACCOUNT_JSON}]\n": [("ann", True)] * 2,
    f'[7, "bob", null, [{MARKED_ACCOUNT_JSON}], {{"username": 7}}, {MARKED_ACCOUNT_JSON}]': [
        ("ann", True)
    ],
    '[{"tosViolation": "true", "username": " \\u00c8ve\\n"}]': [(" Ève\n", False)],
    f'[{{"username": "bob", "tosViolation": 1, "profile": {MARKED_ACCOUNT_JSON}}}]': [
        ("bob", False)
    ],
    '[{"username": "bob", "id": 1, "id": 2, "Username": "x"}]': [("bob", False)],
    '[{"username": "", "rating": 1e999}]': [("", False)],
    '[{"username":"d","profile":{"x":1,"x":2}},"s",{"username":"e"}]': [
        ("d", False),
        ("e", False),
    ],
    r'["{\"username\": \"x\"}", "{\u0022username\u0022: \u0022x\u0022}"]': [],
    r'[{"username": "a\\\"b\\"}]': [('a\\"b\\', False)],
    f'[{MARKED_ACCOUNT_JSON}, "\\x"]': [],
    f"[{MARKED_ACCOUNT_JSON}": [],
    f"[{MARKED_ACCOUNT_JSON},]": [],
    f"[{MARKED_ACCOUNT_JSON}] trailing": [],
    f"[{MARKED_ACCOUNT_JSON}]]": [],
    f"[{MARKED_ACCOUNT_JSON}], []": [],
    f"[{MARKED_ACCOUNT_JSON}], null] trailing": [],
    "[{'username': 'ann'}]": [],
    MARKED_ACCOUNT_JSON: [],
    "<html>Bad gateway</html>": [],
    "[]": [],
    None: [],
}


def test_decodes_accounts_only_from_valid_json_arrays(spark):
    replies = {body: make_reply(body=body) for body in REPLY_BODY_CASES}
    decoded = accounts.decode_replies(
        make_replies_df(spark, list(replies.values()) * 2)
    ).collect()
    assert {
        body: sorted(
            (row.username, row.tos_violation)
            for row in decoded
            if row.reply_id == reply["reply_id"]
        )
        for body, reply in replies.items()
    } == REPLY_BODY_CASES


@pytest.mark.parametrize("count", [0, 1, 299, 300, 301, 600])
def test_batches_are_full_and_contain_each_name_once(spark, as_if_large, count):
    names = [f"player{number}" for number in range(count)]
    batches = (
        accounts.lookup_batches(create_cohort(spark, names), [300])
        .orderBy("batch")
        .collect()
    )
    assert [row.batch for row in batches] == list(range(math.ceil(count / 300)))
    assert all(row.n == 300 for row in batches[:-1])
    assert all(row.n == len(row.body.split(",")) for row in batches)
    assert sorted(name for row in batches for name in row.body.split(",")) == sorted(
        names
    )


def test_any_tos_violation_confirms_suspect_case_insensitively(spark):
    replies = [
        make_reply(CYD=True, ann=None, bob=False, eve=True),
        make_reply(at(days=1), cyd=False),
    ]
    suspects_df = create_cohort(spark, ["ann", "bob", "cyd", "Cyd", "cyd ", "dee"])
    assert set(
        collect_by_key(
            accounts.filter_confirmed_suspects(
                suspects_df, make_replies_df(spark, replies)
            )
        )
    ) == {"cyd", "Cyd"}


def changing_marks(spark):
    flag_history = [(1, False), (2, False), (2, True), (3, True), (5, None), (7, True)]
    return make_replies_df(
        spark, [make_reply(at(days=day), Ann=flag) for day, flag in flag_history]
    )


def test_mark_periods_alternate_without_gaps(spark, either_size):
    periods = collect_dicts(
        accounts.build_mark_periods(changing_marks(spark)).orderBy("valid_from")
    )
    assert [tuple(row.values()) for row in periods] == [
        ("ann", at(days=1), at(days=2), False, 1),
        ("ann", at(days=2), at(days=5), True, 2),
        ("ann", at(days=5), at(days=7), False, 1),
        ("ann", at(days=7), None, True, 1),
    ]


def test_games_join_to_account_status_as_of_start_time(spark, either_size):
    games = [
        game("ANN", "bob", started_at=at(days=day)) for day in (0, 1.9, 2, 4, 5, 6, 9)
    ]
    result_df = accounts.find_games_while_marked(
        explode_sides(make_games_df(spark, games)), changing_marks(spark)
    )
    assert {row["started_at"]: row["seen_at"] for row in collect_dicts(result_df)} == {
        at(days=2): at(days=2),
        at(days=4): at(days=3),
        at(days=9): at(days=7),
    }
