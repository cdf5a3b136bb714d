"""Test jobs on small inputs against hand-computed results. All rows, including chat turns, are synthetic."""

import json
import math
from datetime import date

import pytest

from assaylake.plans import clinical, conversations, memory, search
from tests.comparison import assert_same_rows
from tests.rows import at, bitstring, make_change, write_input_file

SECONDS_PER_DAY = 86_400


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TRIALS = rows(
    "trial_id phase indication drug sponsor country start_date enrollment responders pfs_months",
    (1, "III", "lung", " Émab", "Öst ", "A", date(2020, 1, 1), 10, 5, 2.0),
    (2, "III", "lung", "émab", "öst", "A", date(2020, 12, 31), 30, 3, 5.0),
    (3, "III", "lung", "other", "öst", "B", None, 0, 0, None),
    (4, "I/II", "Lung", None, None, "A", date(2021, 1, 1), -5, None, 1.0),
    (5, None, None, None, None, None, None, 2, 3, None),
)
REPORTS = rows(
    "report_id trial_id grade reported_at",
    (1, 1, 3, at(5)),
    (1, 1, 3, at(5)),
    (2, 1, 5, at(5)),
    (3, 1, 9, at(1)),
    (4, 1, 4, at(31 * SECONDS_PER_DAY - 1)),
    (5, 1, 3, at(31 * SECONDS_PER_DAY)),
    (6, 3, 3, at(1)),
    (7, 5, None, at(1)),
    (8, 5, 1, at(1)),
    (9, 5, 2, at(1)),
    *((report_id, 99, 3, at(7)) for report_id in range(10, 14)),
)
CASES = rows(
    "case_id revision country cancer_type sex age_band diagnosed_on last_seen_on died",
    (1, 1, "A", "liver", "F", "old", date(2020, 1, 1), date(2020, 6, 1), True),
    *[(1, 2, "A", "lung", "F", "old", date(2020, 1, 1), date(2021, 6, 1), True)] * 2,
    (2, 1, "A", "lung", "F", "old", date(2021, 1, 1), date(2020, 6, 1), True),
    (3, 1, "B", "lung", "F", "old", date(2020, 1, 1), date(2020, 6, 1), None),
    (4, 1, "C", "skin", "F", "old", date(2020, 1, 1), None, False),
)
POPULATIONS = rows(
    "country pop_year sex age_band people",
    ("A", 2020, "F", "old", 100_000),
    ("A", 2020, "M", "old", None),
    ("A", 2021, "F", "old", 0),
    ("B", 2020, "F", "old", 300_000),
    ("B", 2020, "M", "old", 100_000),
)


def make_tool_call(call_id: str | None, name: str | None, **arguments) -> dict:
    return {"id": call_id, "name": name, "args": json.dumps(arguments)}


def log(request_id: int, *events: dict) -> list[dict]:
    """Build a request's event log, with events one second apart and each event duplicated."""
    return [
        {"request_id": request_id, "seq": seq, "ts": at(seq), **event}
        for seq, event in enumerate(events)
    ] * 2


def make_final_event(*calls: dict, content: str | None = None) -> dict:
    return {
        "kind": "final",
        "calls": list(calls),
        "content": content,
        "ends_update": True,
    }


def make_tool_result(
    call_id: str | None, content: str | None = None, blocks: list[str] | None = None
) -> dict:
    return {
        "kind": "tool_result",
        "tool_call_id": call_id,
        "content": content,
        "blocks": blocks,
    }


TOOL_LOG = log(
    1,
    make_tool_result("a", "too early"),
    make_final_event(
        make_tool_call("a", "first"),
        make_tool_call("a", "second"),
        make_tool_call(None, None),
        content="dropped",
    ),
    make_tool_result("a", "ignored", ["1", '"x"']),
    make_tool_result(None),
    make_final_event(make_tool_call("b", "first")),
    {"kind": "chunk", "content": "do"},
    make_final_event(content="done"),
    make_tool_result("b", "late"),
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for table_name, content in tables.items():
            write_input_file(tmp_path, table_name, content)
        return job(spark, str(tmp_path))

    return run_job


def test_trials_by_phase(run):
    expected = [
        ("lung", 0, 0, 3, 0, 0, 3),
        ("Lung", 0, 0, 0, 0, 1, 1),
        (None, 0, 0, 0, 0, 1, 1),
    ]
    assert_same_rows(run(clinical.trials_by_phase, trials=TRIALS), expected)


def test_enrollment_summary(run):
    assert_same_rows(
        run(clinical.enrollment_summary, trials=TRIALS),
        [
            ("III", 2020, 2, 2, 40, 20.0, 10, 30),
            ("III", None, 1, 1, 0, 0.0, 0, 0),
            ("I/II", 2021, 1, 0, 0, None, None, None),
            (None, None, 1, 1, 2, 2.0, 2, 2),
        ],
    )


def test_sponsor_portfolio(run):
    assert_same_rows(
        run(clinical.sponsor_portfolio, trials=TRIALS),
        [("öst", 3, 2, 40), (None, 2, 0, 2)],
    )


def test_adverse_event_rates(run):
    expected = [
        ("émab", "III", 2, 40, 5, 4, 12.5, 10.0),
        (None, None, 1, 2, 3, 0, 150.0, 0.0),
    ]
    assert_same_rows(
        run(clinical.adverse_event_rates, trials=TRIALS, adverse_events=REPORTS),
        expected,
    )


def test_burden_versus_trials(run):
    assert_same_rows(
        run(clinical.burden_versus_trials, trials=TRIALS, cancer_cases=CASES),
        [
            ("A", "lung", 2, 2, 2, 40, 1000.0),
            ("B", "lung", 1, 0, 1, 0, 1000.0),
            ("A", "Lung", 0, 0, 1, 0, None),
            ("C", "skin", 1, 0, 0, 0, 0.0),
        ],
    )


def test_country_comparison(run):
    assert_same_rows(
        run(clinical.country_comparison, cancer_cases=CASES, populations=POPULATIONS),
        [
            ("lung", "A", 1, 100_000, 1.0, 0.4, 2.5),
            ("lung", "B", 1, 400_000, 0.25, 0.4, 0.625),
            ("skin", "A", 0, 100_000, 0.0, 0.0, None),
            ("skin", "B", 0, 400_000, 0.0, 0.0, None),
        ],
    )


def test_mortality_rate(run):
    assert_same_rows(
        run(clinical.mortality_rate, cancer_cases=CASES, populations=POPULATIONS),
        [
            ("A", 2020, "lung", 1, 100_000, 1.0),
            ("A", 2021, "lung", 1, 0, None),
            ("B", 2020, "lung", 0, 400_000, 0.0),
            ("A", 2020, "skin", 0, 100_000, 0.0),
            ("A", 2021, "skin", 0, 0, None),
            ("B", 2020, "skin", 0, 400_000, 0.0),
        ],
    )


def test_incidence_questions(run):
    questions = [
        {"question_id": 1, "measure": "incidence", "cancer_types": []},
        {
            "question_id": 2,
            "measure": "mortality",
            "cancer_types": ["lung", "lung"],
            "top_n": 1,
        },
        {
            "question_id": 3,
            "measure": "incidence",
            "sexes": ["M", "M"],
            "countries": ["A", "B", "C"],
        },
        {"question_id": 4, "measure": "incidence", "year_from": 2021, "year_to": 2020},
        {"question_id": 5, "measure": "incidence", "top_n": 0},
        {"question_id": 6},
    ]
    assert_same_rows(
        run(
            clinical.answer_incidence_questions,
            research_questions=questions,
            cancer_cases=CASES,
            populations=POPULATIONS,
        ),
        [
            (1, 1, "A", 1, 100_000, 1.0),
            (1, 2, "B", 1, 400_000, 0.25),
            (2, 1, "A", 1, 100_000, 1.0),
            (3, 1, "B", 0, 100_000, 0.0),
        ],
    )


def test_trial_questions(run):
    conditions = [
        {"drugs": ["ÉMAB ", "émab"]},
        {"top_n": 0},
        {"year_to": 2020, "phases": ["III"], "top_n": 1},
        {"countries": ["*"]},
    ]
    questions = [
        {"question_id": i, "measure": "trials", **filters}
        for i, filters in enumerate(conditions)
    ]
    result_df = run(
        clinical.answer_trial_questions,
        research_questions=questions,
        trials=TRIALS,
        adverse_events=REPORTS,
    )
    assert_same_rows(
        result_df,
        [
            (0, 1, 2, "émab", "III", date(2020, 12, 31), 2, 40, 4, 0.2, 3.5, None),
            (0, 2, 1, " Émab", "III", date(2020, 1, 1), 2, 40, 4, 0.2, 3.5, None),
            (1, 0, None, None, None, None, 5, 42, 5, 0.2, 2.0, None),
            (2, 1, 2, "émab", "III", date(2020, 12, 31), 2, 40, 4, 0.2, 3.5, None),
            (3, 0, None, None, None, None, 0, 0, 0, None, None, None),
        ],
    )


def test_remembered_focus_trials(run):
    writes = rows(
        "op_id user_id op value_json",
        (1, "a.b", "save", '{"cancer_type": "skin", "cancer_type": " LUNG "}'),
        (2, "deleted", "save", '{"cancer_type": "lung"}'),
        (3, "deleted", "delete", None),
        (4, "replaced", "save", '{"cancer_type": "lung"}'),
        (5, "replaced", "save", '{"cancer_type": ["lung"]}'),
    )
    ops = [{**write, "ts": at(0), "memory_key": "research_focus"} for write in writes]
    assert_same_rows(
        run(clinical.remembered_focus_trials, memory_ops=ops, trials=TRIALS),
        [
            ("a-b", "lung", 1, 2, "émab", date(2020, 12, 31)),
            ("a-b", "lung", 2, 1, " Émab", date(2020, 1, 1)),
            ("a-b", "lung", 3, 3, "other", None),
        ],
    )


def test_stream_safety_alerts(run):
    assert_same_rows(
        run(clinical.stream_safety_alerts, trials=TRIALS, adverse_events=REPORTS),
        [
            (1, date(2026, 1, 1), 3, 1, at(31 * SECONDS_PER_DAY - 1), " Émab", "Öst "),
            (99, date(2026, 1, 1), 4, 0, at(7), None, None),
        ],
    )


def test_passage_search(run):
    documents = rows(
        "doc_id text source",
        (1, "Cat cat dog!", "s"),
        (2, "dog", None),
        (3, "fish bird", "s"),
        (4, "?!", "s"),
        (5, None, "s"),
    )
    questions = rows("item_id text", (1, "DOG, cat and cat"), (2, "nothing"), (3, None))
    # BM25 inputs: three documents have terms, with an average length of 2. One contains "cat" and two contain "dog".
    cat_idf = math.log(1 + 2.5 / 1.5)
    dog_idf = math.log(1 + 1.5 / 2.5)
    expected = [
        (1, 1, 1, "s", cat_idf * 4.4 / 3.65 + dog_idf * 2.2 / 2.65),
        (1, 2, 2, None, dog_idf * 2.2 / 1.75),
    ]
    assert_same_rows(
        run(search.passage_search, documents=documents, benchmark=questions), expected
    )


def test_stream_similarity_watch(run):
    queries = rows(
        "query_id bitstring num_results",
        (1, bitstring(range(4)), 0),
        (2, bitstring([]), 5),
        (3, "1111", 5),
    )
    changes = [
        *[make_change(1, 7, "insert", "three fifths", [0, 1, 2, 9])] * 2,
        make_change(2, 8, "delete", "three fifths", range(4)),
        make_change(3, 8, "update", "half", [0, 1]),
        make_change(4, 8, "insert", "blank", []),
        make_change(5, 8, "insert", "none"),
    ]
    result_df = run(
        search.stream_similarity_watch, search_queries=queries, compound_changes=changes
    )
    assert_same_rows(result_df, [(1, 1, "three fifths", 7, 0.6)])


def test_pair_tool_results(run):
    assert_same_rows(
        run(conversations.pair_tool_results, agent_events=TOOL_LOG),
        [
            (1, 0, "a", "too early", None, None, None),
            (1, 2, "a", '[1, "x"]', 1, "second", "{}"),
            (1, 3, None, None, None, None, None),
            (1, 7, "b", "late", 4, "first", "{}"),
        ],
    )


def test_tool_usage(run):
    other_events = log(
        2,
        make_final_event(make_tool_call("a", "second")),
        {**make_tool_result("a"), "ts": at(-0.0005)},
    )
    expected = [
        ("first", 2, 1, 2, 2000.0, 3000.0),
        ("second", 2, 2, 2, 499.75, 1000.0),
        (None, 1, 1, 0, None, None),
    ]
    assert_same_rows(
        run(conversations.tool_usage, agent_events=TOOL_LOG + other_events), expected
    )


def test_collect_response(run):
    requests = [
        {
            "request_id": 1,
            "custom_inputs": {"user_id": ""},
            "context": {"user_id": "u"},
        },
        {"request_id": 2, "error_text": ""},
    ]
    events = (
        TOOL_LOG
        + log(2, make_final_event(content="failed"))
        + log(3, make_final_event(content="unknown"))
    )
    expected_items = [
        ("function_call_output", "a", None, "too early"),
        ("function_call", "a", "first", "{}"),
        ("function_call", "a", "second", "{}"),
        ("function_call", None, None, "{}"),
        ("function_call_output", "a", None, '[1, "x"]'),
        ("function_call_output", None, None, None),
        ("function_call", "b", "first", "{}"),
        ("message", None, None, "done"),
        ("function_call_output", "b", None, "late"),
    ]
    result_df = run(
        conversations.collect_response, agent_requests=requests * 2, agent_events=events
    )
    assert_same_rows(
        result_df,
        [(1, position, *item, None) for position, item in enumerate(expected_items)],
    )


def test_deliver_responses(run):
    text = 'resp_placeholder_ "quoted"'
    events = log(
        1,
        make_final_event(make_tool_call(None, "look", up=1)),
        {"kind": "chunk", "content": "r", "ts": at(1.25)},
        make_final_event(content=text),
    )
    events += log(2, {"kind": "chunk"})
    result_df = run(
        conversations.deliver_responses,
        agent_requests=[{"request_id": 1, "response_id": "real"}],
        agent_events=events,
    )
    start = 1_767_225_600.0
    call_item = {
        "id": "fc_1_0_0",
        "type": "function_call",
        "call_id": None,
        "name": "look",
        "arguments": '{"up": 1}',
    }
    message_item = {
        "id": "msg_1_1",
        "type": "message",
        "role": "assistant",
        "status": "completed",
        "content": [{"type": "output_text", "text": text}],
    }
    expected = [
        (1, 0, "response.completed", 0, "real", start, [call_item]),
        (1, 0, "response.created", 0, "real", start, []),
        (1, 1, "response.completed", 2, "real", start + 2, [message_item]),
        (1, 1, "response.created", 1, "real", start + 1.25, []),
        (2, 0, "response.created", 0, None, start, []),
    ]
    for row, (*columns, output) in zip(
        sorted(result_df.collect()), expected, strict=True
    ):
        assert row[:7] == (*columns, len(output))
        assert json.loads(row.response_json) == {
            "id": row.response_id or "resp_placeholder_0000000000000002",
            "created_at": row.created_at,
            "object": "response",
            "status": None,
            "output": output,
        }


def test_search_chain_audit(run):
    source = bitstring([1, 2])
    tool_name = "search_similar_chemicals"
    arguments = [
        {"bitstring": source},
        {"bitstring": bitstring([2, 3])},
        {"bitstring": "01"},
        {"bitstring": 1},
    ]
    events = log(
        1,
        make_final_event(
            make_tool_call("s", tool_name, bitstring=source),
            make_tool_call("e", "get_embedding"),
            make_tool_call("o", "other"),
        ),
        make_tool_result("e", source),
        make_tool_result("e", "Error"),
        make_tool_result("o", bitstring([5])),
        make_final_event(
            *(make_tool_call(None, tool_name, **call_args) for call_args in arguments)
        ),
    )
    assert_same_rows(
        run(conversations.search_chain_audit, agent_events=events),
        [
            (1, 0, 0, None, "no_source", None),
            (1, 4, 0, 1, "copied", 0),
            (1, 4, 1, 1, "altered", 2),
            (1, 4, 2, 1, "malformed", None),
            (1, 4, 3, 1, "no_argument", None),
        ],
    )


def test_thread_summary(run):
    def make_request(request_id: int, thread_id: str, *items: tuple) -> dict:
        input_items = rows("id content", *items)
        return {
            "request_id": request_id,
            "received_at": at(request_id),
            "custom_inputs": {"thread_id": thread_id},
            "input_items": input_items,
        }

    requests = [
        make_request(1, "t", ("m", "asked")),
        *[make_request(2, "t", ("n", "🙂" * 301), ("m", "edited"))] * 2,
        make_request(3, ""),
        make_request(4, "u", (None, None)),
    ]
    result_df = run(
        conversations.thread_summary,
        agent_requests=requests,
        agent_events=log(1, make_final_event(make_tool_call("a", "tool"))),
    )
    assert_same_rows(
        result_df,
        [
            (1, "t", 2, 3, 1, "🙂" * 300),
            (3, None, 1, 0, 0, "NO RESPONSE"),
            (4, "u", 1, 1, 0, ""),
        ],
    )


def test_stream_error_counts(run):
    requests = rows(
        "request_id received_at error_text",
        (1, at(0), None),
        (2, at(3599.999), ""),
        *[(3, at(3600), "PostgreSQL is down")] * 2,
        (4, at(3601), "database  instance"),
    )
    assert_same_rows(
        run(conversations.stream_error_counts, agent_requests=requests),
        [(at(0), 2, 1, 0), (at(3600), 2, 2, 1)],
    )


def test_memory_from_conversations(run):
    def make_save_call(key: object, value: object) -> dict:
        return make_tool_call(
            None, "save_user_memory", memory_key=key, memory_data_json=value
        )

    requests = [
        {"request_id": i, "context": {"user_id": user_id}, "error_text": "x"}
        for i, user_id in enumerate(["a.b", "a-b", ""])
    ]
    events = [
        *log(
            0,
            make_final_event(
                make_save_call("kept", '{"v": 1}'),
                make_save_call("kept", '{"v": 2}'),
                make_save_call("gone", "{}"),
            ),
        ),
        *log(
            1,
            make_final_event(
                make_save_call("kept", "[]"),
                make_save_call(5, "{}"),
                make_save_call("bare", {}),
                make_tool_call(None, "delete_user_memory", memory_key="gone"),
            ),
        ),
        *log(2, make_final_event(make_save_call("no user", "{}"))),
        *log(3, make_final_event(make_save_call("no request", "{}"))),
    ]
    result_df = run(
        memory.memory_from_conversations, agent_requests=requests, agent_events=events
    )
    assert_same_rows(result_df, [("a-b", "kept", '{"v": 2}', 0, 0)])


def test_memory_write_replies(run):
    invalid_types = {
        " [1]": "list",
        '"{}"': "str",
        "false": "bool",
        "null": "NoneType",
        "-1E2": "float",
        "1.0": "float",
        "-0": "int",
    }
    cases = [
        (
            "u",
            "save",
            "100%'s",
            "{}",
            "Successfully saved memory '100%'s' for user.",
            False,
        ),
        ("u", "delete", "", None, "Successfully deleted memory '' for user.", False),
        ("", "save", None, "{", "Cannot save memory - no user_id provided.", False),
        (
            None,
            "delete",
            "k",
            None,
            "Cannot delete memory - no user_id provided.",
            False,
        ),
        ("u", "delete", None, None, None, True),
        *(
            ("u", "save", "k", value, "Failed to save memory: Invalid JSON", True)
            for value in (None, "{} x")
        ),
        *(
            (
                "u",
                "save",
                "k",
                value,
                f"Failed: memory_data must be a JSON object, not {name}",
                False,
            )
            for value, name in invalid_types.items()
        ),
    ]
    ops = rows(
        "op_id user_id op memory_key value_json",
        *((op_id, *case[:4]) for op_id, case in enumerate(cases)),
    )
    result_df = run(
        memory.memory_write_replies, memory_ops=[*ops, *ops, {"op_id": 99, "op": "get"}]
    )
    assert_same_rows(
        result_df.selectExpr("op_id", "reply", "detail IS NOT NULL"),
        [(op_id, *case[4:]) for op_id, case in enumerate(cases)],
    )
