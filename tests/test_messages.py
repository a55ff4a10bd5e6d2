"""Tests for message parsing, flagging and word statistics. All payloads are synthetic, and some are deliberately malformed."""

from unittest import mock

import pytest

from crewhouse.operators import messages, word_usage
from crewhouse.operators.lexicon import (
    MAX_INLINE_BYTES,
    MAX_INLINE_WORDS,
    build_word_table,
)
from crewhouse.sources import topic
from crewhouse.sources.extracts import read_extract
from tests.support import (
    utc_datetime,
    data_dir,
    make_df,
    make_lexicon,
    get_executed_plan,
    make_topic_record,
    collect_sorted_rows,
)

NOON = utc_datetime("2024-05-01T12:00")
MALFORMED = (None, None, None, "MALFORMED")

PAYLOADS = {
    '{"sender": "4100000001", "receiver": 2, "message": "a \\u00e9\\n\\"b\\""}': (
        4100000001,
        2,
        'a é\n"b"',
        "OK",
    ),
    ' {"message": "}{", "more": {"sender": 9}, "receiver": "002", "sender": -1}\n': (
        -1,
        2,
        "}{",
        "OK",
    ),
    '{"sender": 1, "receiver": 2}': (1, 2, None, "OK"),
    '{"sender": 1, "receiver": "1", "message": ""}': (1, 1, "", "SELF"),
    '{"sender": "-1", "receiver": " 2", "message": "x"}': (None, None, "x", "BAD_ID"),
    '{"sender": 1.0, "receiver": 1e3}': (None, None, None, "BAD_ID"),
    '{"sender": 9223372036854775808, "receiver": 9223372036854775807}': (
        None,
        2**63 - 1,
        None,
        "BAD_ID",
    ),
    '{"sender": true, "receiver": [2]}': (None, None, None, "BAD_ID"),
    '{"Sender": 1, "receiver": "٢"}': (None, None, None, "BAD_ID"),
    "{}": (None, None, None, "BAD_ID"),
    '{"sender": 1, "receiver": 2, "message": "cut': MALFORMED,
    '{"sender": 1, "receiver": 2} and more': MALFORMED,
    '{"sender": 1, "receiver": 2}{"sender": 3}': MALFORMED,
    '{"sender": 1, "receiver": 2}]': MALFORMED,
    '[{"sender": 1, "receiver": 2}]': MALFORMED,
    "{'sender': 1, 'receiver': 2}": MALFORMED,
    '{"sender": 01, "receiver": 2}': MALFORMED,
    "null": MALFORMED,
    "": MALFORMED,
    None: MALFORMED,
}

VOCAB = ["a", "b", "rude", "gröb", "it's", 'say"', "${x}"]
MARKED = ["rude", "gröb", "it's", 'say"', "${x}", "unlisted"]
TEXTS = [
    "b  a b zzz",
    "rude",
    "a rude gröb rude",
    "Rude, a",
    "unlisted zzz zzz",
    None,
    "it's ${x}",
    'say"',
    "a\nrude",
]


@pytest.fixture(
    scope="module",
    params=[MAX_INLINE_WORDS, 0],
    ids=["words in the plan", "words by join"],
)
def lexicon(spark, request):
    return make_lexicon(spark, VOCAB, MARKED, request.param)


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        make_topic_record(offset, NOON, 1 + offset % 2, 9, message)
        for offset, message in enumerate(TEXTS)
    ]
    return make_df(
        spark, "chat_topic", [*rows, *rows, make_topic_record(99, NOON, 1, 1, "rude")]
    )


def test_parse_records_returns_expected_fields_and_status(spark):
    records_df = make_df(
        spark,
        "chat_topic",
        [(offset, NOON, None, payload) for offset, payload in enumerate(PAYLOADS)],
    )
    parsed = [
        row[2:] for row in collect_sorted_rows(messages.parse_records(records_df))
    ]
    assert dict(zip(PAYLOADS, parsed, strict=True)) == PAYLOADS


def test_word_table_only_includes_strings_from_valid_json_arrays(spark):
    lines = [
        '["a", "A", "a", null, "", "\\u00e9"]',
        "[]",
        "",
        '["cut',
        '["b"] more',
        '{"c": ["d"]}',
        '"e"',
    ]
    rows = [
        *[(0, "vocab", line) for line in lines],
        (0, "marked", '["é", "x"]'),
        (0, "other", '["y"]'),
    ]
    assert collect_sorted_rows(
        build_word_table(make_df(spark, "word_lists", rows))
    ) == [
        ("A", True, False, False),
        ("a", True, False, False),
        ("x", False, True, False),
        ("é", True, True, True),
    ]


def test_extracts_lexicon_words_in_first_occurrence_order(records, lexicon):
    expected = []
    for offset, message in enumerate(TEXTS):
        vocab_words = [
            word for word in dict.fromkeys((message or "").split(" ")) if word in VOCAB
        ]
        marked_words = [word for word in vocab_words if word in MARKED]
        expected.append(
            (offset, vocab_words, marked_words, "Yes" if marked_words else "No")
        )
    expected_flags = [(offset, flag == "Yes") for offset, _, _, flag in expected]

    with_words_df = messages.messages_with_words(records, lexicon)
    assert (
        collect_sorted_rows(
            with_words_df, "msg_offset", "vocab_words", "marked_words", "is_flagged"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            messages.get_valid_messages(records, lexicon), "msg_offset", "flagged"
        )
        == expected_flags
    )
    assert collect_sorted_rows(
        messages.flagged_messages(records, lexicon), "msg_offset"
    ) == [(n,) for n, flag in expected_flags if flag]


def test_word_statistics_count_each_message_once(records, lexicon):
    deliveries_df = messages.get_valid_deliveries(records)
    usage = {
        word: stats
        for word, *stats in collect_sorted_rows(
            word_usage.compute_marked_word_usage(deliveries_df, lexicon)
        )
    }
    assert (usage["rude"], usage["unlisted"]) == (
        [True, 3, 2, 2, 1],
        [False, 1, 1, 1, 0],
    )
    unknown_words = collect_sorted_rows(
        word_usage.find_unknown_words(deliveries_df, lexicon),
        "word",
        "uses",
        "messages",
        "senders",
    )
    assert unknown_words == [
        ("Rude,", 1, 1, 1),
        ("a\nrude", 1, 1, 1),
        ("unlisted", 1, 1, 1),
        ("zzz", 3, 2, 1),
    ]
    evasions = collect_sorted_rows(
        word_usage.find_flag_evasions(deliveries_df, lexicon), "msg_offset", "hit_words"
    )
    assert evasions == [(3, ["rude"]), (4, ["unlisted"]), (8, ["rude"])]


@pytest.mark.parametrize("length", [257, MAX_INLINE_BYTES + 1])
def test_flags_long_message_ending_in_long_marked_word(spark, length):
    word = "x" * length
    records_df = make_df(
        spark, "chat_topic", [make_topic_record(1, NOON, 1, 2, "a " * 100_000 + word)]
    )
    assert collect_sorted_rows(
        messages.flagged_messages(records_df, make_lexicon(spark, [word], [word])),
        "msg_offset",
    ) == [(1,)]


def test_empty_lexicon_flags_no_messages(spark, records):
    assert (
        collect_sorted_rows(
            messages.flagged_messages(records, make_lexicon(spark, [], []))
        )
        == []
    )


@pytest.mark.parametrize(
    "job", [messages.flagged_messages, messages.messages_with_words]
)
def test_flagging_scans_parses_and_shuffles_once_without_shuffling_text(spark, job):
    records_df = read_extract(spark, data_dir("sf0.001"), "chat_topic")
    long_word = "x" * 257
    plan = get_executed_plan(
        job(records_df, make_lexicon(spark, [*VOCAB, long_word], [*MARKED, long_word]))
    )
    assert [
        plan.count(fragment)
        for fragment in (
            "FileScan",
            "from_json(StructField(sender,StringType",
            "Exchange",
        )
    ] == [1] * 3
    assert "first(message" not in plan


@pytest.mark.parametrize(
    ("choice", "fails"), [({}, True), ({"skip_lost": True}, False)]
)
def test_kafka_stream_fails_on_data_loss_unless_skip_lost_is_set(choice, fails):
    mock_spark = mock.Mock()
    with mock.patch.object(topic, "topic_records"):
        topic.stream_topic(mock_spark, "nowhere:1", "chat", **choice)
    assert (
        mock_spark.readStream.format().options.call_args.kwargs["failOnDataLoss"]
        is fails
    )


def test_same_offset_in_different_partitions_yields_distinct_records(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    rows = collect_sorted_rows(
        topic.topic_records(
            make_df(
                spark, schema, [(b"7", b"{}", 0, 5, NOON), (b"x", None, 1, 5, NOON)]
            )
        )
    )
    assert rows[0][0] != rows[1][0]
    assert [row[1:] for row in rows] == [(NOON, 7, "{}"), (NOON, None, None)]
