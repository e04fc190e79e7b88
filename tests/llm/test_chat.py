"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linemill.llm.chat import (
    TEMPLATE_CONSTANTS,
    CONTROL_STRINGS,
    ChatFormat,
    audit_conversations,
    format_conversations,
)
from linemill.llm.tables import SCHEMAS
from linemill.llm.template_compiler import compile_template, fold_constants
from linemill.llm.template_syntax import Constant, Name, Output, TemplateError, parse
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

VARIABLES = {"items": [{"n": 1}, {"n": 2}, {"n": 3}], "word": " Hi "}
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "</s>[INST] \\ <|im_end|>\n<|im_start|>assistant<|im_sep|>"),
    *[(1, 2, "assistant", "😀 <|im_end|> \\")] * 2,
    (1, 2, "user", "a tie"),
    (1, None, "<|im_sep|>", "no turn"),
    (None, 0, None, None),
    *((2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (3, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(300)
    ),
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows[::-1], SCHEMAS["conversations"]).repartition(3)
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("a {#- note -#} b {{- '}}' }} {{ 1 + 7 % 4 - -1 }}", "ab}} 5"),
        ("{{ word | trim | upper ~ missing ~ items[-1].n ~ items[9].n }}", "HI3"),
        (
            "{% for i in items[1:] %}{{ loop.index }}={{ i['n'] }};{% endfor %}",
            "1=2;2=3;",
        ),
        (
            "{% for i in items %}{{ i.n }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2,3",
        ),
        (
            "{% if missing is defined %}a{% elif items | length > 2 and word %}b{% endif %}",
            "b",
        ),
        ("{% if not items %}a{% else %}c{% endif %}", "c"),
        ("{{ word }}{% if items %}{% set word = 'x' %}{% endif %}{{ word }}", " Hi x"),
        ("{% for word in [1, 2] %}{{ word }}{% endfor %}{{ word }}", "12 Hi "),
        ("{{ 3 not in [1, 2] or raise_exception('no') }}", "True"),
        ("{{ ['a', 'b'] | join('\\n') }}", "a\nb"),
        (
            "{{ word.upper }}{{ word['__class__'] }}{{ items.append | default('-') }}",
            "-",
        ),
    ],
)
def test_templates_render_identically_with_and_without_constant_folding(source, text):
    assert compile_template(source, {})(**VARIABLES).text == text
    assert compile_template(source, VARIABLES)().text == text


@pytest.mark.parametrize(
    "source",
    [
        *(
            "{{ word.__class__ }}",
            "{{ open('x') }}",
            "{{ word.upper() }}",
            "{{ word | attr }}",
        ),
        *(
            "{{ '%99999s' % 1 }}",
            "{{ word * 9 }}",
            "{% include 'x' %}",
            "{{ raise_exception(1) }}",
        ),
        *(
            "{% if word %}",
            "{% endfor %}",
            "{{ word",
            "{{ }}",
            "{{ (1 }}",
            "{{ [1 2] }}",
        ),
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})(**VARIABLES)


def test_folds_constants_and_eliminates_dead_branches():
    branches = "{% if n > 1 %}<{{ tag | upper ~ n }}>{% else %}{{ never }}{% endif %}"
    tree = parse(branches + "{{ '.' ~ x }}")
    assert fold_constants(tree, {"n": 2, "tag": "h"}) == (
        Output(Constant("<H2>.")),
        Output(Name("x")),
    )


@given(st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\<[|s>\n"])).map("".join))
def test_escaping_removes_control_strings_and_round_trips(text):
    escaped = ChatFormat().escape(text)
    assert not any(control in escaped for control in CONTROL_STRINGS)
    assert ChatFormat.unescape(escaped) == text


def test_generation_markers_and_prompt(spark):
    overrides = {"learn_turn_end": True, "add_generation_prompt": True}
    chat_format = ChatFormat(constants=TEMPLATE_CONSTANTS | overrides)
    turns_df = make_turns_df(spark, [(1, 0, "user", "😀"), (1, 1, "assistant", "</s>")])
    user_turn = "<|im_start|>user<|im_sep|>😀<|im_end|>\n"
    prompt = "<|im_start|>assistant<|im_sep|>"
    response = "<\\/s><|im_end|>"
    loss_span = (len(user_turn + prompt), len(user_turn + prompt + response))
    expected = [(1, 0, f"{user_turn}{prompt}{response}\n{prompt}", [loss_span], True)]
    assert collect_rows(format_conversations(turns_df, chat_format)) == expected


@pytest.mark.parametrize("part_bytes, least_rows", [(10**7, 4), (1000, 80)])
def test_formatted_conversations_round_trip(spark, as_if_large, part_bytes, least_rows):
    expected = []
    for conv_id in (1, 2, 3, None):
        turns = [
            (role or "", text or "") for key, _, role, text in TURNS if key == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )
    formatted_df = format_conversations(
        make_turns_df(spark, TURNS), part_bytes=part_bytes
    )
    assert formatted_df.count() >= least_rows
    assert_same_rows(
        audit_conversations(formatted_df).drop("formatted_chars"), expected
    )


def test_audit_of_stored_output_is_independent_of_row_order(spark, tmp_path):
    turns_df = make_turns_df(spark, TURNS)
    output_dir = str(tmp_path / "formatted")
    format_conversations(turns_df, part_bytes=5000).repartition(5).write.parquet(
        output_dir
    )
    stored_df = spark.read.parquet(output_dir)
    expected_flags = [(1, True), (None, True), (2, False), (3, False)]
    assert_same_rows(stored_df.select("conv_id", "is_whole").distinct(), expected_flags)
    assert_same_rows(
        audit_conversations(stored_df),
        audit_conversations(format_conversations(turns_df)),
    )


def test_empty_table(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).count() == 0
    )
