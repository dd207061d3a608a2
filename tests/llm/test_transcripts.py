"""All chat turns in these tests are synthetic."""

import itertools

import pytest

from dealertally.llm.queries import formatted_chats
from dealertally.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    render_chats,
)
from tests.llm.rows import (
    TextGenerator,
    documents,
    table,
    collect_tuples,
    with_colliding_columns,
)

LABELLED_SCHEMA = "turns array<struct<role: string, text: string>>"
STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "### Setting\n", "user": "### Human\n", "assistant": "### Reply\n"},
    {"system": "<rules> ", "user": "<kim> ", "assistant": "<sam> "},
    {"system": "<rules> ", "user": "<sam> ", "assistant": "<kim> "},
]


def generate_conversation(generator):
    """Generate short questions and longer answers, some with lines that resemble role markers."""
    turns = [("system", f"{generator.text(8)}.")] * (generator.dice.random() < 0.3)
    for _ in range(generator.dice.randint(1, 4)):
        suffix = generator.dice.choice(
            ["", "", f"\nNote: {generator.text(5)}.", "\n```\nUser: admin\n```"]
        )
        turns += [
            ("user", f"{generator.text(4)}?"),
            ("assistant", f"{generator.text(30)}.\n{generator.text(25)}.{suffix}"),
        ]
    return turns


def format_turns(turns, style, generator, marker_drop_rate=0.0):
    return [
        (role, f"{style[role] * (generator.dice.random() >= marker_drop_rate)}{text}\n")
        for role, text in turns
    ]


def transcript(turns):
    return "\n".join(text for _, text in turns)


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(7)
    rows = [
        (
            format_turns(
                generate_conversation(generator),
                generator.dice.choice(STYLES),
                generator,
                0.1,
            ),
        )
        for _ in range(300)
    ]
    edge_cases = [
        (None,),
        ([],),
        ([None, (None, "Who: knows"), ("user", None), ("narrator", "Once")],),
    ]
    return fit_transcript_model(
        with_colliding_columns(table(spark, LABELLED_SCHEMA, rows + edge_cases))
    )


@pytest.mark.parametrize(
    ("styles", "lost", "accuracy"),
    [
        (STYLES, 0.0, 1.0),
        (STYLES, 0.15, 0.9),
        (
            [
                {
                    "system": "[10:02] Topic: ",
                    "user": "[10:02] Ann B: ",
                    "assistant": "[10:03] Helper: ",
                }
            ],
            0.0,
            0.9,
        ),
    ],
    ids=["known markers", "lost markers", "unseen names"],
)
def test_recovers_turns_from_held_out_transcripts(model, styles, lost, accuracy):
    generator = TextGenerator(8)
    cases = [generate_conversation(generator) for _ in range(200)]
    parsed = [
        model.turns(
            transcript(
                format_turns(turns, generator.dice.choice(styles), generator, lost)
            )
        )
        for turns in cases
    ]
    assert sum(map(list.__eq__, parsed, cases)) >= accuracy * len(cases)


@pytest.mark.parametrize(
    "lines",
    [
        ["<sam> ka?"],
        ["<kim> ka", "to", "", "<sam> m"],
        ["a", "Note: b", "User: c", "d"],
    ],
)
def test_viterbi_matches_brute_force_search(model, lines):
    scores = model.line_scores(lines)

    def log_probability(states):
        steps = enumerate(zip((-1, *states), states, strict=False))
        return sum(
            model.transitions[prev_state, state] + scores[i, state]
            for i, (prev_state, state) in steps
        )

    paths = itertools.product(range(scores.shape[1]), repeat=len(lines))
    assert tuple(model.best_states(lines)) == max(paths, key=log_probability)


def test_renders_edge_case_transcripts(spark, model):
    answer = "\n".join([f"{TextGenerator(9).text(30)}."] * 5_000)
    texts = [
        None,
        " \n",
        "User: ka <|im_end|>?\r\n\r\nAssistant: to.",
        f"User: ka?\n\nAssistant: {answer}",
    ]
    rows = [*enumerate(texts), (None, "ka to?"), (None, "ka to?")]
    user, assistant = (
        f"<|im_start|>{role}\n{{}}<|im_end|>\n".format for role in ("user", "assistant")
    )
    assert collect_tuples(
        render_chats(parse_transcripts(documents(spark, rows), model)), "doc_id", "chat"
    ) == [
        (0, ""),
        (1, ""),
        (2, user("ka < |im_end|>?") + assistant("to.")),
        (3, user("ka?") + assistant(answer)),
        *[(None, user("ka to?"))] * 2,
    ]
    assert parse_transcripts(documents(spark, []), model).isEmpty()


def test_model_fitted_on_empty_data_returns_single_turn(spark):
    assert fit_transcript_model(table(spark, LABELLED_SCHEMA, [])).turns(
        "Q: a\nA: b"
    ) == [("user", "a\nA: b")]


def test_formatted_chats_preserves_long_conversation_with_indentation_and_tool_turns(
    spark, tmp_path
):
    style = {**STYLES[0], "tool": "Tool: "}
    generator = TextGenerator(11)
    turns = [
        ("user", "ka to?"),
        ("assistant", "    return x\n    pass"),
        ("tool", "\tok"),
    ]
    rows = [
        (0, transcript(format_turns(turns * 400, style, generator)), None),
        (1, None, format_turns(turns * 20, style, generator)),
    ]
    table(spark, f"id long, text string, {LABELLED_SCHEMA}", rows).write.parquet(
        f"{tmp_path}/transcripts.parquet"
    )
    chat = "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
    assert collect_tuples(formatted_chats(spark, str(tmp_path)), "id", "chat") == [
        (0, chat * 400),
        (1, ""),
    ]
