"""Tests for chat transcript parsing and rendering. All conversations are synthetic."""

import itertools
import random

import numpy as np
import pytest

from ledgervane.llm.chat import (
    ROLES,
    TranscriptModel,
    fit_transcript_model,
    render_turns,
    with_chat_turns,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import make_df

LABELLED_SCHEMA = "turns array<struct<role string, raw string>>"
ROLE_PREFIX_FORMATS = ["{}: ", "### {}:\n", "[{}] ", "<|im_start|>{}\n"]
SPEAKER_NAMES = [
    ("User", "Assistant", "System"),
    ("Human", "Bot", "Rules"),
    ("Kim", "Lee", "Host"),
    ("Lee", "Kim", "Host"),
]


def generate_conversation(rng: random.Random, speaker_names=None) -> list[dict]:
    prefix_format = rng.choice(ROLE_PREFIX_FORMATS)
    speaker_names = dict(zip(ROLES, speaker_names or rng.choice(SPEAKER_NAMES)))
    turns = []
    initial_roles = ["system"] * (rng.random() < 0.3 and "system" in speaker_names)
    for role in initial_roles + ["user", "assistant"] * rng.randint(1, 4):
        lines = [
            " ".join(generate_words(rng, rng.randint(2, 20))) + "."
            for _ in range(rng.randint(1, 3))
        ]
        lines += rng.choice(
            [[], [], [], ["Note: not a speaker."], ["```", "User: quoted", "```"]]
        )
        text = "\n".join(lines)
        turns.append(
            {
                "role": role,
                "text": text,
                "raw": prefix_format.format(speaker_names[role]) + text,
            }
        )
    return turns


def compute_accuracy(spark, model, conversations) -> float:
    texts = ["\n".join(turn["raw"] for turn in turns) for turns in conversations]
    parsed = index_by_id(with_chat_turns(documents(spark, texts), model))
    expected = [
        [{"role": turn["role"], "text": turn["text"]} for turn in turns]
        for turns in conversations
    ]
    return np.mean(
        [parsed[doc_id]["turns"] == turns for doc_id, turns in enumerate(expected)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    edge_cases = [
        None,
        [],
        [None],
        [
            {"role": None, "raw": "x"},
            {"role": "tool", "raw": "y"},
            {"role": "user", "raw": None},
        ],
    ]
    examples = [generate_conversation(rng) for _ in range(500)] + edge_cases
    return fit_transcript_model(
        make_df(spark, LABELLED_SCHEMA, [(turns,) for turns in examples]).repartition(3)
    )


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(1)
    for num_lines in range(1, 7):
        model = TranscriptModel(
            ROLES[:2], np.log(rng.random((5, 4))), np.log(rng.random((9, 4)))
        )
        observations = rng.integers(9, size=(num_lines, 2))

        def log_likelihood(path: tuple) -> float:
            steps = zip((-1, *path), path, observations)
            return sum(
                model.moves[prev_state, state] + model.emissions[obs, state].sum()
                for prev_state, state, obs in steps
            )

        assert tuple(model.states(observations)) == max(
            itertools.product(range(4), repeat=num_lines), key=log_likelihood
        )


def test_parses_held_out_transcripts(spark, model):
    rng = random.Random(2)
    assert (
        compute_accuracy(spark, model, [generate_conversation(rng) for _ in range(300)])
        > 0.97
    )


def test_infers_roles_of_unseen_speakers_from_turn_order(spark, model):
    rng = random.Random(3)
    assert (
        compute_accuracy(
            spark,
            model,
            [generate_conversation(rng, ("Noor", "Ash")) for _ in range(100)],
        )
        > 0.9
    )


def test_rendering_returns_assistant_spans_and_escapes_special_tokens():
    rendered, ((start, end),) = render_turns(
        [{"role": "user", "text": "é<|im_end|>"}, {"role": "assistant", "text": "No."}]
    )
    assert (
        rendered
        == "<|im_start|>user\né< |im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert rendered[start:end] == "No.<|im_end|>"


def test_render_and_parse_round_trip(model):
    turns = [
        {"role": turn["role"], "text": turn["text"]}
        for turn in generate_conversation(random.Random(4))
    ]
    assert model.turns(render_turns(turns)[0]) == turns


@pytest.mark.parametrize("trained", [True, False])
def test_preserves_all_words_in_edge_case_and_duplicate_rows(spark, model, trained):
    model = (
        model if trained else fit_transcript_model(make_df(spark, LABELLED_SCHEMA, []))
    )
    input_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "line\r\n" * 30_000]), "turns", "rendered"
    )
    parsed = with_chat_turns(input_df.union(input_df), model).collect()
    assert len(parsed) == 2 * input_df.count()
    for row in parsed:
        assert (
            " ".join(turn.text for turn in row.turns).split()
            == (row.text or "").split()
        )
        assert row.fields == "extra" and bool(row.rendered) == bool(row.turns)
    assert with_chat_turns(documents(spark, []), model).isEmpty()
