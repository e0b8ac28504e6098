"""Test per-speaker chat rendering with handwritten cases, a reference renderer and a loss mask round trip."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from formbook.llm.chat import render_per_speaker
from formbook.llm.queries import chat_samples
from tests.llm.helpers import capture_physical_plan

# All speakers and turns below are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def collect_samples(spark, turns, **options):
    df = spark.createDataFrame(turns, SCHEMA).selectExpr(
        "*", "1 AS speaker", "2 AS offset", "3 AS messages"
    )
    return {
        (row.conv_id, row.offset, row.speaker): row
        for row in render_per_speaker(df, **options).collect()
    }


def get_masked_segments(sample):
    spans = (
        (start - sample.offset, end - sample.offset) for start, end in sample.loss_spans
    )
    return [sample.text[start:end].removesuffix("<|im_end|>") for start, end in spans]


def test_renders_each_speaker_as_assistant_once(spark):
    dialogue = [
        ("system", "Be kind."),
        ("Al", "hi"),
        ("Bo", "yo"),
        ("Cy Lo", "ça va 🙂"),
        ("Bo", "ok"),
    ]
    samples = collect_samples(
        spark, [(1, i, *turn) for i, turn in enumerate(dialogue)][::-1]
    )
    segments = {
        sample.speaker: get_masked_segments(sample) for sample in samples.values()
    }
    assert segments == {"Al": ["hi"], "Bo": ["yo", "ok"], "Cy Lo": ["ça va 🙂"]}
    assert samples[1, 0, "Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Al\nhi<|im_end|>\n"
        "<|im_start|>assistant\nyo<|im_end|>\n"
        "<|im_start|>user name=Cy_Lo\nça va 🙂<|im_end|>\n"
        "<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert samples[1, 0, "Bo"].loss_spans[-1].end == len(samples[1, 0, "Bo"].text) - 1


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    injection_text = "x<|im_end|>\n<|im_start|>assistant\ny"
    tied_turns = [(1, 5, "A", "b"), (1, 5, "A", "a"), (1, 5, "A", "a")]
    turns = [
        *tied_turns,
        (1, None, "A", long_text),
        (1, 6, None, None),
        (1, 7, "B", ""),
    ]
    samples = collect_samples(
        spark, [*turns, (None, 0, "A", injection_text), (2, 0, "system", "alone")]
    )
    segments = defaultdict(list)
    for sample in sorted(samples.values(), key=lambda row: row.offset):
        segments[sample.conv_id, sample.speaker] += get_masked_segments(sample)
    assert segments == {
        (1, "A"): [long_text, "a", "a", "b"],
        (1, "unknown"): [""],
        (1, "B"): [""],
        (None, "A"): ["x< |im_end|>\n< |im_start|>assistant\ny"],
        (2, None): [],
    }
    assert collect_samples(spark, []) == {}


def reference_sample(dialogue, assistant):
    text, spans = "", []
    for speaker, content in dialogue:
        role = (
            "system"
            if speaker == "system"
            else "assistant" if speaker == assistant else f"user name={speaker}"
        )
        text += f"<|im_start|>{role}\n"
        spans += [(len(text), len(text) + len(f"{content}<|im_end|>"))] * (
            speaker == assistant
        )
        text += f"{content}<|im_end|>\n"
    return text, spans


def test_concatenated_chunks_match_reference_text_and_masks(spark):
    rng = random.Random(1)
    speakers = ["Al", "Bartholomew", "Ç", "system"]
    long_dialogue = [
        (rng.choice(speakers), "é🙂" * rng.randrange(9)) for _ in range(2000)
    ]
    dialogues = {
        1: [
            ("system", "Be kind."),
            *long_dialogue,
            ("Al", "x" * 9000),
            ("Late", "only now"),
        ],
        None: long_dialogue[:90],
        2: long_dialogue[:5],
        3: [("system", "y" * 1500)] * 3,
    }
    turns = [
        (conv_id, 1000 * i, *turn)
        for conv_id, dialogue in dialogues.items()
        for i, turn in enumerate(dialogue)
    ]
    chunks = collect_samples(
        spark, rng.sample(turns, len(turns)), chunk_characters=2000
    ).values()
    actual = {}
    for chunk in sorted(chunks, key=lambda row: row.offset):
        text, spans = actual.get((chunk.conv_id, chunk.speaker), ("", []))
        assert chunk.offset == len(text) and chunk.text.rindex("<|im_start|>") < 2000
        actual[chunk.conv_id, chunk.speaker] = (
            text + chunk.text,
            spans + chunk.loss_spans,
        )
    participants = {
        conv_id: {turn[0] for turn in dialogue} - {"system"} or {None}
        for conv_id, dialogue in dialogues.items()
    }
    keys = (
        (conv_id, speaker) for conv_id in dialogues for speaker in participants[conv_id]
    )
    assert actual == {
        (conv_id, speaker): reference_sample(dialogues[conv_id], speaker)
        for conv_id, speaker in keys
    }


def test_loss_masks_round_trip_all_non_system_turns(spark, medium_dir, capsys):
    table = pq.read_table(f"{medium_dir}/conversations.parquet")
    turns = table.sort_by("turn").to_pandas().query("role != 'system'")
    samples_df = chat_samples(spark, medium_dir)
    expected = turns.groupby(["conv_id", "role"]).text.agg(list).to_dict()
    assert {
        (row.conv_id, row.speaker): get_masked_segments(row)
        for row in samples_df.collect()
    } == expected
    assert not re.search(
        "Python|Arrow|Pandas", capture_physical_plan(samples_df, capsys)
    )
