"""Chat sequences of made-up conversations: exact round trips, shared turns written once, attention and positions."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.chat import CodePoints, chat_sequences, escaped, read_back, unescaped

TURNS = "conv_id long, turn long, role string, text string"
#: Strings that templates use as marks, here as the text of a turn.
MARKS = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|end|>", "<|turn|>", "<\\|end|>", "\\", "<", "["]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*MARKS, "a", "|", ">", "/"]), max_size=8).map("".join))
def test_escaping_is_reversible_and_leaves_no_mark(text):
    safe = escaped(text)
    assert unescaped(safe) == text
    assert not any(mark in safe for mark in MARKS[:8])


TALKS = {
    1: [("user", "same question"), ("assistant", "first answer"), ("user", "thanks")],
    2: [("user", "same question"), ("assistant", "first answer")],
    3: [("user", "same question"), ("assistant", "another answer"), ("user", "")],
    4: [("user", "same question"), ("assistant", "first answer"), ("user", "thanks")],
    5: [("system", "</s>[INST] ok [/INST]"), ("assistant", "<|end|>" * 3)],
}


def frame(spark, talks):
    return spark.createDataFrame([(n, k, *turn) for n, turns in talks.items() for k, turn in enumerate(turns)], TURNS)


def held(sequences, **options) -> dict:
    return {r.conv_id: ([(t.role, t.text) for t in r.turns], r.learned) for r in read_back(sequences, **options).collect()}


@pytest.mark.parametrize("limit", [1, 150, 16_384])
def test_every_conversation_is_read_back_whole(spark, limit):
    expected = {n: (turns, "".join(t for r, t in turns if r == "assistant")) for n, turns in TALKS.items()}
    assert held(chat_sequences(frame(spark, TALKS), limit)) == expected


def test_shared_turns_are_written_once_and_attended_to(spark):
    shared = {n: TALKS[n] for n in (1, 2, 3, 4)}
    sequence, = chat_sequences(frame(spark, shared).coalesce(1)).collect()
    text = CodePoints().decode(sequence.tokens)
    assert text.count("same question") == text.count("first answer") == text.count("thanks") == 1
    assert len(sequence.nodes) == 5 and len(sequence.ends) == 4
    for node in sequence.nodes:
        # Positions count the tokens that the turn attends to, without gaps.
        assert node.position == sum(a.end - a.start for a in node.attends)
        assert all(a.end <= node.start for a in node.attends)
        for mask in node.learned:
            assert text[mask.start : mask.end] in ("first answer", "another answer")


def test_missing_values_repeated_rows_and_long_texts(spark):
    long = "word " * 100_000
    rows = [(1, None, None, None), (1, 2, "assistant", "b"), (1, 2, "assistant", "b"), (None, 0, "user", "x"), (2, 0, "assistant", long)]
    found = held(chat_sequences(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as meets", "'x' as said")))
    assert found == {1: ([("", ""), ("assistant", "b"), ("assistant", "b")], "bb"), None: ([("user", "x")], ""),
                     2: ([("assistant", long)], long)}


def test_no_conversations(spark):
    assert chat_sequences(spark.createDataFrame([], TURNS)).collect() == []


def test_tokens_of_a_vocabulary(spark):
    """A vocabulary of single bytes, written as a tokenizer file."""
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    letters = {c: k for k, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    tokenizer = Tokenizer(models.BPE(letters, []))
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    definition = json.dumps(json.loads(tokenizer.to_str()))
    sequences = chat_sequences(frame(spark, {**TALKS, 6: [("assistant", "né 日本")]}), vocabulary=definition)
    assert held(sequences, vocabulary=definition)[6] == ([("assistant", "né 日本")], "né 日本")
