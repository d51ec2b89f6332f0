"""Chat formatting: conversations that share their first turns become one token sequence.

Conversations form a prefix tree. It is written depth first, so a shared turn is
in a sequence once, however many conversations go through it. Every turn (a
``node``) carries the position of its first token within its conversation and
the intervals of its ancestors' tokens. A token attends to those intervals and
to its own turn up to itself, so each conversation is learned as if it stood alone.

The template marks where a turn, its text and its end are. Control strings
within a text, of this template or other common ones, are defused with a
backslash that reading back takes away.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that templates give a meaning: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
#: The pattern is what follows their first character.
_CONTROL = r"\|[A-Za-z0-9_]+\|>|/?s>|</?SYS>>|/?INST\]"
_ESCAPE, _UNESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})"), re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
#: Tokens of a sequence. A longer conversation has a sequence of its own, whole.
SEQUENCE_TOKENS = 16_384
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"

INTERVALS = "array<struct<start:int,end:int>>"
SEQUENCES = (f"tokens array<int>, nodes array<struct<start:int,end:int,position:int,learned:{INTERVALS},attends:{INTERVALS}>>, "
             "ends array<struct<conv_id:long,node:int>>")


def escaped(text: str) -> str:
    """``text`` with a backslash more inside each control string."""
    return _ESCAPE.sub(r"\1\2\\", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


class CodePoints:
    """Tokens are the code points of the text."""

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)

    def decode(self, tokens: np.ndarray) -> str:
        return np.asarray(tokens, np.int32).tobytes().decode("utf-32-le", "surrogatepass")


class Vocabulary:
    """Tokens of a byte-level vocabulary, given as the text of its ``tokenizer.json``."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def decode(self, tokens: np.ndarray) -> str:
        return self._tokenizer.decode(list(tokens), skip_special_tokens=False)


class _Sequence:
    """One token sequence while it is written."""

    def __init__(self):
        self.tokens, self.nodes, self.ends, self.size = [], [], [], 0
        #: Turns of the conversation written last, and their nodes.
        self.path: list[tuple] = []

    def shared(self, turns: list[tuple]) -> int:
        """How many first turns the conversation written last has in common with ``turns``."""
        count = 0
        while count < min(len(turns), len(self.path)) and self.path[count][0] == turns[count]:
            count += 1
        return count

    def add(self, conv_id: int | None, turns: list[tuple], parts: list[list[np.ndarray]], common: int) -> None:
        """Write the turns after the ``common`` ones; ``parts`` are the tokens of their header, text and end."""
        self.path = self.path[:common]
        for turn, (header, text, end) in zip(turns[common:], parts, strict=True):
            attends, position = [], 0
            if self.path:
                before = self.nodes[self.path[-1][1]]
                attends = [*before["attends"]]
                # A turn that follows its parent directly lengthens the parent's last interval.
                if attends and attends[-1]["end"] == before["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": before["end"]}
                else:
                    attends.append({"start": before["start"], "end": before["end"]})
                position = before["position"] + before["end"] - before["start"]
            start = self.size
            inside = start + len(header), start + len(header) + len(text)
            self.size = inside[1] + len(end)
            self.tokens += [header, text, end]
            learned = [{"start": inside[0], "end": inside[1]}] if turn[0] == LEARNED_ROLE and len(text) else []
            self.nodes.append({"start": start, "end": self.size, "position": position, "learned": learned, "attends": attends})
            self.path.append((turn, len(self.nodes) - 1))
        self.ends.append({"conv_id": conv_id, "node": self.path[-1][1]})


def _written(conversations: DataFrame, limit: int, vocabulary: str | None) -> DataFrame:
    """Write conversations, in the order in which they come, into sequences."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Vocabulary(vocabulary) if vocabulary else CodePoints()
        header_end = coder.encode(END)
        open_one = _Sequence()
        for batch in batches:
            done = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                turns = [(t["role"], t["text"]) for t in turns]
                common = open_one.shared(turns)
                parts = [[coder.encode(TURN + escaped(role) + TEXT), coder.encode(escaped(text)), header_end]
                         for role, text in turns[common:]]
                # Copies of one conversation add no tokens but take a place each.
                if open_one.ends and open_one.size + len(open_one.ends) + sum(len(p) for part in parts for p in part) > limit:
                    done.append(open_one)
                    parts = [[coder.encode(TURN + escaped(role) + TEXT), coder.encode(escaped(text)), header_end]
                             for role, text in turns[:common]] + parts
                    open_one, common = _Sequence(), 0
                open_one.add(None if pd.isna(conv_id) else int(conv_id), turns, parts, common)
            if done:
                yield frame(done)
        if open_one.ends:
            yield frame([open_one])

    def frame(done: list[_Sequence]) -> pd.DataFrame:
        return pd.DataFrame({"tokens": [np.concatenate(s.tokens) for s in done], "nodes": [s.nodes for s in done],
                             "ends": [s.ends for s in done]})

    return conversations.mapInPandas(write, SEQUENCES)


def chat_sequences(turns: DataFrame, limit: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Format all conversations of ``turns`` (conv_id, turn, role, text) as token sequences.

    Returns one row per sequence: its ``tokens``; its ``nodes`` with ``start``, ``end``,
    the ``position`` of the first token, the ``learned`` intervals (the loss mask) and
    those each ``attends`` to before itself; and ``ends``, the node at which each
    conversation ends. ``vocabulary`` is the text of a tokenizer's JSON file; without
    it tokens are code points.

    NULL roles and texts count as empty. Turns follow by number (NULL first), then role
    and text; repeated rows are turns of their own. Rows without a conversation id form
    one conversation. A conversation is one training example, held whole by one task.

    Only conversations that may share their first turn are sorted across the cluster,
    by their turns and then by id, so one opening turn used by many is spread over tasks.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = filled.select("conv_id", F.xxhash64("role", "text").alias("said"))
    often = said.groupBy("said").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).where("low < high").select("said")
    meeting = materialize(said.join(often, "said", "left_semi").select("conv_id").distinct(), "meeting-conversations")
    meeting = meeting.withColumn("meets", F.lit(1))
    whole = filled.join(meeting, "conv_id", "left").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"), F.max("meets").alias("meets"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path")
    sharing = whole.where("meets is not null").select("conv_id", "turns", path).repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id").select("conv_id", "turns")
    alone = whole.where("meets is null").select("conv_id", "turns")
    return _written(sharing, limit, vocabulary).unionByName(_written(alone, limit, vocabulary))


def read_back(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every conversation as its sequence holds it: ``conv_id``, ``formatted`` text, ``turns`` (role, text) and ``learned`` text.

    A conversation is what its last turn attends to, and that turn. Roles and texts are unescaped.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Vocabulary(vocabulary) if vocabulary else CodePoints()
        for batch in batches:
            for tokens, nodes, ends in zip(batch["tokens"], batch["nodes"], batch["ends"]):
                yield pd.DataFrame([_conversation(coder.decode, tokens, nodes, end) for end in ends],
                                   columns=["conv_id", "formatted", "turns", "learned"]).astype({"conv_id": "Int64"})

    return sequences.mapInPandas(read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned string")


def _conversation(decode: Callable[[np.ndarray], str], tokens: np.ndarray, nodes: list[dict], end: dict) -> tuple:
    last = nodes[end["node"]]
    spans = [(s["start"], s["end"]) for s in last["attends"]] + [(last["start"], last["end"])]
    formatted = decode(np.concatenate([tokens[a:b] for a, b in spans]))
    masks = [(s["start"], s["end"]) for n in nodes for s in n["learned"]]
    learned = [unescaped(decode(tokens[a:b])) for a, b in masks if any(x <= a and b <= y for x, y in spans)]
    turns = [{"role": unescaped(role), "text": unescaped(text)} for role, text in _TURNS.findall(formatted)]
    return end["conv_id"], formatted, turns, "".join(learned)
