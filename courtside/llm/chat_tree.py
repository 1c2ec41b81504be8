"""Chat training data as prefix trees.

Conversations that begin with the same turns share them: sorted by their
turns, they are merged into trees, and every tree lists its turns depth first,
each once.  A turn's tokens take the positions they have in their own
conversation, and attend to the turn itself and to its ancestors only, which
are given as intervals of the tree's tokens.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings of
this and of other common templates get a backslash inside when they stand in a
text, and lose it again when the text is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm.storage import checkpointed
from courtside.llm.tokens import TextEncoder, shared_encoder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# <|...|>, <s>, </s>, [INST], [/INST] and <<SYS>>, with any backslashes already inside.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|<)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|<)")
# What is learned from: the texts of this role and the mark that ends them.
ANSWERS = "assistant"
TOKENS_PER_TREE = 1 << 16
CONVERSATIONS_PER_TREE = 4096

TREES = ("ids binary, "
         "turns array<struct<start: int, end: int, position: int, "
         "attends: array<struct<start: int, end: int>>, learn_start: int, learn_end: int>>, "
         "conversations array<struct<conv_id: long, turn: int>>")


def escaped(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _intervals(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in ascending order, with neighbours joined."""
    out: list[dict[str, int]] = []
    for start, end in spans:
        if out and out[-1]["end"] == start:
            out[-1]["end"] = end
        else:
            out.append({"start": start, "end": end})
    return out


class _Tree:
    """One tree as it grows, its last path being that of the last conversation."""

    def __init__(self) -> None:
        self.path: list[tuple[tuple[str, str], int]] = []
        self.parts: list[np.ndarray] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.size = 0

    def add(self, conv_id: int, turns: list[tuple[str, str]], encoder: TextEncoder) -> None:
        shared = 0
        while (shared < min(len(turns), len(self.path))
               and self.path[shared][0] == turns[shared]):
            shared += 1
        del self.path[shared:]
        fresh = turns[shared:]
        if fresh:
            pieces = [p for role, text in fresh
                      for p in (f"{TURN}{escaped(role)}{TEXT}", f"{escaped(text)}{END}")]
            ids, counts = encoder.encode(pa.array(pieces, pa.string()))
            self.parts.append(ids)
            for turn, (head, body) in zip(fresh, counts.reshape(-1, 2).tolist()):
                above = [(self.turns[i]["start"], self.turns[i]["end"]) for _, i in self.path]
                start, end = self.size, self.size + head + body
                learns = turn[0] == ANSWERS
                self.turns.append({
                    "start": start, "end": end, "position": sum(b - a for a, b in above),
                    "attends": _intervals(above), "learn_start": start + head if learns else end,
                    "learn_end": end})
                self.path.append((turn, len(self.turns) - 1))
                self.size = end
        self.conversations.append(
            {"conv_id": conv_id, "turn": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {"ids": np.concatenate([np.zeros(0, "<u4"), *self.parts]).astype("<u4").tobytes(),
                "turns": self.turns, "conversations": self.conversations}


def prefix_trees(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Trees of all conversations (``conv_id, turn, role, text``), one row per tree.

    A row holds the token ``ids`` (little-endian unsigned 32-bit), the
    ``turns`` depth first, and for each conversation the turn that ends it.
    In a turn, ``position`` is the position id of its first token, ``attends``
    are its ancestors' intervals, and the tokens from ``learn_start`` to
    ``learn_end`` are learned.

    Null texts and roles count as empty.  Rows with the same turn number, null
    first, go by role and text; repeated rows are repeated turns.  A tree ends
    at `TOKENS_PER_TREE` tokens or `CONVERSATIONS_PER_TREE` conversations, so
    a beginning that very many conversations share is given once in each of
    several trees.  One conversation is handled as a whole, like one document.
    """
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    whole = checkpointed(conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")))
    # Equal beginnings have equal hashes, so sorting by them brings shared turns together.
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ranged = (whole.withColumn("path", path)
              .repartitionByRange(parts, F.slice("path", 1, 8), "conv_id")
              .sortWithinPartitions("path", "conv_id").select("conv_id", "turns"))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tree = shared_encoder(tokenizer_file, None, plain_controls=True), _Tree()
        schema = pa.schema([
            ("ids", pa.binary()),
            ("turns", pa.list_(pa.struct([
                ("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()),
                ("attends", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("learn_start", pa.int32()), ("learn_end", pa.int32())]))),
            ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()),
                                                  ("turn", pa.int32())])))])
        for batch in batches:
            for start in range(batch.num_rows):
                row = batch.slice(start, 1).to_pylist()[0]
                turns = [(t["role"], t["text"]) for t in row["turns"]]
                tree.add(row["conv_id"], turns, encoder)
                if (tree.size >= TOKENS_PER_TREE
                        or len(tree.conversations) >= CONVERSATIONS_PER_TREE):
                    yield pa.RecordBatch.from_pylist([tree.row()], schema)
                    tree = _Tree()
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    return ranged.mapInArrow(grow, TREES)


def read_conversations(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each conversation as its tree gives it back, from token ids alone.

    Returns ``conv_id``, its ``turns`` (role and text), ``learned`` (the text
    under the loss mask, without the marks that end an answer) and
    ``formatted_chars`` (the length of its formatted text).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        schema = pa.schema([
            ("conv_id", pa.int64()),
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
            ("learned", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            for start in range(batch.num_rows):
                tree = batch.slice(start, 1).to_pylist()[0]
                ids = np.frombuffer(tree["ids"], "<u4")
                said = tokenizer.decode_batch(
                    [ids[t["start"]:t["end"]].tolist() for t in tree["turns"]],
                    skip_special_tokens=False)
                learned = tokenizer.decode_batch(
                    [ids[t["learn_start"]:t["learn_end"]].tolist() for t in tree["turns"]],
                    skip_special_tokens=False)
                starts = [t["start"] for t in tree["turns"]]
                rows, size = [], 0
                for entry in tree["conversations"]:
                    own = []
                    if entry["turn"] >= 0:
                        last = tree["turns"][entry["turn"]]
                        inside = [(i["start"], i["end"]) for i in last["attends"]]
                        own = [int(i) for a, b in [*inside, (last["start"], last["end"])]
                               for i in range(np.searchsorted(starts, a),
                                              np.searchsorted(starts, b))]
                    formatted = "".join(said[i] for i in own)
                    turns = [part.removeprefix(TURN).split(TEXT, 1)
                             for part in formatted.split(END)[:-1]]
                    rows.append({
                        "conv_id": entry["conv_id"],
                        "turns": [{"role": unescaped(r), "text": unescaped(t)} for r, t in turns],
                        "learned": "".join(unescaped(learned[i].removesuffix(END)) for i in own),
                        "formatted_chars": len(formatted)})
                    size += len(formatted)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return trees.mapInArrow(read, "conv_id long, turns array<struct<role: string, text: string>>, "
                                  "learned string, formatted_chars long")
