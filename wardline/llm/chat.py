"""Chat conversations as token ids with a loss mask.

A turn reads ``### role: text</turn>`` and a line end. The three marks are reserved ids above the
tokenizer's own, put between segments that are encoded separately, so no text can produce a mark.
For readers of the plain text, marks that occur inside a text are escaped by one more backslash,
and reading takes it away again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.ranks import shuffle_partitions

MARKS = ("### ", ": ", "</turn>\n")
_CONTROL = re.compile(r"(\\*)(###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*)(###|</turn>)")
_tokenizers: dict = {}


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def escape_role(role: str) -> str:
    return re.sub(r"([\\:#<])", r"\\\1", role)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", r"\1", role)


def _tokenizer(path: str):
    """This worker's tokenizer; strings of special tokens in a text are ordinary text."""
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        _tokenizers[path] = Tokenizer.from_file(path)
        _tokenizers[path].encode_special_tokens = True
    return _tokenizers[path]


def format_conversations(conversations: DataFrame, tokenizer: str, learn: str = "assistant") -> DataFrame:
    """One row for each turn, a conversation's turns in order behind each other in one partition.

    Takes ``conv_id``, ``turn``, ``role`` and ``text`` and returns ``conv_id``, ``start`` (ids of
    the conversation before this turn), ``ids`` and ``loss_mask``, true on the texts of role
    ``learn``. ``tokenizer`` must give back any text it has encoded. Turns of equal number go by
    role and text; null turns come first; null roles and texts are empty; a null ``conv_id`` is a
    conversation of its own. Other columns are left out, an empty table gives an empty result.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(tokenizer)
        begin, middle, end = (model.get_vocab_size() + k for k in range(len(MARKS)))
        now, start = object(), 0
        for batch in batches:
            ids, masks, starts = [], [], []
            roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
            heads = model.encode_batch_fast([escape_role(r) for r in roles], add_special_tokens=False)
            bodies = model.encode_batch_fast([escape(t) for t in texts], add_special_tokens=False)
            for conversation, role, head, body in zip(batch["conv_id"].to_pylist(), roles, heads, bodies, strict=True):
                if conversation != now:
                    now, start = conversation, 0
                segments = [[begin], head.ids, [middle], body.ids, [end]]
                ends = np.cumsum([len(s) for s in segments])
                mask = np.zeros(ends[-1], bool)
                mask[ends[2] : ends[3]] = role == learn
                ids.append(np.concatenate(segments).astype(np.int32))
                masks.append(mask)
                starts.append(start)
                start += int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(starts, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                names=["conv_id", "start", "ids", "loss_mask"],
            )

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition(shuffle_partitions(conversations.sparkSession), "conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(assemble, f"conv_id {kind}, start bigint, ids array<int>, loss_mask array<boolean>")
    )


def read_turn(model, ids: np.ndarray) -> tuple[str, str, str]:
    """Role, text and formatted text of one turn's ids."""
    first = model.get_vocab_size()
    middle = int(np.flatnonzero(ids == first + 1)[0])
    role, text = model.decode(ids[1:middle].tolist()), model.decode(ids[middle + 1 : -1].tolist())
    return unescape_role(role), unescape(text), MARKS[0] + role + MARKS[1] + text + MARKS[2]


def describe_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What each conversation's ids say: turns, digests, and the text under the loss mask.

    ``formatted`` comes from ``format_conversations``, whose order of rows it relies on.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, open_ = _tokenizer(tokenizer), None
        for batch in batches:
            done = []
            for conversation, ids, mask in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["loss_mask"], strict=True):
                if open_ is None or open_[0] != conversation:
                    done += [open_] if open_ else []
                    open_ = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                role, text, whole = read_turn(model, ids)
                learned = unescape(model.decode(ids[mask].tolist()))
                open_[1] += 1
                open_[2].update(f"{role}\n{text}\n".encode())
                open_[3] += len(learned)
                open_[4].update(learned.encode())
                open_[5] += len(whole)
            yield from _described(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if open_:
            yield from _described([open_], kind)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        describe,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _described(done: list[list], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    if done:
        columns = list(zip(*((c, n, a.hexdigest(), m, b.hexdigest(), f) for c, n, a, m, b, f in done), strict=True))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names=names)
