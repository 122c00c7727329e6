"""Turn conversations of different layouts into one marked-up string with a loss mask.

A record's layout is told by a hash of its nested field paths. The hash selects a declarative mapping
from fields to turns, so a new layout is one more entry of ``LAYOUTS``.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

BEGIN, END = "<|im_start|>", "<|im_end|>"


class Layout(NamedTuple):
    """Where a record keeps its turns: in a list of objects, or each in a field of its own."""

    turns: str = ""                             # field with the list
    role: str = ""
    text: str = ""
    roles: dict[str, str] = {}                  # other names of roles
    fields: tuple[tuple[str, str], ...] = ()    # (role, field), in the order of the turns

    def paths(self) -> list[str]:
        if self.turns:
            return [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"]
        return [field for _, field in self.fields]

    def read(self, record: dict[str, Any]) -> list[tuple[str, str]]:
        if self.turns:
            return [(self.roles.get(t[self.role], t[self.role] or ""), t[self.text] or "")
                    for t in record[self.turns]]
        return [(role, record[field] or "") for role, field in self.fields]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


LAYOUTS = {fingerprint(layout.paths()): layout for layout in (
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)}


def field_paths(value: Any, at: str = "") -> set[str]:
    """The paths of all values that are neither objects nor lists; ``[]`` stands for any element."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


@lru_cache(maxsize=1_000)
def _layout(paths: frozenset[str]) -> Layout | None:
    return LAYOUTS.get(fingerprint(list(paths)))


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash more stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up conversation, and where in it the texts of the assistant begin and end."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{BEGIN}{name}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked-up conversation, as they were before."""
    turns = []
    for part in formatted.split(f"{END}\n")[:-1]:
        name, text = part.removeprefix(BEGIN).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
        turns.append((role, unescape(text)))
    return turns


def _formatted(record: str | None) -> tuple[str | None, list[dict[str, int]] | None]:
    try:
        fields = json.loads(record or "")
        layout = _layout(frozenset(field_paths(fields)))
        if not layout:
            return None, None
        text, spans = render(layout.read(fields))
    except (ValueError, KeyError, TypeError):  # no JSON, or elements of a list differ in layout
        return None, None
    return text, [{"start": a, "end": b} for a, b in spans]


def format_chats(records: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss`` for every row of ``records`` (``conv_id``, ``record``).

    ``record`` is a JSON object in one of ``LAYOUTS``; ``loss`` lists where the texts of the
    assistant begin and end in ``formatted``, in characters. Control strings in texts are escaped,
    and ``parse`` gives the turns back. Null texts count as empty. A record that is null, no JSON
    or of an unknown layout has a null ``formatted`` and ``loss``. Other columns are left out.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_formatted(r) for r in batch["record"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([d[0] for d in done], pa.string()),
                 pa.array([d[1] for d in done], spans)], ["conv_id", "formatted", "loss"])

    return records.selectExpr("cast(conv_id AS long) AS conv_id", "record").mapInArrow(
        convert, "conv_id long, formatted string, loss array<struct<start: int, end: int>>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What ``format_chats`` wrote, read back: for each conversation the number of turns, a digest of
    them, and the length and digest of the text under the loss mask."""
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist(), strict=True):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            kinds = (pa.string() if name.endswith("sha256") else pa.int64() for name in names)
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", *names])

    return chats.where("formatted IS NOT NULL").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
