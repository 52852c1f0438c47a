"""Chat formatting through any template, with the span of every turn found from outside.

The template is a black box: a function from turns to one string.  Successive prefixes of a
conversation are rendered, and each output is compared with the one before: what is new is the
turn's span.  A template whose output for a longer prefix changes what it wrote earlier
rewrites history, and spans can't be trusted; such conversations are marked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

#: Strings with a meaning in the template; none of them is left inside an escaped text.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<ROLE ", ">>", "<</ROLE>>")
_CONTROL = re.compile("|".join(map(re.escape, sorted(CONTROLS, key=len, reverse=True))))


def escape(text: str) -> str:
    r"""Break control strings with a backslash after their first character; a backslash is doubled."""
    text = text.replace("\\", "\\\\")
    while _CONTROL.search(text):
        text = _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def instruction_template(turns: list[Turn]) -> str:
    """Users between [INST] marks, assistants up to an end mark, other roles with their name."""
    out = []
    for role, text in turns:
        if role == "user":
            out.append(f"<s>[INST] {escape(text)} [/INST]")
        elif role == "assistant":
            out.append(f" {escape(text)}</s>")
        else:
            out.append(f"<<ROLE {escape(role)}>>{escape(text)}<</ROLE>>")
    return "".join(out)


def read_turn(span: str) -> tuple[str, int, int]:
    """The role of a rendered turn, and where its escaped text begins and ends in the span."""
    if span.startswith("<s>[INST] "):
        return "user", len("<s>[INST] "), len(span) - len(" [/INST]")
    if span.startswith("<<ROLE "):
        mark = span.index(">>")
        return unescape(span[len("<<ROLE ") : mark]), mark + 2, len(span) - len("<</ROLE>>")
    return "assistant", 1, len(span) - len("</s>")


class Rendered(NamedTuple):
    text: str
    ends: list[int]  # where each turn's span ends
    rewrites: bool  # a longer prefix changed earlier output


def render_turns(turns: list[Turn], template: Template) -> Rendered:
    """Render growing prefixes of the conversation and locate what each turn adds."""
    before, ends, rewrites = template([]), [], False
    for k in range(1, len(turns) + 1):
        now = template(turns[:k])
        if not now.startswith(before):
            rewrites = True
        ends.append(len(now))
        before = now
    return Rendered(before, ends, rewrites)


def _format(template: Template, read: Callable[[str], tuple[str, int, int]], learned: frozenset[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
                rendered = render_turns([(t["role"], t["text"]) for t in turns.as_py()], template)
                spans, start = [], len(template([]))
                for end in [] if rendered.rewrites else rendered.ends:
                    role, a, b = read(rendered.text[start:end])
                    spans.append({"role": role, "start": start + a, "end": start + b, "loss": role in learned})
                    start = end
                rows.append({"conv_id": key, "formatted": rendered.text, "rewrites": rendered.rewrites, "spans": spans})
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return run


_SPAN = pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("loss", pa.bool_())])
_SCHEMA = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("rewrites", pa.bool_()), ("spans", pa.list_(_SPAN))])


def format_conversations(
    rows: DataFrame, template: Template = instruction_template, read: Callable[[str], tuple[str, int, int]] = read_turn,
    learned: frozenset[str] = frozenset({"assistant"}),
) -> DataFrame:
    """One training text per conversation of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted``, ``rewrites`` (the template changed earlier output, so that no spans
    are given) and ``spans``: per turn its role, where its escaped text starts and ends (in code points),
    and whether a model is trained on it.  Rows are ordered by turn, those without one first and
    equal ones by role and text; a null role or text counts as empty.  A conversation is one text, so it
    has to fit in a task.  ``read`` finds role and text in what the template wrote for a turn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    columns = "conv_id long, formatted string, rewrites boolean, spans array<struct<role:string,start:int,end:int,loss:boolean>>"
    return turns.mapInArrow(_format(template, read, learned), columns)


def training_digest(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_chars`` and ``loss_sha256``
    all text that a model is trained on.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = [(s["role"], unescape(row["formatted"][s["start"] : s["end"]]), s["loss"]) for s in row["spans"]]
                rows.append(
                    {
                        "conv_id": row["conv_id"], "n_turns": len(turns), "all": "".join(f"{r}\n{t}\n" for r, t, _ in turns),
                        "loss": "".join(t for _, t, loss in turns if loss), "formatted_chars": len(row["formatted"]),
                    }
                )
            kinds = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("all", pa.string()), ("loss", pa.string()), ("formatted_chars", pa.int64())]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    read = formatted.mapInArrow(run, "conv_id long, n_turns long, all string, loss string, formatted_chars long")
    return read.select(
        "conv_id", "n_turns", F.sha2("all", 256).alias("turns_sha256"), F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
