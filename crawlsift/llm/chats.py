"""Chat records of different layouts as training text, with the part that carries loss.

Records are JSON objects. The names of their nested fields, hashed, tell which of the
declared layouts a record has; the layout's expression turns it into (role, text) turns.
A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Where a role or text
has ``<|`` itself, a backslash goes in between, and one more where backslashes are there
already, so that no text can pass for a mark and every text can be read back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<role: string, text: string>>"



def _turn(role: str | Column, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).alias("role"), text.alias("text"))


def _speaker(name: Column) -> Column:
    return F.when(name == "human", "user").when(name == "gpt", "assistant").otherwise(name)


def _request(r: Column) -> Column:
    return F.concat_ws("\n\n", r["instruction"], F.nullif(r["input"], F.lit("")))


@dataclass(frozen=True)
class Layout:
    """``example`` has the layout's field names; ``turns`` maps a record parsed by ``schema`` to its turns."""

    example: str
    schema: str
    turns: Callable[[Column], Column]


LAYOUTS = {
    "messages": Layout(
        '{"messages": [{"role": "", "content": ""}]}',
        "messages array<struct<role: string, content: string>>",
        lambda r: F.transform(r["messages"], lambda m: _turn(m["role"], m["content"])),
    ),
    "conversations": Layout(
        '{"conversations": [{"from": "", "value": ""}]}',
        "conversations array<struct<`from`: string, value: string>>",
        lambda r: F.transform(r["conversations"], lambda m: _turn(_speaker(m["from"]), m["value"])),
    ),
    "prompt": Layout(
        '{"prompt": "", "response": ""}',
        "prompt string, response string",
        lambda r: F.array(_turn("user", r["prompt"]), _turn("assistant", r["response"])),
    ),
    "system_prompt": Layout(
        '{"system": "", "prompt": "", "response": ""}',
        "system string, prompt string, response string",
        lambda r: F.array(_turn("system", r["system"]), _turn("user", r["prompt"]), _turn("assistant", r["response"])),
    ),
    "instruction": Layout(
        '{"instruction": "", "output": ""}',
        "instruction string, output string",
        lambda r: F.array(_turn("user", r["instruction"]), _turn("assistant", r["output"])),
    ),
    "instruction_input": Layout(
        '{"instruction": "", "input": "", "output": ""}',
        "instruction string, input string, output string",
        lambda r: F.array(_turn("user", _request(r)), _turn("assistant", r["output"])),
    ),
}

_START, _SEP, _END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"


def escape(text: Column) -> Column:
    """Null is empty; ``<|`` gets a backslash in between."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fingerprint(record: Column) -> Column:
    """A hash of the nested field names of a JSON text, whatever the values' types; null if it can't be parsed."""
    fields = F.schema_of_variant(F.try_parse_json(record))
    return F.xxhash64(F.when(fields.isNotNull(), F.regexp_replace(fields, r"\b[A-Z]+(\(\d+, ?\d+\))?(?=[,>]|$)", "")))


def format_chats(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Write every JSON chat record as one training text.

    Returns the rows of ``records`` with ``layout`` (a name in ``LAYOUTS``), ``formatted``, and
    ``loss_spans``: start and length, in characters of ``formatted``, of each assistant text.
    Columns of those names are replaced.

    Null roles and texts are empty. A null record, one that isn't JSON and one of an
    unknown layout stay as rows whose three columns are null. So do a record with an
    empty list of turns, which shows no layout, and one too large for Spark's variant type.
    """
    parsed = records.drop("layout", "formatted", "loss_spans").withColumn("_print", fingerprint(F.col(record_col)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for known, layout in LAYOUTS.items():
        same = F.col("_print") == fingerprint(F.lit(layout.example))
        mapped = layout.turns(F.from_json(record_col, layout.schema)).cast(_TURNS)
        name, turns = F.when(same, known).otherwise(name), F.when(same, mapped).otherwise(turns)
    pieces = F.transform(
        "_turns",
        lambda t: F.struct(
            F.concat(F.lit(_START), escape(t["role"]), F.lit(_SEP)).alias("head"),
            escape(t["text"]).alias("text"),
            (t["role"] == "assistant").alias("loss"),
        ),
    )
    written = F.transform("_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(_END)))
    return (
        parsed.withColumn("layout", name)
        .withColumn("_turns", turns)
        .withColumn("_pieces", pieces)
        .withColumn("formatted", F.array_join(written, ""))
        .withColumn("loss_spans", _loss_spans(F.col("_pieces")))
        .drop("_print", "_turns", "_pieces")
    )


def _loss_spans(pieces: Column) -> Column:
    """Start and length of the pieces that carry loss, in the text that all pieces make."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def add(s: Column, p: Column) -> Column:
        start, length = s["at"] + F.length(p["head"]), F.length(p["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(_END)).alias("at"),
            F.when(p["loss"], F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"),
        )

    return F.aggregate(pieces, begin, add)["spans"]


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a training text was written from."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that carries loss, in order, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_records(turns: DataFrame) -> DataFrame:
    """Gather (conv_id, turn, role, text) rows into one ``messages`` record per conversation: (conv_id, record).

    Turns stand in the order of ``turn``, nulls first and ties by role and text; null
    roles and texts are empty. A conversation becomes one text, so its rows meet in one task.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.sort_array(F.collect_list(message))
    messages = F.transform(ordered, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format (conv_id, record) rows and describe what the written texts say when they are read back."""
    written = format_chats(records)
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        written.withColumn("turns", turns)
        .withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
            "layout",
        )
    )
