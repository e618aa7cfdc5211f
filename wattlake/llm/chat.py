"""Format multimodal conversations (text, images, audio and documents) as training text."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    lit,
    make_valid_utf8,
    named_struct,
    transform,
)
from pyspark.sql.types import StringType

from wattlake.llm.batches import map_records
from wattlake.llm.chat_template import (
    ChatTemplate,
    ConversationFlattener,
    parse_turns,
    unescape,
)
from wattlake.operators.joins import Lookup

TURNS_PER_SECTION = 256
CHARS_PER_PIECE = 4_000_000

FORMATTED_SCHEMA = (
    "section long, piece int, is_whole boolean, n_turns long, text string, "
    "loss_spans array<struct<start: int, end: int>>, "
    "attachments array<struct<type: string, uri: string, start: int, tokens: long>>, "
    "attachment_tokens long"
)
DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def text_to_parts(text: str | Column) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return array(named_struct(lit("type"), lit("text"), lit("text"), text))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = TURNS_PER_SECTION,
    piece_chars: int = CHARS_PER_PIECE,
) -> DataFrame:
    """Format each conversation as `text`, with its `loss_spans` and `attachments`.

    `turns` must have `conv_id`, `turn` (a number), `role` and `parts`; other columns are ignored.
    Each part is a struct with a `type` and, as needed, `text`, `uri`, `width`, `height`,
    `seconds` and `pages`.

    Most conversations produce one row with `is_whole` set. Long ones are split across tasks, with
    one `section` per `section_turns` turn numbers and a new `piece` after `piece_chars` characters.
    Concatenating the rows by section and piece gives the full conversation. Turns are never split.

    A null role, text or parts array is treated as empty, and null parts are skipped. A null
    `conv_id` is a valid grouping key. Turns without a number come last, ties are broken by role
    and parts, and duplicate rows are preserved. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    turn_number = col("turn").cast("long")
    section = call_function("div", turn_number, lit(section_turns)).alias("section")
    role = make_valid_utf8("role").alias("role")
    rows = turns.select(
        "conv_id", section, turn_number, role, _sanitize_parts(turns).alias("parts")
    )
    split_conv_ids = (
        rows.filter(~col("section").eqNullSafe(0)).select("conv_id").distinct()
    )
    split_lookup = Lookup(split_conv_ids.withColumn("is_split", lit(True)), ["conv_id"])
    sorted_turns = (
        split_lookup.add_to(rows, "left")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "parts")
    )
    flatten = partial(_flatten_turns, template=template, piece_chars=piece_chars)
    return map_records(
        sorted_turns, flatten, f"{_get_id_field_ddl(turns)}, {FORMATTED_SCHEMA}"
    )


def compute_transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse each formatted conversation and checksum its turns and the text in its loss spans.

    Checksums are computed sequentially, so all rows of a split conversation stream through one
    task. Unsplit conversations are not shuffled again.
    """
    rows = transcripts.select(
        "conv_id", "section", "piece", "is_whole", "text", "loss_spans"
    )
    sorted_pieces = (
        rows.filter(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "piece")
    )
    schema_ddl = f"{_get_id_field_ddl(transcripts)}, {DIGEST_SCHEMA}"
    unsplit_digests = map_records(
        rows.filter("is_whole"), _digest_conversations, schema_ddl
    )
    return unsplit_digests.union(
        map_records(sorted_pieces, _digest_conversations, schema_ddl)
    )


def _sanitize_parts(turns: DataFrame) -> Column:
    """Return `parts` with invalid UTF-8 replaced in every string field."""

    def sanitize_part(part: Column) -> Column:
        sanitized = part
        for field in turns.schema["parts"].dataType.elementType:
            if isinstance(field.dataType, StringType):
                sanitized = sanitized.withField(
                    f"`{field.name}`", make_valid_utf8(part[field.name])
                )
        return sanitized

    return transform("parts", sanitize_part)


def _get_id_field_ddl(rows: DataFrame) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"


def _flatten_turns(
    turns: Iterator[dict], template: ChatTemplate, piece_chars: int
) -> Iterator[dict]:
    for (conv_id, section, is_split), turn_group in groupby(
        turns, itemgetter("conv_id", "section", "is_split")
    ):
        keys = {"conv_id": conv_id, "section": section}
        flattener = ConversationFlattener(template)
        piece_idx = 0
        for turn in turn_group:
            if flattener.length >= piece_chars:
                yield {
                    **keys,
                    "piece": piece_idx,
                    "is_whole": False,
                    **_get_content_fields(flattener),
                }
                flattener = ConversationFlattener(template)
                piece_idx = piece_idx + 1
            flattener.add_turn(turn["role"], turn["parts"])
        yield {
            **keys,
            "piece": piece_idx,
            "is_whole": not (is_split or piece_idx),
            **_get_content_fields(flattener),
        }


def _get_content_fields(flattener: ConversationFlattener) -> dict:
    return {
        "n_turns": flattener.turns,
        "text": flattener.text,
        "loss_spans": flattener.loss_spans,
        "attachments": flattener.attachments,
        "attachment_tokens": sum(
            attachment["tokens"] for attachment in flattener.attachments
        ),
    }


def _digest_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for piece in pieces:
            formatted_chars += len(piece["text"])
            for role, text in parse_turns(piece["text"]):
                turns_hasher.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in piece["loss_spans"]:
                loss_text = unescape(piece["text"][span["start"] : span["end"]])
                loss_hasher.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hasher.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hasher.hexdigest(),
            "formatted_chars": formatted_chars,
        }
