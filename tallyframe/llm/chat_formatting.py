"""Format conversations as token sequences for fine-tuning, with a loss mask over assistant replies.

Each conversation is rendered in full and encoded once, as it is at inference. The mask is built by binary searching
the tokens' character offsets for each assistant span. The template's markers are added to the vocabulary as special
tokens, so no token crosses a turn boundary.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyframe.llm.arrays import to_list_array, concat_ranges
from tallyframe.llm.chat_template import (
    ASSISTANT,
    MARKERS,
    ROLE_MARKERS,
    ChatTemplate,
    Turn,
)
from tallyframe.llm.texts import TEXT_BATCH_BYTES, pieces, sanitize_text
from tallyframe.llm.tokenizing import (
    BYTES_PER_CALL,
    BulkEncoder,
    Tokens,
    load_tokenizer,
)
from tallyframe.operators.joins import lookup_join
from tallyframe.sources.folders import stored

# Far larger than any context window. It only stops an oversized conversation from overloading a single task or row.
PART_CHARS = 1_000_000

# The first part id of a split conversation: part 0 of section 1.
_FIRST_PART_ID = 1 << 32

_CHARS_PER_TURN = 16
_CHARS_PER_ROW = 256
_RENDERED_SCHEMA = "conv_id long, part long, whole boolean, text string"
_FORMATTED_SCHEMA = (
    f"{_RENDERED_SCHEMA}, token_ids array<int>, loss_mask array<boolean>"
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_AUDIT_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_tokens long, loss_tokens long"""
_PART_AUDIT_SCHEMA = f"{_AUDIT_SCHEMA}, part long, text string, loss_text string"


def load_chat_tokenizer(
    vocabulary_path: str | None = None,
) -> tuple[Tokenizer, ChatTemplate]:
    """Return the tokenizer with the chat markers appended, and a template that escapes all its special tokens."""
    tokenizer = load_tokenizer(vocabulary_path)
    tokenizer.add_special_tokens(list(MARKERS))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return tokenizer, ChatTemplate(
        token.content for token in added_tokens if token.special
    )


def span_mask(tokens: Tokens, spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the sorted character spans."""
    starts, ends = (
        np.array([(start, end) for start, end in spans if start < end], np.int64)
        .reshape(-1, 2)
        .T
    )
    start_idx = np.searchsorted(tokens.ends, starts, side="right")
    end_idx = np.searchsorted(tokens.starts, ends)
    mask = np.zeros(len(tokens.ids), bool)
    mask[concat_ranges(start_idx, end_idx - start_idx)] = True
    return mask


def format_conversations(
    turns_df: DataFrame,
    vocabulary_path: str | None = None,
    train_on_eos: bool = False,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Build each conversation's text, token ids and loss mask from ``conv_id``, ``turn``, ``role`` and ``text``.

    With ``train_on_eos``, the mask also covers each reply's end marker. A conversation normally produces one row
    with ``whole`` set. One that exceeds ``part_chars`` is split at turn boundaries into rows with increasing ``part``
    numbers. Concatenating them in that order reproduces the full rendering exactly.

    A null role or text is treated as empty, and null ids form one conversation. Null turn numbers sort last, and ties
    are broken by role and text. Duplicate rows are kept, and a turn is never split or truncated. Other columns are
    ignored, and empty input produces no rows.
    """
    tokenizer, template = load_chat_tokenizer(vocabulary_path)
    tokenizer_bc = turns_df.sparkSession.sparkContext.broadcast(tokenizer)
    eos_length = len(ROLE_MARKERS[ASSISTANT][1]) if train_on_eos else 0
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RENDERED_SCHEMA))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for metadata, turns in _iter_conversation_parts(batches, part_chars):
            text, reply_spans = template.render(
                turns, continued=metadata["part"] > _FIRST_PART_ID
            )
            yield metadata | {
                "text": text,
                "spans": [(start, end + eos_length) for start, end in reply_spans],
            }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BulkEncoder(tokenizer_bc.value)
        for rows in _batch_rows(render(batches), BYTES_PER_CALL):
            rendered = pa.RecordBatch.from_pylist(rows, arrow_schema)
            tokens = encoder.encode_with_offsets(rendered["text"])
            ids = to_list_array(tokens.ids.astype(np.int32), tokens.counts)
            mask = to_list_array(span_mask(tokens, _concat_spans(rows)), tokens.counts)
            yield from pieces(
                [
                    rendered.append_column("token_ids", ids).append_column(
                        "loss_mask", mask
                    )
                ]
            )

    sections_df = _with_sections(turns_df, part_chars).repartition("conv_id", "section")
    sorted_df = sections_df.sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.mapInArrow(encode, _FORMATTED_SCHEMA)


def audit_conversations(
    formatted_df: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute per-conversation counts and digests from the formatted rows alone, for reconciliation with the source.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the decoded, unescaped text of the tokens in the loss mask. Parts are hashed incrementally.
    """
    tokenizer, template = load_chat_tokenizer(vocabulary_path)
    tokenizer_bc = formatted_df.sparkSession.sparkContext.broadcast(tokenizer)

    def audit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in pieces(batches):
            rows = batch.select(["conv_id", "part", "whole", "text"]).to_pylist()
            for row, ids, mask in zip(rows, batch["token_ids"], batch["loss_mask"]):
                row |= _audit_part(
                    row["text"], ids.values, mask.values, tokenizer_bc.value, template
                )
                # Only split conversations need to carry their text through the shuffle.
                yield (
                    row | _merge_part_audits([row]) | {"text": "", "loss_text": ""}
                    if row["whole"]
                    else row
                )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in pieces(batches) for row in batch.to_pylist())
        for (conv_id, digest), parts in groupby(
            rows, itemgetter("conv_id", "turns_sha256")
        ):
            yield from (
                parts if digest else [{"conv_id": conv_id} | _merge_part_audits(parts)]
            )

    audit_df = _map_to_rows(formatted_df, audit_parts, _PART_AUDIT_SCHEMA)
    return _map_to_rows(
        audit_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        merge_parts,
        _AUDIT_SCHEMA,
    )


def _map_to_rows(
    df: DataFrame, make_rows: Callable[[Iterator], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields individual rows instead of record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in _batch_rows(make_rows(batches), TEXT_BATCH_BYTES)
        )

    return df.mapInArrow(map_batches, schema)


def _batch_rows(rows: Iterable[dict], max_chars: int) -> Iterator[list[dict]]:
    """Group rows into batches, flushing once the text length plus per-row overhead exceeds ``max_chars``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("text", "")) + _CHARS_PER_ROW
        if size > max_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _concat_spans(rows: list[dict]) -> Iterator[tuple[int, int]]:
    offsets = accumulate((len(row["text"]) for row in rows), initial=0)
    return (
        (offset + start, offset + end)
        for row, offset in zip(rows, offsets)
        for start, end in row["spans"]
    )


def _with_sections(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Add ``section``: the 1-based index of the row's turn range in an oversized conversation, otherwise 0."""
    clean_df = turns_df.select(
        F.col("conv_id").cast("bigint"), "turn", sanitize_text("role"), sanitize_text()
    )
    turn = F.col("turn").cast("double")
    stats_df = clean_df.groupBy("conv_id").agg(
        F.ceil(F.sum(F.length("text") + _CHARS_PER_TURN) / part_chars).alias(
            "sections"
        ),
        F.min(turn).alias("first"),
        (F.max(turn) - F.min(turn) + 1).alias("span"),
        F.count("*").alias("fact_rows"),
    )
    oversized_df = stored(
        stats_df.where(F.col("sections") > 1), "overlong-conversations"
    )
    bucket = F.floor((turn - F.col("first")) / F.col("span") * F.col("sections"))
    joined_df = lookup_join(
        clean_df, oversized_df, ["conv_id"], "left", key_sizes=oversized_df
    )
    # Null turn numbers go after all turn-range buckets. There are no buckets if every turn number is null.
    num_buckets = F.col("sections") * F.col("first").isNotNull().cast("int")
    return joined_df.select(
        *clean_df.columns,
        F.coalesce(bucket + 1, num_buckets + 1, F.lit(0)).alias("section"),
    )


def _iter_conversation_parts(
    batches: Iterator[pa.RecordBatch], part_chars: int
) -> Iterator[tuple[dict, list[Turn]]]:
    """Yield each section's metadata and turns, splitting it further if duplicate turn numbers make it too large."""
    columns = ("conv_id", "section", "role", "text")
    rows = (
        row
        for batch in pieces(batches)
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
        metadata = {"conv_id": conv_id, "part": section << 32, "whole": section == 0}
        turns = []
        size = 0
        for _, _, role, text in section_rows:
            if turns and size + len(text) > part_chars:
                yield metadata, turns
                metadata = metadata | {"part": metadata["part"] + 1}
                turns = []
                size = 0
            turns.append(Turn(role, text))
            size += len(text) + _CHARS_PER_TURN
        yield metadata, turns


def _audit_part(
    text: str,
    ids: pa.Array,
    mask: pa.Array,
    tokenizer: Tokenizer,
    template: ChatTemplate,
) -> dict:
    turns = template.parse(text)
    boundaries = np.flatnonzero(
        np.diff(mask.to_numpy(zero_copy_only=False), prepend=False, append=False)
    )
    replies = [
        ids.to_numpy()[start:end].tolist() for start, end in boundaries.reshape(-1, 2)
    ]
    loss_text = "".join(
        template.unescape(tokenizer.decode(reply, skip_special_tokens=False))
        for reply in replies
    )
    counts = len(turns), len(loss_text), len(text), len(ids), sum(map(len, replies))
    turns_text = "".join(f"{role}\n{content}\n" for role, content in turns)
    return dict(zip(_COUNT_COLUMNS, counts), text=turns_text, loss_text=loss_text)


def _merge_part_audits(parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash, totals = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(_COUNT_COLUMNS, 0),
    )
    for part in parts:
        turns_hash.update(part["text"].encode())
        loss_hash.update(part["loss_text"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
