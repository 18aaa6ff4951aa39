"""Audit formatted windows to verify that no turn was dropped, modified or trained on twice."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fourmill.llm.chat_template import ChatTemplate, unescape
from fourmill.llm.corpus import limit_batch_bytes
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)

# Each row is either a complete conversation digest or the partial result for one window.
_PARTIAL_DIGEST_SCHEMA = (
    f"{DIGEST_SCHEMA}, first_turn bigint, turns string, loss string"
)

_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_windows")
_DIGESTS_PER_BATCH = 4096


def digest_conversations(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the windows from ``format_conversations`` and compute a digest per conversation.

    ``turns_sha256`` hashes role, newline, text, newline for every turn that is new in its window.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of the loss spans, concatenated with
    no separator. ``formatted_chars`` counts the windows' code points, including repeated turns.

    Windows may arrive in any order. A conversation whose windows are contiguous in a batch is
    hashed map-side. The rest are sorted and streamed, since the hash depends on text order.
    """
    limit_batch_bytes(windows.sparkSession)
    partial_schema, digest_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_PARTIAL_DIGEST_SCHEMA, DIGEST_SCHEMA)
    )
    return (
        windows.select(
            "conv_id", "first_turn", "n_repeated", "is_last", "text", "loss_spans"
        )
        .mapInArrow(
            partial(_digest_adjacent, template, partial_schema), _PARTIAL_DIGEST_SCHEMA
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(partial(_digest_sorted, digest_schema), DIGEST_SCHEMA)
    )


def _parse_window(template: ChatTemplate, window: dict) -> dict:
    text = window["text"]
    turns = list(template.parse(text))[window["n_repeated"] :]
    loss_text = "".join(
        unescape(text[span["start"] : span["end"]]) for span in window["loss_spans"]
    )
    return {
        "conv_id": window["conv_id"],
        "first_turn": window["first_turn"],
        "is_last": window["is_last"],
        "turns": "".join(f"{role}\n{body}\n" for role, body in turns),
        "loss": loss_text,
        **dict(zip(_SUM_COLUMNS, (len(turns), len(loss_text), len(text), 1))),
    }


def _digest_adjacent(
    template: ChatTemplate, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, windows in groupby(batch.to_pylist(), itemgetter("conv_id")):
            partials = [_parse_window(template, window) for window in windows]
            ends = [row["first_turn"] + row["n_turns"] for row in partials]
            is_contiguous = [row["first_turn"] for row in partials] == [0, *ends[:-1]]
            rows += (
                [_compute_digest(partials)]
                if is_contiguous and partials[-1]["is_last"]
                else partials
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_sorted(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partials = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _compute_digest(group) for _, group in groupby(partials, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _compute_digest(partials: Iterable[dict]) -> dict:
    turns_hash, loss_hash, digest = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(_SUM_COLUMNS, 0),
    )
    for row in partials:
        if row["turns"] is None:
            return row
        turns_hash.update(row["turns"].encode())
        loss_hash.update(row["loss"].encode())
        digest = {name: digest[name] + row[name] for name in _SUM_COLUMNS}
        digest["conv_id"] = row["conv_id"]
    return digest | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
