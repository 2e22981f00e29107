r"""Format conversations as training text with a loss mask.

Each turn is written as ``<|im_start|>role``, a line end, the text,
``<|im_end|>`` and a line end.  Control strings inside texts are escaped by a
backslash after their first character, and one more is added where some stand
there already, so that ``unescape`` gives back the text exactly.  In roles, a
line end is written as ``\n`` and a backslash as two.

The text of a batch is assembled by columns: the lengths of all segments give
their offsets in the output, and the bytes of headers and contents are
scattered to their places in one preallocated buffer, which becomes the Arrow
column as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of a control string: those of the template and of other common ones.
_TAILS = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"
_CONTROL = r"([<\[])(\\*)" + _TAILS
_ESCAPED = r"([<\[])\\(\\*)" + _TAILS
# Bytes of turns assembled at a time, unless one conversation is longer.
BUFFER_BYTES = 16 << 20
# Segments from this length on are copied as slices; the others by one index array.
SLICE_BYTES = 4096

FORMATTED = "conv_id {id}, formatted string, loss_spans array<struct<start: bigint, length: bigint>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\\\2\3")


def unescape(text: Column) -> Column:
    """The original text of an escaped one."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _one_line(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")


def _role(line: Column) -> Column:
    """The original role of one written by ``_one_line``: an odd backslash before an n stands for a line end."""
    return F.regexp_replace(F.regexp_replace(line, r"(?<!\\)((?:\\\\)*+)\\n", "$1\n"), r"\\\\", r"\\")


def _copy_segments(out: np.ndarray, at: np.ndarray, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy ``source[start:start + length]`` to ``out[at:]`` for all segments."""
    for i in np.flatnonzero(length >= SLICE_BYTES):
        out[at[i]:at[i] + length[i]] = source[start[i]:start[i] + length[i]]
    short = length < SLICE_BYTES
    at, start, length = at[short], start[short], length[short]
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(at, length) + within] = source[np.repeat(start, length) + within]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The data buffer of a string column without nulls, and its offsets."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def assemble(turns: pa.RecordBatch) -> pa.RecordBatch:
    """Format whole conversations; ``turns`` has ``conv_id, role, text``, ordered by conversation and turn."""
    ids, roles, texts = turns.columns
    roles = escape(_one_line(pc.fill_null(roles, ""))).dictionary_encode()
    texts = escape(pc.fill_null(texts, ""))
    headers = pa.array([START + role + "\n" for role in roles.dictionary.to_pylist()] + [END], pa.string())
    header_bytes, header_at = _bytes_of(headers)
    content_bytes, content_at = _bytes_of(texts)
    role = roles.indices.to_numpy()
    header, content, end = np.diff(header_at)[role], np.diff(content_at), int(np.diff(header_at)[-1])
    stops = np.cumsum(header + content + end)
    starts = stops - (header + content + end)
    out = np.empty(stops[-1], dtype=np.uint8)
    _copy_segments(out, starts, header_bytes, header_at[role], header)
    _copy_segments(out, starts + header, content_bytes, content_at[:-1], content)
    _copy_segments(out, stops - end, header_bytes, np.full(len(role), header_at[-2]), np.full(len(role), end))

    known = ids.is_valid().to_numpy(zero_copy_only=False)
    changed = pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    first = np.r_[True, changed | (known[1:] != known[:-1])]
    conversation = np.cumsum(first) - 1
    formatted = pa.Array.from_buffers(pa.large_string(), int(first.sum()),
                                      [None, pa.py_buffer(np.r_[starts[first], stops[-1]]), pa.py_buffer(out)])
    # The mask counts characters, as Spark and tokenizers do.
    chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
    header_chars = pc.utf8_length(headers).to_numpy().astype(np.int64)
    turn_chars = header_chars[role] + chars + len(END)
    begun = np.cumsum(turn_chars) - turn_chars
    text_start = begun - begun[first][conversation] + header_chars[role]
    loss = np.array([r == "assistant" for r in roles.dictionary.to_pylist()], dtype=bool)[role]
    spans = pa.StructArray.from_arrays([pa.array(text_start[loss]), pa.array(chars[loss])], names=["start", "length"])
    bounds = np.r_[0, np.cumsum(np.bincount(conversation[loss], minlength=int(first.sum())))]
    return pa.RecordBatch.from_arrays(
        [ids.filter(pa.array(first)), formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)],
        names=["conv_id", "formatted", "loss_spans"])


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a stream of ordered turns between conversations, into parts of about ``BUFFER_BYTES``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(1, batch.num_rows * BUFFER_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            last = part.column(0)[-1]
            if held and held[-1].column(0)[-1] == last:
                cut = 0 if part.column(0)[0] == last else None
            else:
                cut = None
            if cut is None:
                cut = pc.index(part.column(0), last).as_py() if last.is_valid else 0  # nulls come first
                if held or cut:
                    yield _joined([*held, part.slice(0, cut)])
                held = []
            held.append(part.slice(cut))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def _format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for turns in _whole_conversations(b for b in batches if b.num_rows):
        yield assemble(turns)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    turns: ``conv_id, turn, role, text``, other columns are left out.  Turns are
    ordered by ``turn`` (null first), equal ones by role and text, and repeated
    rows all stay.  A null role or text counts as empty; a line end in a role
    is escaped; rows without a conversation id form one with a null id.  The loss
    mask holds character ranges of ``formatted``: the escaped text of every
    turn whose role is ``assistant``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = (turns.select("conv_id", "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "role", "text"))
    return ordered.mapInArrow(_format_partition, FORMATTED.format(id=kind))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    whole = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end mark
    head = F.lit(len(START))

    def turn(piece: Column) -> Column:
        line_end = F.instr(piece, "\n")
        return F.struct(_role(unescape(F.substring(piece, head + 1, line_end - head - 1))).alias("role"),
                        unescape(F.substring(piece, line_end + 1, F.length(piece))).alias("text"))

    return F.transform(whole, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask, joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
