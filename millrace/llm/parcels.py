"""Pack many small integer records into a few compressed rows to reduce shuffle size.

Each message holds one batch's records for one destination. A packed record takes a few bytes,
compared with forty as a Spark row.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from millrace.llm.batches import run_starts

_PLANE_SHIFTS = (0, 8, 16)
_ESCAPE = (1 << 24) - 1
_BATCH_BYTES = 4 << 20


def _compress_fields(fields: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane of each field separately. Large values are escaped and appended at full width."""
    clamped = np.minimum(fields.view(np.uint64), _ESCAPE).astype(np.uint32)
    stream = compressor.compressobj()
    chunks = [fields.shape[1].to_bytes(4)]
    for shift in _PLANE_SHIFTS:
        for plane in (clamped >> shift).astype(np.uint8):
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join(
        [
            *chunks,
            stream.compress(fields[clamped == _ESCAPE].astype("<i8")),
            stream.flush(),
        ]
    )


def _decompress_fields(
    message: bytes, n_fields: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    n_records = int.from_bytes(message[:4])
    data = np.frombuffer(decompressor.decompressobj().decompress(message[4:]), np.uint8)
    planes, overflow = np.split(data, [len(_PLANE_SHIFTS) * n_fields * n_records])
    planes = planes.reshape(-1, n_fields, n_records).astype(np.int32)
    fields = sum(plane << shift for plane, shift in zip(planes, _PLANE_SHIFTS)).astype(
        np.int64
    )
    fields[fields == _ESCAPE] = overflow.view("<i8")
    return fields


def pack_messages(
    destinations: np.ndarray, fields: Sequence[np.ndarray], rising: bool = False
) -> tuple[np.ndarray, list[bytes]]:
    """Return the distinct destinations and one compressed message for each, preserving record order.

    Requires at least one record. Set ``rising`` to delta-encode the last field when it is mostly increasing.
    """
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max())), kind="stable"
    )
    starts = run_starts(destinations[order])
    compressor = zstandard.ZstdCompressor(1)
    messages = []
    for records in np.split(np.column_stack(fields).take(order, axis=0), starts[1:]):
        message_fields = records.T.copy()
        if rising:
            message_fields[-1, 1:] = np.diff(message_fields[-1])
        messages.append(_compress_fields(message_fields, compressor))
    return destinations[order[starts]], messages


def unpack_messages(
    messages: Iterable[bytes], n_fields: int, rising: bool = False
) -> Iterator[np.ndarray]:
    """Decompress messages and yield their fields in batches, each covering a few megabytes of input."""
    decompressor = zstandard.ZstdDecompressor()
    buffered = []
    n_bytes = 0
    for message in messages:
        fields = _decompress_fields(message, n_fields, decompressor)
        if rising:
            fields[-1] = fields[-1].cumsum()
        buffered.append(fields)
        n_bytes += len(message)
        if n_bytes >= _BATCH_BYTES:
            batch = np.hstack(buffered)
            buffered = []
            n_bytes = 0
            yield batch
    if buffered:
        yield np.hstack(buffered)
