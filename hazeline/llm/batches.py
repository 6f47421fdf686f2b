"""Running NumPy and Arrow code over a DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.execution import configure_worker_import_path

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

TEXT_BYTES = 1536 << 10
RECORDS_PER_BATCH = 256


def map_partitions(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain columns by name."""
    configure_worker_import_path(frame.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if len(batch)):
            yield pa.record_batch(
                [_as_array(columns[field.name], field.type) for field in fields],
                schema=fields,
            )
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, struct)


def map_texts(
    frame: DataFrame,
    work: Callable[[pa.Array], Columns],
    schema: str,
    text_bytes: int = TEXT_BYTES,
) -> DataFrame:
    """Replace the column `text` by those in `schema`, which `work` computes with one row per text."""
    carried = frame.drop("text").schema
    names = carried.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches, text_bytes):
            yield {
                **{name: batch[name] for name in names},
                **work(batch["text"].fill_null("")),
            }

    return map_partitions(
        frame, run, StructType([*carried, *StructType.fromDDL(schema)])
    )


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], text_bytes: int = TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `text_bytes` of `text` before its last row."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for first, end in pairwise(run_offsets(starts // text_bytes)):
            yield batch.slice(first, end - first)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as plain tuples."""
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def batch_rows(rows: Iterable[dict]) -> Iterator[Columns]:
    """Rows that are made one by one, as columns."""
    rows = iter(rows)
    while some := list(islice(rows, RECORDS_PER_BATCH)):
        yield {name: [row[name] for row in some] for name in some[0]}


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by integer `keys` so that no group is split, and give the groups' offsets.

    The caller must know that a group fits in memory. A row is copied once, however many batches its group spans.
    """

    def offsets_in(rows: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(rows[key].to_numpy() for key in keys))

    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = offsets_in(batch)[-2]
        if last_start or (
            unfinished and any(unfinished[0][key][0] != batch[key][0] for key in keys)
        ):
            rows, unfinished = (
                pa.concat_batches([*unfinished, batch.slice(0, last_start)]),
                [],
            )
            yield rows, offsets_in(rows)
        unfinished.append(batch.slice(last_start))
    if unfinished:
        rows, unfinished = pa.concat_batches(unfinished), []
        yield rows, offsets_in(rows)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that agree in all `keys`."""
    changes = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(keys[0])]])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of `values` between `offsets`; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the texts' offsets in them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of an array between `offsets` as binary values, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers whose output looks random: the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _as_array(values: pa.Array | np.ndarray | Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
