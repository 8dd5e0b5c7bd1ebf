"""Running Arrow and NumPy steps inside tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playtally.llm.columns import columns_except

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 1024**2


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    fields: str,
) -> DataFrame:
    """The rows with the ``fields`` that ``compute`` derives from slices of ``source``.

    ``compute`` returns one array or list per field. Columns of the same names are replaced; all
    others stay in the JVM, untouched.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def per_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_slices(batch):
                results = zip(compute(part), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Behind a generator the step runs once, however many later filters use its fields.
    computed = inline(array(arrow_udf(per_task, schema)(source)))
    return rows.select(*columns_except(rows, schema.names), computed)


def iter_slices(values: pa.Array | pa.RecordBatch) -> Iterator:
    """Consecutive parts of at most ``SLICE_BYTES``; a larger value comes whole and alone."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        middle = len(values) // 2
        yield from iter_slices(values[:middle])
        yield from iter_slices(values[middle:])
    elif len(values):
        yield values


def find_run_starts(*columns: pa.Array) -> np.ndarray:
    """The first row, and every row that differs in some column from the row before it."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(starts)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Batches sorted by ``keys``, cut anew so that no group is divided. Groups must be bounded."""
    held = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        last = find_run_starts(*(rows[key] for key in keys))[-1]
        if last:
            yield rows[:last]
        held = [rows[last:]]
    yield from held


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of letters and digits, in lower case; null where it has none."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")
    trimmed = pc.ascii_trim_whitespace(spaced)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
