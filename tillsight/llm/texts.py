"""Column functions computed by Python over batches of texts, with one set-up a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

AT_ONCE = 1024  # rows that are worked on together, so that memory doesn't follow the size of Spark's batches


def pieces(*columns: pa.Array, rows: int = AT_ONCE) -> Iterator[tuple[pa.Array, ...]]:
    """The rows of equally long columns, at most ``rows`` at a time."""
    for at in range(0, len(columns[0]), rows):
        yield tuple(c.slice(at, rows) for c in columns)


def text_function(start: Callable[[], Callable[[list[str]], list]], result: str) -> Callable[[Column | str], Column]:
    """A column function of a text column.

    ``start()`` runs once a task and returns the function from a list of texts (null: empty) to
    a list of results: dicts where ``result`` names several fields. Spark never computes it twice
    for the same use, as it may where a filter and a projection share it.
    """
    kind: DataType = StructType.fromDDL(result)
    if len(kind.fields) == 1:
        kind = kind.fields[0].dataType
    arrow = to_arrow_type(kind)

    @F.arrow_udf(returnType=kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = start()
        for batch in batches:
            for texts, in pieces(batch):
                yield pa.array(each([x or "" for x in texts.to_pylist()]), type=arrow)

    return run.asNondeterministic()
