"""Apply a user-defined Python function to every binary object in a table."""

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ObjectCode:
    """A stateless function that maps an object's bytes to named values, with their DDL schema."""

    function: Callable[[bytes | None], Mapping]
    schema: str


def process_objects(
    objects: DataFrame, processor: ObjectCode, max_attempts: int = 1
) -> DataFrame:
    """Replace the ``content`` column with the output of ``processor``, plus attempts and error.

    A call that raises is retried, up to ``max_attempts`` attempts in total. If they all fail, or
    the result does not match the schema, the row has null values and an ``error``. One bad object
    never fails the job. Objects are sent to Python in Arrow batches of bounded size.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    passthrough_cols = [name for name in objects.columns if name != "content"]
    processor_schema = StructType.fromDDL(processor.schema).toNullable()
    result_schema = processor_schema.add("attempts", "integer").add("error", "string")
    output_cols = [*passthrough_cols, *result_schema.names]
    if len(set(output_cols)) < len(output_cols):
        raise ValueError(
            f"The code's columns must differ from all others: {output_cols}"
        )
    function = processor.function
    result_type = to_arrow_type(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _call_with_retries(function, content.as_py(), max_attempts)
                for content in batch["content"]
            ]
            arrays = [
                *batch.select(passthrough_cols).columns,
                *_to_struct_array(results, result_type).flatten(),
            ]
            yield pa.record_batch(arrays, names=output_cols)

    return objects.mapInArrow(
        process_batches,
        StructType([*objects.select(*passthrough_cols).schema, *result_schema]),
    )


def _call_with_retries(
    function: Callable, content: bytes | None, max_attempts: int
) -> dict:
    for attempt in range(1, max_attempts + 1):
        try:
            return {**function(content), "attempts": attempt}
        except Exception as error:
            error_result = _build_error_result(error, attempt)
    return error_result


def _build_error_result(error: Exception, attempts: int) -> dict:
    message = f"{type(error).__name__}: {error}"
    return {"attempts": attempts, "error": message.encode(errors="replace")}


def _to_struct_array(results: list[dict], result_type: pa.StructType) -> pa.StructArray:
    """Convert results to an Arrow array, bisecting on failure to isolate schema mismatches."""
    try:
        return pa.array(results, result_type)
    except (ValueError, TypeError, OverflowError) as error:
        if len(results) == 1:
            return pa.array(
                [_build_error_result(error, results[0]["attempts"])], result_type
            )
        halves = results[: len(results) // 2], results[len(results) // 2 :]
        return pa.concat_arrays(
            [_to_struct_array(half, result_type) for half in halves]
        )
