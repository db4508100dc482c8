"""Distributed fetching of feed endpoints on the executors."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_FETCH_ARROW_SCHEMA = pa.schema(
    [("status", pa.int32()), ("body", pa.string()), ("error", pa.string())]
)
_FETCH_SCHEMA = "status int, body string, error string"

# Maximum number of response bodies a task holds in memory at once.
_FETCH_BATCH_SIZE = 64


def request(address: str, timeout: float) -> dict:
    """Send one GET request, without pagination or retries. Errors are returned, not raised."""
    try:
        with urlopen(address, timeout=timeout) as response:
            return {
                "status": response.status or 200,
                "body": response.read().decode(errors="replace"),
            }
    except HTTPError as http_error:
        return {"status": http_error.code, "error": str(http_error)}
    except (OSError, HTTPException, ValueError) as error:
        return {"error": f"{type(error).__name__}: {error}"}


def fetch(
    endpoints: DataFrame, address: str = "url", timeout: float = 30, threads: int = 8
) -> DataFrame:
    """Fetch the URL in each row's ``address`` column and add ``status``, ``body`` and ``error``.

    URLs may use the ``http``, ``https`` or ``file`` scheme, so they must come from a trusted
    source. Rows are repartitioned across all cores, and each task keeps ``threads`` requests in
    flight. Every action on the result repeats the requests; write it to storage to fetch once.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _FETCH_BATCH_SIZE):
                    chunk = batch.slice(start, _FETCH_BATCH_SIZE)
                    urls = chunk.column(address).fill_null("").to_pylist()
                    responses = list(pool.map(partial(request, timeout=timeout), urls))
                    response_batch = pa.RecordBatch.from_pylist(
                        responses, _FETCH_ARROW_SCHEMA
                    )
                    names = [*chunk.schema.names, *_FETCH_ARROW_SCHEMA.names]
                    yield pa.RecordBatch.from_arrays(
                        [*chunk.columns, *response_batch.columns], names
                    )

    schema = StructType([*endpoints.schema, *StructType.fromDDL(_FETCH_SCHEMA)])
    num_partitions = endpoints.sparkSession.sparkContext.defaultParallelism
    return endpoints.repartition(num_partitions, address).mapInArrow(
        fetch_batches, schema
    )
