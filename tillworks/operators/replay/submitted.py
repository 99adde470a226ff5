"""Interleave submitted stock movements with queued requests by timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, coalesce, desc, isnull, lit

from tillworks.operators.joins import union_all
from tillworks.operators.sequencing import highest, add_preceding_min
from tillworks.operators.stock import to_ledger_rows
from tillworks.session import stage


def interleave_movements(submitted: DataFrame, requests: DataFrame) -> DataFrame:
    """Return signed movements with `ahead_of` set to the id of the request each one precedes.

    This is the lowest id among requests made after the movement. Request ids are not necessarily
    chronological, so it is computed as a running minimum in descending time order. Movements with
    no later request get an id past the end of the queue.
    """
    movements = to_ledger_rows(submitted)
    timeline = union_all(
        movements, requests.selectExpr("request_id", "requested_utc AS created_utc")
    )
    newest_first = [desc("created_utc"), asc_nulls_first("request_id"), "submitted_id"]
    interleaved = add_preceding_min(
        timeline, [], newest_first, "request_id", "ahead_of"
    )
    end_of_queue_id = lit(highest(requests, "request_id") + 1)
    return stage(
        interleaved.where(isnull("request_id")).select(
            *movements.columns, coalesce("ahead_of", end_of_queue_id).alias("ahead_of")
        )
    )
