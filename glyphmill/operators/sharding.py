"""Split numbered records into shards, and replicate them to enlarge a dataset.

Both operations are per-row arithmetic on the ``record_no`` and ``n_records`` columns added by
:func:`~glyphmill.operators.numbering.number_rows`.
"""

from numbers import Integral
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.operators.exchange import replicate_rows

DEFAULT_SHARDS = 4

Remainder = Literal["drop", "last", "spread"]


def cut_into_shards(
    records: DataFrame,
    n_shards: int | str = DEFAULT_SHARDS,
    remainder: Remainder = "drop",
) -> DataFrame:
    """Add ``shard_no``, the record's ``position`` in its shard, and ``shard_size``.

    ``n_shards`` is an integer or a column name. Shards are contiguous and equal in size.
    Remaining records are dropped, assigned to the ``last`` shard, or ``spread`` so that sizes
    differ by at most one. A group with fewer records than shards produces no rows.
    """
    if not isinstance(n_shards, str):
        require_count("n_shards", n_shards, 1)
    size = f"(n_records DIV nullif({n_shards}, 0))"
    shard_no = f"least(record_no DIV nullif({size}, 0), {n_shards} - 1)"
    start = f"shard_no * {size}"
    end = f"(shard_no + 1) * {size}"
    predicate = f"{n_shards} >= 1 AND n_records >= {n_shards}"
    if remainder == "drop":
        predicate += f" AND record_no < {n_shards} * {size}"
    elif remainder == "last":
        end = f"IF(shard_no = {n_shards} - 1, n_records, {end})"
    elif remainder == "spread":
        shard_no = f"((record_no + 1) * {n_shards} - 1) DIV n_records"
        start = f"shard_no * n_records DIV {n_shards}"
        end = f"(shard_no + 1) * n_records DIV {n_shards}"
    else:
        raise ValueError(
            f"remainder must be 'drop', 'last' or 'spread', not {remainder!r}"
        )
    return (
        records.filter(predicate)
        .selectExpr("*", f"int({shard_no}) AS shard_no")
        .selectExpr(
            "*", f"record_no - {start} AS position", f"{end} - {start} AS shard_size"
        )
    )


def repeat_records(records: DataFrame, n_copies: int) -> DataFrame:
    """Replicate the records ``n_copies`` times, adding ``copy_no`` and numbering across copies."""
    require_count("copies", n_copies, 0)
    return replicate_rows(records, "copy_no", str(n_copies), n_copies).withColumns(
        {
            "copy_no": F.expr("int(copy_no)"),
            "record_no": F.expr("copy_no * n_records + record_no"),
            "n_records": F.expr(f"n_records * {n_copies}"),
        }
    )


def require_count(name: str, value: int, minimum: int) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )
