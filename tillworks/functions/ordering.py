"""Sort keys. Passed to ``min_by``, they select a group's first row map-side and avoid a sort after the shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import col, min_by, struct, when

from tillworks.functions.numeric import to_fixed_point


def nulls_last(*values: Column | str) -> Column:
    """Build a struct sort key that orders by each of ``values`` in turn, ascending with nulls last."""
    fields = []
    for position, value in enumerate(values):
        column = col(value) if isinstance(value, str) else value
        fields += [
            column.isNull().alias(f"missing_{position}"),
            column.alias(f"value_{position}"),
        ]
    return struct(*fields)


def score_desc_order(score_col: str, item_col: str) -> list[Column]:
    """Return sort keys for ``score_col`` descending, compared to nine decimal places, then ``item_col`` ascending."""
    return [to_fixed_point(score_col).desc(), col(item_col).asc()]


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by the smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(weight_col), value_col))
    )
