"""Column expressions: text parsing, turnaround days, partition keys and lookups."""

from tatflow.functions.parsing import (
    blank_to_null,
    day_first_date,
    decimal_text,
    integer_text,
)
from tatflow.functions.turnaround import (
    case_turnaround,
    first_turnaround,
    last_turnaround,
    partition_keys,
)

__all__ = [
    "blank_to_null",
    "day_first_date",
    "decimal_text",
    "integer_text",
    "case_turnaround",
    "first_turnaround",
    "last_turnaround",
    "partition_keys",
]
