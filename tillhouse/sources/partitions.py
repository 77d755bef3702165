"""Partition naming and date-based partition pruning.

Names have the form ``<date_range>@<write_id>``. The date range (or span) is the month or day prefix
shared by the day keys of all the partition's rows. A partition without one, such as attached
external data, may contain any date. Ranges later moved to their own partitions are appended after
``~`` and are excluded from the original partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from enum import StrEnum

ANY_DAY = "any"


class PartitionGrain(StrEnum):
    """The date granularity of a partition. A table can mix both grains."""

    MONTH = "month"
    DAY = "day"

    @property
    def digits(self) -> int:
        return len("yyyyMM" if self is PartitionGrain.MONTH else "yyyyMMdd")


def day_key_sql(column: str) -> str:
    """Build a SQL expression that formats a date or fiscal day id as ``yyyyMMdd``.

    Values without a date-like prefix map to all zeros, keeping the key cardinality under 100,000.
    """
    digits = f"substr(replace(string(`{column}`), '-'), 1, 8)"
    return f"if({digits} RLIKE '^(19|20)[0-9][0-9](0[1-9]|1[0-2])[0-3][0-9]', {digits}, '00000000')"


def in_date_ranges_sql(column: str, date_ranges: Collection[str]) -> str:
    """Build a SQL predicate matching rows whose day falls in any of ``date_ranges``."""
    in_list = ", ".join(f"'{date_range}'" for date_range in sorted(date_ranges))
    lengths = sorted(set(map(len, date_ranges)))
    return " OR ".join(
        f"substr({day_key_sql(column)}, 1, {n}) IN ({in_list})" for n in lengths
    )


def span_of(partition: str) -> str:
    return partition.rpartition("@")[0] or ANY_DAY


def get_excluded_ranges(partition: str) -> list[str]:
    return partition.split("~")[1:]


def exclude_ranges(partition: str, date_ranges: Collection[str]) -> str:
    return "~".join([partition, *sorted(date_ranges)])


def filter_days_in_partition(partition: str, days: Collection[str]) -> set[str]:
    """Return the day keys for which the partition may contain rows."""
    prefix = span_of(partition).removeprefix(ANY_DAY)
    excluded = tuple(get_excluded_ranges(partition))
    return {
        day for day in days if day.startswith(prefix) and not day.startswith(excluded)
    }


def assign_partition_names(folders: Mapping[str, str]) -> dict[str, str]:
    """Re-key ``folders`` from date ranges to partition names unique to this write."""
    write_id = uuid.uuid4().hex[:16]
    return {
        f"{date_range}@{write_id}": folder for date_range, folder in folders.items()
    }
