"""A feed's batch dates and their load timestamps."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, expr, get, lit

from tarmac.functions.dates import midnight


class Calendar:
    """An ordered set of batch dates, with column expressions to look them up.

    Batch dates are not necessarily consecutive. A calendar has at most one entry per day regardless
    of batch size, so it is inlined in the query plan and lookups need no join.

    By default, batches are loaded in date order, each at midnight of its batch date. `run_times`
    overrides this with a timestamp per batch, listed in load order.
    """

    def __init__(
        self, days: Iterable[date], run_times: Mapping[date, datetime] | None = None
    ):
        self.days = sorted(set(days))
        self._run_times = run_times or {}

    @classmethod
    def at(cls, days: Sequence[date], run_ts: datetime | None) -> "Calendar":
        """Create a calendar of batches loaded at `run_ts`, or at midnight of each date if None."""
        return cls(days, dict.fromkeys(sorted(days), run_ts) if run_ts else None)

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Create a calendar from the distinct `snapshot_date` values in `df`."""
        return cls(day for (day,) in df.select("snapshot_date").distinct().collect())

    def __len__(self) -> int:
        return len(self.days)

    @property
    def first(self) -> date | None:
        return self.days[0] if self.days else None

    @property
    def last(self) -> date | None:
        return self.days[-1] if self.days else None

    @property
    def load_order(self) -> list[date]:
        return [day for day in self._run_times if day in self.days] or self.days

    def only(self, days: Iterable[date]) -> "Calendar":
        """Return a calendar of just `days`, preserving their run times."""
        return Calendar(days, self._run_times)

    def between(self, first: date = date.min, last: date = date.max) -> "Calendar":
        """Return the batch dates from `first` to `last`, inclusive."""
        return self.only(day for day in self.days if first <= day <= last)

    def after(self, start: date | None) -> "Calendar":
        """Return the batch dates after `start`, or all dates if it is None."""
        return self.only(day for day in self.days if start is None or day > start)

    def before(self, end: date | None) -> "Calendar":
        """Return the batch dates before `end`, or all dates if it is None."""
        return self.only(day for day in self.days if end is None or day < end)

    def holds(self, date_col: str = "snapshot_date") -> Column:
        """Return a predicate on these dates that supports partition pruning."""
        return (
            expr(f"`{date_col}` IN ({_format_date_literals(self.days)})")
            if self.days
            else lit(False)
        )

    def position(self, day: Column) -> Column:
        """Return the zero-based index of `day`, which must be in the calendar."""
        return (array_position(self._array(), day) - 1).cast("int")

    def day_at(self, position: Column | int) -> Column:
        """Return the date at a zero-based index, or null if out of bounds."""
        return get(self._array(), position)

    def following(self, day: Column) -> Column:
        """Return the next batch date after `day`, or null for the last batch."""
        return self.day_at(self.position(day) + 1)

    def run_time(self, day: Column) -> Column:
        """Return the load timestamp of the batch for `day`."""
        if not self._run_times:
            return midnight(day)
        timestamps = ", ".join(
            f"TIMESTAMP_NTZ '{self._run_times[day]}'" for day in self.days
        )
        return get(
            expr(f"CAST(array({timestamps}) AS ARRAY<TIMESTAMP_NTZ>)"),
            self.position(day),
        )

    def turn(self, day: Column) -> Column:
        """Return a sort key that puts batches in load order."""
        if self.load_order == self.days:
            return day
        return array_position(
            expr(f"array({_format_date_literals(self.load_order)})"), day
        )

    def explode(self) -> Column:
        """Explode the calendar into one row per batch date."""
        return F.explode(self._array())

    def _array(self) -> Column:
        return expr(f"CAST(array({_format_date_literals(self.days)}) AS ARRAY<DATE>)")


def _format_date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in days)
