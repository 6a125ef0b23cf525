"""Customer-facing price formatting, e.g. ``17 млн 40 тыс 12.5 руб``."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian abbreviations of million, thousand and rouble.
MILLIONS_UNIT = "млн"
THOUSANDS_UNIT = "тыс"
ROUBLES_UNIT = "руб"

_LARGEST_WHOLE_AMOUNT = 9e18


@dataclass(frozen=True)
class Amount:
    """A monetary amount stored as whole roubles (floored) and 0 to 99 kopecks.

    Components use integer arithmetic, so they are exact for every bigint price. Remainders are never
    negative, so negative amounts wrap around: -1 is formatted as 999 thousand and 999 roubles.
    """

    whole: Column
    kopecks: Column

    @classmethod
    def of_whole(cls, roubles: Column) -> Self:
        return cls(roubles, F.lit(0))

    @classmethod
    def of_double(cls, roubles: Column) -> Self:
        """Create an amount from a double, rounded to the nearest kopeck. The value must be within bigint range."""
        whole = F.floor(roubles)
        kopecks = F.rint((roubles - whole) * 100).cast("int")
        return cls(whole + (kopecks == 100).cast("int"), kopecks % 100)

    @property
    def millions(self) -> Column:
        floor_adjustment = (self.whole % 1_000_000 < 0).cast("int")
        return F.call_function("div", self.whole, F.lit(1_000_000)) - floor_adjustment

    @property
    def thousands(self) -> Column:
        return (F.pmod(self.whole, 1_000_000) / 1000).cast("int")

    @property
    def roubles(self) -> Column:
        return (F.pmod(self.whole, 1000) * 100 + self.kopecks) / 100

    @property
    def label(self) -> Column:
        """Display string of the positive components with units; ``0.0 руб`` for zero and null for null."""
        units = {
            MILLIONS_UNIT: self.millions,
            THOUSANDS_UNIT: self.thousands,
            ROUBLES_UNIT: self.roubles,
        }
        parts = [
            F.when(n > 0, F.concat(n.cast("string"), F.lit(f" {unit}")))
            for unit, n in units.items()
        ]
        is_zero = (self.whole == 0) & (self.kopecks == 0)
        return F.when(is_zero, f"0.0 {ROUBLES_UNIT}").when(
            self.whole.isNotNull(), F.concat_ws(" ", *parts)
        )


def format_prediction(prediction: Column) -> Column:
    """Format a predicted price to the nearest kopeck. Amounts outside bigint range are shown as plain numbers."""
    return F.when(
        F.abs(prediction) < _LARGEST_WHOLE_AMOUNT, Amount.of_double(prediction).label
    ).otherwise(F.concat(prediction.cast("string"), F.lit(f" {ROUBLES_UNIT}")))
