"""Action codes and the weights that turn actions into scores.

Interaction types are 1 (browse), 2 (basket) and 3 (purchase).  In exported
lines the type is text; only the exact strings '1' and '2' are browse and
basket, and every other non-empty value falls back to the purchase weight.
Scores built with one set of weights must not be mixed with another: after
changing weights, stored days need a forced rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Weights:
    browse: float = 0.5
    basket: float = 2.0
    purchase: float = 6.0

    def for_type_text(self, type_text: Column) -> Column:
        """Weight of an exported line's raw ``type`` text."""
        return (F.when(type_text == "1", F.lit(self.browse))
                .when(type_text == "2", F.lit(self.basket))
                .otherwise(F.lit(self.purchase)))

    def for_action(self, action: Column) -> Column:
        """Weight of an integer action code 1/2/3."""
        return (F.when(action == 1, F.lit(self.browse))
                .when(action == 2, F.lit(self.basket))
                .otherwise(F.lit(self.purchase)))

    def for_field(self, field: Column) -> Column:
        """Weight of a request list name: 'browsed', 'basket' or 'purchased'."""
        return (F.when(field == "browsed", F.lit(self.browse))
                .when(field == "basket", F.lit(self.basket))
                .when(field == "purchased", F.lit(self.purchase)))


DEFAULT_WEIGHTS = Weights()


def action_from_type_text(type_text: Column) -> Column:
    """Integer action of an exported ``type``: exact '1' and '2', else purchase."""
    return F.when(type_text == "1", 1).when(type_text == "2", 2).otherwise(3).cast("int")
